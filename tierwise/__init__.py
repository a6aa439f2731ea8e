"""tierwise: build a layered (bronze, silver, gold) sales warehouse on Spark.

Raw CRM and ERP extracts are parsed into typed bronze tables, cleaned and
conformed into silver tables, modelled as a star schema (two surrogate-keyed
dimensions and a sales fact) in gold, and verified with row-count, null,
domain, reconciliation and referential-integrity checks.  Every step is a
plain function over DataFrames, so Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
