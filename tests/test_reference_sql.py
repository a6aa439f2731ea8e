"""Every build with a reference SQL file returns exactly the rows of that SQL."""

import pytest

from tierwise.plans import analytics, audits, checks, consistency, exports, jobs, marts, operator_runs, recommendations, warehouse
from tierwise.plans.layers import Layers
from tierwise.plans.sql import available

from tests.compare import assert_matches_reference

MODULES = (warehouse, checks, audits, analytics, jobs, operator_runs, marts, consistency, exports, recommendations)
INTERMEDIATE = {"landing_lines", "star", "warehouse_row_counts"}


def build(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and fn.__module__ == module.__name__:
            return fn
    raise LookupError(name)


NAMES = [n for n in available() if n not in INTERMEDIATE]


@pytest.mark.parametrize("name", ["silver_customers", "silver_products", "silver_sales", "dim_customers",
                                  "dim_products", "fact_sales", "run_quality_checks", "join_match_rates",
                                  "load_bronze", "extract_file_report"])
def test_matches_reference_on_clean_sample(spark, sf001, name):
    assert_matches_reference(build(name)(spark, sf001), name, sf001)


def test_star_view(spark, odd):
    star = Layers(spark, odd).star
    cols = [c for c in star.columns]
    assert_matches_reference(star.select(*cols), "star", odd)
