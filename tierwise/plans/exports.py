"""The gold tables as CSV files, for people without Spark."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.plans.jobs import FROM_BRONZE_TABLES, write_gold, write_silver
from tierwise.plans.layers import Layers
from tierwise.schemas import GOLD, SILVER_OF
from tierwise.sources import delimited
from tierwise.sources.warehouse import Warehouse

LAYER = "csv"
TABLES = ("dim_customers", "dim_products", "fact_sales")
YEAR = "order_year"


def fingerprint(df: DataFrame) -> tuple:
    """Row count and two sums of row hashes: equal for the same rows in any order, repeats included.

    One pass without a shuffle.  NULLs are hashed by their place, since a hash skips them."""
    columns = [c for name in df.columns for c in (F.col(name), F.col(name).isNull())]
    sums = [F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(38,0)")) for seed in (1, 2)]
    return tuple(df.agg(F.count(F.lit(1)), *sums).first())


def export_csv(gold: dict[str, DataFrame], wh: Warehouse) -> dict[str, str]:
    """Write the gold tables as CSV files, one folder a table, sales in a subfolder a year of their order date.

    The files are read back and compared with the tables.  Only a complete and equal export
    is released, so :meth:`Warehouse.parts` names the previous one until then."""
    written = {}
    for name in TABLES:
        rows, schema, by_year = gold[name].select(*GOLD[name].names), GOLD[name], name == "fact_sales"
        written[name] = wh.new_folder(LAYER, name)
        if by_year:
            # Not shuffled by year: each task adds one file to each year it holds, which are few.
            rows = rows.withColumn(YEAR, F.year("order_date"))
        delimited.write_csv(rows, written[name], [YEAR] if by_year else None)
        if fingerprint(gold[name].select(*schema.names)) != fingerprint(_exported(wh.spark, name, written[name]).select(*schema.names)):
            raise RuntimeError(f"the CSV files in {written[name]} differ from {name}")
    wh.release(*written.values())
    return written


def _exported(spark: SparkSession, name: str, folder: str) -> DataFrame:
    schema = GOLD[name]
    if name == "fact_sales":
        schema = type(schema)(list(schema.fields)).add(YEAR, "integer")
    return delimited.read_csv(spark, folder, schema)


def export_gold_csv(spark: SparkSession, root: str) -> DataFrame:
    """Build the gold tables from the bronze tables in ``root`` and export them as CSV files; report
    the rows in the files of each dimension and of each year of sales."""
    wh = Warehouse.for_job(spark, FROM_BRONZE_TABLES, root)
    silver = write_silver(Layers(spark, root), wh)
    built = write_gold(Layers(spark, root, silver={n: spark.read.parquet(silver[n]) for n in SILVER_OF.values()}), wh)
    written = export_csv({name: spark.read.parquet(built[name]) for name in TABLES}, Warehouse.for_job(spark, "csv_export", root))
    parts = []
    for name in TABLES:
        rows = _exported(spark, name, written[name])
        if name == "fact_sales":
            counts = rows.groupBy(YEAR).agg(F.count(F.lit(1)).alias("row_count"))
        else:
            counts = rows.agg(F.lit(None).cast("int").alias(YEAR), F.count(F.lit(1)).alias("row_count"))
        parts.append(counts.select(F.lit(name).alias("table_name"), YEAR, "row_count"))
    return reduce(DataFrame.unionByName, parts)
