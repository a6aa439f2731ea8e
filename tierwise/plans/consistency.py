"""Rules within the silver tables: amounts, order of dates, product validity ranges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierwise.plans.layers import Layers


def _rule(df: DataFrame, name: str, table: str, broken: Column, weight: Column | None = None) -> DataFrame:
    """One report row over the judged rows ``df``, each standing for ``weight`` rows."""
    weight = F.lit(1) if weight is None else weight
    rows = F.coalesce(F.sum(weight), F.lit(0)).cast("bigint")
    bad = F.coalesce(F.sum(F.when(broken, weight)), F.lit(0)).cast("bigint")
    return df.agg(F.lit(name).alias("rule_name"), F.lit(table).alias("table_name"), rows.alias("checked_rows"),
                  bad.alias("violations"), (bad == 0).alias("passed"))


def overlapping_versions(products: DataFrame) -> DataFrame:
    """Distinct validity ranges per product with their ``rows`` and whether they ``overlap`` another row's.

    Equal ranges are counted before ranges are compared, so repeated rows don't add up in one task."""
    last = F.coalesce("prd_end_dt", F.lit("9999-12-31").cast("date"))
    ranges = products.where("prd_start_dt is not null and (prd_end_dt is null or prd_end_dt >= prd_start_dt)")
    ranges = ranges.groupBy("prd_key", F.col("prd_start_dt").alias("first"), last.alias("last")).agg(F.count(F.lit(1)).alias("rows"))
    order = Window.partitionBy("prd_key").orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1)) >= F.col("first")
    after = F.lead("first").over(order) <= F.col("last")
    several = (F.col("rows") > 1) | F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))
    return ranges.withColumn("overlap", F.col("prd_key").isNotNull() & several)


def check_silver_consistency(spark: SparkSession, root: str) -> DataFrame:
    """One row per rule: judged rows, violations and whether it passed."""
    b = Layers(spark, root)
    sales, products = b.crm_sales_details, b.crm_prd_info
    measured = sales.where("sls_sales is not null and sls_quantity is not null and sls_price is not null")
    rules = [_rule(measured, "amount", "crm_sales_details", F.expr("sls_sales != cast(sls_quantity as bigint) * sls_price"))]
    for name, column in (("ship_date", "sls_ship_dt"), ("due_date", "sls_due_dt")):
        dated = sales.where(F.col("sls_order_dt").isNotNull() & F.col(column).isNotNull())
        rules.append(_rule(dated, name, "crm_sales_details", F.col(column) < F.col("sls_order_dt")))
    closed = products.where("prd_start_dt is not null and prd_end_dt is not null")
    rules.append(_rule(closed, "version_range", "crm_prd_info", F.expr("prd_end_dt < prd_start_dt")))
    rules.append(_rule(overlapping_versions(products), "version_overlap", "crm_prd_info", F.col("overlap"), F.col("rows")))
    return reduce(DataFrame.unionByName, rules)
