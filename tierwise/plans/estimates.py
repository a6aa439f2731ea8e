"""Sketch-based estimates and sampling over the cleaned sales.

All of them are single aggregations with partial (map-side) aggregation, so a
hot key or a large stratum never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.operators.joins import bounded_broadcast
from tierwise.plans.layers import Layers

DISTINCT_RSD = 0.01
"""Relative standard deviation of the distinct-count sketch (HyperLogLog++)."""

QUANTILE_ACCURACY = 10_000
"""Quantile sketch accuracy: rank error at most ``rows / accuracy``."""


def approx_distinct_customers_by_month(spark: SparkSession, root: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buying customers per order month (HyperLogLog++)."""
    sales = Layers(spark, root).crm_sales_details.where(F.col("sls_order_dt").isNotNull())
    return sales.groupBy(F.trunc("sls_order_dt", "month").alias("order_month")).agg(
        F.approx_count_distinct("sls_cust_id", rsd).cast("double").alias("approx_customers")
    )


def approx_sales_quantiles(spark: SparkSession, root: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of line sales amounts per category."""
    b = Layers(spark, root)
    products = b.dim_products.select(F.col("product_key").alias("_pk"), "category")
    fact = b.fact_sales.where(F.col("sales_amount").isNotNull()).select("product_key", "sales_amount")
    lines = fact.join(products, fact["product_key"] == products["_pk"], "left")
    q = F.percentile_approx("sales_amount", [0.5, 0.9, 0.99], accuracy)
    out = lines.groupBy("category").agg(F.count(F.lit(1)).alias("row_count"), q.alias("_q"))
    return out.select(
        "category", "row_count",
        *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(("p50", "p90", "p99"))],
    )


def heavy_hitter_products(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Product numbers carrying at least ``share`` of all sales lines.

    Counts are exact: grouping combines on the map side, so each task ships at
    most one partial count per key however hot it is.  The total is a scalar
    subquery evaluated once."""
    sales = Layers(spark, root).crm_sales_details.where(F.col("sls_prd_key").isNotNull())
    counts = sales.groupBy("sls_prd_key").agg(F.count(F.lit(1)).alias("approx_lines"))
    n = counts.select(F.sum("approx_lines")).scalar()
    return counts.where(F.col("approx_lines") >= n * F.lit(share))


SAMPLE_COLUMNS = (
    "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
    "sls_due_dt", "sls_sales", "sls_quantity", "sls_price",
)


def stratified_sales_sample(
    spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 7, accuracy: int = 100_000
) -> DataFrame:
    """A ``fraction`` sample of cleaned sales lines in every order-year stratum.

    Each line draws a uniform number; each stratum keeps the lines at or below
    its ``fraction`` quantile of those numbers, so every stratum gets its share
    to within the quantile sketch's rank error rather than a binomial spread."""
    sales = Layers(spark, root).crm_sales_details.select(
        *SAMPLE_COLUMNS, F.year("sls_order_dt").alias("order_year"), F.rand(seed).alias("_u")
    )
    cut = sales.groupBy(F.col("order_year").alias("_y")).agg(F.percentile_approx("_u", fraction, accuracy).alias("_cut"))
    cut = bounded_broadcast(cut, 100_000)
    kept = sales.join(cut, sales["order_year"].eqNullSafe(cut["_y"])).where(F.col("_u") <= F.col("_cut"))
    return kept.select(*SAMPLE_COLUMNS, "order_year")
