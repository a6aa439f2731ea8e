"""Tables for analysts beside the star schema: dates, customer scores, products
bought together, and wide or historical forms of the sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.operators.aggregates import total
from tierwise.operators.joins import bounded_broadcast, join_lookup
from tierwise.operators.keys import surrogate_key
from tierwise.operators.validity import join_valid_on
from tierwise.plans import gold
from tierwise.plans.jobs import FROM_BRONZE_TABLES, write_gold
from tierwise.plans.layers import Layers
from tierwise.plans.recommendations import basket_pairs
from tierwise.session import shared_dir
from tierwise.sources.warehouse import Warehouse, scratch_table


def dim_dates(spark: SparkSession, root: str) -> DataFrame:
    """Date dimension: every day from the first to the last date of any sale, published as a gold table."""
    dates = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
    ends = Layers(spark, root).crm_sales_details.agg(
        F.least(*[F.min(c) for c in dates]).alias("first"), F.greatest(*[F.max(c) for c in dates]).alias("last"))
    day = F.col("full_date")
    days = ends.where(F.col("first").isNotNull()).select(F.explode(F.sequence("first", "last")).alias("full_date")).select(
        day, (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).alias("date_key"),
        F.year(day).alias("year"), F.quarter(day).alias("quarter"), F.month(day).alias("month"),
        F.dayofmonth(day).alias("day_of_month"), (F.weekday(day) + 1).alias("day_of_week"),
    )
    wh = Warehouse.for_job(spark, FROM_BRONZE_TABLES, root)
    wh.write(days, "gold", "dim_dates")
    return spark.table("gold.dim_dates")


def _fifth(customers: DataFrame, measure: str, n: int):
    """Score 1 to 5 of ``measure``: one more than five times the share of customers below it, rounded down.

    A customer reaches the next score when the value at a fixed place of the
    sorted customers is below theirs, so four values decide all scores."""
    places = [-(-k * n // 5) for k in range(1, 5)]
    numbered = surrogate_key(customers.select(measure, "customer_id"), [measure], "place")
    limits = {r["place"]: r[measure] for r in numbered.where(F.col("place").isin(places)).collect()}
    return sum((F.when(F.col(measure) > limits[p], 1).otherwise(0) for p in places), F.lit(1))


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every buying customer scored by how recently, how often and for how much they bought."""
    shared_dir(spark)
    sales = Layers(spark, root).crm_sales_details.where(F.col("sls_cust_id").isNotNull())
    customers = sales.groupBy(F.col("sls_cust_id").cast("bigint").alias("customer_id")).agg(
        F.max("sls_order_dt").alias("last_order_date"), F.count_distinct("sls_ord_num").alias("orders"),
        F.coalesce(total("sls_sales"), F.lit(0)).alias("sales_amount"),
    ).withColumn("_day", F.coalesce(F.unix_date("last_order_date"), F.lit(-(2**31)))).checkpoint()
    n = customers.count()
    scores = {"recency_score": "_day", "frequency_score": "orders", "amount_score": "sales_amount"}
    scored = {name: _fifth(customers, measure, n) if n else F.lit(1) for name, measure in scores.items()}
    return customers.withColumns(scored).drop("_day")


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that share an order, with their lift: how much more often than by chance."""
    sales = Layers(spark, root).crm_sales_details.where("sls_ord_num is not null and sls_prd_key is not null")
    items = scratch_table(sales.select(F.col("sls_ord_num").alias("order"), F.col("sls_prd_key").alias("product")).distinct(), "baskets")
    n = items.select("order").distinct().count()
    pairs = basket_pairs(items).where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_both"))
    orders = items.groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    for side in "ab":
        pairs = pairs.join(bounded_broadcast(orders.toDF(f"product_{side}", f"orders_{side}")), f"product_{side}")
    lift = F.col("orders_both") * F.lit(float(n)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))


def gold_sales_wide(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per sale for BI tools, read from the published gold tables by name."""
    wh = Warehouse.for_job(spark, FROM_BRONZE_TABLES, root)
    write_gold(Layers(spark, root), wh)
    products = spark.table("gold.dim_products").select(
        F.col("product_key").alias("_pk"), "product_number", "product_name", "category", "subcategory", "product_line", "product_cost")
    customers = spark.table("gold.dim_customers").select(
        F.col("customer_key").alias("_ck"), "customer_id", "customer_number", "first_name", "last_name", "country", "marital_status", "new_gen", "birthdate")
    fact = spark.table("gold.fact_sales")
    # The larger dimension first, while the rows to shuffle for it are still narrow.
    wide = join_lookup(fact, customers, (fact["customer_key"], customers["_ck"]), spread_by=fact.columns)
    wide = join_lookup(wide, products, (fact["product_key"], products["_pk"]), keyed=fact, spread_by=fact.columns)
    sale = [c for c in fact.columns if c not in ("product_key", "customer_key")]
    return wide.select(*sale, *products.columns[1:], *customers.columns[1:])


def product_version_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales fact keyed to the product version valid on each order date, with the margin at its cost.

    Both dimensions that its keys name are released together with it."""
    b, wh = Layers(spark, root), Warehouse.for_job(spark, FROM_BRONZE_TABLES, root)
    written = write_gold(b, wh, release=False)
    written["product_versions"] = wh.write(gold.build_product_versions(b.crm_prd_info, b.erp_px_cat_g1v2), "gold", "product_versions", release=False)
    versions = spark.read.parquet(written["product_versions"]).select(
        "product_key", "product_number", "start_date", "end_date", "product_cost")
    customers = spark.read.parquet(written["dim_customers"]).select("customer_key", "customer_id")
    dated = join_valid_on(b.crm_sales_details, versions, ("sls_prd_key", "product_number"), "sls_order_dt", ("start_date", "end_date"))
    lines = join_lookup(dated, customers, (dated["sls_cust_id"], customers["customer_id"]), keyed=b.crm_sales_details, spread_by=["sls_ord_num"])
    fact = lines.select(
        F.col("sls_ord_num").alias("order_number"), "product_key", "customer_key", F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"), F.col("sls_due_dt").alias("due_date"), F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"), "sls_price", "product_cost",
        F.expr("sls_sales - cast(sls_quantity as bigint) * product_cost").alias("margin"),
    )
    written["product_version_sales"] = wh.write(fact, "gold", "product_version_sales", release=False)
    wh.release(*written.values())
    return spark.table("gold.product_version_sales")
