"""Sales reports over the star schema and the cleaned sales lines.

Star-schema reports read fact rows as they are (repeats and fan-out kept),
each with the attributes of the one product and one customer its surrogate
keys name.  Sums are 64-bit and skip NULL.  Every report aggregates partially
before it shuffles, and windows only run over already-aggregated rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierwise.operators.aggregates import total
from tierwise.operators.joins import bounded_broadcast
from tierwise.operators.validity import join_valid_on
from tierwise.params import AS_OF
from tierwise.plans import gold
from tierwise.plans.layers import Layers


def _rows():
    return F.count(F.lit(1))


def _month(c: str) -> Column:
    return F.trunc(F.col(c), "month")


def sales_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Orders, lines, quantity and sales amount per order month."""
    star = Layers(spark, root).report_star
    return star.groupBy(_month("order_date").alias("order_month")).agg(
        F.count_distinct("order_number").alias("orders"),
        _rows().alias("lines"),
        total("quantity").alias("quantity"),
        total("sales_amount").alias("sales_amount"),
    )


def _levels(names: dict[int, str]) -> Column:
    gid = F.grouping_id()
    out = None
    for k, v in names.items():
        out = F.when(gid == k, F.lit(v)) if out is None else out.when(gid == k, F.lit(v))
    return out


def sales_rollup_category(spark: SparkSession, root: str) -> DataFrame:
    """Lines and sales amount by subcategory, by category and in total."""
    star = Layers(spark, root).report_star
    out = star.rollup("category", "subcategory").agg(
        _levels({0: "subcategory", 1: "category", 3: "total"}).alias("grouping_level"),
        _rows().alias("lines"),
        total("sales_amount").alias("sales_amount"),
    )
    return out.select("grouping_level", "category", "subcategory", "lines", "sales_amount")


def sales_cube_gender_marital(spark: SparkSession, root: str) -> DataFrame:
    """Lines and sales amount by resolved gender and marital status, with all subtotals."""
    star = Layers(spark, root).report_star
    out = star.cube("new_gen", "marital_status").agg(
        _levels({0: "both", 1: "gender", 2: "marital", 3: "total"}).alias("grouping_level"),
        _rows().alias("lines"),
        total("sales_amount").alias("sales_amount"),
    )
    return out.select("grouping_level", "new_gen", "marital_status", "lines", "sales_amount")


def sales_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Buying customers, lines and sales amount per customer country."""
    star = Layers(spark, root).report_star
    return star.groupBy("country").agg(
        F.count_distinct("customer_id").alias("customers"),
        _rows().alias("lines"),
        total("sales_amount").alias("sales_amount"),
    )


def top_products_per_category(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` best-selling product numbers of each category by sales amount."""
    star = Layers(spark, root).report_star.where(F.col("product_number").isNotNull())
    sums = star.groupBy("category", "product_number").agg(total("sales_amount").alias("sales_amount"))
    w = Window.partitionBy("category").orderBy(
        F.coalesce(F.col("sales_amount"), F.lit(0)).desc(), F.col("product_number").asc_nulls_first()
    )
    ranked = sums.withColumn("sales_rank", F.row_number().over(w)).where(F.col("sales_rank") <= k)
    return ranked.select("category", "sales_rank", "product_number", "sales_amount")


def _sales_with_fanout(b: Layers) -> DataFrame:
    """Cleaned sales lines with ``fanout``, how many product rows each one meets in the star schema."""
    products = gold.product_rows(b.crm_prd_info, b.erp_px_cat_g1v2).groupBy("product_number").agg(_rows().alias("_n"))
    sales = b.crm_sales_details.join(bounded_broadcast(products), F.expr("sls_prd_key = product_number"), "left")
    return sales.withColumn("fanout", F.coalesce("_n", F.lit(1)))


def _customer_copies(b: Layers) -> DataFrame:
    """How many rows each customer id has in the customer dimension."""
    rows = gold.customer_rows(b.crm_cust_info, b.erp_cust_az12, b.erp_loc_a101)
    return rows.groupBy("customer_id").agg(_rows().alias("copies"))


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: orders, lines, sales amount, first and last order dates.

    Sales are summed per customer before the customers are joined, so the lines
    of a very active customer never meet in one task."""
    b = Layers(spark, root)
    sums = _sales_with_fanout(b).groupBy("sls_cust_id").agg(
        F.count_distinct("sls_ord_num").alias("orders"),
        F.sum("fanout").alias("lines"),
        F.sum(F.col("sls_sales") * F.col("fanout")).alias("sales_amount"),
        F.min("sls_order_dt").alias("first_order_date"),
        F.max("sls_order_dt").alias("last_order_date"),
    )
    return sums.join(_customer_copies(b), F.expr("sls_cust_id = customer_id")).select(
        "customer_id", "orders", (F.col("lines") * F.col("copies")).alias("lines"),
        (F.col("sales_amount") * F.col("copies")).alias("sales_amount"), "first_order_date", "last_order_date",
    )


def age_in_years(birth: Column, as_of: dt.date) -> Column:
    """Completed years from ``birth`` to ``as_of``."""
    on = F.lit(as_of)
    before_birthday = (F.month(on) < F.month(birth)) | (
        (F.month(on) == F.month(birth)) & (F.dayofmonth(on) < F.dayofmonth(birth))
    )
    return F.year(on) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)


def age_band(age: Column) -> Column:
    return (
        F.when(age.isNull(), "unknown")
        .when(age < 25, "under 25")
        .when(age < 35, "25-34")
        .when(age < 45, "35-44")
        .when(age < 55, "45-54")
        .when(age < 65, "55-64")
        .otherwise("65+")
    )


def sales_by_age_band(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Customers, lines and sales amount per customer age band at ``as_of``."""
    star = Layers(spark, root).report_star
    return star.groupBy(age_band(age_in_years(F.col("birthdate"), as_of)).alias("age_band")).agg(
        F.count_distinct("customer_id").alias("customers"),
        _rows().alias("lines"),
        total("sales_amount").alias("sales_amount"),
    )


def shipping_lag_stats(spark: SparkSession, root: str) -> DataFrame:
    """Fulfilment per order year: shipping delay, late and back-dated shipments."""
    sales = Layers(spark, root).crm_sales_details.where(F.col("sls_order_dt").isNotNull())
    lag = F.datediff("sls_ship_dt", "sls_order_dt")
    return sales.groupBy(F.year("sls_order_dt").alias("order_year")).agg(
        _rows().alias("lines"),
        F.count("sls_ship_dt").alias("shipped_lines"),
        F.avg(lag).alias("avg_ship_days"),
        F.max(lag).alias("max_ship_days"),
        F.count_if(F.col("sls_ship_dt") > F.col("sls_due_dt")).alias("late_lines"),
        F.count_if(F.col("sls_ship_dt") < F.col("sls_order_dt")).alias("early_ship_lines"),
    )


def late_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Fact lines shipped after their due date, with the days late."""
    f = Layers(spark, root).fact_sales
    late = f.where(F.col("shipping_date") > F.col("due_date"))
    return late.select(
        "order_number", "product_key", "customer_key", "order_date", "shipping_date", "due_date",
        F.datediff("shipping_date", "due_date").alias("days_late"),
    )


def monthly_running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales amount with year-to-date and all-time running totals.

    The windows run over one row per month, so their single partition holds
    only the months."""
    star = Layers(spark, root).report_star.where(F.col("order_date").isNotNull())
    months = star.groupBy(_month("order_date").alias("order_month")).agg(
        F.coalesce(total("sales_amount"), F.lit(0)).alias("sales_amount")
    )
    upto = Window.unboundedPreceding, Window.currentRow
    ytd = Window.partitionBy(F.year("order_month")).orderBy("order_month").rowsBetween(*upto)
    allt = Window.orderBy("order_month").rowsBetween(*upto)
    return months.select(
        "order_month", "sales_amount",
        F.sum("sales_amount").over(ytd).alias("ytd_sales_amount"),
        F.sum("sales_amount").over(allt).alias("cumulative_sales_amount"),
    )


def category_yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    """Sales amount per category and year against the year before."""
    star = Layers(spark, root).report_star.where(F.col("order_date").isNotNull())
    yearly = star.groupBy("category", F.year("order_date").alias("order_year")).agg(
        F.coalesce(total("sales_amount"), F.lit(0)).alias("sales_amount")
    )
    prev = yearly.select(
        F.col("category").alias("_cat"), (F.col("order_year") + 1).alias("_yr"),
        F.col("sales_amount").alias("prev_sales_amount"),
    )
    cond = yearly["category"].eqNullSafe(prev["_cat"]) & (yearly["order_year"] == prev["_yr"])
    out = yearly.join(prev, cond, "left").drop("_cat", "_yr")
    growth = F.when(
        F.col("prev_sales_amount").isNotNull() & (F.col("prev_sales_amount") != 0),
        F.col("sales_amount").cast("double") / F.col("prev_sales_amount").cast("double") - F.lit(1.0),
    )
    return out.withColumn("growth", growth)


PRODUCT_LINE_COLUMNS = {
    "mountain": "Mountain",
    "road": "Road",
    "other_sales": "Other Sales",
    "touring": "Touring",
    "na": "n/a",
}


def product_line_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Sales amount per order year, one column per product line and one for
    lines without a product."""
    star = Layers(spark, root).report_star.where(F.col("order_date").isNotNull())
    has_product = F.col("product_number").isNotNull()
    amount = F.col("sales_amount").cast("bigint")
    cols = [
        F.sum(F.when(has_product & (F.col("product_line") == label), amount)).alias(name)
        for name, label in PRODUCT_LINE_COLUMNS.items()
    ]
    cols.append(F.sum(F.when(~has_product, amount)).alias("no_product"))
    return star.groupBy(F.year("order_date").alias("order_year")).agg(*cols)


def _month_index(c: Column) -> Column:
    return F.year(c) * 12 + F.month(c)


def first_order_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Active customers and sales by first-order month and months since then.

    Sales are summed per customer and month before any join, so a very active
    customer is spread over many tasks."""
    b = Layers(spark, root)
    lines = _sales_with_fanout(b).where(F.col("sls_order_dt").isNotNull())
    monthly = lines.groupBy("sls_cust_id", _month("sls_order_dt").alias("_m")).agg(
        F.sum(F.col("sls_sales") * F.col("fanout")).alias("_s"))
    first = monthly.groupBy(F.col("sls_cust_id").alias("_c")).agg(F.min("_m").alias("cohort_month"))
    joined = monthly.join(first, F.expr("sls_cust_id = _c")).join(_customer_copies(b), F.expr("sls_cust_id = customer_id"))
    offset = (_month_index(F.col("_m")) - _month_index(F.col("cohort_month"))).alias("month_offset")
    # (customer, month) rows are unique, so counting rows counts customers.
    return joined.groupBy("cohort_month", offset).agg(
        _rows().alias("customers"),
        F.sum(F.col("_s") * F.col("copies")).alias("sales_amount"),
    )


def repeat_customer_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of each year's buying customers who also bought in an earlier year."""
    b = Layers(spark, root)
    sales = b.crm_sales_details.where(F.col("sls_order_dt").isNotNull())
    years = sales.select(F.col("sls_cust_id").alias("customer_id"), F.year("sls_order_dt").alias("order_year")).distinct()
    years = years.join(b.crm_cust_info, F.expr("customer_id = cst_id"), "left_semi")
    first = years.groupBy(F.col("customer_id").alias("_c")).agg(F.min("order_year").alias("_first"))
    joined = years.join(first, years["customer_id"] == first["_c"])
    out = joined.groupBy("order_year").agg(
        _rows().alias("customers"),
        F.count_if(F.col("order_year") > F.col("_first")).alias("returning_customers"),
    )
    return out.withColumn("repeat_rate", F.col("returning_customers").cast("double") / F.col("customers"))


def sales_with_version_cost(spark: SparkSession, root: str) -> DataFrame:
    """Each sales line with the product version valid on its order date and
    the margin at that version's cost.

    A product with very many versions is spread over many tasks by order date."""
    b = Layers(spark, root)
    versions = b.crm_prd_info.select("prd_key", "prd_start_dt", "prd_end_dt", "prd_id", "prd_cost")
    out = join_valid_on(
        b.crm_sales_details.drop("dwh_create_date"), versions,
        ("sls_prd_key", "prd_key"), "sls_order_dt", ("prd_start_dt", "prd_end_dt"))
    margin = F.col("sls_sales").cast("bigint") - F.col("sls_quantity").cast("bigint") * F.col("prd_cost").cast("bigint")
    return out.withColumn("margin", margin)


def order_basket_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per sales order: lines, distinct products, quantity, amount and order date."""
    sales = Layers(spark, root).crm_sales_details.where(F.col("sls_ord_num").isNotNull())
    return sales.groupBy("sls_ord_num").agg(
        _rows().alias("lines"),
        F.count_distinct("sls_prd_key").alias("products"),
        total("sls_quantity").alias("quantity"),
        total("sls_sales").alias("sales_amount"),
        F.min("sls_order_dt").alias("order_date"),
    )
