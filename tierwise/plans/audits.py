"""Audits of the raw and cleaned tables: fan-out, orphans, repairs and profiles.

Most audits group first and join afterwards, so that joins see one row per
key value rather than one row per line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise import functions as tf
from tierwise.operators.aggregates import duplicate_keys
from tierwise.operators.joins import bounded_broadcast
from tierwise.operators.quality import Figure, measure_report
from tierwise.operators.windows import sequenced
from tierwise.plans import gold
from tierwise.plans.layers import Layers
from tierwise.plans.silver import clean_customer_columns
from tierwise.schemas import (
    BRONZE,
    COUNTRY_CODES,
    CRM_GENDER_CODES,
    ERP_GENDER_CODES,
    GOLD,
    MARITAL_STATUS_CODES,
    PRODUCT_LINE_CODES,
    TEXT_LIMIT,
)

def _rows():
    return F.count(F.lit(1))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


# Fan-out of the dimension joins.

def customer_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids repeated after the two ERP joins, with their joined row counts."""
    b = Layers(spark, root)
    joined = gold.customers_joined(b.crm_cust_info, b.erp_cust_az12, b.erp_loc_a101)
    return duplicate_keys(joined, ["cst_id"])


def product_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Product numbers repeated among current products after the category join."""
    b = Layers(spark, root)
    rows = gold.product_rows(b.crm_prd_info, b.erp_px_cat_g1v2)
    return duplicate_keys(rows.select(F.col("product_number").alias("prd_key")), ["prd_key"])


def gender_source_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct (CRM gender, ERP gender) pair and the gender the master rule
    resolves it to, sorted by CRM then ERP gender, NULL first."""
    b = Layers(spark, root)
    demo = b.erp_cust_az12.select("cid", "gen")
    pairs = b.crm_cust_info.join(demo, b.crm_cust_info["cst_key"] == demo["cid"], "left")
    out = pairs.select("cst_gndr", "gen").distinct().withColumn("new_gen", gold.resolved_gender())
    return out.orderBy(F.col("cst_gndr").asc_nulls_first(), F.col("gen").asc_nulls_first())


# Referential integrity of the fact.

def _typed_nulls(table: str, drop: str) -> list[Column]:
    return [F.lit(None).cast(f.dataType).alias(f.name) for f in GOLD[table].fields if f.name != drop]


def fact_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Fact lines with no product, with their customer's attributes.

    Such a line's product key is NULL and can match no product, so the product
    columns are NULL without a join."""
    b = Layers(spark, root)
    orphans = b.fact_sales.where(F.col("product_key").isNull())
    cust = b.dim_customers.withColumnRenamed("customer_key", "_ck")
    out = orphans.join(cust, orphans["customer_key"] == cust["_ck"], "left").drop("_ck")
    return out.select(*GOLD["fact_sales"].names, *[n for n in GOLD["dim_customers"].names if n != "customer_key"],
                      *_typed_nulls("dim_products", "product_key"))


def fact_orphans_all_dims(spark: SparkSession, root: str) -> DataFrame:
    """Fact lines missing a product or a customer, flagged by which."""
    f = Layers(spark, root).fact_sales
    return f.where(F.col("product_key").isNull() | F.col("customer_key").isNull()).withColumns(
        {"missing_product": F.col("product_key").isNull(), "missing_customer": F.col("customer_key").isNull()}
    )


def _unmatched_counts(lines: DataFrame, key: Column, dim_keys: DataFrame) -> DataFrame:
    counts = lines.groupBy(key.alias("key_value")).agg(_rows().alias("lines"))
    return counts.join(dim_keys, counts["key_value"] == dim_keys["_dk"], "left_anti")


def unmatched_sales_keys(spark: SparkSession, root: str) -> DataFrame:
    """Natural keys on sales lines that match no product or no customer, with line counts."""
    b = Layers(spark, root)
    sales = b.crm_sales_details
    products = b.dim_products.select(F.col("product_number").alias("_dk")).distinct()
    customers = b.dim_customers.select(F.col("customer_id").cast("string").alias("_dk")).distinct()
    prod = _unmatched_counts(sales, F.col("sls_prd_key"), products).withColumn("key_type", F.lit("product"))
    cust = _unmatched_counts(sales, F.col("sls_cust_id").cast("string"), customers).withColumn("key_type", F.lit("customer"))
    return _union([prod, cust]).select("key_type", "key_value", "lines")


def _orphan_ids(erp: DataFrame, cust: DataFrame) -> DataFrame:
    counts = erp.groupBy("cid").agg(_rows().alias("row_count"))
    keys = cust.select(F.col("cst_key").alias("_k")).distinct()
    return counts.join(keys, counts["cid"] == keys["_k"], "left_anti")


def orphan_locations(spark: SparkSession, root: str) -> DataFrame:
    """Silver location ids that match no silver customer number, with row counts."""
    b = Layers(spark, root)
    return _orphan_ids(b.erp_loc_a101, b.crm_cust_info)


def orphan_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Silver demographic ids that match no silver customer number, with row counts."""
    b = Layers(spark, root)
    return _orphan_ids(b.erp_cust_az12, b.crm_cust_info)


def products_without_category(spark: SparkSession, root: str) -> DataFrame:
    """Category ids of product versions missing from the category lookup."""
    b = Layers(spark, root)
    counts = b.crm_prd_info.groupBy("cat_id").agg(
        _rows().alias("versions"), F.count_if(F.col("prd_end_dt").isNull()).alias("current_versions")
    )
    ids = bounded_broadcast(b.erp_px_cat_g1v2.select(F.col("id").alias("_id")).distinct())
    return counts.join(ids, counts["cat_id"] == ids["_id"], "left_anti")


def join_match_rates(spark: SparkSession, root: str) -> DataFrame:
    """Left rows, matched and unmatched left rows, and output rows of each of
    the warehouse's five joins.

    Both sides are first reduced to (key, rows); the left outer join of the
    reduced sides then gives every figure, so no join output is materialised."""
    b = Layers(spark, root)
    current = b.crm_prd_info.where(F.col("prd_end_dt").isNull())
    joins = [
        ("customers_demographics", b.crm_cust_info, "cst_key", b.erp_cust_az12, "cid"),
        ("customers_locations", b.crm_cust_info, "cst_key", b.erp_loc_a101, "cid"),
        ("products_categories", current, "cat_id", b.erp_px_cat_g1v2, "id"),
        ("sales_products", b.crm_sales_details, "sls_prd_key", b.dim_products, "product_number"),
        ("sales_customers", b.crm_sales_details, "sls_cust_id", b.dim_customers, "customer_id"),
    ]
    parts = []
    for name, left, lk, right, rk in joins:
        lcount = left.groupBy(F.col(lk).alias("_k")).agg(_rows().alias("_n"))
        rcount = right.where(F.col(rk).isNotNull()).groupBy(F.col(rk).alias("_rk")).agg(_rows().alias("_m"))
        j = lcount.join(rcount, lcount["_k"] == rcount["_rk"], "left")
        parts.append(j.agg(
            F.lit(name).alias("join_name"),
            F.sum("_n").cast("bigint").alias("left_rows"),
            F.coalesce(F.sum(F.when(F.col("_m").isNotNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("matched_left_rows"),
            F.coalesce(F.sum(F.when(F.col("_m").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("unmatched_left_rows"),
            F.sum(F.col("_n") * F.coalesce(F.col("_m"), F.lit(1))).cast("bigint").alias("output_rows"),
        ))
    return _union(parts).withColumn("left_rows", F.coalesce("left_rows", F.lit(0)).cast("bigint")).withColumn(
        "output_rows", F.coalesce("output_rows", F.lit(0)).cast("bigint"))


# Raw-table profiles.

NATURAL_KEYS = {
    "crm_customer_info": "cst_id",
    "erp_customer_data_az12": "cid",
    "erp_customer_location_a101": "cid",
    "crm_product_info": "prd_id",
    "erp_product_categories_g1v2": "id",
}


def duplicate_natural_keys(spark: SparkSession, root: str) -> DataFrame:
    """Natural key values occurring more than once in each bronze table."""
    b = Layers(spark, root)
    parts = [
        duplicate_keys(b.bronze(t).select(F.col(k).cast("string").alias("key_value")), ["key_value"])
        .withColumn("table_name", F.lit(t))
        for t, k in NATURAL_KEYS.items()
    ]
    return _union(parts).select("table_name", "key_value", "row_count")


DECODED_COLUMNS = [
    ("crm_customer_info", "cst_marital_status", lambda c: tf.decode(c, MARITAL_STATUS_CODES)),
    ("crm_customer_info", "cst_gndr", lambda c: tf.decode(c, CRM_GENDER_CODES)),
    ("crm_product_info", "prd_line", lambda c: tf.decode(c, PRODUCT_LINE_CODES)),
    ("erp_customer_data_az12", "gen", lambda c: tf.decode(c, ERP_GENDER_CODES)),
    ("erp_customer_location_a101", "cntry", lambda c: tf.decode_passthrough(c, COUNTRY_CODES)),
]


def code_decode_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every raw code value of the decoded bronze columns, its silver value and row count.

    Values are counted first and decoded once per distinct value."""
    b = Layers(spark, root)
    parts = []
    for table, col, rule in DECODED_COLUMNS:
        counts = b.bronze(table).groupBy(F.col(col).alias("raw_value")).agg(_rows().alias("row_count"))
        parts.append(counts.select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "raw_value",
            rule(F.col("raw_value")).alias("decoded_value"), "row_count",
        ))
    return _union(parts)


def bronze_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL and blank values of every bronze column, one aggregation per table."""
    b = Layers(spark, root)
    figures = []
    for table, schema in BRONZE.items():
        figs = []
        for f in schema.fields:
            keys = (table, f.name)
            c = F.col(f.name)
            figs.append(Figure(keys, "row_count", _rows()))
            figs.append(Figure(keys, "null_values", F.count_if(c.isNull())))
            if f.dataType.typeName() == "string":
                figs.append(Figure(keys, "blank_values", F.count_if(F.trim(c) == F.lit(""))))
        figures.append((b.bronze(table), figs))
    return measure_report(figures, ["table_name", "column_name"], ["row_count", "null_values", "blank_values"])


def overlong_text_values(spark: SparkSession, root: str) -> DataFrame:
    """Text values longer than the layer tables' 50-character limit, per bronze column."""
    b = Layers(spark, root)
    figures = []
    for table, schema in BRONZE.items():
        figs = []
        for f in schema.fields:
            if f.dataType.typeName() != "string":
                continue
            n = F.char_length(F.col(f.name))
            figs.append(Figure((table, f.name), "row_count", F.count_if(n > TEXT_LIMIT)))
            figs.append(Figure((table, f.name), "max_length", F.max(F.when(n > TEXT_LIMIT, n))))
        if figs:
            figures.append((b.bronze(table), figs))
    report = measure_report(figures, ["table_name", "column_name"], ["row_count", "max_length"])
    return report.where(F.col("row_count") > 0).withColumn("max_length", F.col("max_length").cast("int"))


# Repairs.

def date_repair_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per cleaned date column: rows NULL in bronze, rows the rules set to NULL, rows kept.

    Silver is a row-by-row projection of bronze here, so the rule is applied
    inline and no join is needed."""
    b = Layers(spark, root)
    sales = b.bronze("crm_sales_details")
    figures = []
    sales_figs = []
    for col in ("sls_order_dt", "sls_ship_dt", "sls_due_dt"):
        raw, clean = F.col(col), tf.int_to_date(col)
        keys = ("crm_sales_details", col)
        sales_figs += [
            Figure(keys, "null_in_bronze", F.count_if(raw.isNull())),
            Figure(keys, "nulled", F.count_if(raw.isNotNull() & clean.isNull())),
            Figure(keys, "kept", F.count_if(clean.isNotNull())),
        ]
    figures.append((sales, sales_figs))
    raw, clean = F.col("bdate"), tf.null_after("bdate", b.as_of)
    keys = ("erp_customer_data_az12", "bdate")
    figures.append((b.bronze("erp_customer_data_az12"), [
        Figure(keys, "null_in_bronze", F.count_if(raw.isNull())),
        Figure(keys, "nulled", F.count_if(raw.isNotNull() & clean.isNull())),
        Figure(keys, "kept", F.count_if(clean.isNotNull())),
    ]))
    return measure_report(figures, ["table_name", "column_name"], ["null_in_bronze", "nulled", "kept"])


def sales_repair_audit(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines by how the amount and price repairs treated them."""
    b = Layers(spark, root)
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    new_s = tf.repaired_sales(s, q, p)
    new_p = tf.repaired_price(s, q, p)
    kept_s = s.isNotNull() & (s != 0)
    kept_p = p > 0
    kept_p = F.coalesce(kept_p, F.lit(False))
    kept_s = F.coalesce(kept_s, F.lit(False))
    figs = [
        Figure(("sls_sales", "kept"), "row_count", F.count_if(kept_s)),
        Figure(("sls_sales", "derived"), "row_count", F.count_if(~kept_s & new_s.isNotNull())),
        Figure(("sls_sales", "null"), "row_count", F.count_if(~kept_s & new_s.isNull())),
        Figure(("sls_price", "kept"), "row_count", F.count_if(kept_p)),
        Figure(("sls_price", "derived"), "row_count", F.count_if(~kept_p & new_p.isNotNull())),
        Figure(("sls_price", "null"), "row_count", F.count_if(~kept_p & new_p.isNull())),
    ]
    return measure_report([(b.bronze("crm_sales_details"), figs)], ["measure", "outcome"], ["row_count"])


# Line-level views.

SALES_COLUMNS = (
    "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
    "sls_due_dt", "sls_sales", "sls_quantity", "sls_price",
)


LINES_PER_TASK = 1_000_000
"""Sales lines that one task of :func:`distinct_sales_lines` holds on average."""


def distinct_sales_lines(spark: SparkSession, root: str, lines_per_task: int = LINES_PER_TASK) -> DataFrame:
    """Cleaned sales lines collapsed over exact copies, with the copy count.

    Few lines have copies, so grouping them where they are read would hold nearly all lines
    of a file split in memory and save no shuffle.  They are dealt out first, over as many
    tasks as their number needs; copies of one line meet in one task, which only counts them."""
    layers = Layers(spark, root)
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-layers.bronze("crm_sales_details").count() // lines_per_task))
    sales = layers.crm_sales_details.repartition(tasks, *SALES_COLUMNS)
    return sales.groupBy(*SALES_COLUMNS).agg(_rows().alias("copies"))


def customer_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Dated versions of each CRM customer, oldest first, the preferred record current.

    Versions are sequenced per customer without gathering a customer's
    records in one task (see :func:`~tierwise.operators.windows.sequenced`)."""
    raw = Layers(spark, root).bronze("crm_customer_info")
    distinct = raw.where(F.col("cst_id").isNotNull()).dropDuplicates()
    tie = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
    order = [F.col("cst_create_date").asc_nulls_first(), *[F.col(c).desc_nulls_last() for c in tie]]
    versions = sequenced(distinct, ["cst_id"], order, lead_cols=["cst_create_date"])
    out = clean_customer_columns(versions)
    return out.select(
        "cst_id", F.col("seq").alias("version_no"), "cst_key", "cst_firstname", "cst_lastname",
        "cst_marital_status", "cst_gndr",
        F.col("cst_create_date").alias("valid_from"),
        F.date_sub(F.col("next_cst_create_date"), 1).alias("valid_to"),
        (F.col("seq") == F.col("key_rows")).alias("is_current"),
    )


def product_cost_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each product version after the first, with its cost change."""
    raw = Layers(spark, root).bronze("crm_product_info")
    costed = raw.select(
        "prd_id", F.col("prd_key").alias("full_key"), "prd_start_dt",
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
    )
    order = [F.col("prd_start_dt").asc_nulls_first(), F.col("prd_id").asc()]
    versions = sequenced(costed, ["full_key"], order, lag_cols=["prd_cost"])
    return versions.where(F.col("seq") > 1).select(
        "prd_id", "full_key", F.col("prd_start_dt").cast("date").alias("prd_start_dt"), "prd_cost",
        F.col("prev_prd_cost").alias("prev_cost"),
        (F.col("prd_cost") - F.col("prev_prd_cost")).alias("cost_change"),
    )


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected landing lines per file and reason, with the file's table and
    whether the file was refused, to plan fixes at the source."""
    from tierwise.plans.jobs import read_extract_lines
    from tierwise.sources import extracts

    classified = extracts.classify_lines(read_extract_lines(spark, root))
    rejected = classified.where(F.col("reason").isNotNull()).groupBy("path", "table_name", "reason").agg(
        _rows().alias("lines"), F.min("line_no").alias("first_line_no")
    )
    files = extracts.file_report(classified).select(F.col("path").alias("_p"), "failed")
    out = rejected.join(files, rejected["path"] == files["_p"]).drop("_p")
    return out.select("path", "table_name", "reason", "lines", "first_line_no", F.col("failed").alias("file_refused"))
