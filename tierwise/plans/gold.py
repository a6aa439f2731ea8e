"""Gold layer: customer and product dimensions and the sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.operators.joins import (
    KeyLookup,
    Source,
    bounded_broadcast,
    enrich_left,
    enrich_multi_source,
    join_lookup,
    lookup_surrogate_keys,
)
from tierwise.operators.keys import surrogate_key
from tierwise.schemas import UNKNOWN

CUSTOMER_KEY_ORDER = ("customer_id", "country", "new_gen", "birthdate")
PRODUCT_KEY_ORDER = ("start_date", "product_number", "product_id", "maintenance")
FACT_COLUMNS = (
    "order_number", "product_key", "customer_key", "order_date", "shipping_date",
    "due_date", "sales_amount", "quantity", "sls_price",
)


def resolved_gender(crm: str = "cst_gndr", erp: str = "gen"):
    """CRM gender is the master; ERP gender fills in when CRM says n/a."""
    return F.coalesce(F.nullif(F.col(crm), F.lit(UNKNOWN)), F.col(erp), F.lit(UNKNOWN))


def customers_joined(cust: DataFrame, demo: DataFrame, loc: DataFrame, fold_keys: bool = False) -> DataFrame:
    """Silver customers left-joined to demographics and locations by customer number.

    Every matching ERP row adds a row; no match gives NULL attributes."""
    return enrich_multi_source(
        cust,
        [
            Source(demo, "cst_key", "cid", ["bdate", "gen"]),
            Source(loc, "cst_key", "cid", ["cntry"]),
        ],
        fold_keys=fold_keys,
    )


def customer_rows(cust: DataFrame, demo: DataFrame, loc: DataFrame, fold_keys: bool = False) -> DataFrame:
    """The customer dimension's rows, before numbering."""
    return customers_joined(cust, demo, loc, fold_keys).select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        resolved_gender().alias("new_gen"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def build_dim_customers(cust: DataFrame, demo: DataFrame, loc: DataFrame, fold_keys: bool = False) -> DataFrame:
    """Customer dimension with a dense key ordered by id, country, gender, birth date."""
    return surrogate_key(customer_rows(cust, demo, loc, fold_keys), CUSTOMER_KEY_ORDER, "customer_key")


def product_rows(prd: DataFrame, cat: DataFrame, current_only: bool = True) -> DataFrame:
    """Product versions with category attributes, before numbering.

    The category lookup is small and fixed, so it is broadcast once its row
    count is confirmed; each matching category row adds a row."""
    versions = prd.where(F.col("prd_end_dt").isNull()) if current_only else prd
    lookup = bounded_broadcast(cat.select("id", "cat", "subcat", "maintenance"))
    joined = enrich_left(versions, lookup, "cat_id", "id", ["cat", "subcat", "maintenance"])
    cols = [
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("product_cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    ]
    if not current_only:
        cols += [F.col("prd_end_dt").alias("end_date"), F.col("prd_end_dt").isNull().alias("is_current")]
    return joined.select(cols)


def build_dim_products(prd: DataFrame, cat: DataFrame) -> DataFrame:
    """Product dimension: current versions, keyed by start date and product number."""
    return surrogate_key(product_rows(prd, cat), PRODUCT_KEY_ORDER, "product_key")


def build_product_versions(prd: DataFrame, cat: DataFrame) -> DataFrame:
    """History product dimension: every version with its validity range."""
    return surrogate_key(product_rows(prd, cat, current_only=False), PRODUCT_KEY_ORDER, "product_key")


def build_fact_sales(
    sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame, fold_product_keys: bool = False
) -> DataFrame:
    """Sales fact: each cleaned line with both surrogate keys in place of the
    natural keys.  Every line points at the current product version."""
    keyed = lookup_surrogate_keys(
        sales,
        [
            KeyLookup(dim_products, "sls_prd_key", "product_number", "product_key", fold_product_keys),
            KeyLookup(dim_customers, "sls_cust_id", "customer_id", "customer_key"),
        ],
        spread_by=["sls_ord_num"],
    )
    return keyed.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("sls_price"),
    )


def number_fact_lines(fact: DataFrame) -> DataFrame:
    """Dense 64-bit line numbers over the fact in the order of all its columns."""
    return surrogate_key(fact, list(FACT_COLUMNS), "line_no")


STAR_PRODUCT_COLUMNS = (
    "product_key", "product_number", "product_name", "category_id", "category", "subcategory",
    "maintenance", "product_cost", "product_line", "start_date",
)
STAR_CUSTOMER_COLUMNS = (
    "customer_key", "customer_id", "customer_number", "first_name", "last_name", "country",
    "marital_status", "new_gen", "birthdate", "create_date",
)


def build_sales_star(sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Fact rows (as :func:`build_fact_sales` makes them) widened with the
    attributes of their product and customer.

    Columns: the fact's, then the product columns without ``product_key``
    and the customer columns without ``customer_key``.  Dimension rows without a
    surrogate key give a star without it.  Each dimension is
    broadcast when its row count allows (see :func:`join_lookup`);
    reports that read the star prune the dimension columns they do not use."""
    keys = [c for c in ("product_key", "customer_key") if c in dim_products.columns + dim_customers.columns]
    prod = dim_products.select(*[c for c in STAR_PRODUCT_COLUMNS if c in dim_products.columns]).withColumnRenamed("product_number", "_pn")
    cust = dim_customers.select(*[c for c in STAR_CUSTOMER_COLUMNS if c in dim_customers.columns]).withColumnRenamed("customer_id", "_cid")
    out = join_lookup(sales, prod, (sales["sls_prd_key"], prod["_pn"]), spread_by=["sls_ord_num"])
    out = join_lookup(out, cust, (sales["sls_cust_id"], cust["_cid"]), keyed=sales, spread_by=["sls_ord_num"])
    fact_cols = [
        F.col("sls_ord_num").alias("order_number"), *keys,
        F.col("sls_order_dt").alias("order_date"), F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"), F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"), "sls_price",
    ]
    product_cols = [F.col("_pn").alias("product_number")] + list(STAR_PRODUCT_COLUMNS[2:])
    customer_cols = [F.col("_cid").alias("customer_id")] + list(STAR_CUSTOMER_COLUMNS[2:])
    return out.select(*fact_cols, *product_cols, *customer_cols)


CUSTOMER_HISTORY_KEY_ORDER = ("customer_id", "version_no", "country", "new_gen", "birthdate")


def build_customer_history(versions: DataFrame, demo: DataFrame, loc: DataFrame) -> DataFrame:
    """Customer versions joined to ERP demographics and location like the
    customer dimension, keyed 1..N by customer, version, country, gender and
    birth date."""
    joined = enrich_multi_source(versions, [
        Source(demo, "cst_key", "cid", ["bdate", "gen"]),
        Source(loc, "cst_key", "cid", ["cntry"]),
    ])
    rows = joined.select(
        F.col("cst_id").alias("customer_id"), "version_no",
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"), F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"), F.col("cst_marital_status").alias("marital_status"),
        resolved_gender().alias("new_gen"), F.col("bdate").alias("birthdate"),
        "valid_from", "valid_to", "is_current",
    )
    return surrogate_key(rows, CUSTOMER_HISTORY_KEY_ORDER, "customer_key")
