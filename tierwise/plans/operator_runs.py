"""Each warehouse operator run on its own over the tables it serves.

These are the building blocks of the silver and gold builds, applied as the
builds apply them, so each can be inspected (and timed) in isolation.  Every
function takes a Spark session and the folder of bronze tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierwise.operators import aggregates, cleanse, joins, keys, windows
from tierwise.params import AS_OF, LOADED_AT
from tierwise.plans import gold
from tierwise.plans.layers import Layers
from tierwise.plans.silver import customer_preference
from tierwise.schemas import (
    BRONZE,
    COUNTRY_CODES,
    CRM_GENDER_CODES,
    MARITAL_STATUS_CODES,
)
from tierwise.sources import tables
from tierwise.sources import warehouse as storage
from tierwise.sources.warehouse import Warehouse

OPERATOR_RUNS = "operator_runs"


def _b(spark: SparkSession, root: str) -> Layers:
    return Layers(spark, root)


# Sources and sinks.

def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """Bronze customers conformed to their declared table, each row flagged
    by whether all its text fits the 50-character limit."""
    raw = _b(spark, root).bronze("crm_customer_info")
    return tables.conform_schema(raw, BRONZE["crm_customer_info"], overlong="flag")


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Silver customers written as a full refresh of their table, read back."""
    wh = Warehouse.for_job(spark, OPERATOR_RUNS, root)
    return storage.full_refresh(wh, _b(spark, root).crm_cust_info, "silver", "crm_cust_info")


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """The stored silver product table (refreshed first)."""
    wh = Warehouse.for_job(spark, OPERATOR_RUNS, root)
    storage.full_refresh(wh, _b(spark, root).crm_prd_info, "silver", "crm_prd_info")
    return storage.table_scan(wh, "silver", "crm_prd_info")


def audit_stamp(spark: SparkSession, root: str) -> DataFrame:
    """The category lookup with the load time on every row."""
    return cleanse.audit_stamp(_b(spark, root).bronze("erp_product_categories_g1v2"), LOADED_AT)


def publish_view(spark: SparkSession, root: str) -> DataFrame:
    """The product dimension published as view ``dim_products`` and read by name."""
    return tables.publish_view(_b(spark, root).dim_products, "dim_products")


# Projections and predicates.

def project_rename(spark: SparkSession, root: str) -> DataFrame:
    """Silver sales lines under the fact's business column names."""
    sales = _b(spark, root).crm_sales_details
    return cleanse.project_rename(sales, [
        ("sls_ord_num", "order_number"), ("sls_order_dt", "order_date"), ("sls_ship_dt", "shipping_date"),
        ("sls_due_dt", "due_date"), ("sls_sales", "sales_amount"), ("sls_quantity", "quantity"),
        ("sls_price", "sls_price"),
    ])


def drop_null_keys(spark: SparkSession, root: str) -> DataFrame:
    """Bronze customer records that have an id."""
    return cleanse.drop_null_keys(_b(spark, root).bronze("crm_customer_info"), ["cst_id"])


def current_rows(spark: SparkSession, root: str) -> DataFrame:
    """Open-ended silver product versions."""
    return cleanse.current_rows(_b(spark, root).crm_prd_info, "prd_end_dt")


def map_codes(spark: SparkSession, root: str) -> DataFrame:
    """Bronze customers with marital status and gender decoded."""
    raw = _b(spark, root).bronze("crm_customer_info")
    out = cleanse.map_codes(raw, "cst_marital_status", MARITAL_STATUS_CODES)
    return cleanse.map_codes(out, "cst_gndr", CRM_GENDER_CODES)


def map_codes_passthrough(spark: SparkSession, root: str) -> DataFrame:
    """Bronze locations with country codes expanded and other names kept."""
    return cleanse.map_codes_passthrough(_b(spark, root).bronze("erp_customer_location_a101"), "cntry", COUNTRY_CODES)


def prefer_source(spark: SparkSession, root: str) -> DataFrame:
    """Silver customers with the gender resolved from CRM, then ERP."""
    b = _b(spark, root)
    demo = b.erp_cust_az12.select("cid", "gen")
    joined = b.crm_cust_info.join(demo, b.crm_cust_info["cst_key"] == demo["cid"], "left")
    return cleanse.prefer_source(joined, "new_gen", ["cst_gndr", "gen"])


def null_future_dates(spark: SparkSession, root: str) -> DataFrame:
    """Bronze demographics with birth dates after the run date set to NULL."""
    return cleanse.null_future_dates(_b(spark, root).bronze("erp_customer_data_az12"), "bdate", AS_OF)


# Joins.

def enrich_left(spark: SparkSession, root: str) -> DataFrame:
    """Current silver products with their category attributes."""
    b = _b(spark, root)
    current = cleanse.current_rows(b.crm_prd_info, "prd_end_dt")
    return joins.enrich_left(current, joins.bounded_broadcast(b.erp_px_cat_g1v2), "cat_id", "id",
                             ["cat", "subcat", "maintenance"])


def enrich_multi_source(spark: SparkSession, root: str) -> DataFrame:
    """Silver customers merged with ERP demographics and locations."""
    b = _b(spark, root)
    return gold.customers_joined(b.crm_cust_info, b.erp_cust_az12, b.erp_loc_a101)


def lookup_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Silver sales lines with both dimension keys added."""
    b = _b(spark, root)
    return joins.lookup_surrogate_keys(b.crm_sales_details, [
        joins.KeyLookup(b.dim_products, "sls_prd_key", "product_number", "product_key"),
        joins.KeyLookup(b.dim_customers, "sls_cust_id", "customer_id", "customer_key"),
    ])


def find_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Silver sales lines whose product number is in no product version."""
    b = _b(spark, root)
    return joins.find_orphans(b.crm_sales_details, b.crm_prd_info, "sls_prd_key", "prd_key")


# Aggregates, windows and sorts.

def row_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows of bronze sales."""
    return aggregates.row_count(_b(spark, root).bronze("crm_sales_details"))


def measure_total(spark: SparkSession, root: str) -> DataFrame:
    """64-bit total of silver sales amounts."""
    return aggregates.measure_total(_b(spark, root).crm_sales_details, "sls_sales")


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids occurring more than once in bronze."""
    return aggregates.duplicate_keys(_b(spark, root).bronze("crm_customer_info"), ["cst_id"])


def distinct_combinations(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (CRM gender, ERP gender) pairs after the demographics join."""
    return aggregates.distinct_combinations(prefer_source(spark, root), ["cst_gndr", "gen", "new_gen"])


def sorted_report(spark: SparkSession, root: str) -> DataFrame:
    """The gender pairs sorted by CRM then ERP gender, NULL first."""
    return aggregates.sorted_report(distinct_combinations(spark, root), ["cst_gndr", "gen"])


def latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's preferred bronze record, uncleaned."""
    raw = cleanse.drop_null_keys(_b(spark, root).bronze("crm_customer_info"), ["cst_id"])
    return windows.latest_per_key(raw, ["cst_id"], customer_preference())


def close_validity(spark: SparkSession, root: str) -> DataFrame:
    """Bronze product versions with end dates rebuilt from the next start."""
    raw = _b(spark, root).bronze("crm_product_info")
    return windows.close_validity(raw, ["prd_key"], "prd_start_dt", "valid_to", tie_break=["prd_id"])


def surrogate_key(spark: SparkSession, root: str) -> DataFrame:
    """Silver product versions numbered 1..N by start date, product number and id."""
    prd = _b(spark, root).crm_prd_info
    return keys.surrogate_key(prd, ["prd_start_dt", "prd_key", "prd_id"], "version_key")


# Column cleansing.

def trim_columns(spark: SparkSession, root: str) -> DataFrame:
    """Bronze customers with names trimmed of spaces."""
    return cleanse.trim_columns(_b(spark, root).bronze("crm_customer_info"), ["cst_firstname", "cst_lastname"])


def split_composite_key(spark: SparkSession, root: str) -> DataFrame:
    """Bronze products with the key split into category id and product number."""
    return cleanse.split_composite_key(_b(spark, root).bronze("crm_product_info"), "prd_key", "cat_id", "prd_number")


def strip_characters(spark: SparkSession, root: str) -> DataFrame:
    """Bronze locations with hyphens removed from the customer id."""
    return cleanse.strip_characters(_b(spark, root).bronze("erp_customer_location_a101"), "cid", "-")


def strip_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Bronze demographics with the NAS prefix removed from the customer id."""
    return cleanse.strip_prefix(_b(spark, root).bronze("erp_customer_data_az12"), "cid", "NAS")


def fill_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Bronze products with a missing cost set to 0."""
    return cleanse.fill_defaults(_b(spark, root).bronze("crm_product_info"), {"prd_cost": 0})


def parse_int_dates(spark: SparkSession, root: str) -> DataFrame:
    """Bronze sales with the three yyyyMMdd dates parsed."""
    return cleanse.parse_int_dates(_b(spark, root).bronze("crm_sales_details"),
                                   ["sls_order_dt", "sls_ship_dt", "sls_due_dt"])


def timestamps_to_dates(spark: SparkSession, root: str) -> DataFrame:
    """Bronze products with start and end reduced to dates."""
    return cleanse.timestamps_to_dates(_b(spark, root).bronze("crm_product_info"), ["prd_start_dt", "prd_end_dt"])


def repair_amount(spark: SparkSession, root: str) -> DataFrame:
    """Bronze sales with missing or zero amounts derived from quantity and price."""
    return cleanse.repair_amount(_b(spark, root).bronze("crm_sales_details"), "sls_sales", "sls_quantity", "sls_price")


def repair_unit_price(spark: SparkSession, root: str) -> DataFrame:
    """Bronze sales with missing or non-positive prices derived from amount and quantity."""
    return cleanse.repair_unit_price(_b(spark, root).bronze("crm_sales_details"), "sls_sales", "sls_quantity", "sls_price")
