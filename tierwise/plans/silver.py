"""Silver layer: cleaned and conformed copies of the six bronze tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise import functions as tf
from tierwise.operators.cleanse import audit_stamp
from tierwise.operators.windows import close_validity, latest_per_key
from tierwise.params import AS_OF, LOADED_AT
from tierwise.schemas import (
    COUNTRY_CODES,
    CRM_GENDER_CODES,
    ERP_GENDER_CODES,
    MARITAL_STATUS_CODES,
    PRODUCT_LINE_CODES,
)

CUSTOMER_TIE_BREAK = ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")
"""Bronze columns that pick one record among a customer's records of the same date."""


def customer_preference() -> list:
    """Sort order that puts a customer's preferred record first: latest date
    (undated after dated), then the least bronze attributes, NULL first."""
    return [F.col("cst_create_date").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in CUSTOMER_TIE_BREAK
    ]


def clean_customer_columns(df: DataFrame) -> DataFrame:
    """Trim names and decode marital status and gender, keeping the other columns."""
    return df.withColumns(
        {
            "cst_firstname": tf.trim_spaces("cst_firstname"),
            "cst_lastname": tf.trim_spaces("cst_lastname"),
            "cst_marital_status": tf.decode("cst_marital_status", MARITAL_STATUS_CODES),
            "cst_gndr": tf.decode("cst_gndr", CRM_GENDER_CODES),
        }
    )


def clean_customers(raw: DataFrame, loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    """CRM customers: drop rows without an id, keep the preferred record per id,
    trim names and decode codes.  ``cst_key`` and the create date stay as they are."""
    best = latest_per_key(raw.where(F.col("cst_id").isNotNull()), ["cst_id"], customer_preference())
    out = clean_customer_columns(best).select(
        "cst_id", "cst_key", "cst_firstname", "cst_lastname",
        "cst_marital_status", "cst_gndr", "cst_create_date",
    )
    return audit_stamp(out, loaded_at)


def clean_products(raw: DataFrame, loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    """CRM product versions: rebuild end dates per full key, then split the key,
    default the cost to 0 and decode the product line.  Every version is kept."""
    ranged = close_validity(raw, ["prd_key"], "prd_start_dt", "_end", tie_break=["prd_id"])
    out = ranged.select(
        "prd_id",
        tf.key_category("prd_key").alias("cat_id"),
        tf.key_suffix("prd_key").alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).cast("int").alias("prd_cost"),
        tf.decode("prd_line", PRODUCT_LINE_CODES).alias("prd_line"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        F.col("_end").alias("prd_end_dt"),
    )
    return audit_stamp(out, loaded_at)


def clean_sales_columns(raw: DataFrame) -> DataFrame:
    """Parse the three integer dates and repair amount and price (one projection)."""
    return raw.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        tf.int_to_date("sls_order_dt").alias("sls_order_dt"),
        tf.int_to_date("sls_ship_dt").alias("sls_ship_dt"),
        tf.int_to_date("sls_due_dt").alias("sls_due_dt"),
        tf.repaired_sales("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        tf.repaired_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
    )


def clean_sales(raw: DataFrame, loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    """Sales lines: dates parsed and measures repaired; every line is kept."""
    return audit_stamp(clean_sales_columns(raw), loaded_at)


def clean_locations(raw: DataFrame, loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    """ERP locations: hyphens removed from the id, country codes expanded."""
    out = raw.select(
        tf.strip_chars("cid", "-").alias("cid"),
        tf.decode_passthrough("cntry", COUNTRY_CODES).alias("cntry"),
    )
    return audit_stamp(out, loaded_at)


def clean_demographics(
    raw: DataFrame, as_of: dt.date = AS_OF, loaded_at: dt.datetime = LOADED_AT
) -> DataFrame:
    """ERP demographics: ``NAS`` prefix stripped, future birth dates nulled,
    gender decoded."""
    out = raw.select(
        tf.strip_prefix("cid", "NAS").alias("cid"),
        tf.null_after("bdate", as_of).alias("bdate"),
        tf.decode("gen", ERP_GENDER_CODES).alias("gen"),
    )
    return audit_stamp(out, loaded_at)


def clean_categories(raw: DataFrame, loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    """ERP category lookup, copied unchanged."""
    return audit_stamp(raw.select("id", "cat", "subcat", "maintenance"), loaded_at)
