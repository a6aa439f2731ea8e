"""Runnable builds of the silver and gold tables over a folder of bronze tables.

Each function takes a Spark session and the folder holding the six bronze
tables (``<root>/<table>.parquet``) and returns the built table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierwise.plans import gold
from tierwise.plans.jobs import FROM_BRONZE_TABLES, write_gold
from tierwise.plans.layers import Layers
from tierwise.sources.warehouse import Warehouse


def _stored_silver(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Refresh one silver table in the warehouse and read it back."""
    wh = Warehouse.for_job(spark, FROM_BRONZE_TABLES, root)
    return spark.read.parquet(wh.write(Layers(spark, root).silver(table), "silver", table))


def _stored_gold(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Refresh the gold tables together, as their keys belong together, publish them by name and read one."""
    wh = Warehouse.for_job(spark, FROM_BRONZE_TABLES, root)
    written = write_gold(Layers(spark, root), wh)
    for name, path in written.items():
        spark.read.parquet(path).createOrReplaceTempView(name)
    return spark.table(table)


_DIMENSION_KEYS = {"dim_customers": ("customer_key", "customer_id"), "dim_products": ("product_key", "product_number")}


def _stored_dimension(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Refresh one dimension, publish it by name and read it.

    The fact is keyed by its dimensions.  If the refreshed one gives a row another key than
    the stored one does, the gold tables are refreshed together instead."""
    wh = Warehouse.for_job(spark, FROM_BRONZE_TABLES, root)
    layers, keys = Layers(spark, root), _DIMENSION_KEYS[table]
    path = wh.write(layers.gold(table), "gold", table, release=False)
    new = spark.read.parquet(path)
    if wh.exists("gold", "fact_sales"):
        old = wh.read("gold", table)
        if old.count() != new.count() or not old.select(*keys).exceptAll(new.select(*keys)).isEmpty():
            return _stored_gold(spark, root, table)
    wh.release(path)
    new.createOrReplaceTempView(table)
    return spark.table(table)


def silver_customers(spark: SparkSession, root: str) -> DataFrame:
    """Silver ``crm_cust_info``: one cleaned record per CRM customer id."""
    return _stored_silver(spark, root, "crm_cust_info")


def silver_products(spark: SparkSession, root: str) -> DataFrame:
    """Silver ``crm_prd_info``: every product version with a rebuilt validity range."""
    return _stored_silver(spark, root, "crm_prd_info")


def silver_sales(spark: SparkSession, root: str) -> DataFrame:
    """Silver ``crm_sales_details``: every sales line with parsed dates and repaired measures."""
    return _stored_silver(spark, root, "crm_sales_details")


def silver_locations(spark: SparkSession, root: str) -> DataFrame:
    """Silver ``erp_loc_a101``: customer countries with ids and country names conformed."""
    return _stored_silver(spark, root, "erp_loc_a101")


def silver_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Silver ``erp_cust_az12``: birth dates and genders with ids conformed."""
    return _stored_silver(spark, root, "erp_cust_az12")


def silver_categories(spark: SparkSession, root: str) -> DataFrame:
    """Silver ``erp_px_cat_g1v2``: the category lookup, unchanged."""
    return _stored_silver(spark, root, "erp_px_cat_g1v2")


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    """Gold customer dimension."""
    return _stored_dimension(spark, root, "dim_customers")


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    """Gold product dimension (current versions)."""
    return _stored_dimension(spark, root, "dim_products")


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """Gold sales fact."""
    return _stored_gold(spark, root, "fact_sales")


def dim_customers_case_folded(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension with CRM and ERP ids matched ignoring ASCII case and
    trailing spaces, as a case-insensitive source database compares them."""
    b = Layers(spark, root)
    return gold.build_dim_customers(b.crm_cust_info, b.erp_cust_az12, b.erp_loc_a101, fold_keys=True)


def fact_sales_case_folded(spark: SparkSession, root: str) -> DataFrame:
    """Sales fact with product numbers matched ignoring ASCII case and trailing spaces."""
    b = Layers(spark, root)
    return gold.build_fact_sales(b.crm_sales_details, b.dim_products, b.dim_customers, fold_product_keys=True)


def product_version_dimension(spark: SparkSession, root: str) -> DataFrame:
    """History product dimension: every version, its validity range and category."""
    b = Layers(spark, root)
    return gold.build_product_versions(b.crm_prd_info, b.erp_px_cat_g1v2)


def fact_line_numbers(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact with dense 64-bit line numbers in a total order."""
    return gold.number_fact_lines(Layers(spark, root).fact_sales)


def customer_dimension_history(spark: SparkSession, root: str) -> DataFrame:
    """Dated customer dimension: every version of each CRM customer with its
    validity range, ERP demographics and location, and a dense key."""
    from tierwise.plans.audits import customer_version_history

    b = Layers(spark, root)
    versions = customer_version_history(spark, root)
    return gold.build_customer_history(versions, b.erp_cust_az12, b.erp_loc_a101)
