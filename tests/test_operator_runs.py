"""Each operator run over the odd-row tables keeps the row-level promises of its operator."""

from pyspark.sql import functions as F

from tierwise.plans import operator_runs as runs
from tierwise.plans.layers import Layers


def count(df):
    return df.count()


def test_row_wise_runs_keep_every_row(spark, odd):
    b = Layers(spark, odd)
    n = {t: count(b.bronze(t)) for t in ("crm_customer_info", "crm_product_info", "crm_sales_details",
                                         "erp_customer_location_a101", "erp_customer_data_az12")}
    assert count(runs.conform_schema(spark, odd)) == n["crm_customer_info"]
    assert count(runs.map_codes(spark, odd)) == n["crm_customer_info"]
    assert count(runs.trim_columns(spark, odd)) == n["crm_customer_info"]
    assert count(runs.map_codes_passthrough(spark, odd)) == n["erp_customer_location_a101"]
    assert count(runs.strip_characters(spark, odd)) == n["erp_customer_location_a101"]
    assert count(runs.strip_prefix(spark, odd)) == n["erp_customer_data_az12"]
    assert count(runs.null_future_dates(spark, odd)) == n["erp_customer_data_az12"]
    for fn in (runs.split_composite_key, runs.fill_defaults, runs.timestamps_to_dates, runs.close_validity):
        assert count(fn(spark, odd)) == n["crm_product_info"]
    for fn in (runs.parse_int_dates, runs.repair_amount, runs.repair_unit_price):
        assert count(fn(spark, odd)) == n["crm_sales_details"]


def test_conform_schema_flags_overlong_text(spark, odd):
    flagged = runs.conform_schema(spark, odd)
    long_rows = flagged.where(~F.col("within_limit")).count()
    raw = Layers(spark, odd).bronze("crm_customer_info")
    expected = raw.where((F.char_length("cst_firstname") > 50) | (F.char_length("cst_lastname") > 50)
                         | (F.char_length("cst_key") > 50)).count()
    assert long_rows == expected > 0


def test_key_and_filter_runs(spark, odd):
    b = Layers(spark, odd)
    assert count(runs.drop_null_keys(spark, odd)) == b.bronze("crm_customer_info").where("cst_id is not null").count()
    assert count(runs.latest_per_key(spark, odd)) == b.crm_cust_info.count()
    assert count(runs.current_rows(spark, odd)) == b.crm_prd_info.where("prd_end_dt is null").count()
    keys = runs.surrogate_key(spark, odd)
    assert sorted(r.version_key for r in keys.collect()) == list(range(1, b.crm_prd_info.count() + 1))
    assert runs.row_count(spark, odd).first().row_count == b.bronze("crm_sales_details").count()
    dups = runs.duplicate_keys(spark, odd)
    assert dups.where("row_count < 2").count() == 0


def test_storage_runs(spark, odd):
    b = Layers(spark, odd)
    refreshed = runs.full_refresh(spark, odd)
    assert sorted(map(tuple, refreshed.collect()), key=repr) == sorted(map(tuple, b.crm_cust_info.collect()), key=repr)
    assert runs.table_scan(spark, odd).count() == b.crm_prd_info.count()
    published = runs.publish_view(spark, odd).count()
    assert spark.table("dim_products").count() == published == b.dim_products.count()


def test_orphans_and_lookups(spark, odd):
    b = Layers(spark, odd)
    orphans = runs.find_orphans(spark, odd)
    versions = {r.prd_key for r in b.crm_prd_info.select("prd_key").collect()}
    sales = b.crm_sales_details.select("sls_prd_key").collect()
    assert orphans.count() == sum(1 for r in sales if r.sls_prd_key not in versions)
    assert runs.lookup_surrogate_keys(spark, odd).count() == b.fact_sales.count()
