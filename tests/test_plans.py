"""Physical plan shapes that matter at scale."""

from tierwise.plans import analytics, audits, warehouse
from tierwise.plans.layers import Layers

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_plans(spark, odd):
    for fn in (warehouse.fact_sales, warehouse.silver_customers, audits.join_match_rates,
               analytics.sales_by_month, analytics.first_order_cohorts):
        text = plan(fn(spark, odd))
        assert not any(n in text for n in PYTHON_NODES), fn.__name__


def test_row_wise_silver_tables_do_not_shuffle(spark, odd):
    b = Layers(spark, odd)
    for df in (b.crm_sales_details, b.erp_loc_a101, b.erp_cust_az12, b.erp_px_cat_g1v2):
        assert "Exchange" not in plan(df)


def test_latest_record_limits_before_shuffle(spark, odd):
    text = plan(Layers(spark, odd).crm_cust_info)
    assert "WindowGroupLimit" in text


def test_scan_reads_only_needed_columns(spark, odd):
    text = Layers(spark, odd).crm_sales_details.select("sls_ord_num")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<sls_ord_num:string>" in text


def test_surrogate_key_spreads_rows_over_partitions(spark):
    from pyspark.sql import functions as F

    from tierwise.operators.keys import range_positions

    df = spark.range(0, 5000).select((F.col("id") % 7).alias("a"))
    ranged = range_positions(df, [F.col("a").asc()], 8)
    parts = ranged.select(F.shiftright("_tw_row", 33).alias("p")).groupBy("p").count().collect()
    assert len(parts) > 1
    # Seven distinct values, yet the salt lets runs of equal rows straddle partitions.
    assert max(r["count"] for r in parts) < 5000 / 7 * 2


def test_broadcast_only_within_row_and_byte_bounds(spark):
    from pyspark.sql import functions as F

    from tierwise.operators.joins import bounded_broadcast

    df = spark.range(1000).select("id", F.lpad(F.col("id").cast("string"), 100, "x").alias("s"))

    def hinted(d):
        return "broadcast" in d._jdf.queryExecution().logical().toString().lower()

    assert hinted(bounded_broadcast(df))
    assert not hinted(bounded_broadcast(df, max_bytes=50_000))
    assert not hinted(bounded_broadcast(df, max_rows=999))
    assert hinted(bounded_broadcast(df, max_rows=1000, max_bytes=108_000))


def test_fact_does_not_shuffle_sales_for_small_dimensions(spark, odd):
    text = plan(Layers(spark, odd).fact_sales)
    assert text.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in text
