"""Customer reports, scores and consistency rules against rows worked out by hand."""

import datetime as dt

from tierwise.plans import analytics, audits, consistency, marts
from tierwise.schemas import BRONZE

D = dt.date


def source_tables(spark, folder, **rows):
    """The six bronze tables with the given rows (made up for the test), the others empty."""
    for table, schema in BRONZE.items():
        spark.createDataFrame(rows.get(table, []), schema).write.parquet(f"{folder}/{table}.parquet")
    return folder


def sale(order, product, customer, day, amount):
    return (order, product, customer, day, day, day, amount, 1, amount)


def two_customers(spark, folder):
    """Customer 1 has two locations, so each of their sales counts twice; customer 9 is unknown."""
    return source_tables(
        spark, folder,
        crm_customer_info=[(1, "A1", "a", "a", "M", "F", D(2020, 1, 1)), (2, "A2", "b", "b", "S", "M", D(2020, 1, 1))],
        erp_customer_location_a101=[("A-1", "DE"), ("A1", "US")],
        crm_sales_details=[
            sale("O1", "P", 1, 20200105, 10), sale("O1", "P", 1, 20200105, 10), sale("O2", "Q", 1, 20210301, 5),
            sale("O2", "P", 1, 20210301, 5), sale("O3", "P", 2, 20210302, 7), sale("O4", "P", 9, 20210302, 100),
        ],
    )


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_customer_reports(spark, scratch_dir):
    root = two_customers(spark, scratch_dir)
    assert rows(analytics.customer_lifetime_value(spark, root)) == [
        (1, 2, 8, 60, D(2020, 1, 5), D(2021, 3, 1)), (2, 1, 1, 7, D(2021, 3, 2), D(2021, 3, 2))]
    assert rows(analytics.first_order_cohorts(spark, root)) == [
        (D(2020, 1, 1), 0, 1, 40), (D(2020, 1, 1), 14, 1, 20), (D(2021, 3, 1), 0, 1, 7)]
    assert rows(analytics.repeat_customer_rate(spark, root)) == [(2020, 1, 0, 0.0), (2021, 2, 1, 0.5)]


def test_scores_and_baskets(spark, scratch_dir):
    root = two_customers(spark, scratch_dir)
    assert [r[0:1] + r[4:] for r in rows(marts.customer_rfm_scores(spark, root))] == [(1, 1, 4, 2), (2, 2, 1, 1), (9, 2, 1, 4)]
    assert rows(marts.products_bought_together(spark, root)) == [("P", "Q", 1, 4, 1, 1.0)]


def test_empty_tables(spark, scratch_dir):
    root = source_tables(spark, scratch_dir)
    for build in (marts.dim_dates, marts.customer_rfm_scores, marts.products_bought_together, marts.gold_sales_wide, marts.product_version_sales):
        assert build(spark, root).count() == 0
    assert all(r.passed and r.checked_rows == 0 for r in consistency.check_silver_consistency(spark, root).collect())


def test_overlapping_versions(spark):
    ranges = [("a", D(2020, 1, 1), D(2020, 1, 31)), ("a", D(2020, 1, 31), None), ("b", D(2020, 1, 1), D(2020, 1, 30)),
              ("b", D(2020, 1, 31), None), ("c", D(2020, 1, 1), None), ("c", D(2020, 1, 1), None), ("d", D(2020, 2, 1), D(2020, 1, 1))]
    found = consistency.overlapping_versions(spark.createDataFrame(ranges, "prd_key string, prd_start_dt date, prd_end_dt date"))
    assert sorted((r.prd_key, r.rows, r.overlap) for r in found.collect()) == [
        ("a", 1, True), ("a", 1, True), ("b", 1, False), ("b", 1, False), ("c", 2, True)]


def test_sales_are_summed_before_customers_are_joined(spark, scratch_dir):
    """The join with customers reads one row per customer, not the sales lines."""
    root = two_customers(spark, scratch_dir)
    plan = analytics.customer_lifetime_value(spark, root)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [sls_cust_id" in plan.split("Join Inner", 1)[1]


def test_distinct_sales_lines_take_more_tasks_for_more_lines(spark, scratch_dir):
    found = audits.distinct_sales_lines(spark, two_customers(spark, scratch_dir), lines_per_task=1)
    assert found.rdd.getNumPartitions() == 6
    assert sorted((r.sls_ord_num, r.sls_prd_key, r.copies) for r in found.collect()) == [
        ("O1", "P", 2), ("O2", "P", 1), ("O2", "Q", 1), ("O3", "P", 1), ("O4", "P", 1)]
