import math

from pyspark.sql import functions as F

from tierwise.plans import estimates
from tierwise.plans.layers import Layers


def test_distinct_customers_within_five_percent(spark, sf01):
    sales = Layers(spark, sf01).crm_sales_details.where(F.col("sls_order_dt").isNotNull())
    exact = {r.m: r.n for r in sales.groupBy(F.trunc("sls_order_dt", "month").alias("m"))
             .agg(F.count_distinct("sls_cust_id").alias("n")).collect()}
    approx = {r.order_month: r.approx_customers for r in estimates.approx_distinct_customers_by_month(spark, sf01).collect()}
    assert set(exact) == set(approx)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n


def test_quantiles_rank_error(spark, odd):
    b = Layers(spark, odd)
    fact = b.fact_sales.where(F.col("sales_amount").isNotNull())
    prods = b.dim_products.select("product_key", "category")
    values = {}
    for r in fact.join(prods, "product_key", "left").select("category", "sales_amount").collect():
        values.setdefault(r.category, []).append(r.sales_amount)
    for r in estimates.approx_sales_quantiles(spark, odd).collect():
        vals = sorted(values[r.category])
        assert r.row_count == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            lo = vals.index(v) + 1
            hi = len(vals) - vals[::-1].index(v)
            target = q * len(vals)
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * len(vals) or lo <= target <= hi


def test_heavy_hitters_against_brute_force(spark, odd):
    sales = Layers(spark, odd).crm_sales_details.where(F.col("sls_prd_key").isNotNull())
    counts = {r.sls_prd_key: r["count"] for r in sales.groupBy("sls_prd_key").count().collect()}
    n = sum(counts.values())
    got = {r.sls_prd_key: r.approx_lines for r in estimates.heavy_hitter_products(spark, odd).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.005 * n and abs(got[k] - counts[k]) <= 0.001 * n for k in got)


def test_stratified_sample_sizes(spark, sf01):
    sales = Layers(spark, sf01).crm_sales_details
    sizes = {r.y: r["count"] for r in sales.groupBy(F.year("sls_order_dt").alias("y")).count().collect()}
    sample = estimates.stratified_sales_sample(spark, sf01)
    got = {r.order_year: r["count"] for r in sample.groupBy("order_year").count().collect()}
    for year, n in sizes.items():
        k = got.get(year, 0)
        m = 0.01 * n
        assert m - 3 * math.sqrt(m) - 1 <= k <= m + 3 * math.sqrt(m) + 1
    silver = {tuple(r): 0 for r in sales.drop("dwh_create_date").collect()}
    for r in sample.drop("order_year").collect():
        assert tuple(r) in silver
