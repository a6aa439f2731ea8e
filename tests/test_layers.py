import datetime as dt

from pyspark.sql import functions as F

from tierwise.operators.keys import surrogate_key
from tierwise.plans import gold, silver
from tierwise.plans.layers import Layers
from tierwise.schemas import BRONZE

D = dt.date
T = dt.datetime


def customers(spark, rows):
    return spark.createDataFrame(rows, BRONZE["crm_customer_info"])


def test_latest_customer_record(spark):
    rows = [
        (1, "K1", "old", "x", "S", "F", D(2020, 1, 1)),
        (1, "K1", " new ", "x", "M", "M", D(2021, 1, 1)),
        (1, "K1", "undated", "x", "S", "F", None),
        (2, "K2", "only", "y", None, "FEMALE", None),
        (None, "K3", "no id", "z", "S", "F", D(2022, 1, 1)),
        (3, "K3b", "b", "z", "S", "F", D(2022, 1, 1)),
        (3, "K3a", "a", "z", "S", "F", D(2022, 1, 1)),
        (3, None, "n", "z", "S", "F", D(2022, 1, 1)),
    ]
    out = {r.cst_id: r for r in silver.clean_customers(customers(spark, rows)).collect()}
    assert set(out) == {1, 2, 3}
    assert (out[1].cst_firstname, out[1].cst_marital_status, out[1].cst_gndr) == ("new", "Married", "Male")
    assert (out[2].cst_firstname, out[2].cst_marital_status, out[2].cst_gndr) == ("only", "n/a", "n/a")
    assert out[3].cst_key is None  # NULL sorts first among tied records
    assert out[1].dwh_create_date == T(2025, 1, 1)


def products(spark, rows):
    return spark.createDataFrame(rows, BRONZE["crm_product_info"])


def test_validity_ranges(spark):
    rows = [
        (1, "AA-BB-X1", "a", 1, "M ", T(2019, 7, 1), None),
        (2, "AA-BB-X1", "a", None, "r", T(2020, 3, 1), T(2000, 1, 1)),
        (3, "AA-BB-X1", "a", -5, "Z", T(2021, 1, 1), None),
        (5, "CC-DD-Y1", "b", 1, None, T(2020, 1, 1), None),
        (4, "CC-DD-Y1", "b", 1, "", T(2020, 1, 1), None),
        (6, "EE-FF-X1", "c", 1, "T", T(2020, 1, 1), None),
    ]
    out = {r.prd_id: r for r in silver.clean_products(products(spark, rows)).collect()}
    assert [out[i].prd_end_dt for i in (1, 2, 3)] == [D(2020, 2, 29), D(2020, 12, 31), None]
    assert out[4].prd_end_dt == D(2019, 12, 31) and out[5].prd_end_dt is None
    assert (out[2].prd_cost, out[3].prd_cost) == (0, -5)
    assert [out[i].prd_line for i in (1, 2, 3, 5, 6)] == ["Mountain", "Road", "n/a", "n/a", "Touring"]
    assert (out[1].cat_id, out[1].prd_key) == ("AA_BB", "X1")


def test_product_fanout_across_prefixes(spark):
    rows = [(1, "AA-AA-X1", "a", 1, "M", T(2020, 1, 1), None), (2, "BB-BB-X1", "b", 1, "M", T(2020, 1, 1), None)]
    prd = silver.clean_products(products(spark, rows))
    cat = silver.clean_categories(spark.createDataFrame([("AA_AA", "c", "s", "Yes")], BRONZE["erp_product_categories_g1v2"]))
    dim = gold.build_dim_products(prd, cat).collect()
    assert sorted(r.product_key for r in dim) == [1, 2]
    assert {r.product_number for r in dim} == {"X1"}


def test_customer_fanout_doubles_facts(spark):
    cust = silver.clean_customers(customers(spark, [(1, "CU1", "a", "b", "S", "n/a", D(2020, 1, 1))]))
    loc = silver.clean_locations(spark.createDataFrame([("CU-1", "DE"), ("CU1", "US")], BRONZE["erp_customer_location_a101"]))
    demo = silver.clean_demographics(spark.createDataFrame([("NASCU1", D(1980, 1, 1), "f")], BRONZE["erp_customer_data_az12"]))
    dim = gold.build_dim_customers(cust, demo, loc)
    rows = dim.orderBy("customer_key").collect()
    assert [(r.customer_key, r.country, r.new_gen) for r in rows] == [(1, "Germany", "Female"), (2, "United States", "Female")]
    sales = silver.clean_sales(spark.createDataFrame([("SO1", "X1", 1, 20200101, 20200102, 20200103, 10, 1, 10)],
                                                     BRONZE["crm_sales_details"]))
    prods = spark.createDataFrame([], "product_key bigint, product_number string")
    fact = gold.build_fact_sales(sales, prods, dim)
    assert sorted(r.customer_key for r in fact.collect()) == [1, 2]
    assert all(r.product_key is None for r in fact.collect())


def test_surrogate_key_dense_under_any_partitioning(spark):
    base = spark.range(0, 5000).select((F.col("id") % 37).alias("a"), (F.col("id") % 11).alias("b"))
    expected = sorted(base.collect())
    for parts in (1, 3, 16):
        numbered = surrogate_key(base.repartition(parts), ["a", "b"], "k", num_partitions=parts).collect()
        assert sorted(r.k for r in numbered) == list(range(1, 5001))
        by_key = [(r.a, r.b) for r in sorted(numbered, key=lambda r: r.k)]
        assert by_key == [(r.a, r.b) for r in expected]


def test_surrogate_key_nulls_first_and_empty(spark):
    df = spark.createDataFrame([(None,), (2,), (1,), (None,)], "a int")
    assert [r.a for r in surrogate_key(df, ["a"], "k").orderBy("k").collect()] == [None, None, 1, 2]
    assert surrogate_key(spark.createDataFrame([], "a int"), ["a"], "k").count() == 0


def test_fact_line_numbers_total_order(spark, odd):
    numbered = Layers(spark, odd).fact_sales
    from tierwise.plans.gold import number_fact_lines

    rows = number_fact_lines(numbered).collect()
    assert sorted(r.line_no for r in rows) == list(range(1, len(rows) + 1))


def test_sequenced_matches_windows_with_a_hot_key(spark):
    from pyspark.sql import Window

    from tierwise.operators.windows import sequenced

    # Key 0 holds a third of the rows; some keys and values are NULL.
    df = spark.range(0, 9000).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).when(F.col("id") % 97 == 1, F.lit(None))
        .otherwise(F.col("id") % 50).alias("k"),
        F.col("id").alias("o"),
        F.when(F.col("id") % 7 == 0, F.lit(None)).otherwise(F.col("id") * 2).alias("v"),
    )
    w = Window.partitionBy("k").orderBy("o")
    want = df.select("*", F.row_number().over(w).alias("seq"),
                     F.count(F.lit(1)).over(Window.partitionBy("k")).alias("key_rows"),
                     F.lead("v").over(w).alias("next_v"), F.lag("v").over(w).alias("prev_v"))
    expected = sorted((tuple(r) for r in want.collect()), key=repr)
    for parts, limit in ((4, None), (8, None), (4, 10**9)):
        got = sequenced(df, ["k"], ["o"], ["v"], ["v"], num_partitions=parts, max_window_rows=limit)
        assert sorted((tuple(r) for r in got.select(*want.columns).collect()), key=repr) == expected


def test_enrich_left_splits_hot_lookup_keys(spark):
    from tierwise.operators.joins import enrich_left

    # Lookup key "K0" holds most lookup rows; some left keys match nothing or are NULL.
    left = spark.createDataFrame([(f"K{i}", i) for i in range(20)] + [(None, 99), ("K0", 100)], "k string, v int")
    right = spark.range(0, 3000).select(
        F.when(F.col("id") < 2000, F.lit("K0")).otherwise(F.concat(F.lit("K"), (F.col("id") % 10).cast("string"))).alias("k"),
        F.col("id").alias("w"))
    plain = enrich_left(left, right, "k", "k", ["w"])
    split = enrich_left(left, right, "k", "k", ["w"], hot_key_rows=500)
    assert sorted(map(tuple, split.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
    folded = enrich_left(left, right.withColumn("k", F.lower("k")), "k", "k", ["w"], fold_keys=True, hot_key_rows=500)
    assert folded.count() == plain.count()
