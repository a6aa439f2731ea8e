"""Lookups too large to broadcast."""

from collections import Counter

from pyspark.sql import functions as F

from tierwise.operators import joins
from tierwise.operators.joins import KeyLookup, lookup_surrogate_keys
from tierwise.plans.gold import build_fact_sales
from tierwise.schemas import GOLD, SILVER


def test_frequent_and_missing_keys_are_spread_over_tasks(spark):
    fact = spark.range(6000).select("id", F.expr("case when id % 3 = 0 then 1 when id % 3 = 1 then null else id end").alias("customer"))
    # Customer 1 has two rows, so each of its facts counts twice.
    dim = spark.range(0, 4000).select("id", (F.col("id") + 10).alias("key")).union(spark.createDataFrame([(1, 5)], "id long, key long"))
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        found = lookup_surrogate_keys(fact, [KeyLookup(dim, "customer", "id", "key", broadcast_rows=0)])
        placed = found.select("customer", F.spark_partition_id().alias("task")).where("customer is null or customer = 1")
        tasks = placed.groupBy("customer").agg(F.count_distinct("task").alias("n"))
        assert all(r.n > 1 for r in tasks.collect())
        plain = fact.join(dim.withColumnRenamed("id", "customer"), "customer", "left").select("id", "customer", "key")
        assert found.columns == plain.columns
        assert Counter(map(tuple, found.collect())) == Counter(map(tuple, plain.collect()))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_large_lookups_shuffle_no_column_that_the_fact_lacks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(joins, "bounded_broadcast", lambda df, *limits: df)
    tables = {"sales": SILVER["crm_sales_details"], "products": GOLD["dim_products"], "customers": GOLD["dim_customers"]}
    for name, schema in tables.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/{name}")
    fact = build_fact_sales(*[spark.read.parquet(f"{scratch_dir}/{name}") for name in tables])
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "sls_ord_num" in plan and "dwh_create_date" not in plan


def test_large_lookups_in_small_files_are_not_broadcast(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(joins, "bounded_broadcast", lambda df, *limits: df)
    for name in ("facts", "lookup"):
        spark.range(20).select("id", F.col("id").alias(name)).write.parquet(f"{scratch_dir}/{name}")
    facts, lookup = (spark.read.parquet(f"{scratch_dir}/{name}") for name in ("facts", "lookup"))
    keyed = lookup.withColumnRenamed("id", "key")
    for found in (joins.join_lookup(facts, keyed, (facts["id"], keyed["key"])),
                  joins.enrich_left(facts, lookup, "id", "id", ["lookup"], hot_key_rows=100)):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
        assert all(r.facts == r.lookup for r in found.collect())
