"""Releases of warehouse tables: appending, marks, jobs at the same time, names."""

from concurrent.futures import ThreadPoolExecutor

from tierwise.plans import jobs, marts, warehouse
from tierwise.schemas import BRONZE
from tierwise.sources import storage
from tierwise.sources.warehouse import Warehouse


def ids(df):
    return sorted(r[0] for r in df.collect())


def test_appended_rows_join_the_table_once(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    wh.write(spark.range(2), "bronze", "t")
    more = wh.write(spark.range(5, 7), "bronze", "t", release=False)
    assert wh.release(appended=[more], marks={"drop": 1})
    assert not wh.release(appended=[more], marks={"drop": 1})
    assert ids(wh.read("bronze", "t")) == [0, 1, 5, 6] and wh.reached("drop") == 1
    assert wh.superseded() == []
    wh.write(spark.range(1), "bronze", "t")
    assert len(wh.superseded()) == 2 and ids(wh.read("bronze", "t")) == [0]


def test_jobs_at_the_same_time_keep_each_others_tables(spark, scratch_dir, monkeypatch):
    """The second job reads the newest release before the first one writes its own."""
    first, second = Warehouse(spark, scratch_dir), Warehouse(spark, scratch_dir)
    a, b = first.write(spark.range(1), "bronze", "a", release=False), second.write(spark.range(2), "bronze", "b", release=False)
    stale, current = second._newest(), second._newest
    first.release(a)
    answers = iter([stale])
    monkeypatch.setattr(second, "_newest", lambda: next(answers, None) or current())
    second.release(b)
    assert ids(first.read("bronze", "a")) == [0] and ids(first.read("bronze", "b")) == [0, 1]


def test_many_writers(spark, scratch_dir):
    tables = [f"t{i}" for i in range(6)]
    with ThreadPoolExecutor(3) as pool:
        list(pool.map(lambda t: Warehouse(spark, scratch_dir).write(spark.range(1), "bronze", t), tables))
    assert all(Warehouse(spark, scratch_dir).exists("bronze", t) for t in tables)


def test_a_release_left_unfinished_is_passed_over(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr("tierwise.sources.warehouse._WAIT_SECONDS", 0)
    wh = Warehouse(spark, scratch_dir)
    wh.write(spark.range(1), "bronze", "a")
    storage.create_text(spark, f"{scratch_dir}/releases/0000000002.json", '{"tables"')
    wh.write(spark.range(2), "bronze", "b")
    assert ids(wh.read("bronze", "a")) == [0] and ids(wh.read("bronze", "b")) == [0, 1]


def test_gold_names_follow_every_build(spark, odd, scratch_dir):
    for table, schema in BRONZE.items():
        rows = spark.read.schema(schema).parquet(f"{odd}/{table}.parquet")
        rows.limit(20).write.parquet(f"{scratch_dir}/{table}.parquet")
    wide = marts.gold_sales_wide(spark, odd)
    assert wide.count() == spark.table("gold.fact_sales").count() > 20
    built = {r.table_name: r.row_count for r in jobs.build_gold(spark, scratch_dir).collect()}
    assert built == {t: spark.table(f"gold.{t}").count() for t in built}


def test_a_dimension_is_refreshed_alone_while_its_keys_stay(spark, odd, scratch_dir):
    for table, schema in BRONZE.items():
        rows = spark.read.schema(schema).parquet(f"{odd}/{table}.parquet")
        (rows.where("cst_id > 20 or cst_id is null") if table == "crm_customer_info" else rows).write.parquet(f"{scratch_dir}/{table}.parquet")
    wh = Warehouse.for_job(spark, jobs.FROM_BRONZE_TABLES, scratch_dir)
    warehouse.fact_sales(spark, scratch_dir)
    fact = wh.parts("gold", "fact_sales")
    before = warehouse.dim_customers(spark, scratch_dir).count()
    assert wh.parts("gold", "fact_sales") == fact
    spark.createDataFrame([(1, "CU0", "A", "B", "S", "F", None)], BRONZE["crm_customer_info"]).write.mode("append").parquet(
        f"{scratch_dir}/crm_customer_info.parquet")
    assert warehouse.dim_customers(spark, scratch_dir).count() == before + 1
    assert wh.parts("gold", "fact_sales") != fact
    keys = spark.table("gold.dim_customers").select("customer_key")
    assert spark.table("gold.fact_sales").where("customer_key is not null").join(keys, "customer_key", "left_anti").isEmpty()
