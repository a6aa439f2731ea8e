import datetime as dt

from tierwise.schemas import BRONZE, EXTRACT_LINES
from tierwise.sources.warehouse import Warehouse
from tierwise.streaming import jobs
from tierwise.streaming.sinks import read_batches, write_attempt

SALES = BRONZE["crm_sales_details"]


def sorted_rows(rows):
    return sorted((tuple(r) for r in rows), key=repr)
HEADER = "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price"


def land_file(spark, folder, name, rows):
    """Write one landing file's lines as its own Parquet file."""
    path = f"landing/source_crm/{name}"
    df = spark.createDataFrame([(path, i + 1, line) for i, line in enumerate([HEADER] + rows)], EXTRACT_LINES)
    df.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/{name}")


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def line(i, sales=10):
    return f"SO{i},P{i % 3},{i},20200101,20200102,20200103,{sales},1,{sales}"


def lines_stream(spark, folder):
    return spark.readStream.schema(EXTRACT_LINES).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")


def test_landing_stream_survives_restart(spark, scratch_dir):
    landing, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/ckpt"
    wh = Warehouse(spark, f"{scratch_dir}/warehouse")
    wh.write(spark.createDataFrame([("loaded before",) + (None,) * 8], SALES), "bronze", "crm_sales_details")
    land_file(spark, landing, "sales_details_000001.csv", [line(i) for i in range(5)] + ["bad"])
    land_file(spark, landing, "sales_details_000002.csv", [line(i) for i in range(5, 8)] + ["bad"] * 11)
    run(jobs.start_sales_landing(lines_stream(spark, landing), wh, ckpt, available_now=True))
    assert jobs.read_sales_landing(wh).count() == 5
    land_file(spark, landing, "sales_details_000003.csv", [line(i) for i in range(8, 10)])
    run(jobs.start_sales_landing(lines_stream(spark, landing), wh, ckpt, available_now=True))
    got = jobs.read_sales_landing(wh)
    assert sorted(r.sls_ord_num for r in got.collect()) == [f"SO{i}" for i in [0, 1, 2, 3, 4, 8, 9]]
    assert got.select("path", "line_no").distinct().count() == 7
    assert jobs.read_sales_quarantine(wh).count() == 12
    assert wh.read("bronze", "crm_sales_details", SALES).count() == 8


def test_batches_join_a_table_once_and_its_folders_are_merged(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(jobs, "FOLDERS_PER_TABLE", 2)
    wh = Warehouse(spark, scratch_dir)
    for batch in (0, 1, 1, 2, 0):
        jobs.append_batch(wh, "s", batch, {("bronze", "t"): spark.range(batch, batch + 1)})
    assert sorted(r.id for r in wh.read("bronze", "t").collect()) == [0, 1, 2]
    assert len(wh.parts("bronze", "t")) == 1
    old = wh.parts("bronze", "t")
    wh.write(spark.range(9), "bronze", "t")
    assert not wh.release(wh.write(spark.range(1), "bronze", "t", release=False), merged=old)
    assert wh.read("bronze", "t").count() == 9


def test_replayed_batch_is_read_once(spark, scratch_dir):
    write_attempt(spark.range(3), scratch_dir, 0)
    write_attempt(spark.range(3), scratch_dir, 0)
    write_attempt(spark.range(3, 5), scratch_dir, 1)
    assert sorted(r.id for r in read_batches(spark, scratch_dir, spark.range(1).schema).collect()) == [0, 1, 2, 3, 4]


def sales_rows(spark, rows):
    return spark.createDataFrame(rows, SALES)


def sales_stream(spark, folder):
    return spark.readStream.schema(SALES).option("maxFilesPerTrigger", 1).parquet(folder)


def test_dedup_and_daily_totals_across_restart(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    a = ("SO1", "P", 1, 20200101, 20200102, 20200103, 10, 1, 10)
    b = ("SO2", None, None, 20200101, None, None, None, None, None)
    late = ("SO3", "P", 2, 20200101, 20200101, 20200101, 0, 2, 7)
    sales_rows(spark, [a, a, b]).write.mode("append").parquet(landing)
    dedup, daily = f"{scratch_dir}/dedup", f"{scratch_dir}/daily"
    run(jobs.start_dedup_sales(sales_stream(spark, landing), dedup, f"{scratch_dir}/c1", available_now=True))
    run(jobs.start_daily_sales(sales_stream(spark, landing), daily, f"{scratch_dir}/c2", available_now=True))
    sales_rows(spark, [b, a, late]).write.mode("append").parquet(landing)
    run(jobs.start_dedup_sales(sales_stream(spark, landing), dedup, f"{scratch_dir}/c1", available_now=True))
    run(jobs.start_daily_sales(sales_stream(spark, landing), daily, f"{scratch_dir}/c2", available_now=True))
    assert sorted_rows(jobs.read_dedup_sales(spark, dedup).collect()) == sorted([a, b, late], key=repr)
    totals = jobs.read_daily_sales(spark, daily).collect()
    assert [(r.order_date, r.lines, r.sales_amount) for r in totals] == [(dt.date(2020, 1, 1), 6, 10 + 10 + 10 + 14)]


def test_seen_lines_are_remembered_in_the_stored_table(spark, scratch_dir, monkeypatch):
    a = ("SO1", "P", 1, 20200101, 20200102, 20200103, 10, 1, 10)
    # A hash passes over NULL, so these two different lines have the same one.
    b = ("SO2", None, None, 20200101, None, None, None, None, None)
    c = ("SO2", None, None, None, 20200101, None, None, None, None)
    for way in ("sent to every task", "shuffled"):
        if way == "shuffled":
            monkeypatch.setattr(jobs, "bounded_broadcast", lambda hashes: hashes)
        landing, out, ckpt = (f"{scratch_dir}/{way}/{name}" for name in ("landing", "out", "ckpt"))
        for rows in ([a, b, a], [c, a, c], [b, c, a]):
            sales_rows(spark, rows).coalesce(1).write.mode("append").parquet(landing)
            query = jobs.start_dedup_sales(sales_stream(spark, landing), out, ckpt, available_now=True)
            run(query)
            assert not query.lastProgress["stateOperators"]
        assert sorted_rows(jobs.read_dedup_sales(spark, out).collect()) == sorted([a, b, c], key=repr)


def test_incremental_silver_equals_full_load(spark, scratch_dir, odd):
    from tierwise.plans.layers import Layers

    bronze = Layers(spark, odd).bronze("crm_sales_details")
    landing = f"{scratch_dir}/landing"
    bronze.repartition(5).write.parquet(landing)
    wh, ckpt = Warehouse(spark, f"{scratch_dir}/warehouse"), f"{scratch_dir}/ckpt"
    run(jobs.start_incremental_silver_sales(sales_stream(spark, landing), wh, ckpt, available_now=True))
    run(jobs.start_incremental_silver_sales(sales_stream(spark, landing), wh, ckpt, available_now=True))
    got = sorted_rows(jobs.read_incremental_silver_sales(wh).collect())
    want = sorted_rows(Layers(spark, odd).crm_sales_details.collect())
    assert got == want


def test_customer_merge_independent_of_batching(spark, scratch_dir, odd):
    from tierwise.plans.layers import Layers

    raw = Layers(spark, odd).bronze("crm_customer_info")
    want = sorted_rows(Layers(spark, odd).crm_cust_info.collect())
    for parts, compact in ((1, 20), (4, 20), (5, 2)):
        landing = f"{scratch_dir}/landing{parts}"
        raw.repartition(parts).write.parquet(landing)
        stream = spark.readStream.schema(BRONZE["crm_customer_info"]).option("maxFilesPerTrigger", 1).parquet(landing)
        out = f"{scratch_dir}/merge{parts}"
        run(jobs.start_customer_merge(stream, out, f"{scratch_dir}/ck{parts}", available_now=True,
                                      compact_every=compact))
        assert sorted_rows(jobs.read_customer_merge(spark, out).collect()) == want
    assert jobs.committed_batches(spark, f"{scratch_dir}/merge5/base")
