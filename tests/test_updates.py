"""Changes to a loaded warehouse give the same tables as loading everything anew."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tierwise.operators.joins import bounded_broadcast
from tierwise.plans import jobs, updates
from tierwise.plans.layers import Layers
from tierwise.schemas import BRONZE, EXTRACT_LINES, GOLD, SILVER_OF
from tierwise.sources import extracts
from tierwise.sources.tables import read_table
from tierwise.sources.warehouse import Warehouse


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def assert_built_from(wh, bronze):
    """Every silver and gold table of ``wh`` is what a full build over ``bronze`` gives."""
    full = Layers(wh.spark, None, bronze=bronze)
    for table in SILVER_OF.values():
        assert rows(wh.read("silver", table)) == rows(full.silver(table)), table
    for table in GOLD:
        assert rows(wh.read("gold", table)) == rows(full.gold(table).select(*GOLD[table].names)), table


def test_an_appended_drop_equals_a_full_load_of_both(spark, odd, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    updates.stand_up(wh, odd)
    lines = jobs.read_extract_lines(spark, odd)
    assert updates.append_drop(wh, lines, "monday")
    classified = extracts.classify_lines(lines)
    bronze = {t: read_table(spark, odd, t, BRONZE[t]).unionByName(extracts.accepted_rows(classified, t)) for t in BRONZE}
    for table, expected in bronze.items():
        assert rows(wh.read("bronze", table)) == rows(expected), table
    assert_built_from(wh, bronze)
    before = {name: wh.parts(*name) for name in updates.LAYER_TABLES}
    assert not updates.append_drop(wh, lines, "monday")
    assert before == {name: wh.parts(*name) for name in updates.LAYER_TABLES}


def test_report_of_an_appended_drop(spark, odd):
    report = {(r.layer, r.table_name): r for r in updates.append_landing_drop(spark, odd).collect()}
    loaded = {r.table_name: r.rows_loaded for r in jobs.load_bronze(spark, odd).collect()}
    assert set(report) == set(updates.LAYER_TABLES)
    for table in BRONZE:
        row = report["bronze", table]
        assert row.rows_before == read_table(spark, odd, table).count() and row.rows_after - row.rows_before == loaded[table]


def test_replayed_lines_equal_a_load_of_the_corrected_files(spark, scratch_dir):
    # Made-up extracts: one file within the budget, one above it until it is corrected, one that stays refused.
    bad = [(f"erp/CUST_AZ12_{f}.csv", n, "A1,31/12/1999,F") for f, count in ((1, 2), (2, 12), (3, 12)) for n in range(2, 2 + count)]
    fit = [(f"erp/CUST_AZ12_{f}.csv", 50, f"B{f},1990-01-01,M") for f in (1, 2, 3)]
    lines = spark.createDataFrame([(p, 1, "h") for p, n, _ in bad if n == 2] + bad + fit, EXTRACT_LINES)
    fixes = [("erp/CUST_AZ12_1.csv", 2, "A1,1999-12-31,F"), ("erp/CUST_AZ12_1.csv", 3, "still,bad,,"),
             ("erp/CUST_AZ12_2.csv", 2, "A2,1999-12-31,F\r"), ("erp/CUST_AZ12_2.csv", 3, "\r"),
             ("erp/CUST_AZ12_3.csv", 2, "A3,1999-12-31,F"),
             ("erp/CUST_AZ12_1.csv", 50, "never,,bad"), ("erp/CUST_AZ12_9.csv", 2, "no,,file")]
    wh = Warehouse(spark, scratch_dir)
    jobs.ingest_extracts(lines, wh)
    replayed = updates.replay_quarantine(wh, spark.createDataFrame(fixes, EXTRACT_LINES))
    assert rows(replayed) == Counter([
        ("erp/CUST_AZ12_1.csv", 2, "erp_customer_data_az12", "A1,1999-12-31,F"),
        ("erp/CUST_AZ12_2.csv", 2, "erp_customer_data_az12", "A2,1999-12-31,F\r"),
        ("erp/CUST_AZ12_2.csv", 50, "erp_customer_data_az12", "B2,1990-01-01,M")])
    assert sorted(r.cid for r in wh.read("bronze", "erp_customer_data_az12").collect()) == ["A1", "A2", "B1", "B2"]
    assert updates.replay_quarantine(wh, spark.createDataFrame(fixes, EXTRACT_LINES)).isEmpty()
    assert wh.read("bronze", "erp_customer_data_az12").count() == 4
    left = {(r.path[-5], r.line_no): r.line for r in wh.read("quarantine", "rejected_lines").collect()}
    assert left["1", 3] == "still,bad,," and ("3", 2) not in left and len(left) == 1 + 10 + 11
    more = spark.createDataFrame([("erp/CUST_AZ12_3.csv", 3, "A4,1999-12-31,F")], EXTRACT_LINES)
    assert sorted(r.line[:2] for r in updates.replay_quarantine(wh, more).collect()) == ["A3", "A4", "B3"]


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_replayed_tables(spark, folder, request):
    """Bronze after the replay holds what a load of the landing lines with those corrections gives."""
    root = request.getfixturevalue(folder)
    replayed = updates.quarantine_replay(spark, root)
    lines = jobs.read_extract_lines(spark, root)
    fixes = spark.read.parquet(f"{root}/corrected_lines.parquet").withColumnRenamed("line", "fixed")
    quarantine = extracts.rejected_lines(extracts.classify_lines(lines)).select("path", "line_no")
    patched = lines.join(fixes.join(quarantine, ["path", "line_no"]), ["path", "line_no"], "left")
    now = extracts.classify_lines(patched.select("path", "line_no", F.coalesce("fixed", "line").alias("line")))
    old = extracts.classify_lines(lines)
    loaded = {}
    for name, classified in (("now", now), ("old", old)):
        refused = bounded_broadcast(extracts.refused_files(classified))
        fit = classified.where("is_data and reason is null and table_name is not null")
        fit = fit.join(refused, fit["path"] == refused["_refused"], "left_anti")
        loaded[name] = rows(fit.select("path", "line_no", "table_name", "line"))
    assert rows(replayed) == loaded["now"] - loaded["old"] and replayed.count() > 0


def test_erased_customers_are_in_no_layer(spark, odd):
    report = {r.table_name: r for r in updates.erase_customers(spark, odd).collect()}
    crm = read_table(spark, odd, "crm_customer_info").collect()
    ids = {r.cst_id for r in crm if str(r.cst_id).endswith("07")}
    numbers = {r.cst_key.strip(" ").upper() for r in crm if r.cst_id in ids}
    gone = sum(r.cst_id in ids or (r.cst_id is None and r.cst_key.strip(" ").upper() in numbers) for r in crm)
    sales = [r.sls_cust_id for r in read_table(spark, odd, "crm_sales_details").select("sls_cust_id").collect()]
    assert ids and (report["crm_customer_info"].rows_erased, report["crm_customer_info"].rows_left) == (gone, len(crm) - gone)
    assert tuple(report["crm_sales_details"])[1:] == (sum(x in ids for x in sales), len(sales))
    for table, clean in (("erp_customer_data_az12", lambda c: c[3:] if c[:3].upper() == "NAS" else c),
                         ("erp_customer_location_a101", lambda c: c.replace("-", ""))):
        cids = [r.cid for r in read_table(spark, odd, table).collect()]
        assert report[table].rows_erased == sum(clean(c).strip(" ").upper() in numbers for c in cids)


def test_erasure_reaches_every_table(spark, odd, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    jobs.ingest_extracts(jobs.read_extract_lines(spark, odd), wh)
    bronze = {t: wh.read("bronze", t) for t in BRONZE}
    wh.release(*jobs.write_silver(Layers(spark, None, bronze=bronze), wh).values())
    requests = bronze["crm_customer_info"].where("cst_id % 3 = 0").select("cst_id")
    ids = {r[0] for r in requests.collect()}
    assert ids
    updates.erase(wh, requests)
    assert not ids & {r[0] for r in wh.read("bronze", "crm_customer_info").select("cst_id").collect()}
    assert not ids & {r[0] for r in wh.read("silver", "crm_sales_details").select("sls_cust_id").collect()}
    assert not ids & {r[0] for r in wh.read("gold", "dim_customers").select("customer_id").collect()}
    lines = wh.read("quarantine", "rejected_lines").where("path like '%cust_info%'").collect()
    assert not {str(i) for i in ids} & {r.line.split(",")[0].strip() for r in lines}
    assert_built_from(wh, {t: wh.read("bronze", t) for t in BRONZE})
    assert wh.superseded()


def test_keys_last_from_load_to_load(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)

    def load(ids, number):
        updates.register_customers(wh, spark.createDataFrame([(i,) for i in ids], "id long"), number)
        return {r.customer_id: r.customer_key for r in wh.read("keys", "customers").collect()}

    assert load([30, 10, None, 10], 1) == {10: 1, 30: 2}
    assert load([20, 5, 10], 2) == {10: 1, 30: 2, 5: 3, 20: 4}
    assert load([1, 2], 2) == {10: 1, 30: 2, 5: 3, 20: 4}


def test_stable_customer_keys(spark, odd):
    expected, seen = {}, set()
    records = [r for r in read_table(spark, odd, "crm_customer_info").collect() if r.cst_id is not None]
    for year in sorted({r.cst_create_date and r.cst_create_date.year for r in records}, key=lambda y: y or 0):
        new = {r.cst_id for r in records if (r.cst_create_date and r.cst_create_date.year) == year} - seen
        for i in sorted(new):
            expected[i] = (len(expected) + 1, year)
        seen |= new
    found = updates.stable_customer_keys(spark, odd)
    assert {r.customer_id: (r.customer_key, r.first_load_year) for r in found.collect()} == expected
