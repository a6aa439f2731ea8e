from collections import Counter

from pyspark.sql import functions as F

from tierwise.plans import jobs, updates, withdrawals
from tierwise.schemas import BRONZE, EXTRACT_LINES
from tierwise.sources import extracts
from tierwise.sources.warehouse import Warehouse

from tests.test_updates import assert_built_from, rows


def test_what_is_left_equals_a_load_of_the_other_files(spark, odd, scratch_dir):
    wh, lines = Warehouse(spark, scratch_dir), jobs.read_extract_lines(spark, odd)
    jobs.refresh(wh, lines)
    wrong = F.col("path").rlike(r"[13579]\.csv\z")
    assert withdrawals.withdraw_files(wh, lines.where(wrong))
    others = extracts.classify_lines(lines.where(~wrong))
    bronze = {t: extracts.accepted_rows(others, t) for t in BRONZE}
    for table, expected in bronze.items():
        assert rows(wh.read("bronze", table)) == rows(expected), table
    assert_built_from(wh, bronze)
    assert wh.read("quarantine", "rejected_lines").where(wrong).isEmpty()
    before = {name: wh.parts(*name) for name in updates.LAYER_TABLES}
    assert withdrawals.withdraw_files(wh, lines.where(wrong)) == []
    assert before == {name: wh.parts(*name) for name in updates.LAYER_TABLES}


def test_replayed_lines_and_equal_rows_of_other_files(spark, scratch_dir):
    # Made-up extracts: both hold the same customer; the first also has a line that is corrected later.
    a, b = "erp/LOC_A101_1.csv", "erp/LOC_A101_2.csv"
    lines = spark.createDataFrame([(p, n, x) for p in (a, b) for n, x in ((1, "h"), (2, "A1,DE"), (3, "A1,DE"), (4, "A2,"))] + [(a, 5, "A3")], EXTRACT_LINES)
    wh = Warehouse(spark, scratch_dir)
    jobs.refresh(wh, lines)
    updates.replay_quarantine(wh, spark.createDataFrame([(a, 5, "A3,US")], EXTRACT_LINES))
    assert wh.read("bronze", "erp_customer_location_a101").count() == 7
    assert withdrawals.withdraw_files(wh, lines.where(F.col("path") == a)) == ["erp_customer_location_a101"]
    assert rows(wh.read("bronze", "erp_customer_location_a101")) == Counter({("A1", "DE"): 2, ("A2", None): 1})
    assert wh.read("quarantine", "replayed_lines").isEmpty()


def test_report(spark, odd):
    report = {(r.layer, r.table_name): r for r in withdrawals.withdraw_landing_files(spark, odd).collect()}
    assert set(report) == set(updates.LAYER_TABLES)
    assert report["bronze", "crm_sales_details"].rows_after < report["bronze", "crm_sales_details"].rows_before
