import datetime as dt

import pytest
from pyspark.sql import functions as F

from tierwise.operators import quality
from tierwise.plans.checks import silver_assertions
from tierwise.plans.jobs import write_silver
from tierwise.plans.layers import Layers
from tierwise.schemas import BRONZE, SILVER_OF
from tierwise.sources.tables import read_table
from tierwise.sources.warehouse import Warehouse


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_row_parity_passes_and_fails(spark):
    a, b = spark.range(3), spark.range(2)
    assert one(quality.check_row_parity(a, a)).passed
    r = one(quality.check_row_parity(a, b, "t"))
    assert (r.expected, r.actual, r.passed) == (3, 2, False)


def test_not_null(spark):
    ok = spark.createDataFrame([(1,), (2,)], "k int")
    bad = spark.createDataFrame([(1,), (None,), (None,)], "k int")
    assert one(quality.check_not_null(ok, "k")).passed
    r = one(quality.check_not_null(bad, "k"))
    assert (r.actual, r.passed) == (2, False)


def test_domain_null_passes(spark):
    df = spark.createDataFrame([("Single",), (None,), ("X",)], "c string")
    r = one(quality.check_domain(df, "c", ["Single", "Married", "n/a"]))
    assert (r.actual, r.passed) == (1, False)
    assert one(quality.check_domain(df.where("c <> 'X' or c is null"), "c", ["Single"])).passed


def test_sum_reconciles_fails_on_repair_and_on_empty(spark):
    before = spark.createDataFrame([(0,), (5,)], "s int")
    after = spark.createDataFrame([(20,), (5,)], "s int")
    r = one(quality.check_sum_reconciles(before, after, "s"))
    assert (r.expected, r.actual, r.passed) == (5, 25, False)
    empty = spark.createDataFrame([], "s int")
    r = one(quality.check_sum_reconciles(empty, empty, "s"))
    assert (r.expected, r.actual, r.passed) == (None, None, False)
    assert one(quality.check_sum_reconciles(before, before, "s")).passed


def test_sum_is_64_bit(spark):
    big = spark.createDataFrame([(2_000_000_000,), (2_000_000_000,)], "s int")
    assert one(quality.check_sum_reconciles(big, big, "s")).expected == 4_000_000_000


def test_seven_assertions_all_run(spark):
    # Made-up rows: one customer repeated, one sale whose amount gets repaired.
    cust = spark.createDataFrame(
        [(1, "K", "a", "b", "S", "F", dt.date(2020, 1, 1)), (1, "K", "a", "b", "S", "F", dt.date(2021, 1, 1)),
         (None, "K", "a", "b", "S", "F", None)], BRONZE["crm_customer_info"])
    sales = spark.createDataFrame([("SO1", "P", 1, 20200101, 20200101, 20200101, 0, 2, 5)], BRONZE["crm_sales_details"])
    loc = spark.createDataFrame([("CU-1", "DE")], BRONZE["erp_customer_location_a101"])
    layers = Layers(spark, bronze={"crm_customer_info": cust, "crm_sales_details": sales,
                                   "erp_customer_location_a101": loc})
    report = {(r.check_name, r.table_name, r.column_name): r for r in silver_assertions(layers).collect()}
    assert len(report) == 7
    recon = report[("sum_reconciles", "crm_sales_details", "sls_sales")]
    assert (recon.expected, recon.actual, recon.passed) == (0, 10, False)
    assert all(r.passed for k, r in report.items() if k[0] != "sum_reconciles")


@pytest.mark.parametrize("folder", ["odd", "empty"])
def test_checks_while_writing_equal_checks_of_stored_tables(spark, odd, scratch_dir, folder):
    bronze = {t: read_table(spark, odd, t, BRONZE[t]).where(F.lit(folder == "odd")) for t in BRONZE}
    wh = Warehouse(spark, scratch_dir)
    written = write_silver(Layers(spark, bronze=bronze), wh)
    stored = Layers(spark, bronze=bronze, silver={n: spark.read.parquet(written[n]) for n in SILVER_OF.values()})
    taken = wh.read("audit", "quality_checks")
    assert taken.count() == 7
    assert sorted(map(repr, taken.collect())) == sorted(map(repr, silver_assertions(stored).select(*taken.columns).collect()))


def test_strict_mode_raises(spark):
    report = spark.createDataFrame([("c", "t", "x", 1, 2, False)], "check_name string, table_name string, column_name string, expected bigint, actual bigint, passed boolean")
    try:
        quality.raise_on_failure(report)
    except quality.QualityCheckFailed as e:
        assert "check_name" in str(e)
    else:
        raise AssertionError("expected a failure")
