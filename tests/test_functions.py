import datetime as dt

import pytest
from pyspark.sql import functions as F

from tierwise import functions as tf
from tierwise.schemas import COUNTRY_CODES, CRM_GENDER_CODES, ERP_GENDER_CODES
from tierwise.operators.cleanse import prefer_source

# (sales, quantity, price) -> (sales out, price out)
REPAIRS = [
    (20, 2, 10, 20, 10),
    (None, 2, 10, 20, 10),
    (0, 2, 10, 20, 10),
    (-20, 2, 10, -20, 10),
    (99, 2, 10, 99, 10),
    (7, 2, None, 7, 3),
    (-7, 2, 0, -7, -3),
    (30, 2, -10, 30, 15),
    (0, 2, -10, 20, 0),
    (None, 2, -10, 20, None),
    (20, 0, None, 20, None),
    (0, 2, None, None, 0),
    (None, 2, None, None, None),
    (5, None, None, 5, None),
]


def test_sales_repair_truth_table(spark):
    df = spark.createDataFrame([r[:3] for r in REPAIRS], "s int, q int, p int")
    got = df.select(
        tf.repaired_sales("s", "q", "p").alias("s2"), tf.repaired_price("s", "q", "p").alias("p2")
    ).collect()
    assert [(r.s2, r.p2) for r in got] == [(r[3], r[4]) for r in REPAIRS]
    assert dict(df.select(tf.repaired_price("s", "q", "p").alias("x")).dtypes)["x"] == "int"


def test_int_dates(spark):
    values = [20240229, 0, 5489, 202401011, None, 20230229, 20231345, -1234567, 19991231]
    df = spark.createDataFrame([(v,) for v in values], "d int")
    got = [r.x for r in df.select(tf.int_to_date("d").alias("x")).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None, None, None, dt.date(1999, 12, 31)]


def test_int_dates_can_raise(spark):
    df = spark.createDataFrame([(20231345,)], "d int")
    with pytest.raises(Exception):
        df.select(tf.int_to_date("d", on_invalid="error")).collect()


def test_key_split(spark):
    df = spark.createDataFrame([("AB-CD-XY-1",), ("AB-C",), (None,), ("CO-RF-FR-R92B-58",)], "k string")
    got = df.select(tf.key_category("k").alias("c"), tf.key_suffix("k").alias("s")).collect()
    assert [(r.c, r.s) for r in got] == [("AB_CD", "XY-1"), ("AB_C", ""), (None, None), ("CO_RF", "FR-R92B-58")]


def test_strip_chars_and_prefix(spark):
    assert spark.range(1).select(tf.strip_chars(F.lit("CU-00-1"))).first()[0] == "CU001"
    values = ["NASCU1", "nasCU1", "NASNAS1", "NAS", "XNAS1", "NasCU1 ", None]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r.x for r in df.select(tf.strip_prefix("c").alias("x")).collect()]
    assert got == ["CU1", "CU1", "NAS1", "", "XNAS1", "CU1 ", None]


def test_gender_codes(spark):
    crm = spark.createDataFrame([(" f ",), ("FEMALE",), ("",), (None,), ("m",)], "g string")
    assert [r.x for r in crm.select(tf.decode("g", CRM_GENDER_CODES).alias("x")).collect()] == [
        "Female", "n/a", "n/a", "n/a", "Male"]
    erp = spark.createDataFrame([(" female ",), ("F",), ("x",), (None,), ("MALE",), ("Male",)], "g string")
    assert [r.x for r in erp.select(tf.decode("g", ERP_GENDER_CODES).alias("x")).collect()] == [
        "Female", "Female", "n/a", "n/a", "Male", "Male"]


def test_codes_fold_ascii_only(spark):
    # A long s upper-cases to S under full Unicode rules; codes must not match it.
    df = spark.createDataFrame([("ſ",)], "g string")
    assert df.select(tf.decode("g", {"S": "Single"}).alias("x")).first().x == "n/a"


def test_country_codes(spark):
    values = ["DE", "de", "USA ", "   ", None, " France", "UK", "Österreich", "us"]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r.x for r in df.select(tf.decode_passthrough("c", COUNTRY_CODES).alias("x")).collect()]
    assert got == ["Germany", "Germany", "United States", "n/a", "n/a", "France", "UK", "Österreich", "United States"]


def test_prefer_source(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), (None, "Female"), ("n/a", None)], "a string, b string")
    got = [r.x for r in prefer_source(df, "x", ["a", "b"]).collect()]
    assert got == ["Male", "Female", "Female", "n/a"]


def test_null_after(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 1),), (dt.date(1900, 1, 1),), (dt.date(2025, 1, 2),)], "d date")
    got = [r.x for r in df.select(tf.null_after("d", dt.date(2025, 1, 1)).alias("x")).collect()]
    assert got == [dt.date(2025, 1, 1), dt.date(1900, 1, 1), None]


def test_trim_keeps_tabs_and_fold_key(spark):
    df = spark.createDataFrame([("  a\t ",)], "s string")
    assert df.select(tf.trim_spaces("s")).first()[0] == "a\t"
    df = spark.createDataFrame([("cu01  ",), ("éa",)], "s string")
    assert [r[0] for r in df.select(tf.fold_key("s")).collect()] == ["CU01", "éA"]


def test_load_stamp_ignores_session_time_zone(spark):
    from tierwise.operators.cleanse import audit_stamp

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = audit_stamp(spark.range(1), dt.datetime(2025, 1, 1)).first().dwh_create_date
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == dt.datetime(2025, 1, 1)
