"""The join with dated versions equals a plain join, however many versions a key has."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tierwise.operators.validity import join_valid_on

START = dt.date(2020, 1, 1)


def day(n):
    return None if n is None else START + dt.timedelta(days=n)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def tables(spark):
    # Product "hot" changes every third day, "odd" has gaps, overlaps, an empty range and nulls.
    versions = [("hot", day(3 * i), day(3 * i + 2) if i < 299 else None, i) for i in range(300)]
    versions += [("odd", *map(day, r), 1000 + i) for i, r in enumerate([(0, 10), (5, 40), (100, None), (60, 50), (None, 70), (100, None)])]
    versions += [(None, day(0), None, 2000), ("unsold", day(0), None, 2001)]
    sales = [(i, ("hot", "odd", "none", None)[i % 4 if i % 3 else 0], day((i * 37) % 1000 - 20) if i % 11 else None) for i in range(2000)]
    return (spark.createDataFrame(sales + sales[:50], "id int, product string, sold date"),
            spark.createDataFrame(versions, "number string, first date, last date, version int"))


def joined(tables, **options):
    return join_valid_on(*tables, ("product", "number"), "sold", ("first", "last"), **options)


@pytest.mark.parametrize("many, days", [(4, 32), (4, 1), (200, 7), (1000, 32), (0, 365)])
def test_equals_a_plain_join(tables, many, days):
    sales, versions = tables
    plain = sales.join(versions, F.expr("product = number and sold >= first and (last is null or sold <= last)"), "left")
    assert rows(joined(tables, many_versions=many, block_days=days)) == rows(plain.select("id", "product", "sold", "version"))


def test_one_product_is_spread_over_many_tasks(spark, tables, monkeypatch):
    """With versions too many to broadcast, rows of one product are shuffled by date too."""
    monkeypatch.setattr("tierwise.operators.validity.bounded_broadcast", lambda df: df.hint("merge"))
    hot = tables[0].where("product = 'hot'"), tables[1]
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert joined(hot).select(F.spark_partition_id()).distinct().count() == 4
        assert joined(hot, many_versions=1000).select(F.spark_partition_id()).distinct().count() == 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_empty_tables(tables):
    sales, versions = tables
    assert joined((sales.limit(0), versions)).count() == 0
    assert joined((sales, versions.limit(0))).where("version is null").count() == sales.count()
