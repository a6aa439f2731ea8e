"""Join of dated rows with the versions that were valid on their dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.operators.joins import bounded_broadcast

MANY_VERSIONS = 200
"""Versions of one key above which :func:`join_valid_on` cuts its dates into blocks."""

BLOCK_DAYS = 32


def join_valid_on(
    df: DataFrame,
    versions: DataFrame,
    on: tuple[str, str],
    date: str,
    valid: tuple[str, str],
    many_versions: int = MANY_VERSIONS,
    block_days: int = BLOCK_DAYS,
) -> DataFrame:
    """Add to every row of ``df`` the columns of the versions valid on its ``date``.

    ``on`` names the key in ``df`` and in ``versions``, ``valid`` the first and the last
    day of a version's range, both included.  A range without a last day is open; a null
    key, date or first day never matches.  Several valid versions repeat the row, none
    leaves null columns.  The key and range columns of ``versions`` are not returned; its
    other columns must not have the names of columns in ``df``.

    A plain join on the key compares a row with all versions of its key, and gathers them
    in one task.  Keys with more than ``many_versions`` versions are therefore joined on
    the key and a block of ``block_days`` days: a row lies in one block, a version in each
    block that its range touches within the dates of ``df``.  This spreads one key over
    as many tasks as it has blocks.
    """
    key, version_key = on
    first, last = valid
    kept = [c for c in versions.columns if c not in (version_key, first, last)]
    ranges = versions.where(F.col(version_key).isNotNull() & F.col(first).isNotNull()).select(
        F.col(version_key).alias("_tw_key"), F.col(first).cast("date").alias("_tw_first"),
        F.col(last).cast("date").alias("_tw_last"), *kept)
    many = ranges.groupBy("_tw_key").count().where(F.col("count") > many_versions).select(F.col("_tw_key").alias("_tw_many"))
    day = F.col(date).cast("date")
    in_range = (day >= F.col("_tw_first")) & (F.col("_tw_last").isNull() | (day <= F.col("_tw_last")))
    if many.isEmpty():
        return df.join(bounded_broadcast(ranges), (F.col(key) == F.col("_tw_key")) & in_range, "left").select(*df.columns, *kept)

    def block(of):
        return F.floor(F.unix_date(of) / block_days).cast("int")

    # One key in ``many_versions`` versions at most.
    many = bounded_broadcast(many)
    dates = df.join(many, F.col(key) == F.col("_tw_many"), "left_semi").agg(F.min(day), F.max(day)).first()
    # Both functions skip nulls, so an open range ends with the last date.
    start = F.greatest("_tw_first", F.lit(dates[0]).cast("date"))
    end = F.least("_tw_last", F.lit(dates[1]).cast("date"))
    blocks = F.when(F.col("_tw_many").isNull(), F.array(F.lit(0))).when(start <= end, F.sequence(block(start), block(end)))
    cut = ranges.join(many, F.col("_tw_key") == F.col("_tw_many"), "left").select(
        "_tw_key", "_tw_first", "_tw_last", *kept, F.explode(blocks).alias("_tw_block"))
    placed = df.join(many, F.col(key) == F.col("_tw_many"), "left").withColumn(
        "_tw_at", F.when(F.col("_tw_many").isNull(), 0).otherwise(block(day)))
    same = (F.col(key) == F.col("_tw_key")) & (F.col("_tw_at") == F.col("_tw_block"))
    return placed.join(bounded_broadcast(cut), same & in_range, "left").select(*df.columns, *kept)
