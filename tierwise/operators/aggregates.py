"""Whole-table aggregates used by the checks and audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``row_count``: all rows, 0 when empty."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def total(col: str) -> Column:
    """64-bit sum skipping NULL; NULL when there is no non-NULL value."""
    return F.sum(F.col(col).cast("bigint"))


def measure_total(df: DataFrame, col: str) -> DataFrame:
    """One row, ``total``: the 64-bit sum of a column."""
    return df.agg(total(col).alias("total"))


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "row_count") -> DataFrame:
    """Key values occurring in more than one row, with their counts (NULL is a value)."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_col))
        .where(F.col(count_col) > 1)
    )


def distinct_combinations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct value tuples; NULL counts as a value."""
    return df.select(*cols).distinct()


def sorted_report(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sort ascending on several columns, NULL first."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols])
