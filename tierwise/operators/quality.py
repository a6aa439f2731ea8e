"""Data-quality assertions.

Each assertion compares an expected and an actual figure.  Figures are
aggregate expressions over a table; :func:`measure_report` evaluates all the
figures of one table in a single aggregation, so a set of checks reads each
table once however many checks it feeds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tierwise.operators.aggregates import total


@dataclass(frozen=True)
class Figure:
    """One report cell: the row it belongs to (``keys``), its column (``side``)
    and the aggregate expression that computes it."""

    keys: tuple[str, ...]
    side: str
    expr: Column


def measure_report(
    figures: Sequence[tuple[DataFrame, Sequence[Figure]]],
    key_names: Sequence[str],
    sides: Sequence[str],
) -> DataFrame:
    """Evaluate every table's figures in one aggregation and pivot them into rows.

    Returns one row per distinct ``keys`` tuple with one BIGINT column per side.
    """
    parts = []
    for df, figs in figures:
        agg = df.agg(*[f.expr.cast("bigint").alias(f"_f{i}") for i, f in enumerate(figs)])
        cells = F.array(
            *[
                F.struct(
                    *[F.lit(v).alias(n) for v, n in zip(f.keys, key_names)],
                    F.lit(f.side).alias("_side"),
                    F.col(f"_f{i}").alias("_value"),
                )
                for i, f in enumerate(figs)
            ]
        )
        parts.append(agg.select(F.explode(cells).alias("_c")).select("_c.*"))
    cells = reduce(DataFrame.unionByName, parts)
    return cells.groupBy(*key_names).agg(
        *[F.max(F.when(F.col("_side") == s, F.col("_value"))).alias(s) for s in sides]
    )


def observe_figures(df: DataFrame, figures: Sequence[Figure]) -> tuple[DataFrame, Observation]:
    """``df`` with ``figures`` taken from its rows while an action reads them."""
    taken = Observation()
    return df.observe(taken, *[f.expr.cast("bigint").alias(f"_f{i}") for i, f in enumerate(figures)]), taken


def observed_report(
    spark: SparkSession,
    observed: Sequence[tuple[Observation, Sequence[Figure]]],
    key_names: Sequence[str],
    sides: Sequence[str],
) -> DataFrame:
    """The report of :func:`measure_report` from observed figures, once the actions that take them are done."""
    cells: dict[tuple[str, ...], dict[str, int | None]] = {}
    for taken, figures in observed:
        for i, f in enumerate(figures):
            cells.setdefault(f.keys, {})[f.side] = taken.get[f"_f{i}"]
    schema = ", ".join([f"{n} string" for n in key_names] + [f"{s} bigint" for s in sides])
    return spark.createDataFrame([(*keys, *map(values.get, sides)) for keys, values in cells.items()], schema)


def equal_or_false(a: str, b: str) -> Column:
    """True only when both figures are non-NULL and equal."""
    return F.coalesce(F.col(a) == F.col(b), F.lit(False))


def null_count(col: str) -> Column:
    return F.count_if(F.col(col).isNull())


def outside_domain(col: str, allowed: Sequence[str]) -> Column:
    """Rows whose value is not NULL and not in ``allowed``, compared exactly."""
    c = F.col(col)
    return F.count_if(c.isNotNull() & ~c.isin(list(allowed)))


def _one(check: str, table: str, column: str, parts, strict_sides=("expected", "actual")) -> DataFrame:
    report = measure_report(parts, ["check_name", "table_name", "column_name"], strict_sides)
    return report.withColumn("passed", equal_or_false("expected", "actual"))


def check_row_parity(before: DataFrame, after: DataFrame, table: str = "table") -> DataFrame:
    """Row counts before and after a load must match; one report row."""
    keys = ("row_parity", table, "*")
    return _one(*keys, [
        (before, [Figure(keys, "expected", F.count(F.lit(1)))]),
        (after, [Figure(keys, "actual", F.count(F.lit(1)))]),
    ])


def check_not_null(df: DataFrame, col: str, table: str = "table") -> DataFrame:
    """A key column must hold no NULL; one report row."""
    keys = ("not_null", table, col)
    return _one(*keys, [(df, [Figure(keys, "expected", F.lit(0)), Figure(keys, "actual", null_count(col))])])


def check_domain(df: DataFrame, col: str, allowed: Sequence[str], table: str = "table") -> DataFrame:
    """Non-NULL values must lie in ``allowed``; one report row."""
    keys = ("domain", table, col)
    return _one(*keys, [(df, [Figure(keys, "expected", F.lit(0)), Figure(keys, "actual", outside_domain(col, allowed))])])


def check_sum_reconciles(before: DataFrame, after: DataFrame, col: str, table: str = "table") -> DataFrame:
    """64-bit totals of a measure must be equal before and after; NULL totals fail."""
    keys = ("sum_reconciles", table, col)
    return _one(*keys, [
        (before, [Figure(keys, "expected", total(col))]),
        (after, [Figure(keys, "actual", total(col))]),
    ])


class QualityCheckFailed(AssertionError):
    """Raised in strict mode when a check fails."""


def raise_on_failure(report: DataFrame, passed: str = "passed") -> None:
    """Raise :class:`QualityCheckFailed` listing the failed rows of a report."""
    failed = report.where(~F.col(passed)).collect()
    if failed:
        raise QualityCheckFailed("failed checks: " + "; ".join(str(r.asDict()) for r in failed))
