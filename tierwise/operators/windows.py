"""Per-key window operators: latest record and validity ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "_tw_rank"


def _orders(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in cols]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    tie_break: Sequence[Column | str] = (),
) -> DataFrame:
    """Keep one row per key: the first in ``order_by`` then ``tie_break`` order.

    Written as ``row_number() = 1`` so that Spark plans a partial group limit
    before the shuffle: each map task forwards at most one row per key, so a
    key holding a large share of rows does not flood one reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*_orders(order_by), *_orders(tie_break))
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def close_validity(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end_out: str,
    tie_break: Sequence[Column | str] = (),
) -> DataFrame:
    """End each version the day before the next version of its key starts.

    Versions are ordered by ``start`` ascending, NULL first, then ``tie_break``.
    The last version, and one followed by a NULL start, stays open (NULL).
    Uses :func:`sequenced`, so a key with very many versions is spread over
    many tasks.
    """
    order = [F.col(start).asc_nulls_first(), *_orders(tie_break)]
    seq = sequenced(df, keys, order, lead_cols=[start])
    out = seq.withColumn(end_out, F.date_sub(F.col(f"next_{start}").cast("date"), 1))
    return out.drop("seq", "key_rows", f"next_{start}")


_PART = "_tw_part"
_LOCAL = "_tw_local"

WINDOW_GROUP_ROWS = 1_000_000
"""Largest key group that :func:`sequenced` hands to a plain window (one task)."""


def largest_group(df: DataFrame, keys: Sequence[str]) -> int:
    """Rows of the most frequent key (one partially aggregated pass)."""
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def _windowed(df, keys, order, lead_cols, lag_cols) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*_orders(order))
    return df.select(
        "*",
        F.row_number().over(w).alias("seq"),
        F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias("key_rows"),
        *[F.lead(c).over(w).alias(f"next_{c}") for c in lead_cols],
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in lag_cols],
    )


def sequenced(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    lead_cols: Sequence[str] = (),
    lag_cols: Sequence[str] = (),
    num_partitions: int | None = None,
    max_window_rows: int | None = WINDOW_GROUP_ROWS,
) -> DataFrame:
    """Per-key sequence figures without gathering a key in one task.

    Adds ``seq`` (1-based position within its key in ``order``), ``key_rows``
    (rows of the key), ``next_<c>`` for ``lead_cols`` and ``prev_<c>`` for
    ``lag_cols`` (NULL at the ends), exactly as ``row_number``, ``count``,
    ``lead`` and ``lag`` over ``Window.partitionBy(keys).orderBy(order)``.

    Rows are range-partitioned on (keys, order), so a key holding a large
    share of rows spans many partitions.  The window runs within each
    (key, partition) group; a summary with one row per group (first and last
    values, row count) carries the figures across group boundaries.  The
    summary has at most (keys + partitions) rows, and a key has at most one
    summary row per partition.

    When no key has more than ``max_window_rows`` rows (checked with one
    aggregation), a plain window computes the same figures with one shuffle.
    """
    if max_window_rows is not None and largest_group(df, keys) <= max_window_rows:
        return _windowed(df, keys, order, lead_cols, lag_cols)
    from tierwise.operators.joins import bounded_broadcast
    from tierwise.operators.keys import _LOCAL_BITS, _ROW, range_positions

    sort = [F.col(k).asc_nulls_first() for k in keys] + _orders(order)
    ranged = range_positions(df, sort, num_partitions).withColumns({
        _PART: F.shiftright(F.col(_ROW), _LOCAL_BITS),
        _LOCAL: F.col(_ROW).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
    }).drop(_ROW)
    group = [*keys, _PART]
    w = Window.partitionBy(*group).orderBy(_LOCAL)
    inner = ranged.withColumns({
        "_tw_lseq": F.row_number().over(w),
        "_tw_glast": F.lead(F.lit(1)).over(w).isNull(),
        **{f"_tw_ln_{c}": F.lead(c).over(w) for c in lead_cols},
        **{f"_tw_lp_{c}": F.lag(c).over(w) for c in lag_cols},
    })
    summary = ranged.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_tw_n"),
        *[F.min_by(c, _LOCAL).alias(f"_tw_first_{c}") for c in lead_cols],
        *[F.max_by(c, _LOCAL).alias(f"_tw_last_{c}") for c in lag_cols],
    )
    by_key = Window.partitionBy(*keys).orderBy(_PART)
    earlier = by_key.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *[F.col(k).alias(f"_tw_k_{k}") for k in keys], F.col(_PART).alias("_tw_sp"),
        F.coalesce(F.sum("_tw_n").over(earlier), F.lit(0)).alias("_tw_offset"),
        F.sum("_tw_n").over(Window.partitionBy(*keys)).alias("key_rows"),
        *[F.lead(f"_tw_first_{c}").over(by_key).alias(f"_tw_nf_{c}") for c in lead_cols],
        *[F.lag(f"_tw_last_{c}").over(by_key).alias(f"_tw_pl_{c}") for c in lag_cols],
    )
    summary = bounded_broadcast(summary)
    cond = None
    for k in [*keys]:
        c = inner[k].eqNullSafe(summary[f"_tw_k_{k}"])
        cond = c if cond is None else cond & c
    cond = cond & (inner[_PART] == summary["_tw_sp"])
    joined = inner.join(summary, cond, "inner")
    first_in_group = F.col("_tw_lseq") == 1
    out = joined.withColumns({
        "seq": (F.col("_tw_offset") + F.col("_tw_lseq")).cast("int"),
        "key_rows": F.col("key_rows").cast("bigint"),
        **{f"next_{c}": F.when(F.col("_tw_glast"), F.col(f"_tw_nf_{c}")).otherwise(F.col(f"_tw_ln_{c}"))
           for c in lead_cols},
        **{f"prev_{c}": F.when(first_in_group, F.col(f"_tw_pl_{c}")).otherwise(F.col(f"_tw_lp_{c}"))
           for c in lag_cols},
    })
    extra = ["seq", "key_rows", *[f"next_{c}" for c in lead_cols], *[f"prev_{c}" for c in lag_cols]]
    return out.select(*df.columns, *extra)
