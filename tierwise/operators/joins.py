"""Left-outer enrichment joins, surrogate-key lookups and orphan detection."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.functions import fold_key

LOOKUP_ROW_LIMIT = 2_000_000
"""Most rows :func:`bounded_broadcast` ships to every task."""

LOOKUP_BYTE_LIMIT = 128 * 1024 * 1024
"""Most data bytes :func:`bounded_broadcast` ships to every task."""

_FIXED_WIDTH = {
    "boolean": 1, "byte": 1, "short": 2, "integer": 4, "date": 4, "float": 4,
    "long": 8, "double": 8, "timestamp": 8, "timestamp_ntz": 8,
}


def _data_bytes(df: DataFrame) -> Column:
    """Bytes of a row's values: UTF-8 length of text, fixed width otherwise."""
    size = F.lit(0)
    for f in df.schema.fields:
        name = f.dataType.typeName()
        if name == "string":
            size = size + F.coalesce(F.octet_length(F.col(f.name)), F.lit(0))
        elif name == "array":
            size = size + F.greatest(F.size(F.col(f.name)), F.lit(0)) * _FIXED_WIDTH.get(f.dataType.elementType.typeName(), 16)
        else:
            size = size + F.lit(_FIXED_WIDTH.get(name, 16))
    return size


def bounded_broadcast(df: DataFrame, max_rows: int = LOOKUP_ROW_LIMIT, max_bytes: int = LOOKUP_BYTE_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows and
    ``max_bytes`` bytes of data.

    One partially aggregated pass measures both, so only two numbers reach
    the driver.  A larger side is left to the planner, which may still broadcast
    it if its files are small (see :func:`shuffled`).
    """
    probe = df.agg(F.count(F.lit(1)).alias("n"), F.sum(_data_bytes(df)).alias("b")).first()
    if probe.n <= max_rows and (probe.b or 0) <= max_bytes:
        return F.broadcast(df)
    return df


def shuffled(lookup: DataFrame) -> DataFrame:
    """Have a lookup beyond the broadcast bound shuffled, each task hashing its part of it.

    Left to itself, Spark judges by the size of the files.  Those of regular keys are so
    small that it would ship millions of rows to every task."""
    return lookup.hint("shuffle_hash")


FREQUENT_SHARE = 0.005
"""Share of all rows from which :func:`join_lookup` spreads the rows of one key."""

SPREAD = 64
"""Parts that the rows of a frequent key are spread over."""


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: tuple[Column, Column], keyed: DataFrame | None = None,
    spread_by: Sequence[str] | None = None, max_rows: int = LOOKUP_ROW_LIMIT,
) -> DataFrame:
    """Left join of ``df`` with a lookup of any size; ``on`` has the key in ``df`` and in ``lookup``.

    A lookup within the broadcast bound is broadcast.  For a larger one the rows are shuffled by
    key, where all rows of a frequent key, and all without one, would meet in one task.  Those
    are spread by a hash of ``spread_by`` (columns of ``df``, all if not given), and the lookup
    rows of frequent keys are repeated for each part.  ``keyed`` has the same keys as ``df`` in
    about the same shares, where it takes less work to read."""
    left_key, right_key = on
    shipped = bounded_broadcast(lookup, max_rows)
    if shipped is not lookup:
        return df.join(shipped, left_key == right_key, "left")
    keys = (df if keyed is None else keyed).select(left_key.alias("_tw_key")).where(F.col("_tw_key").isNotNull())
    frequent = keys.freqItems(["_tw_key"], FREQUENT_SHARE).first()[0] or []
    part = F.pmod(F.xxhash64(*(spread_by or df.columns)), F.lit(SPREAD)).cast("int")
    parts = F.when(right_key.isin(frequent), F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    left = df.withColumn("_tw_part", F.when(left_key.isNull() | left_key.isin(frequent), part).otherwise(0))
    right = shuffled(lookup.withColumn("_tw_of_part", F.explode(parts)))
    same = (left_key == right_key) & (F.col("_tw_part") == F.col("_tw_of_part"))
    return left.join(right, same, "left").drop("_tw_part", "_tw_of_part")


def _key(c: Column, fold: bool) -> Column:
    return fold_key(c) if fold else c


HOT_KEY_ROWS = 1_000_000
"""Right-side rows per key above which :func:`enrich_left` joins that key apart."""


def enrich_left(
    df: DataFrame,
    lookup: DataFrame,
    left_on: str,
    right_on: str,
    cols: Sequence[str] | None = None,
    fold_keys: bool = False,
    hot_key_rows: int | None = None,
) -> DataFrame:
    """Add lookup attributes to every row; unmatched rows get NULL.

    Each matching lookup row adds a row, so duplicate lookup keys multiply
    rows.  With ``fold_keys`` the keys compare ignoring ASCII case and
    trailing spaces.

    With ``hot_key_rows``, a lookup within the broadcast bound is broadcast
    (a hot key then costs each probing task only its own matches).  In a
    larger lookup, keys holding more than ``hot_key_rows`` rows are found with
    one partial aggregation and joined apart: their few left rows are
    broadcast to the tasks holding the lookup rows, so one key's rows are
    spread over many tasks (adaptive execution can only split the left side
    of a left outer join).  Other keys join as usual.
    """
    cols = list(cols) if cols is not None else [c for c in lookup.columns if c != right_on]
    alias = "_tw_r_" + right_on
    right = lookup.select(F.col(right_on).alias(alias), *cols)
    if hot_key_rows is not None:
        shipped = bounded_broadcast(right)
        if shipped is not right:
            right = shipped
        else:
            split = _split_hot_keys(df, right, left_on, alias, fold_keys, hot_key_rows)
            if split is not None:
                return split
            right = shuffled(right)
    cond = _key(df[left_on], fold_keys) == _key(right[alias], fold_keys)
    return df.join(right, cond, "left").drop(alias)


def _split_hot_keys(df, right, left_on, alias, fold_keys, limit) -> DataFrame | None:
    hk = "_tw_hot_key"
    counts = right.groupBy(_key(F.col(alias), fold_keys).alias(hk)).count()
    hot = counts.where(F.col(hk).isNotNull() & (F.col("count") > limit)).select(hk)
    if hot.isEmpty():
        return None
    hot = bounded_broadcast(hot)
    lkey, rkey = _key(F.col(left_on), fold_keys), _key(F.col(alias), fold_keys)
    left_hot = df.join(hot, lkey == F.col(hk), "left_semi")
    left_cold = df.join(hot, lkey == F.col(hk), "left_anti")
    right_hot = right.join(hot, rkey == F.col(hk), "left_semi")
    right_cold = right.join(hot, rkey == F.col(hk), "left_anti")
    cold = left_cold.join(shuffled(right_cold), _key(left_cold[left_on], fold_keys) == _key(right_cold[alias], fold_keys), "left")
    # Every hot key has lookup rows, so the inner join loses no left row.
    warm = bounded_broadcast(left_hot)
    hot_rows = right_hot.join(warm, _key(right_hot[alias], fold_keys) == _key(warm[left_on], fold_keys), "inner")
    out_cols = df.columns + [c for c in right.columns if c != alias]
    return cold.select(*out_cols).unionByName(hot_rows.select(*out_cols))


@dataclass(frozen=True)
class Source:
    """One system's records to merge onto a master table by key."""

    df: DataFrame
    left_on: str
    right_on: str
    cols: Sequence[str]


def enrich_multi_source(
    master: DataFrame, sources: Sequence[Source], fold_keys: bool = False, hot_key_rows: int | None = HOT_KEY_ROWS
) -> DataFrame:
    """Merge several systems' records onto a master table with chained left
    joins; lookup keys above ``hot_key_rows`` rows are joined apart."""
    out = master
    for s in sources:
        out = enrich_left(out, s.df, s.left_on, s.right_on, s.cols, fold_keys, hot_key_rows)
    return out


@dataclass(frozen=True)
class KeyLookup:
    """A dimension whose surrogate key replaces a natural key on a fact."""

    dim: DataFrame
    fact_key: str
    dim_key: str
    surrogate: str
    fold_keys: bool = False
    broadcast_rows: int = LOOKUP_ROW_LIMIT


def lookup_surrogate_keys(fact: DataFrame, lookups: Sequence[KeyLookup], spread_by: Sequence[str] | None = None) -> DataFrame:
    """Swap natural keys for surrogate keys; unmatched facts stay with a NULL key.

    Only the two key columns of each dimension enter the join.  A dimension
    of at most ``broadcast_rows`` rows is broadcast, so the fact is not
    shuffled for it; for a larger one, frequent fact keys are spread over many
    tasks (see :func:`join_lookup`).  That hashes ``spread_by``, by default all columns of
    the fact, which are then shuffled even where the result doesn't need them.
    """
    out = fact
    for lk in lookups:
        alias = "_tw_nk_" + lk.surrogate
        right = lk.dim.select(F.col(lk.dim_key).alias(alias), F.col(lk.surrogate))
        on = (_key(fact[lk.fact_key], lk.fold_keys), _key(right[alias], lk.fold_keys))
        out = join_lookup(out, right, on, keyed=fact, spread_by=spread_by or fact.columns, max_rows=lk.broadcast_rows).drop(alias)
    return out


def find_orphans(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str | None = None) -> DataFrame:
    """Fact rows with no dimension match; NULL keys never match, so they are orphans."""
    dim_key = dim_key or fact_key
    right = dim.select(F.col(dim_key).alias("_tw_dk")).distinct()
    return fact.join(right, fact[fact_key] == right["_tw_dk"], "left_anti")
