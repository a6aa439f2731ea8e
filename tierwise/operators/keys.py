"""Dense surrogate keys computed across the cluster."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwise.session import shared_dir

_ROW = "_tw_row"
_PART = "_tw_part"
_OFFSET = "_tw_offset"
_SALT = "_tw_salt"
_LOCAL_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33

_UNORDERABLE = (T.MapType, T.VariantType) if hasattr(T, "VariantType") else (T.MapType,)


def _order_cols(df: DataFrame, order_by: Sequence[Column | str], tie_break_all: bool) -> list[Column]:
    orders = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]
    if tie_break_all:
        named = {c for c in order_by if isinstance(c, str)}
        for field in df.schema.fields:
            if field.name not in named and not isinstance(field.dataType, _UNORDERABLE):
                orders.append(F.col(field.name).asc_nulls_first())
    return orders


def range_positions(df: DataFrame, orders: list[Column], num_partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned and sorted on ``orders``, with column ``_tw_row``
    holding (partition index << 33) + position within the partition.

    The result is checkpointed to the shared folder, so the sampled range
    bounds and the positions are fixed once and survive lost executors."""
    spark = df.sparkSession
    shared_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted = orders + [F.col(_SALT).asc()]
    return (
        df.withColumn(_SALT, F.rand(17))
        .repartitionByRange(n, *salted)
        .sortWithinPartitions(*salted)
        .withColumn(_ROW, F.monotonically_increasing_id())
        .drop(_SALT)
        .checkpoint(eager=True)
    )


def surrogate_key(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "surrogate_key",
    num_partitions: int | None = None,
    tie_break_all: bool = True,
) -> DataFrame:
    """Number all rows 1..N (64-bit, no gaps, no repeats) in the given order.

    Column names sort ascending with NULL first; pass ``Column`` sort orders for
    anything else.  With ``tie_break_all`` the remaining columns break ties, so
    equal numbers can only go to identical rows.

    A global ``row_number()`` window would move every row into one task.  Here
    rows are range-partitioned on the sort order (plus a random salt, so that a
    run of identical rows can straddle partitions), sorted within partitions,
    and given partition-local positions.  The range-partitioned rows are
    checkpointed, which pins the sampled bounds and positions against
    recomputation after a lost executor.  Per-partition counts (one row per
    partition, so their broadcast is bounded by the partition count) give each
    partition its offset.
    """
    ranged = range_positions(df, _order_cols(df, order_by, tie_break_all), num_partitions)
    part = F.shiftright(F.col(_ROW), _LOCAL_BITS)
    local = F.col(_ROW).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = ranged.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("_tw_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("_tw_n").over(before), F.lit(0)).alias(_OFFSET))
    numbered = ranged.join(F.broadcast(offsets), part == F.col(_PART), "inner")
    key = (F.col(_OFFSET) + local + F.lit(1)).cast("bigint").alias(name)
    return numbered.select(key, *[F.col(c) for c in df.columns])
