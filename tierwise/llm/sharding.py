"""Sharding by a k-d tree over metadata.

The tree splits all rows again and again: each node at the weighted median of
its widest metadata dimension, so that both sides get their share of the bytes,
until every leaf holds about the target size.  One level takes a few
aggregations for all of its nodes together; no node's rows are ever gathered.

Rows of a group (equal texts) share a leaf.  Heavy groups would make leaves uneven, so
they are placed first, each whole, and the tree fills the room that they leave.  Only a
group larger than a leaf is dealt out, in small pieces.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierwise.operators.keys import surrogate_key
from tierwise.session import shared_dir

_BINS = 4096
HEAVY_SHARE = 0.02
"""Part of a leaf's size from which a group is placed before the tree is grown."""


def place_whole(weights: list[int], size: float, leaves: int) -> tuple[list[int], list[float]]:
    """A leaf for each weight, heaviest first into the emptiest leaf, and the room then left in each leaf."""
    room = [size] * leaves
    chosen = [0] * len(weights)
    for i in sorted(range(len(weights)), key=lambda i: -weights[i]):
        chosen[i] = max(range(leaves), key=room.__getitem__)
        room[chosen[i]] -= weights[i]
    return chosen, [max(0.0, x) for x in room]


def _split_points(points: DataFrame, dims: list[str], weight: str, nodes: dict[int, int], room: list[float]) -> list[tuple[int, str, float]]:
    """For each node (its first leaf -> its leaves): the widest dimension and where to split it."""
    w = F.col(weight)
    sums = points.groupBy("leaf").agg(
        F.sum(w).alias("w"),
        *[F.sum(w * F.col(d)).alias(f"m_{d}") for d in dims],
        *[F.sum(w * F.col(d) * F.col(d)).alias(f"s_{d}") for d in dims],
    )
    splits = {}
    for r in sums.where(F.col("leaf").isin([n for n, k in nodes.items() if k > 1])).collect():
        spread = {d: r[f"s_{d}"] / r["w"] - (r[f"m_{d}"] / r["w"]) ** 2 for d in dims}
        first, size = r["leaf"], nodes[r["leaf"]]
        whole = sum(room[first : first + size])
        share = sum(room[first : first + size // 2]) / whole if whole else 0.5
        splits[r["leaf"]] = (max(dims, key=spread.get), 0.0, 1.0, share * r["w"])
    for _ in range(2):  # a bin of a bin: one part in 16 million of the range
        if not splits:
            break
        pick = lambda i: F.coalesce(*[F.when(F.col("leaf") == n, F.lit(s[i])) for n, s in splits.items()])
        value = F.coalesce(*[F.when(F.col("leaf") == n, F.col(s[0])) for n, s in splits.items()])
        step = pick(2)
        inside = points.withColumn("bin", F.floor((value - pick(1)) / step * _BINS)).where(F.col("bin").between(0, _BINS - 1))
        bins = inside.groupBy("leaf", "bin").agg(F.sum(w).alias("w"))
        upto = bins.withColumn("upto", F.sum("w").over(Window.partitionBy("leaf").orderBy("bin")))
        reached = upto.where(F.col("upto") >= pick(3)).groupBy("leaf").agg(F.min_by(F.struct("bin", "upto", "w"), "bin").alias("b"))
        for r in reached.collect():
            dim, low, size, wanted = splits[r["leaf"]]
            b = r["b"]
            splits[r["leaf"]] = (dim, low + b["bin"] * size / _BINS, size / _BINS, wanted - (b["upto"] - b["w"]))
    return [(node, dim, low + size) for node, (dim, low, size, _) in splits.items()]


def kd_leaves(points: DataFrame, dims: list[str], weight: str, room: list[float]) -> DataFrame:
    """``points`` with column ``leaf``; leaf i gets weight in proportion to ``room[i]``.

    ``dims`` are doubles from 0 to below 1.  ``points`` should be stored, as
    each level of the tree reads it three times."""
    splits: dict[tuple[int, int], tuple[str, float]] = {}

    def leaf(first: int, size: int) -> Column:
        if (first, size) not in splits:
            return F.lit(first)
        dim, value = splits[first, size]
        return F.when(F.col(dim) < value, leaf(first, size // 2)).otherwise(leaf(first + size // 2, size - size // 2))

    leaves = len(room)
    nodes = {0: leaves}
    while max(nodes.values()) > 1:
        for node, dim, value in _split_points(points.withColumn("leaf", leaf(0, leaves)), dims, weight, nodes, room):
            splits[node, nodes[node]] = dim, value
        nodes = {n: k for first, size in nodes.items() for n, k in ((first, size // 2), (first + size // 2, size - size // 2)) if k}
    return points.withColumn("leaf", leaf(0, leaves))


def _place(category: Column, jitter: Column) -> Column:
    """A category's slot among 64, spread over the slot's width."""
    return (F.crc32(F.coalesce(category, F.lit(""))) % 64 + jitter) / 64


def shard_documents(spark: SparkSession, root: str, shards: int = 16) -> DataFrame:
    """Deal all documents into shards of near equal bytes, near in size, source and language.

    A document weighs its UTF-8 bytes plus one; null text has none."""
    shared_dir(spark)
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", "source", "lang",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("group"),
    ).checkpoint()
    total = docs.agg(F.sum("size")).first()[0] or 0
    groups = docs.groupBy("group", "size").agg(F.sum("size").alias("bytes"))
    # At most shards / HEAVY_SHARE groups can be this heavy, so their sums fit the driver and a broadcast.
    heavy = groups.where(F.col("bytes") > HEAVY_SHARE * total / shards).orderBy("bytes", "group").collect()
    fitting = [g for g in heavy if g["bytes"] <= total / shards]
    chosen, room = place_whole([g["bytes"] for g in fitting], total / shards, shards)
    fixed = [{"group": g["group"], "size": g["size"], "fixed": shard} for g, shard in zip(fitting, chosen, strict=True)]
    fixed += [{"group": g["group"], "size": g["size"], "fixed": None} for g in heavy if g["bytes"] > total / shards]
    rows = F.from_json(F.lit(json.dumps(fixed)), "array<struct<group:long,size:long,fixed:int>>")
    known = spark.range(1).select(F.inline(rows)).withColumn("heavy", F.lit(True))
    docs = docs.join(F.broadcast(known), ["group", "size"], "left").withColumn(
        "piece", F.when(F.col("heavy") & F.col("fixed").isNull(), F.xxhash64("doc_id")).otherwise(0)
    ).drop("heavy")
    jitter = F.pmod(F.xxhash64("group", "piece"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    points = docs.where("fixed is null").groupBy("group", "size", "piece").agg(
        F.sum("size").alias("bytes"), F.min("source").alias("source"), F.min("lang").alias("lang")
    ).select(
        "group", "size", "piece", "bytes",
        F.least(F.log2("size") / 40 + jitter / 1e4, F.lit(0.999999)).alias("length"),
        _place(F.col("source"), jitter).alias("origin"),
        _place(F.col("lang"), jitter).alias("language"),
    ).checkpoint()
    placed = kd_leaves(points, ["length", "origin", "language"], "bytes", room)
    dealt = docs.join(placed.select("group", "size", "piece", "leaf"), ["group", "size", "piece"], "left")
    dealt = dealt.select("doc_id", "size", "text_crc32", F.coalesce("fixed", "leaf").alias("shard"))
    numbered = surrogate_key(dealt, ["shard", "doc_id"], "row", tie_break_all=False)
    counts = numbered.groupBy("shard").agg((F.min("row")).alias("first"))
    return numbered.join(F.broadcast(counts), "shard").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("row") - F.col("first")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
