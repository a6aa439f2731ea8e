"""Comparing the members of candidate buckets, without gathering a large bucket.

Similarity joins put rows into buckets so that similar rows share one.  Large
buckets are cut into blocks, and each pair of blocks is a task's work, so a
bucket of any size is compared whole.  A pair that shares several buckets counts
only in the first of them.  Links are returned as a count and a spanning edge
for each row, never as a list of pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Compare = Callable[[pa.Table, np.ndarray], np.ndarray]
"""Takes a group's rows and a matrix of the pairs to look at; returns those that are linked."""


def distinct_buckets(members: DataFrame) -> DataFrame:
    """``members`` (``bucket``, ``id``) of buckets with at least two rows, one of each set of equal buckets, and the bucket's size ``n``."""
    sizes = members.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64("id", F.lit(7))).alias("y"),
    ).where("n > 1")
    kept = sizes.groupBy("n", "x", "y").agg(F.min("bucket").alias("bucket")).select("bucket", "n")
    return members.join(kept, "bucket")


def tiles(members: DataFrame, block: int) -> DataFrame:
    """Rows of ``members`` for every pair of blocks of their bucket: adds ``tile`` and the row's own block ``side``."""
    blocks = F.ceil(F.col("n") / block)
    own = F.pmod(F.xxhash64("id", "bucket"), blocks)
    spread = members.withColumn("side", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    tile = F.xxhash64("bucket", F.least("side", "other"), F.greatest("side", "other"))
    return spread.withColumn("tile", tile).drop("other")


def by_tile(rows: DataFrame) -> DataFrame:
    """Rows of a tile together and in sequence, for :func:`groups`."""
    return rows.repartition("tile").sortWithinPartitions("tile")


def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each tile, from batches in order of ``tile``."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        tile = batch.column("tile").to_numpy()
        cuts = [0, *(np.flatnonzero(tile[1:] != tile[:-1]) + 1), len(tile)]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            if waiting and waiting[0].column("tile")[0].as_py() != tile[start]:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(start, end - start))
    if waiting:
        yield pa.Table.from_batches(waiting)


def pairs_across(side: np.ndarray) -> np.ndarray:
    """Pairs that a tile has to look at: between its two blocks, or all within its only one."""
    different = side[:, None] != side[None, :]
    return different if different.any() else ~np.eye(len(side), dtype=bool)


def _met_before(table: pa.Table) -> np.ndarray:
    """Pairs that also share a bucket smaller than this one."""
    lists = table.column("buckets").combine_chunks()
    flat, rows = lists.flatten().to_numpy(), np.repeat(np.arange(len(table)), np.diff(lists.offsets.to_numpy()))
    earlier = flat < table.column("bucket")[0].as_py()
    flat, rows = flat[earlier], rows[earlier]
    order = np.argsort(flat, kind="stable")
    flat, rows = flat[order], rows[order]
    met = np.zeros((len(table), len(table)), bool)
    for own in np.split(rows, np.flatnonzero(flat[1:] != flat[:-1]) + 1):
        if len(own) > 1:
            met[np.ix_(own, own)] = True
    return met


def linked(compare: Compare) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow`` after :func:`by_tile`: per row and tile the weight of newly linked rows and the
    smallest id that links in the tile reach.  Rows have ``id``, ``bucket``, ``buckets`` (all of the id), ``side``, ``weight``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches):
            ids, weight = table.column("id").to_numpy(), table.column("weight").to_numpy()
            links = compare(table, pairs_across(table.column("side").to_numpy()) & ~_met_before(table))
            reach = ids.copy()
            while True:
                nearest = np.where(links, reach[None, :], np.iinfo(np.int64).max).min(axis=1)
                if (nearest >= reach).all():
                    break
                reach = np.minimum(reach, nearest)
            some = links.any(axis=1)
            yield pa.RecordBatch.from_pydict({"id": ids[some], "n_links": (links @ weight)[some], "peer": reach[some]})

    return run


LINKS = "id long, n_links long, peer long"


def components(edges: DataFrame) -> DataFrame:
    """The smallest ``id`` that each node of ``edges`` (``id``, ``peer``) can reach, as ``component``.

    Alternates two steps until nothing changes: tie a node's larger neighbours
    to its smallest one, then its smaller ones.  Each step is a join and an
    aggregation, and each round is stored in the shared folder."""
    now = edges.where("id != peer").select(F.greatest("id", "peer").alias("id"), F.least("id", "peer").alias("peer")).distinct().checkpoint()
    before = None
    while (state := now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("id", "peer"))).first()) != before:
        before = state
        both = now.union(now.select(F.col("peer").alias("id"), F.col("id").alias("peer")))
        least = both.groupBy("id").agg(F.min("peer").alias("least"))
        up = both.join(least, "id").where("peer > id").select(F.col("peer").alias("id"), F.least("id", "least").alias("peer")).distinct()
        least = up.groupBy("id").agg(F.min("peer").alias("least"))
        down = up.join(least, "id").select(F.explode(F.array(F.struct("id", F.col("least").alias("peer")), F.struct(F.col("peer").alias("id"), F.col("least").alias("peer")))).alias("e"))
        now = down.select("e.*").where("id != peer").distinct().checkpoint()
    return now.groupBy("id").agg(F.min("peer").alias("component"))


def summarize(found: DataFrame, classes: DataFrame) -> DataFrame:
    """Links and component of each class of equal rows.

    ``found`` has the columns of :data:`LINKS`; ``classes`` has ``same`` (the class), its smallest ``id`` and its ``weight``."""
    links = found.groupBy("id").agg(F.sum("n_links").alias("others"))
    joined = classes.select("same", "id", "weight").join(links, "id", "left").join(components(found.select("id", "peer")), "id", "left")
    return joined.select(
        "same", (F.coalesce("others", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
