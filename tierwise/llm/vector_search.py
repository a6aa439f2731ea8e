"""Approximate nearest neighbours by robust-pruned directed graphs.

Vectors are dealt into shards of bounded size.  In each shard every vector is
searched for in the graph so far; of the vectors met, pruning keeps edges that
are near but point in different directions (a candidate goes if a kept neighbour
is much closer to it than the vector itself).  A query runs a beam search in
every shard, and the nearest of all shards are its result.

Many searches advance together, as numpy operations over all of their beams.
Equal vectors are one node that lists its smallest ids.  Vectors that are null,
zero, or hold null or non-finite components take no part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierwise.llm import buckets
from tierwise.session import shared_dir

SHARD_VECTORS = 4096
DEGREE = 32
BEAM = 96
_RELAX = 1.2
_STEP = 4
_TOGETHER = 256
_QUERY_BLOCK = 8192


def beam_search(vectors: np.ndarray, edges: np.ndarray, starts: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The nodes nearest to each query that greedy search meets, nearest first, and their inner products.

    Missing places hold -1 and minus infinity."""
    n = len(queries)
    seen = np.zeros((n, len(vectors) + 1), bool)
    seen[:, -1] = True  # what the index -1 of a missing edge leads to
    ids, near = np.full((n, beam), -1), np.full((n, beam), -np.inf, np.float32)
    open_ = np.zeros((n, beam), bool)
    rows, found = np.arange(n), np.tile(starts, (n, 1))
    while True:
        found = np.sort(found, axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        found = np.where(seen[rows[:, None], found], -1, found)
        seen[rows[:, None], found] = True
        products = np.matmul(vectors[found], queries[rows][:, :, None])[:, :, 0]
        all_near = np.hstack([near[rows], np.where(found < 0, -np.inf, products)])
        best = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
        near[rows] = np.take_along_axis(all_near, best, 1)
        ids[rows] = np.take_along_axis(np.hstack([ids[rows], found]), best, 1)
        open_[rows] = np.take_along_axis(np.hstack([open_[rows], found >= 0]), best, 1)
        rows = rows[open_[rows].any(axis=1)]
        if not len(rows):
            return ids, near
        order = np.argsort(~open_[rows], axis=1, kind="stable")[:, :_STEP]
        going = np.take_along_axis(open_[rows], order, 1)
        open_[rows[:, None], order] = False
        found = np.where(going[:, :, None], edges[np.take_along_axis(ids[rows], order, 1)], -1).reshape(len(rows), -1)


def prune(vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int, relax: float = _RELAX) -> np.ndarray:
    """Up to ``degree`` diverse edges for each node from its candidates (-1: none)."""
    candidates = np.sort(np.where(candidates == nodes[:, None], -1, candidates), axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    away = 1 - np.matmul(vectors[candidates], vectors[nodes][:, :, None])[:, :, 0]
    away[candidates < 0] = np.inf
    order = np.argsort(away, axis=1, kind="stable")
    candidates, away = np.take_along_axis(candidates, order, 1), np.take_along_axis(away, order, 1)
    points = vectors[candidates]
    between = 1 - np.matmul(points, points.transpose(0, 2, 1))
    left, every = candidates >= 0, np.arange(len(nodes))
    out = np.full((len(nodes), degree), -1)
    for k in range(degree):
        pick = left.argmax(axis=1)
        some = left[every, pick]
        if not some.any():
            break
        out[some, k] = candidates[some, pick[some]]
        left &= relax * between[every, pick] > away
        left[every, pick] = False
    return out


def build_graph(vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """Edges of each unit vector (-1: none) and the nodes at which searches start."""
    n, draw = len(vectors), np.random.default_rng(11)
    starts = np.unique(np.r_[(vectors @ vectors.mean(axis=0)).argmax(), draw.integers(0, n, 8)])
    edges = np.full((n + 1, degree), -1)
    edges[:n, : degree // 4] = draw.integers(0, n, (n, degree // 4))
    order = draw.permutation(n)
    for at in range(0, n, _TOGETHER):
        nodes = order[at : at + _TOGETHER]
        met, _ = beam_search(vectors, edges, starts, vectors[nodes], beam)
        edges[nodes] = prune(vectors, nodes, np.hstack([met, edges[nodes]]), degree)
        source, target = np.repeat(nodes, degree), edges[nodes].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by_target = np.argsort(target, kind="stable")
        source, target = source[by_target], target[by_target]
        back, first, count = np.unique(target, return_index=True, return_counts=True)
        for part in np.array_split(np.argsort(count), max(1, len(back) // _TOGETHER)):
            new = np.full((len(part), count[part].max(initial=0)), -1)
            for row, b in zip(new, part, strict=True):
                row[: count[b]] = source[first[b] : first[b] + count[b]]
            both = np.hstack([edges[back[part]], new])
            full = (both >= 0).sum(axis=1) > degree
            edges[back[part][full]] = prune(vectors, back[part][full], both[full], degree)
            edges[back[part][~full]] = -np.sort(-both[~full], axis=1)[:, :degree]
    return edges, starts


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64)


def _unit(matrix: np.ndarray) -> np.ndarray:
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in buckets.groups(batches):
        matrix = _matrix(table.column("embedding"))
        edges, starts = build_graph(_unit(matrix))
        yield pa.RecordBatch.from_pydict({
            "dims": pa.array([matrix.shape[1]], pa.int32()), "vectors": [matrix.tobytes()], "edges": [edges.astype(np.int32).tobytes()],
            "starts": pa.array([starts.tolist()], pa.list_(pa.int64())), "ids": pa.array([table.column("ids").to_pylist()], pa.list_(pa.list_(pa.int64()))),
        })


def _search(k: int, beam: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for i in range(len(batch)) for r in batch.slice(i, 1).to_pylist()):
                vectors = np.frombuffer(row["vectors"]).reshape(-1, row["dims"])
                edges = np.frombuffer(row["edges"], np.int32).reshape(len(vectors) + 1, -1)
                unit, norms = _unit(vectors), np.linalg.norm(vectors, axis=1)
                asked = np.array([q["embedding"] for q in row["queries"]], np.float64)
                for at in range(0, len(asked), _TOGETHER):
                    part = asked[at : at + _TOGETHER]
                    met, _ = beam_search(unit, edges, np.array(row["starts"]), _unit(part), beam)
                    out = []
                    for query, vector, nodes in zip(row["queries"][at : at + _TOGETHER], part, met, strict=True):
                        nodes = nodes[nodes >= 0]
                        scores = (vectors[nodes] * vector).sum(axis=1) / (norms[nodes] * np.linalg.norm(vector))
                        near = [(-s, i) for s, n in zip(scores.tolist(), nodes, strict=True) for i in row["ids"][n] if i != query["vec_id"]]
                        out += [(query["vec_id"], i, -s) for s, i in sorted(near)[:k]]
                    if out:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], ["query_id", "vec_id", "score"])

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, beam: int = BEAM) -> DataFrame:
    """The ``k`` nearest ``vectors`` found for each of ``queries`` by cosine, without the query's own id.

    Both have ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank`` (from 1; ties to the smaller id), ``vec_id`` and ``score``."""
    shared_dir(vectors.sparkSession)
    sound = F.coalesce(F.expr("""size(embedding) > 0 and exists(embedding, x -> x != 0)
        and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"""), F.lit(False))
    rows = vectors.where(sound).select("vec_id", "embedding", F.xxhash64("embedding").alias("same"), F.size("embedding").alias("dims"))
    copy = F.row_number().over(Window.partitionBy("same").orderBy("vec_id"))
    nodes = rows.withColumn("copy", copy).where(F.col("copy") <= k + 1).groupBy("same", "dims").agg(
        F.min_by("embedding", "vec_id").alias("embedding"), F.sort_array(F.collect_list("vec_id")).alias("ids"))
    shards = max(1, math.ceil(rows.count() / SHARD_VECTORS))
    nodes = nodes.withColumn("tile", F.xxhash64("dims", F.pmod("same", F.lit(shards))))
    index = buckets.by_tile(nodes).mapInArrow(
        _index, "dims int, vectors binary, edges binary, starts array<long>, ids array<array<long>>").checkpoint()

    asked = queries.where(sound).select("vec_id", "embedding", F.size("embedding").alias("dims"))
    blocks = max(1, math.ceil(asked.count() / _QUERY_BLOCK))
    asked = asked.groupBy("dims", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")).agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries"))
    work = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))).join(asked, ["dims", "block"])
    found = work.repartition(F.xxhash64("starts", "block")).mapInArrow(_search(k, beam), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
