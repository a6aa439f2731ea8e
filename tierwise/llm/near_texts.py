"""Texts whose sets of word n-grams are similar, by a chosen-path join.

A text's n-grams are sampled into a fixed number of minima of hash functions, on
which two texts agree as often as their sets are similar.  In each run a bucket
splits on sampled minima: all its members choose the same ones and go where
their own values lead.  Small buckets stop splitting; large ones split up to a
fixed depth.  Runs repeat until a pair at the threshold is met with the target
recall.  Members without a likely partner leave their bucket, and the rest are
compared exactly.

Texts with the same n-grams are compared once.  A text of fewer words than an
n-gram has one n-gram of all its words; null and blank texts link with nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.llm import buckets
from tierwise.llm.batches import in_parts
from tierwise.llm.fingerprints import Fingerprints, mix
from tierwise.session import shared_dir

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.995
_MINIMA = 64
_SMALL = 64
_DEPTH = 3
_BLOCK = 512
_CHUNK_BYTES = 500_000
_SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
_ODD = np.random.default_rng(3).integers(1, 2**63, max(_MINIMA, 64), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(texts: list[bytes], words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word n-grams, and how many each text has."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    inside = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    word = Fingerprints(data).ranges(starts, ends)
    lengths = np.array([len(t) + 1 for t in texts], np.int64)
    first = np.searchsorted(starts, np.cumsum(lengths) - lengths)
    count = np.diff(np.r_[first, len(starts)])
    grams = np.zeros(len(word), np.uint64)
    for k in range(words):
        shifted = word[k:] * _ODD[k]
        grams[: len(shifted)] += shifted
    owner = np.repeat(np.arange(len(texts)), count)
    place = np.arange(len(word)) - first[owner]
    keep = place <= (count - words)[owner]
    for i in np.flatnonzero((count > 0) & (count < words)):
        keep[first[i]] = True
        grams[first[i]] = (word[first[i] : first[i] + count[i]] * _ODD[: count[i]]).sum()
    return mix(grams[keep]), np.bincount(owner[keep], minlength=len(texts))


def _chunks(ids: list[int], texts: list[bytes | None]) -> Iterator[tuple[list[int], list[bytes]]]:
    own, parts, size = [], [], 0
    for i, text in zip(ids, texts, strict=True):
        own.append(i)
        parts.append(text or b"")
        size += len(parts[-1])
        if size > _CHUNK_BYTES:
            yield own, parts
            own, parts, size = [], [], 0
    if own:
        yield own, parts


def _sketch(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            for ids, texts in _chunks(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                grams, count = shingles(texts, words)
                some = count > 0
                if not some.any():
                    continue
                first = (np.cumsum(count) - count)[some]
                minima = np.empty((len(first), _MINIMA), np.uint32)
                for k in range(_MINIMA):
                    minima[:, k] = np.minimum.reduceat((grams * _ODD[k]) >> np.uint64(32), first)
                yield pa.RecordBatch.from_pydict({
                    "id": np.array(ids)[some], "same": np.add.reduceat(mix(grams ^ _ODD[0]), first).view(np.int64),
                    "minima": pa.array([m.tobytes() for m in minima], pa.binary()),
                })

    return run


def _minima(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, _MINIMA)


def _split(similarity: float):
    """Send each row on from its node by the minima that the node samples: 1 / similarity of them on average."""
    picks, rest = divmod(1 / similarity, 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, minima = batch.column("bucket").to_numpy().view(np.uint64), _minima(batch.column("minima"))
            for k in range(int(picks) + 1):
                draw = mix(node + _ODD[k])
                at = (draw % np.uint64(_MINIMA)).astype(np.int64)
                child = mix(node * _ODD[k] ^ mix(minima[np.arange(len(at)), at] + (at.astype(np.uint64) << np.uint64(32))))
                going = (mix(draw) / 2.0**64 < rest) if k == int(picks) else np.ones(len(at), bool)
                yield pa.RecordBatch.from_pydict({"bucket": child.view(np.int64)[going], "id": batch.column("id").to_numpy()[going]})

    return run


def runs_for(similarity: float, recall: float = RECALL) -> int:
    """Runs after which a pair at the threshold has shared a bucket of full depth in one of them."""
    picks, rest = divmod(1 / similarity, 1)
    lost = 0.0
    for _ in range(_DEPTH):
        one = 1 - similarity * (1 - lost)
        lost = one**picks * (1 - rest + rest * one)
    return math.ceil(math.log(1 - recall) / math.log(lost))


def _likely(similarity: float):
    """Members of a tile that agree with another one on nearly enough minima (four standard errors below)."""
    enough = (similarity - 4 * math.sqrt(similarity * (1 - similarity) / _MINIMA)) * _MINIMA

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in buckets.groups(batches):
            minima, wanted = _minima(table.column("minima")), buckets.pairs_across(table.column("side").to_numpy())
            near = np.array([(w & ((minima == m).sum(axis=1) >= enough)).any() for m, w in zip(minima, wanted, strict=True)])
            if near.any():
                yield pa.RecordBatch.from_pydict({"bucket": table.column("bucket").to_numpy()[near], "id": table.column("id").to_numpy()[near]})

    return run


def _gram_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            for ids, texts in _chunks(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                grams, count = shingles(texts, words)
                sets = [np.unique(g).tobytes() for g in np.split(grams, np.cumsum(count)[:-1])]
                yield pa.RecordBatch.from_pydict({"id": pa.array(ids, pa.int64()), "grams": pa.array(sets, pa.binary())})

    return run


def similar_sets(sets: list[np.ndarray], wanted: np.ndarray, similarity: float = SIMILARITY) -> np.ndarray:
    """Which of the wanted pairs have a Jaccard similarity of at least ``similarity``."""
    sizes = np.array([len(s) for s in sets])
    values, index = np.unique(np.concatenate(sets), return_inverse=True)
    first = np.cumsum(sizes) - sizes
    marked, out = np.zeros(len(values), np.int32), np.zeros(wanted.shape, bool)
    for i in np.flatnonzero(wanted.any(axis=1)):
        own = index[first[i] : first[i] + sizes[i]]
        marked[own] = 1
        shared = np.add.reduceat(marked[index], first)
        marked[own] = 0
        out[i] = wanted[i] & (shared >= similarity * (sizes + sizes[i] - shared) - 1e-9)
    return out


def link_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY, words: int = WORDS) -> DataFrame:
    """For every row: ``doc_id``, ``n_links`` (other texts linked directly) and ``component_id``, the smallest id that links reach."""
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    sketches = texts.mapInArrow(_sketch(words), "id long, same long, minima binary").checkpoint()
    classes = sketches.groupBy("same").agg(F.min(F.struct("id", "minima")).alias("first"), F.count(F.lit(1)).alias("weight"))
    classes = classes.select("same", "first.id", "first.minima", "weight").checkpoint()

    roots = F.explode(F.array(*[F.xxhash64(F.lit(run)) for run in range(runs_for(similarity))]))
    nodes, leaves = classes.select("id", "minima", roots.alias("bucket")), None
    for depth in range(1, _DEPTH + 1):
        members = nodes.mapInArrow(_split(similarity), "bucket long, id long").distinct()
        sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        members = members.join(sizes, "bucket").checkpoint()
        ends = members if depth == _DEPTH else members.where(F.col("n") <= _SMALL)
        leaves = ends if leaves is None else leaves.union(ends)
        nodes = members.where(F.col("n") > _SMALL).join(classes.select("id", "minima"), "id")

    rows = buckets.by_tile(buckets.tiles(leaves, _BLOCK).join(classes.select("id", "minima"), "id"))
    likely = rows.mapInArrow(_likely(similarity), "bucket long, id long").distinct().checkpoint()
    members = buckets.distinct_buckets(likely).checkpoint()
    lists = members.groupBy("id").agg(F.collect_list("bucket").alias("buckets"))
    grams = texts.join(lists.select("id"), "id").mapInArrow(_gram_sets(words), "id long, grams binary")
    payload = lists.join(grams, "id").join(classes.select("id", "weight"), "id")
    rows = buckets.by_tile(buckets.tiles(members, _BLOCK).join(payload, "id"))

    def compare(table: pa.Table, wanted: np.ndarray) -> np.ndarray:
        return similar_sets([np.frombuffer(g, np.uint64) for g in table.column("grams").to_pylist()], wanted, similarity)

    found = rows.mapInArrow(buckets.linked(compare), buckets.LINKS).checkpoint()
    known = sketches.select("id", "same").join(buckets.summarize(found, classes), "same").drop("same")
    return texts.select("id").join(known, "id", "left").select(
        F.col("id").alias("doc_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def near_documents(spark: SparkSession, root: str) -> DataFrame:
    """Link near-duplicate documents; the smallest id of a component is kept."""
    linked = link_texts(spark.read.parquet(f"{root}/documents.parquet"))
    return linked.withColumn("kept", F.col("doc_id") == F.col("component_id"))
