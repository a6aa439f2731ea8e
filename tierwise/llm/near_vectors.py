"""Near-duplicate embeddings by randomised-rotation binary codes.

A random rotation turns each unit vector into one bit per dimension.  With the
stored correction factor (how well the bits represent the vector), the code
gives an unbiased estimate of an inner product and a bound on its error.  Codes
and factors are computed once per vector, and candidates are first compared by
them alone.  Only vectors with a pair whose bound reaches the threshold are
fetched, and only such pairs are recomputed, in double precision.

Groups of bits from several rotations put vectors into candidate buckets, as
many as the wanted recall at the threshold takes.  Equal vectors are compared
once.  Vectors that are null, zero, or hold null or non-finite components, and
those without a label, link with nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.llm import buckets
from tierwise.session import shared_dir

THRESHOLD = 0.93
RECALL = 0.995
_SURE = 6.0
"""Width of the confidence bound, in standard errors of the estimate."""
_BLOCK = 256


def rotations(dims: int, count: int) -> np.ndarray:
    """``count`` random rotations, one below the other."""
    draw = np.random.default_rng(42)
    return np.vstack([np.linalg.qr(draw.standard_normal((dims, dims)))[0] for _ in range(count)])


def band_shape(n: int, threshold: float = THRESHOLD, recall: float = RECALL) -> tuple[int, int]:
    """Bits per bucket and buckets per vector for ``n`` vectors: more bits for more vectors."""
    same_bit = 1 - math.acos(threshold) / math.pi
    bits = min(30, max(8, math.ceil(math.log2(max(1, n) / 32))))
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - same_bit**bits))


def _units(vectors: pa.Array) -> np.ndarray:
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    matrix = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def encode(unit: np.ndarray) -> dict[str, list]:
    """What is stored for each vector: one sign bit per rotated dimension (``code``), the code's inner
    product with its vector (``factor``), and the rotated vector in steps of ``step`` (``levels``, a byte each)."""
    rotated = unit @ rotations(unit.shape[1], 1).T
    step = np.abs(rotated).max(axis=1) / 127
    return {
        "code": [row.tobytes() for row in np.packbits(rotated > 0, axis=1)],
        "factor": np.abs(rotated).sum(axis=1) / math.sqrt(unit.shape[1]),
        "levels": [row.tobytes() for row in np.rint(rotated / step[:, None]).astype(np.int8)],
        "step": step,
    }


CODES = "code binary, factor double, levels binary, step double"


def estimates(table: pa.Table) -> np.ndarray:
    """Inner product of each pair of stored vectors: one side's code with the other's levels, over the code's factor."""
    levels = np.frombuffer(b"".join(table.column("levels").to_pylist()), np.int8).reshape(len(table), -1).astype(np.float32)
    packed = np.frombuffer(b"".join(table.column("code").to_pylist()), np.uint8).reshape(len(table), -1)
    signs = np.unpackbits(packed, axis=1, count=levels.shape[1]).astype(np.float32) * 2 - 1
    factor, step = (table.column(c).to_numpy().astype(np.float32)[:, None] for c in ("factor", "step"))
    return (signs / factor) @ (levels * (step / math.sqrt(levels.shape[1]))).T


def possible(table: pa.Table, threshold: float = THRESHOLD) -> np.ndarray:
    """Pairs of stored vectors whose confidence bound reaches ``threshold``.

    A code's error is perpendicular to its vector and of random direction, so it moves the estimate of
    a pair at the threshold by a known spread; rounding to levels moves it by half a step a dimension at most."""
    dims = len(table.column("levels")[0].as_py())
    factor, step = table.column("factor").to_numpy(), table.column("step").to_numpy()
    spread = np.sqrt(np.maximum(0, 1 - factor**2) * (1 - threshold**2) / max(1, dims - 1))
    slack = (_SURE * spread + math.sqrt(dims) / 2 * step.max()) / factor + 1e-5
    near = estimates(table) >= (threshold - slack).astype(np.float32)[:, None]
    return near & near.T


def _survivors(threshold: float):
    """For ``mapInArrow`` after :func:`buckets.by_tile`: the rows that have a possible partner in their tile."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in buckets.groups(batches):
            some = (possible(table, threshold) & buckets.pairs_across(table.column("side").to_numpy())).any(axis=1)
            yield from table.select(["tile", "side", "bucket", "id"]).filter(pa.array(some)).to_batches()

    return run


def link_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
    threshold: float = THRESHOLD, recall: float = RECALL,
) -> DataFrame:
    """For every row: ``vec_id``, ``n_links`` (other vectors linked directly) and ``component_id``."""
    shared_dir(vectors.sparkSession)
    every = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("embedding"), F.col(label).alias("label"))
    sound = F.expr("""label is not null and size(embedding) > 0 and exists(embedding, x -> x != 0)
        and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))""")
    width = F.size("embedding")
    usable = every.where(F.coalesce(sound, F.lit(False))).withColumn("same", F.xxhash64("label", "embedding"))
    classes = usable.groupBy("same", "label", width.alias("dims")).agg(
        F.min_by(F.struct("vec_id", "embedding"), "vec_id").alias("v"), F.count(F.lit(1)).alias("weight")
    ).select("same", "label", "dims", F.col("v.vec_id").alias("id"), F.col("v.embedding").alias("embedding"), "weight").checkpoint()
    bits, bands = band_shape(classes.count(), threshold, recall)

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column("dims").to_numpy()
            for d in np.unique(dims):
                own = batch.filter(pa.array(dims == d))
                unit = _units(own.column("embedding"))
                planes = rotations(int(d), math.ceil(bits * bands / d))[: bits * bands]
                keys = (unit @ planes.T > 0).reshape(-1, bands, bits) @ (1 << np.arange(bits))
                yield pa.RecordBatch.from_pydict(
                    {"id": own.column("id"), "group": own.column("group"), "keys": list(keys), **encode(unit)})

    hashed = classes.select("id", "embedding", "dims", F.xxhash64("label", "dims").alias("group"))
    stored = hashed.mapInArrow(store, f"id long, group long, keys array<long>, {CODES}").checkpoint()
    members = stored.select("id", "group", F.posexplode("keys").alias("band", "key"))
    members = buckets.distinct_buckets(members.select(F.xxhash64("group", "band", "key").alias("bucket"), "id")).checkpoint()
    codes = stored.drop("group", "keys")
    near = buckets.by_tile(buckets.tiles(members, _BLOCK).join(codes, "id")).mapInArrow(
        _survivors(threshold), "tile long, side long, bucket long, id long")
    lists = members.groupBy("id").agg(F.collect_list("bucket").alias("buckets"))
    payload = classes.select("id", "embedding", "weight").join(codes, "id").join(lists, "id")

    def compare(table: pa.Table, wanted: np.ndarray) -> np.ndarray:
        unit = _units(table.column("embedding"))
        return wanted & possible(table, threshold) & (unit @ unit.T >= threshold)

    found = buckets.by_tile(near.join(payload, "id")).mapInArrow(buckets.linked(compare), buckets.LINKS).checkpoint()
    known = usable.select("vec_id", "same").join(buckets.summarize(found, classes), "same").drop("same")
    return every.select("vec_id").join(known, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Link near-duplicate embeddings with equal labels; the smallest id of a component is kept."""
    linked = link_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))
