"""Clustering of vectors around centroids, exactly, in whole numbers.

Vectors are scaled to small integers once.  In each round a worker tabulates the squared
difference between every integer that occurs in its rows and every centroid, for each
dimension; distances are then table look-ups and sums.  Workers return only sums per
cluster, so each round moves a few numbers per task whatever the number of vectors.

Vectors that are null, of another length, or hold null or non-finite components belong to
no cluster and are left out.  Repeated rows count each time.  With fewer vectors than
clusters each one starts a centroid; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.llm.batches import in_parts
from tierwise.sources.warehouse import scratch_table

CLUSTERS = 16
ROUNDS = 3
SCALE = 64
DIMENSIONS = 64

_LARGEST = 1 << 27
"""Scaled components are held within this bound, so that squared distances fit 64 bits.
Vectors of about unit length stay far below it."""


def whole_vectors(vectors: DataFrame, ident: str, vector: str, scale: int, dimensions: int) -> DataFrame:
    """``id`` and ``parts``, the integers floor(scale * component), of the vectors that can be clustered."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    bound = float(_LARGEST)

    def whole(x):
        return F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(bound)), F.lit(-bound))).cast("int")

    kept = vectors.where((F.size(vector) == dimensions) & finite)
    return kept.select(F.col(ident).alias("id"), F.transform(vector, whole).alias("parts"))


def nearest(parts: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each row's nearest centroid; the smaller number wins ties."""
    values, codes = np.unique(parts, return_inverse=True)
    codes = codes.reshape(parts.shape)
    distance = np.zeros((len(parts), len(centroids)), np.int64)
    for d in range(parts.shape[1]):
        table = (values.astype(np.int64)[:, None] - centroids[:, d]) ** 2
        distance += table[codes[:, d]]
    cluster = distance.argmin(axis=1)
    return cluster, distance[np.arange(len(parts)), cluster]


def _matrix(lists: pa.Array, dimensions: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floor of its vectors' mean; without vectors it stays."""
    k, dimensions = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((k, dimensions), np.int64), np.zeros(k, np.int64)
        for batch in in_parts(batches):
            parts = _matrix(batch.column("parts"), dimensions)
            cluster, _ = nearest(parts, centroids)
            count += np.bincount(cluster, minlength=k)
            for c in np.unique(cluster):
                total[c] += parts[cluster == c].sum(axis=0, dtype=np.int64)
        columns = np.repeat(np.arange(k), dimensions), np.tile(np.arange(dimensions), k), total.ravel(), np.repeat(count, dimensions)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["cluster", "dimension", "total", "n"])

    parts = vectors.select("parts").mapInArrow(sums, "cluster long, dimension long, total long, n long")
    moved = centroids.copy()
    for row in parts.groupBy("cluster", "dimension").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        if row.n:
            moved[row.cluster, row.dimension] = row.total // row.n
    return moved


def cluster(
    vectors: DataFrame, ident: str, vector: str, clusters: int = CLUSTERS, rounds: int = ROUNDS,
    scale: int = SCALE, dimensions: int = DIMENSIONS, seed: int = 1,
) -> tuple[DataFrame, np.ndarray]:
    """Rows ``id, cluster, distance`` and the final centroids, one per line.

    The first centroids are the vectors whose ids hash lowest with ``seed``.  The scaled
    vectors and the result are written once each, and rounds read them from there."""
    spark = vectors.sparkSession
    kept = scratch_table(whole_vectors(vectors, ident, vector, scale, dimensions), "whole-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256).asc_nulls_last()
    first = kept.orderBy(order, "parts").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], "id long, cluster int, distance long"), np.empty((0, dimensions), np.int64)
    centroids = np.array([row.parts for row in first], np.int64)
    for _ in range(rounds):
        centroids = _moved(kept, centroids)

    @F.arrow_udf("struct<cluster:int,distance:bigint>")
    def assign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in in_parts(batches):
            found, distance = nearest(_matrix(batch, dimensions), centroids)
            yield pa.StructArray.from_arrays([pa.array(found, pa.int32()), pa.array(distance)], ["cluster", "distance"])

    return scratch_table(kept.select("id", assign("parts").alias("to")).select("id", "to.*"), "clusters"), centroids


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding, with how tight each cluster and the whole clustering is."""
    rows, centroids = cluster(spark.read.parquet(f"{root}/embeddings.parquet"), "vec_id", "embedding")
    inertia = {r.cluster: r.inertia for r in rows.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    total = sum(inertia.values())
    about = [(c, inertia.get(c, 0), total, ",".join(map(str, center))) for c, center in enumerate(centroids.tolist())]
    schema = "cluster int, cluster_inertia long, inertia long, center string"
    return rows.join(F.broadcast(spark.createDataFrame(about, schema)), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2("center", 256).alias("centroid_sha256"),
    )
