import hashlib
import math

import numpy as np
import pytest

from tierwise.llm import centroids


def plain_clusters(rows, k=16, rounds=3):
    """The same clustering with every distance computed directly."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centers = np.array([v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:k]])
    vectors = np.array([v for _, v in kept])

    def assign():
        distance = ((vectors[:, None] - centers) ** 2).sum(axis=2)
        return distance.argmin(axis=1), distance.min(axis=1)

    for _ in range(rounds):
        found, _ = assign()
        for c in range(len(centers)):
            if (found == c).any():
                centers[c] = vectors[found == c].sum(axis=0) // (found == c).sum()
    found, distance = assign()
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centers.tolist()]
    return sorted((i, int(c), int(d), int(distance[found == c].sum()), int(distance.sum()), digests[c])
                  for (i, _), c, d in zip(kept, found, distance))


def save(spark, folder, rows):
    schema = "vec_id long, embedding array<float>, label int, cluster string"
    spark.createDataFrame([(i, v, 1, "extra") for i, v in rows], schema).repartition(3).write.parquet(f"{folder}/embeddings.parquet")


@pytest.mark.parametrize("n", [9, 400])
def test_clusters_equal_plain_distances(spark, scratch_dir, n):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(n, 64)).astype("f4").astype(float).tolist()
    odd = [None, [], [1.0] * 63, [1.0] * 65, [float("nan")] * 64, [float("inf")] + [0.0] * 63, [None] + [0.0] * 63]
    rows = list(enumerate(vectors + vectors[:5] + [[0.0] * 64] * 3 + odd))
    save(spark, scratch_dir, rows)
    assert sorted(map(tuple, centroids.embedding_clusters(spark, scratch_dir).collect())) == plain_clusters(rows)


def test_clusters_of_a_whole_table(spark, sf01):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf01}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert sorted(map(tuple, centroids.embedding_clusters(spark, sf01).collect())) == plain_clusters(rows)


def test_huge_components_and_empty_tables(spark, scratch_dir):
    save(spark, f"{scratch_dir}/huge", [(1, [3e38] * 64), (2, [-3e38] * 64), (3, [0.0] * 64)])
    assert [r.distance for r in centroids.embedding_clusters(spark, f"{scratch_dir}/huge").collect()] == [0, 0, 0]
    save(spark, f"{scratch_dir}/none", [])
    assert centroids.embedding_clusters(spark, f"{scratch_dir}/none").collect() == []
