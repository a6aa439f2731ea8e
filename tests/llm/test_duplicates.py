import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tierwise.llm import near_texts, near_vectors, repeats, vector_search


def _rows(df, key):
    return {r[key]: r for r in df.collect()}


def _texts():
    """Invented words: copies, near copies, short, blank and null texts."""
    draw = np.random.default_rng(5)
    long = [" ".join(f"w{x}" for x in draw.integers(0, 900, 120)) for _ in range(30)]
    near = [t.replace(t.split()[60], "changed", 1) for t in long[:10]]
    return [*long, *near, long[0], long[0], "one two", "one two", "", "  ", None, long[3] + " " + long[4], "a" * 400, "ab " * 200]


def test_near_texts_equal_brute_force(spark):
    texts = _texts()
    sets = []
    for t in texts:
        words = (t or "").split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = [sum(bool(a and b) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets) if i != j) for i, a in enumerate(sets)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("bucket", F.lit("clash"))
    found = _rows(near_texts.link_texts(docs), "doc_id")
    assert [found[i]["n_links"] for i in range(len(texts))] == links
    assert found[40]["component_id"] == 0 and found[46]["component_id"] == 46


def test_repeats_equal_brute_force(spark):
    texts, seen, spans = _texts(), set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        removed = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                removed[at : at + 100] = True
            seen.add(data[at : at + 100])
        spans[i] = bytes(np.frombuffer(data, np.uint8)[~removed])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {i: bytes(r["kept"]) for i, r in _rows(repeats.repeated_spans(docs), "id").items()} == spans


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert near_texts.link_texts(docs).count() == repeats.repeated_spans(docs).count() == 0
    assert near_vectors.link_vectors(vectors).count() == vector_search.nearest(vectors, vectors).count() == 0


def _vectors(spark):
    draw = np.random.default_rng(6)
    base = draw.standard_normal((150, 16))
    rows = np.vstack([base, base[:40] + 0.05 * draw.standard_normal((40, 16)), base[:3], 2 * base[:3]]).astype(np.float32).tolist()
    rows += [None, [0.0] * 16, [float("nan")] * 16]
    return rows, spark.createDataFrame([(i, v, i % 2) for i, v in enumerate(rows)], "vec_id long, embedding array<float>, label int")


def _cosines(rows):
    sound = np.array(rows[:-3], float)
    unit = sound / np.linalg.norm(sound, axis=1, keepdims=True)
    return unit @ unit.T


def test_near_vectors_equal_brute_force(spark):
    rows, vectors = _vectors(spark)
    close = _cosines(rows) >= 0.93
    same = np.arange(len(close))[:, None] % 2 == np.arange(len(close)) % 2
    found = _rows(near_vectors.link_vectors(vectors), "vec_id")
    assert [found[i]["n_links"] for i in range(len(rows))] == [*((close & same).sum(axis=1) - 1), 0, 0, 0]


def test_search_finds_the_nearest(spark):
    rows, vectors = _vectors(spark)
    cosines = _cosines(rows)
    np.fill_diagonal(cosines, -2)
    found = vector_search.nearest(vectors, vectors.where("vec_id % 10 = 0")).collect()
    hits = sum(r["score"] >= np.sort(cosines[r["query_id"]])[-5] - 1e-9 for r in found)
    assert len(found) == 100 and hits >= 95


def test_search_ranks_all_that_it_met_in_double_precision():
    draw = np.random.default_rng(7)
    one = draw.standard_normal(16)
    vectors = np.vstack([one * 2.0**x for x in draw.permutation(60) - 30])
    ids = draw.permutation(60)
    edges = np.tile(np.arange(60, dtype=np.int32), (61, 1))
    shard = pa.RecordBatch.from_pylist([{
        "dims": 16, "vectors": vectors.tobytes(), "edges": edges.tobytes(), "starts": [30], "ids": [[int(i)] for i in ids],
        "queries": [{"vec_id": 99, "embedding": one.tolist()}],
    }])
    found = pa.Table.from_batches(vector_search._search(5, 96)(iter([shard])))
    assert found.column("vec_id").to_pylist() == [0, 1, 2, 3, 4]


def test_stored_codes_estimate_inner_products_within_their_bound():
    draw = np.random.default_rng(8)
    base = draw.standard_normal((200, 64))
    vectors = np.vstack([base, base + draw.uniform(0.1, 0.5, (200, 1)) * draw.standard_normal((200, 64))])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    table = pa.table(near_vectors.encode(unit))
    errors, exact = near_vectors.estimates(table) - unit @ unit.T, unit @ unit.T
    assert abs(errors.mean()) < 0.002 and abs(errors[exact > 0.9].mean()) < 0.01
    possible = near_vectors.possible(table)
    assert possible[exact >= near_vectors.THRESHOLD].all() and possible[exact < 0.5].mean() < 0.001


def test_near_vectors_of_several_lengths_and_extreme_sizes(spark):
    rows = [[1e200, 1e200], [1e-200, 1e-200], [1.0], [5.0], [-1.0], [1.0, 1.0, 0.0], [1.0, 1.0, 0.01], None, [], [None, 1.0]]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    found = _rows(near_vectors.link_vectors(vectors), "vec_id")
    assert [found[i]["component_id"] for i in range(len(rows))] == [0, 0, 2, 2, 4, 5, 5, 7, 8, 9]
