import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tierwise.llm import languages, mixing, sharding, toxicity


@pytest.fixture(scope="module")
def docs(spark, odd):
    return spark.read.parquet(os.path.join(odd, "documents.parquet"))


def test_languages_on_held_out_documents(spark, docs, odd):
    found = languages.document_languages(spark, odd).join(docs.select("doc_id", "lang", "text"), "doc_id")
    known = found.where("held_out and lang is not null and text is not null")
    assert known.where("lang = lang_pred").count() >= 0.97 * known.count()
    assert found.where("text is null and (lang_pred != 'und' or score != 0)").count() == 0


def test_more_languages_than_bits_in_a_word(spark):
    # Invented languages, each with letters of its own.
    rows = [("".join(chr(0x4E00 + 10 * i + j) for j in range(10)), f"l{i:03}") for i in range(150)]
    known = languages.train(spark.createDataFrame(rows, "text string, lang string"))
    assert languages.classify([text for text, _ in rows], known)[0] == [lang for _, lang in rows]


def test_toxicity_is_learnt_from_few_terms(spark):
    # Invented words; "zork" and everything that begins with "glup" stand for insults.
    rows = [(f"some plain words number{i} here", 0) for i in range(60)] + [(f"you zork number{i} and glup{'abc'[i % 3]}", 1) for i in range(60)]
    model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
    texts = ["a zork and a glupa", "plain words here", "", None]
    scores = toxicity.score(texts, model, toxicity.Voters(model.terms))
    assert scores[0] >= 0.7 > scores[1:].max()


def test_mislabelled_texts_lower_the_trust_in_labels_not_in_votes():
    # Three voters that agree on every text, and labels of which each tenth is wrong.
    truth = np.arange(400) % 4 == 0
    wrong = np.arange(400) % 10 == 3
    fired = truth[:, None] & (np.arange(400)[:, None] % np.array([5, 7, 11]) != 1)
    posterior = toxicity.label_model(fired, (truth ^ wrong).astype(int))
    voted = fired.sum(axis=1) > 1
    assert posterior[voted].min() > 0.9 and posterior[~truth & ~wrong].max() < 0.1


@pytest.mark.parametrize("folder, uneven", [("odd", 1.15), ("sf01", 1.05)])
def test_shards_are_even_and_gapless_and_keep_equal_texts_together(spark, folder, uneven, request):
    root = request.getfixturevalue(folder)
    placed = sharding.shard_documents(spark, root).checkpoint()
    shards = placed.groupBy("shard").agg(
        F.sum("size").alias("size"), F.count("*").alias("n"), F.max("slot").alias("last"), F.countDistinct("slot").alias("slots")).collect()
    assert len(shards) == 16 and all(r["n"] == r["last"] + 1 == r["slots"] for r in shards)
    sizes = [r["size"] for r in shards]
    assert max(sizes) < uneven * min(sizes)
    texts = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    groups = texts.join(placed, "doc_id").groupBy("text").agg(F.sum("size").alias("size"), F.countDistinct("shard").alias("shards"))
    split = groups.where("shards > 1").collect()
    assert all(g["size"] > sum(sizes) / 16 for g in split)


def test_a_group_larger_than_a_shard_is_dealt_out(spark, scratch_dir):
    rows = [(i, "same " * 20 if i < 700 else f"other {i} " * 10, "web", None, 1) for i in range(1000)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, fixed int").write.parquet(f"{scratch_dir}/documents.parquet")
    sizes = [r["size"] for r in sharding.shard_documents(spark, scratch_dir).groupBy("shard").agg(F.sum("size").alias("size")).collect()]
    assert len(sizes) == 16 and max(sizes) < 1.3 * min(sizes)


def test_mixture_repeats_within_the_limit_and_drops_nothing(spark):
    rows = [(i, "large" if i < 800 else "small" if i < 990 else None, 10) for i in range(1000)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, tokens long")
    mixed = mixing.mix(sizes, mixing.plan_mixture(sizes, max_repeats=3.0))
    count = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert mixed.select("doc_id").distinct().count() == 1000
    assert count["large"] == 800 and 190 < count["small"] < 570 and count[None] == pytest.approx(30, abs=1)


def test_pipeline_stages_keep_columns_and_clean_documents(spark, docs, odd):
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, odd).checkpoint()
        assert kept.columns == docs.columns
    assert kept.count() > 0.9 * docs.where("text is not null").count()


def test_documents_without_any_language_label_stay(spark):
    # Texts made up for the test.
    texts = ["A plain sentence.", "Слово", "12 + 30 = 42", "", None]
    unlabelled = spark.createDataFrame([(i, t, None, "web", 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars int")
    kept = corpus_pipeline.identify_languages(spark, unlabelled, "").collect()
    assert sorted((r["doc_id"], r["lang"]) for r in kept) == [(0, None), (1, None)]


def test_found_language_counts_and_foreign_texts_go(spark):
    # Texts made up for the test; the labels of 100 and 101 are wrong or missing on purpose.
    english, german = "the weather was fine and they walked home together", "das Wetter war schön und sie gingen zusammen nach Hause"
    greek = "ο καιρός ήταν καλός και περπάτησαν μαζί στο σπίτι "
    rows = [(i, f"{english} {i}", "en") for i in range(20)] + [(i, f"{german} {i}", "de") for i in range(20, 40)]
    rows += [(100, english, "de"), (101, german, None), (102, greek * 10, None), (103, "σπίτι", None)]
    kept = corpus_pipeline.identify_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert {r["doc_id"]: r["lang"] for r in kept.where("doc_id >= 100").collect()} == {100: "en", 101: "de", 103: None}


def test_cuts_take_whole_characters_and_leave_replacement_characters(spark):
    # Made-up texts; "é" and "è" share their first byte, "é" and "ĩ" their last, so the repeat begins and ends inside a character.
    passage = "".join(chr(0x61 + i * i % 26) + str(i) for i in range(60))
    texts = [f"éé{passage}é", f"before \ufffd ĩ{passage}è after \ufffd"]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars int")
    kept = {r["doc_id"]: r["text"] for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert kept == {0: texts[0], 1: "before \ufffd  after \ufffd"}


def test_stages_keep_extra_columns_and_take_empty_tables(spark, docs, odd):
    # Column names that operators use themselves, and one with a dot.
    extra = {name: F.concat(F.lit(f"{name} "), F.col("doc_id").cast("string"))
             for name in ("_found", "row", "mix_pass", "mix_place", "plan_whole", "kept", "id", "carried", "a.b")}
    wide = docs.select("*", *[c.alias(name) for name, c in extra.items()])
    for _, stage in corpus_pipeline.STAGES:
        kept = stage(spark, wide, odd)
        assert kept.columns[: len(wide.columns)] == wide.columns
        rows = kept.select("doc_id", *[f"`{name}`" for name in extra]).collect()
        assert rows and all(list(r)[1:] == [f"{name} {r.doc_id}" for name in extra] for r in rows)
        assert stage(spark, wide.limit(0), odd).collect() == []
