"""Toxicity scores by weak supervision.

1. Terms (words and word beginnings) that are much more frequent in toxic than
   in clean labelled texts become lexicon voters; a few writing patterns vote too.
2. A generative label model treats the true label as hidden.  Expectation
   maximisation estimates how often each voter fires on toxic and on clean
   texts, and the correlations that the label does not explain; correlated
   voters share their weight.
3. A linear classifier learns the model's posterior labels from vote counts and
   scores every text.

Null and empty texts cast no vote and get the score of a text without votes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.llm.batches import in_parts
from tierwise.llm.languages import held_out

SAMPLE_TEXTS = 5_000
"""Labelled texts to learn from, per label: an expected number, drawn by a hash of the id."""
MAX_TERMS = 96
THRESHOLD = 0.7

_PREFIXES = (4, 5, 6)
_WORD = re.compile(r"[^\W\d_]+")
PATTERNS = {
    "shouting": str.isupper,
    "exclaiming": lambda text: "!!" in text,
    "masked": lambda text: "***" in text,
    "repeating": lambda text: (words := text.split()) != [] and len(set(words)) * 4 < len(words),
    "brief": lambda text: len(text) < 60,
}


@dataclass(frozen=True)
class ToxicityModel:
    terms: tuple[tuple[str, bool], ...]
    """Lexicon voters: a term, and whether it is a whole word or a word's beginning."""
    weights: np.ndarray


class Voters:
    def __init__(self, terms: tuple[tuple[str, bool], ...]):
        self.n_terms = len(terms)
        self.found = ahocorasick.Automaton()
        by_text: dict[str, list[tuple[int, bool]]] = {}
        for i, (term, whole) in enumerate(terms):
            by_text.setdefault(term, []).append((i, whole))
        for term, voters in by_text.items():
            self.found.add_word(term, (len(term), voters))
        if terms:
            self.found.make_automaton()

    def votes(self, texts: list[str | None]) -> np.ndarray:
        """How often each lexicon voter's term occurs in each text, then whether each pattern fits."""
        out = np.zeros((len(texts), self.n_terms + len(PATTERNS)), np.float32)
        for row, text in zip(out, texts, strict=True):
            if not text:
                continue
            lower = text.lower()
            for last, (size, voters) in self.found.iter(lower) if self.n_terms else ():
                start = last + 1 - size
                if start and lower[start - 1].isalpha():
                    continue
                ends = not lower[last + 1 : last + 2].isalpha()
                for voter, whole in voters:
                    if ends or not whole:
                        row[voter] += 1
            row[self.n_terms :] = [fits(text) for fits in PATTERNS.values()]
        return out


def _features(votes: np.ndarray, n_terms: int) -> np.ndarray:
    """A term counts at most three times, so that one word repeated all over a text doesn't decide alone."""
    terms = np.minimum(votes[:, :n_terms], 3)
    total = terms.sum(axis=1, keepdims=True)
    return np.hstack([np.ones_like(total), terms, votes[:, n_terms:], np.log1p(total), total > 0])


def label_model(fired: np.ndarray, labels: np.ndarray, steps: int = 20) -> np.ndarray:
    """Posterior probability of the toxic label for each row of votes (0 or 1).

    The given ``labels`` are one more voter.  They tell the two classes apart at the
    start; how far they can be trusted is then estimated like for every other voter."""
    prior, posterior = labels.mean(), labels.astype(float)
    for _ in range(steps):
        rates = [(w @ fired + 0.5) / (w.sum() + 1) for w in (1 - posterior, posterior)]
        expected = posterior[:, None] * rates[1] + (1 - posterior[:, None]) * rates[0]
        rest = (fired - expected) / np.sqrt(np.maximum((expected * (1 - expected)).mean(axis=0), 1e-6))
        correlation = np.clip(rest.T @ rest / len(rest), 0, 1)
        np.fill_diagonal(correlation, 0)
        share = 1 / (1 + np.where(correlation > 0.1, correlation, 0).sum(axis=1))
        on = share * np.log(rates[1] / rates[0])
        off = share * np.log((1 - rates[1]) / (1 - rates[0]))
        clean, toxic = [(w @ labels + 0.5) / (w.sum() + 1) for w in (1 - posterior, posterior)]
        given = np.where(labels == 1, np.log(toxic / clean), np.log((1 - toxic) / (1 - clean)))
        odds = np.log(prior / (1 - prior)) + given + fired @ on + (1 - fired) @ off
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def fit_linear(features: np.ndarray, target: np.ndarray, steps: int = 25, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression on soft labels by Newton's method."""
    x, w = features.astype(float), np.zeros(features.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(hessian, x.T @ (target - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def score(texts: list[str | None], model: ToxicityModel, voters: Voters) -> np.ndarray:
    odds = _features(voters.votes(texts), len(model.terms)) @ model.weights
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many clean and toxic texts of a batch hold each word and each word's beginning."""
    for batch in batches:
        counts = (Counter(), Counter())
        for text, toxic in zip(*(batch.column(i).to_pylist() for i in range(2)), strict=True):
            words = set(_WORD.findall(text.lower()))
            counts[toxic].update((w, True) for w in words)
            counts[toxic].update({(w[:n], False) for n in _PREFIXES for w in words if len(w) >= n})
        terms = list(counts[0] | counts[1])
        yield pa.RecordBatch.from_pydict({
            "term": [t for t, _ in terms],
            "whole": [w for _, w in terms],
            "clean": pa.array([counts[0][t] for t in terms], pa.int64()),
            "toxic": pa.array([counts[1][t] for t in terms], pa.int64()),
        })


def lexicon(sample: DataFrame, clean: int, toxic: int, max_terms: int = MAX_TERMS) -> tuple[tuple[str, bool], ...]:
    """The terms that set toxic texts apart best, none the beginning of another."""
    counts = sample.mapInArrow(_term_counts, "term string, whole boolean, clean long, toxic long")
    counts = counts.groupBy("term", "whole").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    lift = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    telling = counts.where((F.col("toxic") >= max(3, toxic // 150)) & (lift > 2)).withColumn("gain", lift * F.col("toxic"))
    chosen: list[tuple[str, bool]] = []
    begins: set[str] = set()
    for row in telling.orderBy(F.desc("gain"), F.length("term"), "term", "whole").limit(20 * max_terms).collect():
        if not any(row["term"][:n] in begins for n in _PREFIXES):
            chosen.append((row["term"], row["whole"]))
            if not row["whole"]:
                begins.add(row["term"])
    return tuple(chosen[:max_terms])


def train(sample: DataFrame, max_terms: int = MAX_TERMS) -> ToxicityModel:
    """Learn from a bounded ``sample`` of texts with columns ``text`` and ``toxic`` (0 or 1).

    Without texts of both labels, every score is 0."""
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel((), np.r_[-30.0, np.zeros(len(PATTERNS) + 2)])
    terms = lexicon(sample, sizes[0], sizes[1], max_terms)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voters = Voters(terms)
        for batch in batches:
            votes = voters.votes(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_pydict({"toxic": batch.column(1), "votes": pa.array(list(votes), pa.list_(pa.float32()))})

    rows = sample.mapInArrow(vote, "toxic int, votes array<float>").toPandas()
    votes = np.stack(rows["votes"])
    posterior = label_model(votes > 0, rows["toxic"].to_numpy())
    return ToxicityModel(terms, fit_linear(_features(votes, len(terms)), posterior))


def labelled_sample(docs: DataFrame, labels: DataFrame, texts: int = SAMPLE_TEXTS) -> DataFrame:
    """About ``texts`` labelled documents of each label, with ``text`` and ``toxic``.

    The drawn ids are bounded by ``texts``, so they are broadcast and the
    documents are not shuffled."""
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(F.col("toxic").isin(0, 1))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, texts / sizes.get(1, 1)).otherwise(texts / sizes.get(0, 1))
    drawn = known.where((F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5) < share)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic").where("text is not null")


def toxicity(text: Column, model: ToxicityModel, spark: SparkSession) -> Column:
    """Score of ``text`` from 0 to 1; the model has a fixed size and is broadcast once."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        voters = Voters(shared.value.terms)
        for batch in in_parts(batches):
            yield pa.array(score(batch.to_pylist(), shared.value, voters), pa.float64())

    return scores(text)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document, learning from the labels of two of three folds."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out(3, 1))
    sample = labelled_sample(docs, labels).persist()
    model = train(sample)
    sample.unpersist()
    scored = docs.select("doc_id", held_out(3, 1).alias("held_out"), toxicity(F.col("text"), model, spark).alias("score"))
    return scored.select("*", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
