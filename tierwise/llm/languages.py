"""Language identification with language-bitmask n-gram filters.

Each language has a Bloom filter of its most frequent letter trigrams, without
those at least twice as frequent in another language.  The
filters are bit-sliced: cell ``j`` holds one bit per language, in as many words
as they need, so the cells of one trigram, combined with AND, give every language
that contains it.  A text's
hits per language are counted, corrected for each filter's false positives, and
the language with most remaining hits wins (ties: the first in sorted order).

Null text and text without letters get ``und`` and score 0, and so does every
text if no labelled text was given.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierwise.llm.batches import in_parts

UNDETERMINED = "und"
SAMPLE_TEXTS = 4_000
"""Training texts per language: an expected number, drawn by a hash of the text."""
TOP_GRAMS = 2_500
FOREIGN_SHARE = 0.01
"""A text with a smaller share of known trigrams is in none of the learnt languages."""
FOREIGN_GRAMS = 200
"""Trigrams that a text needs for this; in fewer, a learnt language may have no hit by chance."""

_CELL_BITS = 18
_WORD_BITS = 64
_HASHES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
_CHUNK_CHARS = 300_000


@dataclass(frozen=True)
class LanguageFilter:
    languages: tuple[str, ...]
    cells: np.ndarray
    """A row of cells for each word of ``_WORD_BITS`` languages."""
    false_positives: np.ndarray


@functools.lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each code point, or a space where it is no letter."""
    return np.array([c if chr(c).isalpha() else 32 for c in range(sys.maxunicode + 1)], np.uint32)


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The letter trigrams of all texts as integers, and the index of the text each belongs to."""
    padded = [f" {text.lower()} " for text in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "replace"), "<u4")
    codes = _letters()[codes].astype(np.uint64)
    owner = np.repeat(np.arange(len(texts)), [len(p) for p in padded])
    grams = codes[:-2] << np.uint64(42) | codes[1:-1] << np.uint64(21) | codes[2:]
    whole = (codes[1:-1] != 32) & (owner[:-2] == owner[2:])
    return grams[whole], owner[:-2][whole]


def _slots(grams: np.ndarray) -> Iterator[np.ndarray]:
    mixed = (grams ^ (grams >> np.uint64(23))) * np.uint64(0xBF58476D1CE4E5B9)
    for odd in _HASHES:
        yield ((mixed ^ (mixed >> np.uint64(31))) * np.uint64(odd)) >> np.uint64(64 - _CELL_BITS)


def build_filter(grams: dict[str, np.ndarray]) -> LanguageFilter:
    """The bit-sliced filter of each language's trigrams."""
    languages = tuple(sorted(grams))
    cells = np.zeros((-(-len(languages) // _WORD_BITS), 1 << _CELL_BITS), np.uint64)
    filled = []
    for i, language in enumerate(languages):
        word, bit = divmod(i, _WORD_BITS)
        for slots in _slots(grams[language].astype(np.uint64)):
            cells[word, slots] |= np.uint64(1 << bit)
        filled.append(np.count_nonzero(cells[word] >> np.uint64(bit) & np.uint64(1)) / cells.shape[1])
    return LanguageFilter(languages, cells, np.array(filled) ** len(_HASHES))


def _pieces(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Whole texts in chunks of bounded size; a longer text is cut with two characters' overlap."""
    rows, parts, chars = [], [], 0
    for i, text in enumerate(texts):
        for start in range(0, len(text or ""), _CHUNK_CHARS):
            part = text[max(0, start - 2) : start + _CHUNK_CHARS]
            rows.append(i)
            parts.append(part)
            chars += len(part)
            if chars >= _CHUNK_CHARS:
                yield rows, parts
                rows, parts, chars = [], [], 0
    if parts:
        yield rows, parts


def classify(texts: list[str | None], known: LanguageFilter) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language and score of each text, and whether it is foreign to all languages.

    The score is the winner's share of the two best languages' corrected hits; a
    text is foreign if these are next to none of its trigrams."""
    n = len(texts)
    hits, total = np.zeros((len(known.languages), n)), np.zeros(n)
    for rows, parts in _pieces(texts):
        grams, owner = trigrams(parts)
        owner = np.array(rows)[owner]
        total += np.bincount(owner, minlength=n)
        for word, cells in enumerate(known.cells):
            mask = functools.reduce(np.bitwise_and, (cells[slots] for slots in _slots(grams)))
            for bit, own in enumerate(hits[word * _WORD_BITS : (word + 1) * _WORD_BITS]):
                own += np.bincount(owner[(mask >> np.uint64(bit) & np.uint64(1)) == 1], minlength=n)
    if not known.languages:
        return [UNDETERMINED] * n, np.zeros(n), np.zeros(n, bool)
    rate = known.false_positives[:, None]
    hits = np.maximum(0, (hits - total * rate) / (1 - rate))
    best = hits.argmax(axis=0)
    top = np.sort(np.vstack([np.zeros(n), hits]), axis=0)[-2:]
    score = np.divide(top[1], top.sum(axis=0), out=np.zeros(n), where=top[1] > 0)
    foreign = (total >= FOREIGN_GRAMS) & (top[1] < FOREIGN_SHARE * total)
    return [known.languages[b] if t else UNDETERMINED for b, t in zip(best, total, strict=True)], score, foreign


def train(
    labelled: DataFrame,
    text: str = "text",
    language: str = "lang",
    sample_texts: int = SAMPLE_TEXTS,
    top_grams: int = TOP_GRAMS,
) -> LanguageFilter:
    """Learn a filter from texts with a known language.

    About ``sample_texts`` texts per language are read, drawn by a hash of the
    text; the filter has a fixed size, and at most ``top_grams`` trigrams per
    language reach the driver."""
    known = labelled.select(F.col(language).alias("lang"), F.col(text).alias("text")).dropna()
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return build_filter({})
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample_texts / n))])
    drawn = known.where((F.xxhash64("text") / F.lit(2.0**64) + 0.5) < share[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            langs, texts = (batch.column(i).to_pylist() for i in range(2))
            for lang in set(langs):
                own = [t for k, t in zip(langs, texts, strict=True) if k == lang]
                for _, parts in _pieces(own):
                    grams, n = np.unique(trigrams(parts)[0], return_counts=True)
                    yield pa.RecordBatch.from_pydict({"lang": [lang] * len(n), "gram": grams.astype(np.int64), "n": n})

    counts = drawn.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    typical = counts.withColumn("share", share).withColumn("most", F.max("share").over(Window.partitionBy("gram")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = typical.where(F.col("share") > F.col("most") / 2).withColumn("rank", rank).where(F.col("rank") <= top_grams).select("lang", "gram").toPandas()
    return build_filter({lang: own["gram"].to_numpy() for lang, own in top.groupby("lang")})


def language(text: Column, known: LanguageFilter, spark: SparkSession) -> Column:
    """A struct of ``lang``, ``score`` and ``foreign`` for ``text``; the filter is broadcast once."""
    shared = spark.sparkContext.broadcast(known)

    @F.arrow_udf("lang string, score double, foreign boolean")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in in_parts(batches):
            langs, scores, foreign = classify(batch.to_pylist(), shared.value)
            yield pa.StructArray.from_arrays(
                [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(foreign, pa.bool_())], ["lang", "score", "foreign"])

    # Spark copies a deterministic function into every filter on its result and runs it again there.
    return predict.asNondeterministic()(text)


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the fold that training leaves out."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document, learning from three of four folds."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    known = train(docs.where(~held_out(4, 2)))
    found = docs.select("doc_id", held_out(4, 2).alias("held_out"), language(F.col("text"), known, spark).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
