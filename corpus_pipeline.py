"""Training corpus from raw documents: five stages over the ``documents`` table.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame; it is written
as Parquet and read again as the next stage's ``docs``.  All but the last return
the columns of ``docs``.  Null ids are not expected; any other column may hold
nulls, and columns that a stage doesn't name pass through it, whatever their names.
An empty table stays empty.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.llm import byte_bpe, languages, mixing, near_texts, repeats
from tierwise.session import shared_dir

SURE_SCORE = 0.6
"""Score from which the language found in a text replaces the given one."""


def _row(docs: DataFrame) -> Column:
    """All columns in one, so that those a stage adds beside it can't clash with them."""
    return F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row")


def _columns(docs: DataFrame, packed: str, new: dict[str, Column]) -> list[Column]:
    """The columns of ``docs``, from ``new`` or else from the struct ``packed``."""
    return [(new[c] if c in new else F.col(packed)[c]).alias(c) for c in docs.columns]


def identify_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Set each document's language, and drop those without one: no text, no letters, or in no learnt language.

    The given language stays where the text doesn't tell clearly.  If no document
    has a language to learn from, only those without letters go."""
    learnt = languages.train(docs)
    if not learnt.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.select(_row(docs), languages.language(F.col("text"), learnt, spark).alias("found"))
    known = found.where((F.col("found.lang") != languages.UNDETERMINED) & ~F.col("found.foreign"))
    told = F.when(F.col("found.score") > 0, F.col("found.lang"))
    lang = F.when(F.col("found.score") >= SURE_SCORE, told).otherwise(F.coalesce("row.lang", told))
    return known.select(*_columns(docs, "row", {"lang": lang}))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    others = near_texts.link_texts(docs).where("doc_id != component_id").select(F.col("doc_id").alias("copy"))
    return docs.join(others, docs["doc_id"] == others["copy"], "left_anti")


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document, or earlier text of the same one, holds already.

    A character that a cut would split goes whole; a document of nothing else goes too."""
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    found = repeats.repeated_spans(docs, whole_characters=True, carry=others)
    left = found.select("carried", F.make_valid_utf8(F.col("kept").cast("string")).alias("text")).where(F.length(F.trim("text")) > 0)
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return left.select(*_columns(docs, "carried", new))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat documents of smaller sources, at most 1.5 times, towards equal weights."""
    rows = docs.select("doc_id", "source", _row(docs))
    return mixing.mix(rows, mixing.plan_mixture(mixing.source_sizes(docs))).select(*_columns(docs, "row", {}))


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add ``token_ids`` (little-endian unsigned 32-bit integers) and ``n_tokens``."""
    encoded = docs.withColumn("token_ids", byte_bpe.encode(spark, F.col("text"), byte_bpe.rank_file()))
    return encoded.withColumn("n_tokens", F.expr("octet_length(token_ids) div 4"))


STAGES = [
    ("identify languages", identify_languages),
    ("drop near duplicates", drop_near_duplicates),
    ("cut repeated passages", cut_repeats),
    ("mix sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``; what each one returns stays in the shared folder."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
