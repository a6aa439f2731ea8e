"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent from 0 (all
sources equal) to 1 (as they are), then normalised.  The exponent is found by
narrowing its interval until the weights meet a target entropy or a limit on
repetition.  The largest source is passed over once and smaller ones are
repeated to reach their weight, so no document is dropped.

Every pass over a source is a new permutation of its documents, by hash.  The
last pass ends where the source's token budget is reached.  Places in the mix
are spread evenly, so that each block of the mix has the target weights.

Null is a source of its own.  Sources without any token get one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierwise.operators.joins import bounded_broadcast
from tierwise.session import shared_dir

MAX_REPEATS = 1.5
_SEED = 20_250_101
_GRID = 32


def words(text: Column) -> Column:
    """Tokens of a text, counted as runs without white space; null: 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def exponent(sources: DataFrame, target_entropy: float | None = None, max_repeats: float | None = MAX_REPEATS) -> float:
    """The smallest exponent that keeps within ``max_repeats``, or the one whose
    weights have ``target_entropy`` (in nats), over ``sources`` with ``tokens``.

    Each of four steps tries 32 exponents in one aggregation and keeps the
    interval between two of them."""
    low, high = 0.0, 1.0
    largest = sources.agg(F.max("tokens")).first()[0]
    if not largest:
        return 1.0
    share = F.col("tokens") / F.lit(float(largest))
    for _ in range(4):
        tries = [low + (high - low) * i / (_GRID - 1) for i in range(_GRID)]
        raised = F.pow(share, F.col("a"))
        found = (
            sources.where("tokens > 0").withColumn("a", F.explode(F.array(*map(F.lit, tries))))
            .groupBy("a").agg(F.sum(raised).alias("sum"), F.sum(raised * F.log(share)).alias("logs"), F.min(share).alias("least"))
            .select("a", (F.log("sum") - F.col("a") * F.col("logs") / F.col("sum")).alias("entropy"),
                    F.pow("least", F.col("a") - 1).alias("repeats"))
            .orderBy("a").collect()
        )
        if target_entropy is not None:
            fits = [r["entropy"] <= target_entropy for r in found]
        else:
            fits = [r["repeats"] <= (max_repeats or float("inf")) for r in found]
        first = fits.index(True) if True in fits else len(fits) - 1
        low, high = tries[max(0, first - 1)], tries[first]
    return high


def plan_mixture(sizes: DataFrame, target_entropy: float | None = None, max_repeats: float | None = MAX_REPEATS) -> DataFrame:
    """One row per source: its ``weight``, ``repeats``, whole passes and where the last pass ends.

    ``sizes`` has ``doc_id``, ``source`` and ``tokens`` and should be stored."""
    sources = sizes.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    a = exponent(sources, target_entropy, max_repeats)
    top = sources.agg(F.max("tokens").alias("top"), F.sum(F.pow(F.col("tokens").cast("double"), F.lit(a))).alias("sum")).first()
    passes = F.when(F.col("tokens") > 0, F.pow(F.lit(float(top["top"] or 1)) / F.col("tokens"), F.lit(1 - a))).otherwise(1.0)
    plan = sources.select(
        "source", passes.alias("repeats"), F.floor(passes + 1e-9).cast("int").alias("whole"),
        (F.pow(F.col("tokens").cast("double"), F.lit(a)) / F.lit(top["sum"] or 1.0)).alias("weight"),
        F.greatest(F.lit(0.0), (passes - F.floor(passes + 1e-9)) * F.col("tokens")).alias("left"),
    )
    few = bounded_broadcast(plan).alias("p")
    last = sizes.alias("s").join(few, F.expr("s.source <=> p.source")).select(
        "p.source", "tokens", "left", _order(F.col("whole")).alias("place"),
    ).where("left > 0").withColumn("block", F.shiftright("place", 48))
    # 65,536 blocks per source at most; then the rows of the one block in which the budget ends.
    blocks = last.groupBy("source", "block").agg(F.sum("tokens").alias("tokens"), F.max("left").alias("left"))
    before = F.sum("tokens").over(Window.partitionBy("source").orderBy("block")) - F.col("tokens")
    ends = blocks.withColumn("before", before).where("before <= left and left < before + tokens").select("source", "block", "before")
    within = last.alias("l").join(bounded_broadcast(ends).alias("e"), F.expr("l.source <=> e.source and l.block = e.block"))
    upto = F.sum("tokens").over(Window.partitionBy("l.source").orderBy("place")) + F.col("before")
    cut = within.select("l.source", "place", "left", upto.alias("upto")).where("upto > left")
    cut = cut.groupBy("source").agg(F.min("place").alias("cut"))
    found = plan.alias("p").join(cut.alias("c"), F.expr("p.source <=> c.source"), "left")
    return found.select("p.source", "weight", "repeats", "whole", "cut")


def _order(pass_no: Column) -> Column:
    """A document's place in one pass over its source: a permutation by hash."""
    return F.xxhash64("doc_id", pass_no, F.lit(_SEED))


def mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` repeated as planned, with ``mix_pass`` (from 0) and ``mix_place`` (0 to 1).

    Reading in order of ``mix_place`` meets all sources in their target weights.
    The plan has a row per source and is broadcast if it is small."""
    few = bounded_broadcast(plan.withColumnsRenamed({c: f"plan_{c}" for c in plan.columns}))
    joined = docs.join(few, docs["source"].eqNullSafe(few["plan_source"]))
    last = F.coalesce(_order(F.col("plan_whole")) < F.col("plan_cut"), F.lit(False)).cast("int")
    passes = F.sequence(F.lit(0), F.col("plan_whole") + last - 1)
    within = _order(F.col("mix_pass")) / F.lit(2.0**64) + 0.5
    return joined.withColumn("mix_pass", F.explode(passes)).withColumn(
        "mix_place", F.least((F.col("mix_pass") + within) / F.col("plan_repeats"), F.lit(1.0))
    ).select(*[docs[c] for c in docs.columns], "mix_pass", "mix_place")


def source_sizes(docs: DataFrame) -> DataFrame:
    """Documents with source and token count, stored in the shared folder."""
    shared_dir(docs.sparkSession)
    return docs.select("doc_id", "source", words(F.col("text")).alias("tokens")).checkpoint()


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents so that no source is repeated more than 1.5 times."""
    sizes = source_sizes(spark.read.parquet(f"{root}/documents.parquet"))
    return mix(sizes, plan_mixture(sizes))
