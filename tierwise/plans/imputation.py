"""Gender imputation for customers whose resolved gender is unknown.

A count-based naive classifier: customers with a known gender give, per
normalised first name and per first-name ending, how often each gender
occurs.  An unknown customer takes the more frequent gender of its first
name, else of its name ending, else the overall more frequent gender, with
Laplace-smoothed probabilities.  Training and scoring are grouped counts and
equi-joins, so both scale with the customer table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise import functions as tf
from tierwise.plans import gold
from tierwise.plans.layers import Layers
from tierwise.schemas import UNKNOWN

KNOWN = ("Female", "Male")
SUFFIX = 2


def customer_genders(layers: Layers) -> DataFrame:
    """One row per customer id: first name and resolved gender (a known gender
    from any matching demographic row wins over n/a)."""
    b = layers
    demo = b.erp_cust_az12.select("cid", "gen")
    joined = b.crm_cust_info.join(demo, b.crm_cust_info["cst_key"] == demo["cid"], "left")
    resolved = joined.withColumn("new_gen", gold.resolved_gender())
    known_first = F.when(F.col("new_gen") != UNKNOWN, F.col("new_gen"))
    return resolved.groupBy("cst_id", "cst_key", "cst_firstname").agg(
        F.coalesce(F.min(known_first), F.lit(UNKNOWN)).alias("new_gen")
    )


def _name(c: str) -> Column:
    return tf.ascii_upper(F.trim(F.col(c)))


def _table(known: DataFrame, key: Column, alias: str) -> DataFrame:
    counts = known.groupBy(key.alias(alias)).agg(
        F.count_if(F.col("new_gen") == KNOWN[0]).alias(f"{alias}_f"),
        F.count_if(F.col("new_gen") == KNOWN[1]).alias(f"{alias}_m"),
    )
    return counts.where(F.col(alias).isNotNull() & (F.col(alias) != ""))


def train(known: DataFrame) -> dict[str, DataFrame]:
    """Gender counts per first name and per first-name ending."""
    return {
        "name": _table(known, _name("cst_firstname"), "name"),
        "suffix": _table(known, F.substring(_name("cst_firstname"), -SUFFIX, SUFFIX), "suffix"),
    }


def predict(people: DataFrame, model: dict[str, DataFrame], known: DataFrame) -> DataFrame:
    """Predicted gender, its probability and the evidence used, per row of ``people``."""
    prior = known.agg(
        F.count_if(F.col("new_gen") == KNOWN[0]).alias("prior_f"),
        F.count_if(F.col("new_gen") == KNOWN[1]).alias("prior_m"),
    )
    p = people.withColumns({"_name": _name("cst_firstname"),
                            "_suffix": F.substring(_name("cst_firstname"), -SUFFIX, SUFFIX)})
    p = p.join(model["name"], p["_name"] == model["name"]["name"], "left")
    p = p.join(model["suffix"], p["_suffix"] == model["suffix"]["suffix"], "left")
    prior_f = prior.select("prior_f").scalar()
    prior_m = prior.select("prior_m").scalar()
    evidence = (
        F.when(F.coalesce(F.col("name_f") + F.col("name_m"), F.lit(0)) > 0, F.lit("first_name"))
        .when(F.coalesce(F.col("suffix_f") + F.col("suffix_m"), F.lit(0)) > 0, F.lit("name_ending"))
        .otherwise(F.lit("prior"))
    )
    f = F.when(evidence == "first_name", F.col("name_f")).when(evidence == "name_ending", F.col("suffix_f")).otherwise(prior_f)
    m = F.when(evidence == "first_name", F.col("name_m")).when(evidence == "name_ending", F.col("suffix_m")).otherwise(prior_m)
    p_female = (f + F.lit(1)) / (f + m + F.lit(2))
    return p.withColumns({
        "evidence": evidence,
        "predicted_gen": F.when(p_female >= 0.5, F.lit(KNOWN[0])).otherwise(F.lit(KNOWN[1])),
        "probability": F.greatest(p_female, F.lit(1.0) - p_female).cast("double"),
    })


def customer_gender_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Predicted gender for every customer whose resolved gender is n/a."""
    people = customer_genders(Layers(spark, root))
    known = people.where(F.col("new_gen").isin(*KNOWN))
    unknown = people.where(F.col("new_gen") == UNKNOWN)
    scored = predict(unknown, train(known), known)
    return scored.select(
        F.col("cst_id").alias("customer_id"), F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"), "predicted_gen", "probability", "evidence",
    )


def holdout_accuracy(spark: SparkSession, root: str, holdout: float = 0.2, seed: int = 11) -> DataFrame:
    """Accuracy on known-gender customers held out of training (by id hash),
    next to the accuracy of always guessing the more frequent gender."""
    people = customer_genders(Layers(spark, root)).where(F.col("new_gen").isin(*KNOWN))
    bucket = (F.abs(F.xxhash64(F.col("cst_id"), F.lit(seed))) % 1000) < int(holdout * 1000)
    test, fit = people.where(bucket), people.where(~bucket)
    scored = predict(test, train(fit), fit)
    fit_f = fit.select(F.count_if(F.col("new_gen") == KNOWN[0])).scalar()
    fit_m = fit.select(F.count_if(F.col("new_gen") == KNOWN[1])).scalar()
    scored = scored.withColumn("_maj", F.when(fit_f >= fit_m, F.lit(KNOWN[0])).otherwise(F.lit(KNOWN[1])))
    return scored.agg(
        F.count(F.lit(1)).alias("held_out"),
        F.avg((F.col("predicted_gen") == F.col("new_gen")).cast("double")).alias("accuracy"),
        F.avg((F.col("_maj") == F.col("new_gen")).cast("double")).alias("majority_accuracy"),
    )
