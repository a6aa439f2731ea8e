"""Suggested repairs of customer numbers that match no customer.

A number is compared with those customer numbers only that share a variant with it: the
number itself or the number without one character.  Two numbers that differ by one slip
always share one, so no suggestion is lost and nothing is compared with everything.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierwise import functions as tf
from tierwise.plans.layers import Layers


def variants(c: Column) -> Column:
    """The text and every text that leaves out one of its characters."""
    without = F.transform(F.sequence(F.lit(1), F.greatest(F.length(c), F.lit(1))),
                          lambda i: F.concat(F.substring(c, F.lit(1), i - 1), F.substring(c, i + 1, F.length(c))))
    return F.array_distinct(F.concat(F.array(c), without))


def one_slip(a: Column, b: Column) -> Column:
    """True if a character added, left out or replaced, or two neighbours swapped, turn ``a`` into ``b``."""
    places = F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1)))
    swapped = F.exists(places, lambda i: b == F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.length(a))))
    return (F.levenshtein(a, b) == 1) | ((F.length(a) == F.length(b)) & swapped)


def suggest(unmatched: DataFrame, numbers: DataFrame) -> DataFrame:
    """Pairs ``cid, cst_key, distance`` of unmatched and customer numbers at most one slip apart.

    Surrounding spaces and ASCII case don't count."""
    def spread(df: DataFrame, name: str) -> DataFrame:
        text = tf.ascii_upper(tf.trim_spaces(name))
        return df.select(name, text.alias(f"{name}_text")).where(f"{name} is not null").distinct().withColumn(
            "variant", F.explode(variants(F.col(f"{name}_text"))))

    pairs = spread(unmatched, "cid").join(spread(numbers, "cst_key"), "variant").drop("variant").distinct()
    a, b = F.col("cid_text"), F.col("cst_key_text")
    distance = F.when(a == b, 0).when(one_slip(a, b), 1)
    return pairs.select("cid", "cst_key", distance.alias("distance")).where("distance is not null")


def suggest_customer_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Customer numbers that unmatched ERP locations and demographics may belong to, best first."""
    b = Layers(spark, root)
    numbers = b.crm_cust_info.select("cst_key").distinct()
    found = []
    for table in ("erp_loc_a101", "erp_cust_az12"):
        ids = b.silver(table).select("cid").distinct()
        unmatched = ids.join(numbers, ids["cid"] == numbers["cst_key"], "left_anti")
        known = ids.select(F.col("cid").alias("known"))
        pairs = suggest(unmatched, numbers).join(known, F.col("cst_key") == F.col("known"), "left")
        found.append(pairs.select(F.lit(table).alias("table_name"), "cid", "cst_key", "distance", F.col("known").isNotNull().alias("taken")))
    best = Window.partitionBy("table_name", "cid").orderBy("distance", "taken", "cst_key")
    ranked = reduce(DataFrame.unionByName, found).withColumn("suggestion_rank", F.row_number().over(best))
    return ranked.select("table_name", "cid", "suggestion_rank", "cst_key", "distance", "taken")
