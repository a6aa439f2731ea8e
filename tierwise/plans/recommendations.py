"""Products to recommend to each customer, from what is bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierwise.operators.joins import bounded_broadcast
from tierwise.operators.keys import surrogate_key
from tierwise.plans.layers import Layers
from tierwise.sources.warehouse import scratch_table

COMPANIONS = 20
RECOMMENDATIONS = 5
BASKET_BLOCK = 500
"""Products of one order that a task pairs with all the others."""
BOUGHT_PER_TASK = 200_000
"""Customers' products whose companions a task counts, as far as customers can be told apart."""


def basket_pairs(items: DataFrame, block: int = BASKET_BLOCK) -> DataFrame:
    """Both orders of every two products that share an order: ``product_a``, ``product_b``.

    ``items`` has one row per ``order`` and ``product``.  An order with more than ``block``
    products is cut into blocks, so its pairs are spread over many tasks."""
    sizes = items.groupBy("order").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks")).where("blocks > 1")
    sized = items.join(bounded_broadcast(sizes), "order", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    a = sized.select("order", F.pmod(F.xxhash64("product"), F.col("blocks")).alias("block"), F.col("product").alias("product_a"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    b = sized.select("order", every.alias("block"), F.col("product").alias("product_b"))
    return a.join(b, ["order", "block"]).where("product_a != product_b").select("product_a", "product_b")


def companions(items: DataFrame, most: int = COMPANIONS) -> DataFrame:
    """For each ``product``, up to ``most`` others (``companion``) bought with it most tellingly,
    and the ``orders`` that hold the other.

    With b orders holding both and n holding the other, products rank by b*b/n.  Its whole part
    and its rest are compared apart, since one double can't tell close fractions of large counts."""
    orders = items.groupBy(F.col("product").alias("companion")).agg(F.count(F.lit(1)).alias("orders"))
    both = basket_pairs(items).groupBy(F.col("product_a").alias("product"), F.col("product_b").alias("companion")).agg(
        F.count(F.lit(1)).alias("both"))
    best = Window.partitionBy("product").orderBy(
        F.expr("both * both div orders").desc(), F.expr("both * both % orders / orders").desc(), "companion")
    ranked = both.join(bounded_broadcast(orders), "companion").withColumn("place", F.row_number().over(best))
    return ranked.where(F.col("place") <= most).select("product", "companion", "orders")


def recommend(sales: DataFrame, most: int = RECOMMENDATIONS) -> DataFrame:
    """Up to ``most`` products for each customer of ``sales`` (``order``, ``customer``, ``product``).

    Candidates are the companions of what a customer bought, without what they have.  They
    rank by how many of the customer's products they go with, then by how many orders hold
    them, then by product.  Lines without an order still count as bought; those without a
    customer only say what goes together."""
    items = scratch_table(sales.where("order is not null").select("order", "product").distinct(), "baskets")
    bought = scratch_table(sales.where("customer is not null").select("customer", "product").distinct(), "bought")
    # Places by falling orders, then product: a companion's place says all that ranks it beside its support.
    orders = items.groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    places = scratch_table(surrogate_key(orders, [F.desc("orders"), F.asc("product")], "number"), "places").select("product", "number")
    others = companions(items).join(bounded_broadcast(places.toDF("companion", "of_companion")), "companion")
    # A product that nothing was bought with is no companion either, so nobody needs to be spared it.
    known = others.groupBy("product").agg(F.collect_list("of_companion").alias("goes_with")).join(places, "product")
    # The product itself stands among its companions as a negative number.
    known = scratch_table(known.select("product", F.array_append("goes_with", -F.col("number")).cast("array<int>").alias("goes_with")), "companions")
    few, tasks = bounded_broadcast(known), bought.count() // BOUGHT_PER_TASK + 1
    # Lists of companions are shuffled whole if at all, and taken apart where a customer's lie together.
    if few is known:
        offered = bought.join(known, "product").repartition(tasks, "customer")
    else:
        offered = bought.repartition(tasks, "customer").join(few, "product")
    one = F.explode("goes_with").alias("one")
    support = offered.select("customer", one).groupBy("customer", F.abs("one").alias("number")).agg(
        F.count(F.lit(1)).alias("support"), F.min("one").alias("least")).where("least > 0")
    best = Window.partitionBy("customer").orderBy(F.desc("support"), "number")
    top = support.withColumn("place", F.row_number().over(best)).where(F.col("place") <= most)
    return top.join(bounded_broadcast(places), "number").select("customer", "product", "support", "place")


def recommend_products(spark: SparkSession, root: str) -> DataFrame:
    """Recommend to every customer up to five current products that go with what they bought."""
    layers = Layers(spark, root)
    current = layers.crm_prd_info.where("prd_end_dt is null").select(F.col("prd_key").alias("product")).distinct()
    sales = layers.crm_sales_details.select(
        F.col("sls_ord_num").alias("order"), F.col("sls_cust_id").alias("customer"), F.col("sls_prd_key").alias("product"))
    found = recommend(sales.join(bounded_broadcast(current), "product", "left_semi"))
    return found.select(
        F.col("customer").alias("customer_id"), F.col("place").alias("recommendation_rank"), F.col("product").alias("product_number"), "support")
