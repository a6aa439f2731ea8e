"""Customers active in any range of days, from one stored summary per order day.

A summary is a mergeable sketch of the customers who bought on that day.  Sketches of
several days merge into one that counts each customer once, so ranges are answered
without reading sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierwise.plans.layers import Layers
from tierwise.plans.updates import new_warehouse
from tierwise.sources.warehouse import Warehouse

SKETCH_SIZE = 15
"""2 to this power registers: a standard error of about half a percent."""

RANGES = (7, 30, 365)
_DAY = "order_date date, customers binary"


def add_sales(wh: Warehouse, sales: DataFrame) -> None:
    """Add cleaned sales lines to the summaries of their order days.

    Sales that arrive late only add to their own days; sending lines again changes nothing."""
    dated = sales.where("sls_order_dt is not null and sls_cust_id is not null")
    days = dated.groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.hll_sketch_agg("sls_cust_id", F.lit(SKETCH_SIZE)).alias("customers"))
    wh.release(appended=[wh.write(days, "summaries", "daily_customers", release=False)])


def daily_summaries(wh: Warehouse) -> DataFrame:
    """One summary per order day that has sales."""
    stored = wh.read("summaries", "daily_customers", wh.spark.createDataFrame([], _DAY).schema)
    return stored.groupBy("order_date").agg(F.hll_union_agg("customers").alias("customers"))


def active_customers(summaries: DataFrame, ranges: tuple[int, ...] = RANGES) -> DataFrame:
    """Per calendar day, the estimated customers of the ``ranges`` of days that end with it.

    Days are dealt out in blocks as long as the longest range; each block also gets the
    days of the one before, which is all that its ranges reach."""
    longest = max(ranges)
    span = summaries.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).where("first is not null")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("activity_date"))
    days = calendar.join(summaries, F.col("activity_date") == F.col("order_date"), "left")
    days = days.withColumn("day", F.datediff("activity_date", F.lit("1970-01-01").cast("date")))
    own = F.floor(F.col("day") / longest)
    dealt = days.withColumn("block", F.explode(F.array(own, own + 1)))

    def active(length: int):
        reach = Window.partitionBy("block").orderBy("day").rangeBetween(1 - length, 0)
        return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("customers").over(reach)), F.lit(0)).cast("double")

    found = dealt.select("activity_date", (F.col("block") == own).alias("own"), *[active(n).alias(f"active_{n}") for n in ranges])
    return found.where("own").drop("own")


def trailing_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers who bought in the past week, month and year, day by day."""
    wh = new_warehouse(spark, "active_customers", root)
    add_sales(wh, Layers(spark, root).crm_sales_details)
    return active_customers(daily_summaries(wh))
