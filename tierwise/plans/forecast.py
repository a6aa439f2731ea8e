"""Monthly sales forecast per product category.

Category sales are strongly seasonal within the year and grow from year to
year, so the forecast for a month is the same month a year earlier, scaled
by the category's growth over the last twelve months against the twelve
before.  A category without that history falls back to a least-squares
linear trend.  Everything is grouped aggregation over the monthly series
(one row per category and month), plus equi-joins on (category, month).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierwise.operators.aggregates import total
from tierwise.params import AS_OF
from tierwise.plans.layers import Layers
from tierwise.session import shared_dir

HORIZON = 3
TREND_WINDOW = 24


def _index(c: Column) -> Column:
    """Months since year 0: consecutive months differ by one."""
    return F.year(c) * 12 + F.month(c) - 1


def _month(index: Column) -> Column:
    return F.make_date(F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"), F.lit(1))


def monthly_category_sales(star: DataFrame) -> DataFrame:
    """(category, month index, sales amount); NULL category is one group,
    months without sales are absent.  Order dates after the run date are mistakes and left out."""
    dated = star.where(F.col("order_date") <= F.lit(AS_OF))
    return dated.groupBy("category", _index(F.col("order_date")).alias("x")).agg(
        F.coalesce(total("sales_amount"), F.lit(0)).alias("sales_amount")
    )


def stored_history(spark: SparkSession, root: str) -> DataFrame:
    """The monthly series of all sales, stored: a forecast reads it several times, the sales only once."""
    shared_dir(spark)
    return monthly_category_sales(Layers(spark, root).report_star).checkpoint()


def _forecast(monthly: DataFrame, last: Column, horizon: int, window: int) -> DataFrame:
    """Forecast for months ``last + 1 .. last + horizon`` per category, from
    the history up to ``last``."""
    hist = monthly.where(F.col("x") <= last).withColumn("_x", F.col("x") - last)
    y = F.col("sales_amount").cast("double")
    in_trend = F.col("_x") > -window
    stats = hist.groupBy("category").agg(
        F.sum(F.when(F.col("_x") > -12, y)).alias("_last_year"),
        F.sum(F.when((F.col("_x") <= -12) & (F.col("_x") > -24), y)).alias("_year_before"),
        F.sum(F.when(in_trend, y)).alias("_sy"),
        F.sum(F.when(in_trend, F.col("_x") * y)).alias("_sxy"),
        F.count(F.lit(1)).alias("history_months"),
    )
    # Least-squares trend over the last ``window`` months, missing months as 0.
    xs = [float(i) for i in range(-window + 1, 1)]
    n, sx, sxx = F.lit(float(window)), F.lit(sum(xs)), F.lit(sum(v * v for v in xs))
    slope = (n * F.coalesce(F.col("_sxy"), F.lit(0.0)) - sx * F.coalesce(F.col("_sy"), F.lit(0.0))) / (n * sxx - sx * sx)
    intercept = (F.coalesce(F.col("_sy"), F.lit(0.0)) - slope * sx) / n
    growth = F.when(F.col("_year_before") > 0, F.col("_last_year") / F.col("_year_before"))
    steps = stats.select(
        "category", "history_months", growth.alias("_g"), slope.alias("_b"), intercept.alias("_a"),
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"),
    )
    year_ago = hist.select(F.col("category").alias("_c"), F.col("_x").alias("_px"), y.alias("_prior"))
    cond = steps["category"].eqNullSafe(year_ago["_c"]) & (year_ago["_px"] == F.col("step") - 12)
    joined = steps.join(year_ago, cond, "left")
    seasonal = F.col("_prior") * F.col("_g")
    trend = F.col("_a") + F.col("_b") * F.col("step")
    use_seasonal = seasonal.isNotNull() & (F.col("step") <= 12)
    return joined.select(
        "category", "step", (F.col("step") + last).alias("x"),
        F.greatest(F.when(use_seasonal, seasonal).otherwise(trend), F.lit(0.0)).alias("forecast_sales_amount"),
        "history_months",
        F.when(use_seasonal, F.lit("seasonal_growth")).otherwise(F.lit("linear_trend")).alias("method"),
    )


def monthly_revenue_forecast(
    spark: SparkSession, root: str, horizon: int = HORIZON, window: int = TREND_WINDOW
) -> DataFrame:
    """Sales amount forecast per category for the ``horizon`` months after the
    last month with sales."""
    monthly = stored_history(spark, root)
    last = monthly.select(F.max("x")).scalar()
    out = _forecast(monthly, last, horizon, window)
    return out.select("category", _month(F.col("x")).alias("forecast_month"), "step",
                      "forecast_sales_amount", "history_months", "method")


def backtest(spark: SparkSession, root: str, holdout: int = HORIZON, window: int = TREND_WINDOW) -> DataFrame:
    """Mean absolute error of the forecast on the last ``holdout`` months of
    history, next to repeating the last observed month."""
    monthly = stored_history(spark, root)
    cut = monthly.select(F.max("x")).scalar() - holdout
    fc = _forecast(monthly, cut, holdout, window)
    actual = monthly.select(F.col("category").alias("_c"), F.col("x").alias("_ax"), "sales_amount")
    w = Window.partitionBy("category").orderBy(F.col("x").desc())
    naive = (monthly.where(F.col("x") <= cut).withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
             .select(F.col("category").alias("_nc"), F.col("sales_amount").cast("double").alias("naive")))
    joined = (fc.join(actual, fc["category"].eqNullSafe(actual["_c"]) & (fc["x"] == actual["_ax"]), "left")
              .join(naive, fc["category"].eqNullSafe(naive["_nc"]), "left"))
    sold = F.coalesce("sales_amount", F.lit(0))  # a month without sales
    return joined.agg(
        F.avg(F.abs(F.col("forecast_sales_amount") - sold)).alias("forecast_mae"),
        F.avg(F.abs(F.col("naive") - sold)).alias("naive_mae"),
        F.count(F.lit(1)).alias("points"),
    )
