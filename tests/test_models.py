import datetime as dt

from pyspark.sql import functions as F

from tierwise.plans import forecast, imputation


def people(spark, rows):
    return spark.createDataFrame(rows, "cst_id bigint, cst_key string, cst_firstname string, new_gen string")


def test_gender_from_first_name_and_ending(spark):
    # Made-up customers whose first names carry the gender.
    known = people(spark, [
        (1, "K1", "Anna", "Female"), (2, "K2", "anna ", "Female"), (3, "K3", "Bob", "Male"),
        (4, "K4", "Rob", "Male"), (5, "K5", "Maria", "Female"), (6, "K6", "Tom", "Male"),
    ])
    unknown = people(spark, [(7, "K7", "ANNA", "n/a"), (8, "K8", "Job", "n/a"), (9, "K9", "Xyzzy", "n/a")])
    out = {r.cst_id: r for r in imputation.predict(unknown, imputation.train(known), known).collect()}
    assert (out[7].predicted_gen, out[7].evidence) == ("Female", "first_name")
    assert (out[8].predicted_gen, out[8].evidence) == ("Male", "name_ending")
    assert out[9].evidence == "prior"
    assert all(0.5 <= r.probability <= 1.0 for r in out.values())


def test_imputation_covers_unknown_customers(spark, odd):
    from tierwise.plans.layers import Layers

    unknown = imputation.customer_genders(Layers(spark, odd)).where(F.col("new_gen") == "n/a")
    got = imputation.customer_gender_imputation(spark, odd)
    assert got.count() == unknown.count()
    assert {r.predicted_gen for r in got.collect()} <= {"Female", "Male"}


def test_holdout_accuracy_runs(spark, sf01):
    r = imputation.holdout_accuracy(spark, sf01).first()
    assert r.held_out > 0 and 0.0 <= r.accuracy <= 1.0


def test_seasonal_forecast_is_exact_on_a_clean_series(spark):
    # A series that repeats each year, ten percent higher.
    rows = []
    for year in (2021, 2022, 2023):
        for month in range(1, 13):
            rows.append(("Bikes", dt.date(year, month, 1), int(round((100 + 10 * month) * 1.1 ** (year - 2021) * 1000))))
    monthly = spark.createDataFrame(rows, "category string, order_month date, sales_amount bigint")
    monthly = monthly.select("category", (F.year("order_month") * 12 + F.month("order_month") - 1).alias("x"), "sales_amount")
    last = 2023 * 12 + 11
    out = {r.step: r for r in forecast._forecast(monthly, last, 3, 24).collect()}
    for step in (1, 2, 3):
        expected = (100 + 10 * step) * 1.1 ** 3 * 1000
        assert abs(out[step].forecast_sales_amount - expected) / expected < 0.01
        assert out[step].method == "seasonal_growth"


def test_forecast_beats_naive_backtest(spark):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    r = forecast.backtest(spark, root).first()
    assert r.points > 0 and r.forecast_mae < r.naive_mae


def test_forecasts_read_the_sales_once(spark, sf001):
    for build in (forecast.monthly_revenue_forecast, forecast.backtest):
        assert build(spark, sf001).inputFiles() == []
