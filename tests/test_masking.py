from collections import Counter

from pyspark.sql import functions as F

from tierwise.plans import masking
from tierwise.plans.layers import Layers
from tierwise.sources.warehouse import Warehouse


def test_replaced_numbers_never_meet(spark):
    ids = [None, 0, 1, -1, 2**63 - 1, -(2**63), 2**32, *range(2, 3000)]
    numbers = spark.createDataFrame([(i,) for i in ids], "id long")
    masked = lambda secret: [r[0] for r in numbers.select(masking.masked_number(F.col("id"), secret, "id")).collect()]
    one, other = masked("a"), masked("b")
    assert one[0] is None and len(set(one)) == len(ids) and not set(one[1:]) & set(other[1:])
    assert sum(a < b for a, b in zip(one[7:], one[8:])) / 3000 < 0.55


def test_masked_copy_keeps_reports_and_hides_customers(spark, odd, scratch_dir):
    layers, wh = Layers(spark, odd), Warehouse(spark, scratch_dir)
    gold = {name: layers.gold(name) for name in ("dim_customers", "dim_products", "fact_sales")}
    masking.copy_masked(gold, wh, secret="made up for this test")
    copy = {name: wh.read(masking.LAYER, name) for name in gold}

    def report(tables):
        joined = tables["fact_sales"].join(tables["dim_customers"], "customer_key", "left")
        groups = joined.groupBy("product_key", "order_date", "country", "marital_status", "new_gen", F.year("birthdate"))
        return Counter(tuple(r) for r in groups.agg(
            F.count(F.lit(1)), F.sum("sales_amount"), F.countDistinct("order_number"), F.countDistinct("customer_id")).collect())

    assert report(copy) == report(gold)
    for table, columns in (("dim_customers", ["customer_key", "customer_id", "customer_number"]), ("fact_sales", ["order_number"])):
        assert copy[table].dtypes == gold[table].select(*copy[table].columns).dtypes
        for c in columns:
            before, after = ({r[0] for r in t[table].select(c).collect()} for t in (gold, copy))
            assert len(before) == len(after) and (before & after) <= {None}
    assert copy["dim_customers"].where("first_name is not null or last_name is not null or dayofyear(birthdate) > 1").isEmpty()
    texts = spark.read.text(wh.parts(masking.LAYER, "dim_customers")[0])
    assert texts.where(F.col("value").contains("made up for this test")).isEmpty()
