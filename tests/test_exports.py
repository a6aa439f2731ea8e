import pytest

from tierwise.plans import exports
from tierwise.plans.layers import Layers
from tierwise.schemas import GOLD
from tierwise.sources import delimited
from tierwise.sources.warehouse import Warehouse


def test_fingerprints_tell_rows_apart(spark):
    of = lambda *rows: exports.fingerprint(spark.createDataFrame(list(rows), "a string, b string"))
    assert of(("x", None), ("y", "")) == of(("y", ""), ("x", None))
    assert len({of(("x", None)), of((None, "x")), of(("x", "")), of(("x", None), ("x", None)), of()}) == 5


def test_an_export_that_lost_something_is_not_released(spark, odd, scratch_dir, monkeypatch):
    wh, layers = Warehouse(spark, scratch_dir), Layers(spark, odd)
    gold = {name: layers.gold(name) for name in exports.TABLES}
    first = exports.export_csv(gold, wh)
    write = delimited.write_csv
    monkeypatch.setattr(delimited, "write_csv", lambda df, *to: write(df.dropDuplicates(df.columns[:1]), *to))
    with pytest.raises(RuntimeError, match="fact_sales"):
        exports.export_csv(gold, wh)
    assert {name: wh.parts(exports.LAYER, name) for name in exports.TABLES} == {name: [path] for name, path in first.items()}


def test_sales_are_written_where_they_are_read(spark, odd, scratch_dir, monkeypatch):
    layers = Layers(spark, odd)
    stored = {name: spark.read.parquet(Warehouse(spark, scratch_dir).write(layers.gold(name), "gold", name)) for name in exports.TABLES}
    write, plans = delimited.write_csv, []
    monkeypatch.setattr(delimited, "write_csv", lambda df, *to: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write(df, *to))
    exports.export_csv(stored, Warehouse(spark, scratch_dir))
    assert len(plans) == 3 and not any("Exchange" in plan for plan in plans)


def test_empty_tables(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    exports.export_csv({name: spark.createDataFrame([], GOLD[name]) for name in exports.TABLES}, wh)
    assert all(wh.exists(exports.LAYER, name) for name in exports.TABLES)
