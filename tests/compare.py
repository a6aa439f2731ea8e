"""Comparison of Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from tierwise.plans.sql import reference_sql
from tierwise.schemas import BRONZE


def duck_tables(con: duckdb.DuckDBPyConnection, root: str) -> None:
    for name in [*BRONZE, "extract_lines"]:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{path}')")


def run_reference(name: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    duck_tables(con, root)
    cur = con.execute(reference_sql(name))
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def _sorted(out: list[tuple]) -> list[tuple]:
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def spark_rows(df, cols=None) -> list[tuple]:
    cols = cols or df.columns
    return _sorted([tuple(_norm(v) for v in r) for r in df.select(*cols).collect()])


def assert_matches_reference(df, name: str, root: str) -> None:
    cols, expected = run_reference(name, root)
    assert cols == df.columns, (cols, df.columns)
    got = spark_rows(df)
    want = _sorted([tuple(_norm(v) for v in r) for r in expected])
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
