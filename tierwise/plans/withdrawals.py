"""Taking landing files that turn out to be wrong out of a loaded warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.operators.joins import bounded_broadcast
from tierwise.params import AS_OF, ERROR_BUDGET, LOADED_AT
from tierwise.plans.jobs import _counts, read_extract_lines, refresh, write_checks, write_gold
from tierwise.plans.layers import Layers
from tierwise.plans.updates import LAYER_TABLES, new_warehouse
from tierwise.schemas import BRONZE, EXTRACT_LINES, SILVER_OF
from tierwise.sources import extracts
from tierwise.sources.warehouse import Warehouse

WITHDRAWN = "withdrawn_files"
QUARANTINE = ("rejected_lines", "held_lines", "replayed_lines")


def without_rows(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """``rows`` less one row for each equal row of ``gone``.

    Only rows that have an equal in ``gone`` are counted against it; all others pass as they are."""
    named = bounded_broadcast(gone.distinct().toDF(*[f"_gone_{c}" for c in gone.columns]))
    same = F.lit(True)
    for c in gone.columns:
        same = same & F.col(c).eqNullSafe(F.col(f"_gone_{c}"))
    return rows.join(named, same, "left_anti").unionByName(rows.join(named, same, "left_semi").exceptAll(gone))


def withdraw_files(
    wh: Warehouse, lines: DataFrame, as_of: dt.date = AS_OF, loaded_at: dt.datetime = LOADED_AT, budget: int = ERROR_BUDGET
) -> list[str]:
    """Take landing files out of every layer, given all their ``lines`` as they were loaded.

    Bronze loses the rows that these files brought, at loading or when quarantined lines were
    replayed, and keeps equal rows of other files.  Silver tables whose bronze changed and the
    gold tables are built again, checked, and released together with the rest.  Withdrawn
    paths are recorded: a file is withdrawn once, and a corrected one needs a new path.
    Returns the bronze tables that changed."""
    spark = wh.spark
    record = wh.read("quarantine", WITHDRAWN, spark.createDataFrame([], "path string").schema)
    lines = lines.join(record, "path", "left_anti")
    paths = lines.select("path").where("path is not null").distinct()
    listed = wh.write(paths, "quarantine", WITHDRAWN, release=False)
    paths = spark.read.parquet(listed)
    tables = {r[0] for r in paths.select(extracts.source_table(F.col("path"))).distinct().collect()}
    if not tables:
        return []
    few = bounded_broadcast(paths)
    loaded = extracts.classify_lines(lines)
    refused = bounded_broadcast(extracts.refused_files(loaded, budget))
    changed = [t for t in BRONZE if t in tables]
    replayed = None
    if wh.exists("quarantine", "replayed_lines"):
        replayed = extracts.classify_lines(wh.read("quarantine", "replayed_lines").join(few, "path", "left_semi").select(*EXTRACT_LINES.names))
    written, bronze = [], {t: wh.read("bronze", t, BRONZE[t]) for t in BRONZE}
    for table in changed:
        gone = extracts.accepted_rows(loaded, table, budget, refused=refused)
        if replayed is not None:
            gone = gone.unionByName(extracts.accepted_rows(replayed, table, budget, refused=refused.limit(0)))
        written.append(wh.write(without_rows(bronze[table], gone), "bronze", table, release=False))
        bronze[table] = spark.read.schema(BRONZE[table]).parquet(written[-1])
    for table in QUARANTINE:
        if wh.exists("quarantine", table):
            left = wh.read("quarantine", table).join(few, "path", "left_anti")
            written.append(wh.write(left, "quarantine", table, release=False))
    cleaned = Layers(spark, None, as_of, loaded_at, bronze=bronze)
    silver = {name: wh.read("silver", name) for table, name in SILVER_OF.items() if table not in changed}
    for name in (SILVER_OF[t] for t in changed):
        written.append(wh.write(cleaned.silver(name), "silver", name, release=False))
        silver[name] = spark.read.parquet(written[-1])
    stored = Layers(spark, None, as_of, loaded_at, bronze=bronze, silver=silver)
    written.append(write_checks(stored, wh))
    written += write_gold(stored, wh, release=False).values()
    wh.release(*written, appended=[listed])
    return changed


def withdraw_landing_files(spark: SparkSession, root: str, ending: str = r"[13579]\.csv\z") -> DataFrame:
    """Load a warehouse from the landing extracts in ``root``, then withdraw the files whose paths
    match ``ending``; report every table's rows before and after."""
    wh, lines, names = new_warehouse(spark, "withdrawn_files", root), read_extract_lines(spark, root), ["layer", "table_name"]
    refresh(wh, lines)
    before = _counts(spark, [(name, wh.parts(*name)) for name in LAYER_TABLES], names)
    withdraw_files(wh, lines.where(F.col("path").rlike(ending)))
    after = _counts(spark, [(name, wh.parts(*name)) for name in LAYER_TABLES], names)
    rows = before.withColumnRenamed("row_count", "rows_before")
    return rows.join(F.broadcast(after.withColumnRenamed("row_count", "rows_after")), names)
