"""Layer jobs: bronze load from landing extracts, silver load with checks,
gold build, and the whole refresh from landing files to gold.

Jobs write into a :class:`~tierwise.sources.warehouse.Warehouse`; each table
is replaced only once its new version is complete, so a failed or stopped
job leaves the previous tables readable and a rerun finishes the work.
Reports are read back from what was written.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.operators.joins import bounded_broadcast
from tierwise.operators.quality import raise_on_failure
from tierwise.params import AS_OF, ERROR_BUDGET, LOADED_AT
from tierwise.plans import gold
from tierwise.plans.checks import LoadWatch, silver_assertions
from tierwise.plans.layers import Layers
from tierwise.schemas import BRONZE, EXTRACT_LINES, SILVER_OF
from tierwise.sources import extracts
from tierwise.sources.tables import read_table
from tierwise.sources.warehouse import Warehouse

FROM_EXTRACTS = "from_extracts"
FROM_FILES = "from_files"
FROM_BRONZE_TABLES = "from_bronze_tables"


def _counts(spark: SparkSession, rows: list[tuple[tuple[str, ...], str | list[str]]], names: list[str]) -> DataFrame:
    """Row counts of written tables, one report row each, read lazily from storage."""
    parts = [
        spark.read.parquet(*([path] if isinstance(path, str) else path)).agg(
            *[F.lit(v).alias(n) for v, n in zip(keys, names)], F.count(F.lit(1)).alias("row_count")
        )
        for keys, path in rows
    ]
    return reduce(DataFrame.unionByName, parts)


def read_extract_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "extract_lines", EXTRACT_LINES)


# Bronze.

def write_extracts(lines: DataFrame, wh: Warehouse, budget: int = ERROR_BUDGET) -> dict[str, str]:
    """Parse landing lines into rows of the six bronze tables, not yet released.

    The quarantine gets every rejected line, and the fit lines of refused files, which are
    held until their file is accepted.  Returns the written folder of each table.  The
    classified lines are kept on local disk for the writes that read them."""
    classified = extracts.classify_lines(lines).persist(StorageLevel.DISK_ONLY)
    refused = extracts.refused_files(classified, budget).persist()
    try:
        few = bounded_broadcast(refused)
        written = {
            "rejected_lines": wh.write(extracts.rejected_lines(classified), "quarantine", "rejected_lines", release=False),
            "held_lines": wh.write(extracts.held_lines(classified, few), "quarantine", "held_lines", release=False),
        }
        for table in BRONZE:
            rows = extracts.accepted_rows(classified, table, budget, refused=few)
            written[table] = wh.write(rows, "bronze", table, release=False)
    finally:
        refused.unpersist()
        classified.unpersist()
    return written


def ingest_extracts(lines: DataFrame, wh: Warehouse, budget: int = ERROR_BUDGET) -> dict[str, str]:
    """Replace the six bronze tables and the quarantine from landing lines (see :func:`write_extracts`)."""
    written = write_extracts(lines, wh, budget)
    wh.release(*written.values())
    return written


def load_bronze(spark: SparkSession, root: str, budget: int = ERROR_BUDGET) -> DataFrame:
    """Replace the six bronze tables from the landing extracts in ``root``;
    report rows loaded per table."""
    wh = Warehouse.for_job(spark, FROM_EXTRACTS, root)
    written = ingest_extracts(read_extract_lines(spark, root), wh, budget)
    report = _counts(spark, [((t,), written[t]) for t in BRONZE], ["table_name"])
    return report.withColumnRenamed("row_count", "rows_loaded")


def load_csv_folder(spark: SparkSession, folder: str, budget: int = ERROR_BUDGET) -> DataFrame:
    """Replace the six bronze tables from the CSV files in and below ``folder``.

    A file's name stem picks its table.  Reports files, refused files, rejected
    and loaded rows of every table, zeros where it has no file."""
    lines = extracts.read_landing_files(spark, folder)
    ingest_extracts(lines, Warehouse.for_job(spark, FROM_FILES, folder), budget)
    files = extracts.file_report(extracts.classify_lines(lines), budget).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("files"), F.count_if("failed").alias("files_refused"),
        F.sum("rows_rejected").alias("rows_rejected"), F.sum("rows_loaded").alias("rows_loaded"))
    tables = spark.createDataFrame([(t,) for t in BRONZE], "table_name string")
    return tables.join(F.broadcast(files), "table_name", "left").fillna(0)


def extract_file_report(spark: SparkSession, root: str, budget: int = ERROR_BUDGET) -> DataFrame:
    """Per landing file: data lines, rows loaded, rejected lines and refusal."""
    return extracts.file_report(extracts.classify_lines(read_extract_lines(spark, root)), budget)


def ingest_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Write every rejected landing line, with its reason, to the quarantine
    table and return the table."""
    wh = Warehouse.for_job(spark, FROM_EXTRACTS, root)
    classified = extracts.classify_lines(read_extract_lines(spark, root))
    path = wh.write(extracts.rejected_lines(classified), "quarantine", "rejected_lines")
    return spark.read.parquet(path)


# Silver.

def _write_report(report: DataFrame, wh: Warehouse, strict: bool) -> str:
    path = wh.write(report, "audit", "quality_checks", release=False)
    if strict:
        raise_on_failure(wh.spark.read.parquet(path))
    return path


def write_checks(stored: Layers, wh: Warehouse, strict: bool = False) -> str:
    """Run the seven assertions over written tables and store the report, not yet released.

    Failed checks are recorded (and raise with ``strict``)."""
    return _write_report(silver_assertions(stored), wh, strict)


def write_silver(layers: Layers, wh: Warehouse, strict: bool = False, release: bool = True) -> dict[str, str]:
    """Clean the bronze tables of ``layers`` into the six silver tables, checking them on the way.

    The seven assertions are measured on the rows as they are read and written; failed ones
    are recorded (and raise with ``strict``).  Readers see the tables at once, or with
    ``release=False`` when the caller releases them."""
    watch = LoadWatch()
    cleaned = Layers(layers.spark, layers.root, layers.as_of, layers.loaded_at,
                     bronze={t: watch.table("bronze", t, layers.bronze(t)) for t in BRONZE})
    written = {name: wh.write(watch.table("silver", name, cleaned.silver(name)), "silver", name, release=False)
               for name in SILVER_OF.values()}
    written["quality_checks"] = _write_report(watch.report(layers.spark), wh, strict)
    if release:
        wh.release(*written.values())
    return written


def load_silver(
    spark: SparkSession, root: str, as_of: dt.date = AS_OF, loaded_at: dt.datetime = LOADED_AT, strict: bool = False
) -> DataFrame:
    """Rebuild the six silver tables from the bronze tables in ``root``, then
    run the silver checks; report rows per silver table."""
    wh = Warehouse.for_job(spark, FROM_BRONZE_TABLES, root)
    written = write_silver(Layers(spark, root, as_of, loaded_at), wh, strict)
    report = _counts(spark, [((n,), written[n]) for n in SILVER_OF.values()], ["table_name"])
    return report.withColumnRenamed("row_count", "rows_loaded")


# Gold.

def write_gold(layers: Layers, wh: Warehouse, release: bool = True) -> dict[str, str]:
    """Write both dimensions, then the fact keyed against the written dimensions.

    Readers see them at once, or with ``release=False`` when the caller releases them."""
    spark = layers.spark
    written = {
        "dim_customers": wh.write(layers.dim_customers, "gold", "dim_customers", release=False),
        "dim_products": wh.write(layers.dim_products, "gold", "dim_products", release=False),
    }
    dims = {k: spark.read.parquet(v) for k, v in written.items()}
    fact = gold.build_fact_sales(layers.crm_sales_details, dims["dim_products"], dims["dim_customers"])
    written["fact_sales"] = wh.write(fact, "gold", "fact_sales", release=False)
    if release:
        wh.release(*written.values())
    return written


def _gold_report(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    parts = []
    for table in ("dim_customers", "dim_products", "fact_sales"):
        df = spark.read.parquet(written[table])
        orphans = F.lit(None)
        if table == "fact_sales":
            known = spark.read.parquet(written["dim_products"]).select("product_key", F.lit(True).alias("known"))
            df, orphans = df.join(known, "product_key", "left"), F.count_if(F.col("known").isNull())
        parts.append(df.agg(F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                            orphans.cast("bigint").alias("orphans")))
    return reduce(DataFrame.unionByName, parts)


def build_gold(spark: SparkSession, root: str, as_of: dt.date = AS_OF, loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    """Load silver from the bronze tables in ``root``, publish both dimensions
    and then the fact, and validate the fact against products."""
    wh = Warehouse.for_job(spark, FROM_BRONZE_TABLES, root)
    silver_written = write_silver(Layers(spark, root, as_of, loaded_at), wh)
    stored = Layers(spark, root, as_of, loaded_at,
                    silver={n: spark.read.parquet(silver_written[n]) for n in SILVER_OF.values()})
    return _gold_report(spark, write_gold(stored, wh))


# Everything.

def refresh(
    wh: Warehouse, lines: DataFrame, as_of: dt.date = AS_OF, loaded_at: dt.datetime = LOADED_AT, budget: int = ERROR_BUDGET
) -> dict[tuple[str, str], str]:
    """Replace every layer of a warehouse from landing lines; returns the folder of each (layer, table)."""
    spark = wh.spark
    bronze_written = ingest_extracts(lines, wh, budget)
    bronze = {t: spark.read.parquet(bronze_written[t]) for t in BRONZE}
    silver_written = write_silver(Layers(spark, None, as_of, loaded_at, bronze=bronze), wh)
    stored = Layers(spark, None, as_of, loaded_at, bronze=bronze,
                    silver={n: spark.read.parquet(silver_written[n]) for n in SILVER_OF.values()})
    gold_written = write_gold(stored, wh)
    return (
        {("bronze", t): bronze_written[t] for t in BRONZE}
        | {("silver", n): silver_written[n] for n in SILVER_OF.values()}
        | {("gold", g): gold_written[g] for g in ("dim_customers", "dim_products", "fact_sales")}
    )


def refresh_warehouse(
    spark: SparkSession, root: str, as_of: dt.date = AS_OF, loaded_at: dt.datetime = LOADED_AT,
    budget: int = ERROR_BUDGET,
) -> DataFrame:
    """Landing extracts to gold in one job: bronze load (with quarantine),
    silver load with checks, gold build.  Reports every table's rows."""
    written = refresh(Warehouse.for_job(spark, FROM_EXTRACTS, root), read_extract_lines(spark, root), as_of, loaded_at, budget)
    return _counts(spark, list(written.items()), ["layer", "table_name"])
