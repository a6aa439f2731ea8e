"""Changes to a warehouse that is already loaded: new landing drops, repaired lines,
erased customers, and customer keys that last from load to load.

Each change writes only new folders and releases all it touches at once, so a job that
stops part-way changes nothing and can simply run again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise import functions as tf
from tierwise.operators.joins import bounded_broadcast
from tierwise.operators.keys import surrogate_key
from tierwise.params import AS_OF, ERROR_BUDGET, LOADED_AT
from tierwise.plans import silver
from tierwise.plans.jobs import (
    _counts,
    ingest_extracts,
    read_extract_lines,
    write_checks,
    write_extracts,
    write_gold,
    write_silver,
)
from tierwise.plans.layers import Layers
from tierwise.schemas import BRONZE, GOLD, SILVER_OF, SOURCE_STEMS
from tierwise.sources import extracts
from tierwise.sources.tables import read_table, table_path
from tierwise.sources.warehouse import Warehouse

LAYER_TABLES = [("bronze", t) for t in BRONZE] + [("silver", t) for t in SILVER_OF.values()] + [("gold", t) for t in GOLD]
CORRECTIONS = "path string, line_no int, line string"


def new_warehouse(spark: SparkSession, job: str, root: str) -> Warehouse:
    """A warehouse of its own for one run of a job."""
    return Warehouse.for_job(spark, job, f"{root}#{uuid.uuid4().hex}")


def stand_up(wh: Warehouse, root: str, as_of: dt.date = AS_OF, loaded_at: dt.datetime = LOADED_AT, others: tuple[str, ...] = ()) -> None:
    """Load a warehouse from typed bronze tables in ``root``, which are read where they are."""
    wh.release(adopted={f"bronze/{t}": table_path(root, t) for t in (*BRONZE, *others)})
    written = write_silver(Layers(wh.spark, root, as_of, loaded_at), wh, release=False)
    wh.release(*written.values(), *write_gold(_layers(wh, {}, written, as_of, loaded_at), wh, release=False).values())


def _read(wh: Warehouse, layer: str, table: str, *more: str) -> DataFrame:
    """A released table together with folders that are not released yet."""
    reader = wh.spark.read.schema(BRONZE[table]) if layer == "bronze" and table in BRONZE else wh.spark.read
    return reader.parquet(*wh.parts(layer, table), *more)


def _layers(wh: Warehouse, bronze: dict[str, DataFrame], written: dict[str, str], as_of: dt.date, loaded_at: dt.datetime) -> Layers:
    """Layers over newly written silver tables and given bronze tables."""
    found = {n: wh.spark.read.parquet(written[n]) for n in SILVER_OF.values() if n in written}
    return Layers(wh.spark, None, as_of, loaded_at, bronze=bronze, silver=found)


# New landing drops.

def _redone(old: DataFrame, bronze: DataFrame, new: DataFrame, keys: dict[str, Column], clean) -> DataFrame:
    """Silver rows with the keys that new bronze rows touch cleaned again, and all others as they are.

    ``keys`` gives each silver key column as an expression over bronze."""
    touched = bounded_broadcast(new.select(*[c.alias(f"_touched_{k}") for k, c in keys.items()]).distinct())

    def of(df: DataFrame, columns: dict[str, Column], how: str) -> DataFrame:
        same = F.lit(True)
        for k, c in columns.items():
            same = same & c.eqNullSafe(F.col(f"_touched_{k}"))
        return df.join(touched, same, how)

    kept = of(old, {k: F.col(k) for k in keys}, "left_anti")
    return kept.unionByName(clean(of(bronze, keys, "left_semi")))


def append_drop(
    wh: Warehouse, lines: DataFrame, drop: str, as_of: dt.date = AS_OF, loaded_at: dt.datetime = LOADED_AT, budget: int = ERROR_BUDGET
) -> bool:
    """Add a landing drop to bronze and bring silver and gold up to date.

    ``drop`` names the drop: one that is in the warehouse already is not added again (False).
    Sales, location, demographic and category rows are cleaned on their own and appended.
    A customer or product may change through any of its records, so those that the drop
    touches are cleaned again from all their bronze rows.  Gold keys are numbered densely
    over all rows, so the gold tables are written anew from silver."""
    mark = f"drop/{drop}"
    if wh.reached(mark) is not None:
        return False
    added = write_extracts(lines, wh, budget)
    new = {t: wh.spark.read.schema(BRONZE[t]).parquet(added[t]) for t in BRONZE}
    bronze = {t: _read(wh, "bronze", t, added[t]) for t in BRONZE}
    of_new = Layers(wh.spark, None, as_of, loaded_at, bronze=new)
    customers = _redone(
        wh.read("silver", "crm_cust_info"), bronze["crm_customer_info"], new["crm_customer_info"].where("cst_id is not null"),
        {"cst_id": F.col("cst_id")}, lambda rows: silver.clean_customers(rows, loaded_at))
    products = _redone(
        wh.read("silver", "crm_prd_info"), bronze["crm_product_info"], new["crm_product_info"],
        {"cat_id": tf.key_category("prd_key"), "prd_key": tf.key_suffix("prd_key")}, lambda rows: silver.clean_products(rows, loaded_at))
    replaced = {t: wh.write(df, "silver", t, release=False) for t, df in (("crm_cust_info", customers), ("crm_prd_info", products))}
    appended = {t: wh.write(of_new.silver(t), "silver", t, release=False) for t in SILVER_OF.values() if t not in replaced}
    stored = Layers(wh.spark, None, as_of, loaded_at, bronze=bronze, silver={
        **{t: wh.spark.read.parquet(path) for t, path in replaced.items()},
        **{t: _read(wh, "silver", t, path) for t, path in appended.items()}})
    replaced["quality_checks"] = write_checks(stored, wh)
    replaced |= write_gold(stored, wh, release=False)
    return wh.release(*replaced.values(), appended=[*added.values(), *appended.values()], marks={mark: 1})


def append_landing_drop(spark: SparkSession, root: str, as_of: dt.date = AS_OF, loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    """Load a warehouse from the typed tables in ``root``, then add its landing extracts as a new
    drop; report every table's rows before and after."""
    wh = new_warehouse(spark, "appended_drop", root)
    stand_up(wh, root, as_of, loaded_at)
    names = ["layer", "table_name"]
    before = _counts(spark, [(name, wh.parts(*name)) for name in LAYER_TABLES], names)
    append_drop(wh, read_extract_lines(spark, root), "extract_lines", as_of, loaded_at)
    after = _counts(spark, [(name, wh.parts(*name)) for name in LAYER_TABLES], names)
    rows = before.withColumnRenamed("row_count", "rows_before")
    return rows.join(F.broadcast(after.withColumnRenamed("row_count", "rows_after")), names)


# Repaired lines.

def replay_quarantine(wh: Warehouse, corrections: DataFrame, budget: int = ERROR_BUDGET) -> DataFrame:
    """Load quarantined lines that ``corrections`` (path, line_no, line) make fit; return the lines loaded.

    Each file is judged again with its corrections in place.  While it has more unfit lines
    than the budget, its fit lines are held back; once accepted, they all load.  Lines still
    unfit stay in quarantine with their newest text.  Loaded lines leave the quarantine and
    are recorded, so the same corrections load nothing a second time.  Corrections of
    lines that are not in quarantine are ignored; of several for one line, the greatest text counts."""
    spark = wh.spark
    fixes = corrections.groupBy("path", "line_no").agg(F.max("line").alias("_fixed"))
    rejected = _read(wh, "quarantine", "rejected_lines").join(fixes, ["path", "line_no"], "left")
    rejected = rejected.select("path", "line_no", F.coalesce("_fixed", "line").alias("line"))
    held = _read(wh, "quarantine", "held_lines")
    judged = extracts.classify_lines(rejected.unionByName(held)).persist(StorageLevel.DISK_ONLY)
    refused = extracts.refused_files(judged, budget).persist()
    try:
        few = bounded_broadcast(refused)
        fit = judged.where(F.col("is_data") & F.col("reason").isNull() & F.col("table_name").isNotNull())
        loaded = fit.join(few, fit["path"] == few["_refused"], "left_anti").select("path", "line_no", "table_name", "line")
        record = wh.write(loaded, "quarantine", "replayed_lines", release=False)
        tables = [r[0] for r in spark.read.parquet(record).select("table_name").distinct().collect()]
        rows = [wh.write(extracts.accepted_rows(judged, t, budget, refused=few), "bronze", t, release=False) for t in tables]
        left = [wh.write(extracts.rejected_lines(judged), "quarantine", "rejected_lines", release=False),
                wh.write(extracts.held_lines(judged, few), "quarantine", "held_lines", release=False)]
    finally:
        refused.unpersist()
        judged.unpersist()
    wh.release(*left, appended=[*rows, *([record] if rows else [])])
    return spark.read.parquet(record)


def quarantine_replay(spark: SparkSession, root: str) -> DataFrame:
    """Load bronze from the landing extracts in ``root``, then replay its quarantine with the
    corrections sent since; return the lines that were appended."""
    wh = new_warehouse(spark, "replayed_quarantine", root)
    ingest_extracts(read_extract_lines(spark, root), wh)
    return replay_quarantine(wh, spark.read.schema(CORRECTIONS).parquet(table_path(root, "corrected_lines")))


# Erased customers.

PROFILES = "web_customer_profiles"
_NUMBER_FIELDS = {"cust_info": 1, "CUST_AZ12": 0, "LOC_A101": 0}
_ID_FIELDS = {"cust_info": 0, "sales_details": 2}
"""Where the fields of a landing line hold a customer's number and id."""


def _number(c: Column) -> Column:
    return F.upper(F.trim(c))


def _erp_number(c: Column) -> Column:
    """A customer number as either ERP source writes it."""
    return _number(tf.strip_chars(tf.strip_prefix(c, "NAS"), "-"))


def _without(df: DataFrame, keys: DataFrame, key: Column) -> DataFrame:
    return df.join(keys, key == keys[keys.columns[0]], "left_anti")


def _quarantine_without(lines: DataFrame, ids: DataFrame, numbers: DataFrame) -> DataFrame:
    """Quarantined lines that name none of the customers."""
    def field(places: dict[str, int]) -> Column:
        table, out = extracts.source_table(F.col("path")), F.lit(None).cast("string")
        for stem, place in places.items():
            out = F.when(table == SOURCE_STEMS[stem], F.get(F.split("line", ","), place)).otherwise(out)
        return F.trim(F.rtrim(F.regexp_replace(out, "\r", "")))

    return _without(_without(lines, ids, field(_ID_FIELDS).try_cast("bigint")), numbers, _erp_number(field(_NUMBER_FIELDS)))


def erase(wh: Warehouse, requests: DataFrame, as_of: dt.date = AS_OF, loaded_at: dt.datetime = LOADED_AT) -> dict[str, list[str]]:
    """Erase the customers whose ids are in ``requests`` (one column) from every layer.

    Their customer records, profiles, demographics and locations go, also records without an
    id that carry their number; quarantined lines that name them go too.  Their sales stay
    without a customer.  Silver and gold are built again from what is left, and all of it is
    released at once.  Folders that held the rows before are listed by
    :meth:`Warehouse.superseded` for the operator to delete.  Returns the bronze folders as
    they were before."""
    spark = wh.spark
    before = {t: wh.parts("bronze", t) for t in (*BRONZE, PROFILES)}
    bronze = {t: _read(wh, "bronze", t) for t in before if before[t]}
    ids = bounded_broadcast(requests.select(F.col(requests.columns[0]).alias("_erased_id")).where("_erased_id is not null").distinct())
    crm = bronze["crm_customer_info"]
    named = crm.join(ids, F.col("cst_id") == F.col("_erased_id"), "left_semi")
    numbers = bounded_broadcast(named.select(_number(F.col("cst_key")).alias("_erased_number")).where("_erased_number is not null").distinct())
    unnamed = F.when(F.col("cst_id").isNull(), _number(F.col("cst_key")))
    kept = {
        "crm_customer_info": _without(_without(crm, ids, F.col("cst_id")), numbers, unnamed),
        "erp_customer_data_az12": _without(
            bronze["erp_customer_data_az12"], numbers, _number(tf.strip_prefix("cid", "NAS"))),
        "erp_customer_location_a101": _without(
            bronze["erp_customer_location_a101"], numbers, _number(tf.strip_chars("cid", "-"))),
    }
    if PROFILES in bronze:
        kept[PROFILES] = _without(bronze[PROFILES], ids, F.col("cst_id"))
    sales = bronze["crm_sales_details"].join(ids, F.col("sls_cust_id") == F.col("_erased_id"), "left")
    sales = sales.withColumn("sls_cust_id", F.when(F.col("_erased_id").isNull(), F.col("sls_cust_id")))
    kept["crm_sales_details"] = sales.select(*BRONZE["crm_sales_details"].names)
    written = {f"bronze/{t}": wh.write(df, "bronze", t, release=False) for t, df in kept.items()}
    for table in ("rejected_lines", "held_lines", "replayed_lines"):
        if wh.exists("quarantine", table):
            lines = _quarantine_without(_read(wh, "quarantine", table), ids, numbers)
            written[f"quarantine/{table}"] = wh.write(lines, "quarantine", table, release=False)
    left = bronze | {t: spark.read.parquet(written[f"bronze/{t}"]) for t in kept}
    cleaned = write_silver(Layers(spark, None, as_of, loaded_at, bronze=left), wh, release=False)
    built = write_gold(_layers(wh, left, cleaned, as_of, loaded_at), wh, release=False)
    wh.release(*written.values(), *cleaned.values(), *built.values())
    return before


def erase_customers(spark: SparkSession, root: str, ending: str = "07") -> DataFrame:
    """Erase the customers whose ids end in ``ending`` from a warehouse loaded from the tables in
    ``root``; report the rows erased and left per source table (for sales, the lines that lost their customer)."""
    wh = new_warehouse(spark, "erased_customers", root)
    wh.release(adopted={f"bronze/{t}": table_path(root, t) for t in (*BRONZE, PROFILES)})
    ids = read_table(spark, root, "crm_customer_info", BRONZE["crm_customer_info"]).select("cst_id")
    before = erase(wh, ids.where(F.col("cst_id").cast("string").endswith(ending)))
    tables = ["crm_customer_info", "erp_customer_data_az12", "erp_customer_location_a101", PROFILES, "crm_sales_details"]

    def figures(parts: dict[str, list[str]], name: str) -> DataFrame:
        rows = _counts(spark, [((t,), parts[t]) for t in tables], ["table_name"]).withColumnRenamed("row_count", name)
        known = spark.read.parquet(*parts["crm_sales_details"]).agg(F.count("sls_cust_id").alias(f"{name}_known"))
        return rows.join(F.broadcast(known), F.col("table_name") == "crm_sales_details", "left")

    both = figures(before, "old").join(figures({t: wh.parts("bronze", t) for t in tables}, "rows_left"), "table_name")
    erased = F.coalesce(F.col("old_known") - F.col("rows_left_known"), F.col("old") - F.col("rows_left"))
    return both.select("table_name", erased.alias("rows_erased"), "rows_left")


# Lasting customer keys.

KEY_REGISTER = "customer_id long, customer_key long, first_load int"


def register_customers(wh: Warehouse, ids: DataFrame, load: int) -> bool:
    """Give the customer ids (one column) that have no key yet the next whole numbers, ascending by id.

    Keys are kept in the warehouse's key register and never change.  Loads are numbered
    upwards; a load that is not above the last one registered changes nothing (False).
    Loads run one after the other."""
    if (wh.reached("customer_keys") or 0) >= load:
        return False
    known = wh.read("keys", "customers", _schema(wh.spark))
    new = ids.select(F.col(ids.columns[0]).alias("customer_id")).where("customer_id is not null").distinct()
    new = new.join(known.select("customer_id"), "customer_id", "left_anti")
    last = known.agg(F.coalesce(F.max("customer_key"), F.lit(0))).first()[0]
    numbered = surrogate_key(new, ["customer_id"], "n")
    rows = numbered.select("customer_id", (F.col("n") + last).alias("customer_key"), F.lit(load).alias("first_load"))
    return wh.release(appended=[wh.write(rows, "keys", "customers", release=False)], marks={"customer_keys": load})


def _schema(spark: SparkSession):
    return spark.createDataFrame([], KEY_REGISTER).schema


UNDATED_LOAD = 1


def stable_customer_keys(spark: SparkSession, root: str) -> DataFrame:
    """Register the customers of ``root`` load by load, a calendar year of records each and
    undated records first; return every customer's lasting key and first load."""
    wh = new_warehouse(spark, "customer_keys", root)
    records = read_table(spark, root, "crm_customer_info", BRONZE["crm_customer_info"]).where("cst_id is not null")
    load = F.coalesce(F.year("cst_create_date"), F.lit(UNDATED_LOAD))
    for (year,) in sorted(records.select(load).distinct().collect()):
        register_customers(wh, records.where(load == year).select("cst_id"), year)
    keys = wh.read("keys", "customers", _schema(spark))
    return keys.select("customer_id", "customer_key", F.nullif("first_load", F.lit(UNDATED_LOAD)).alias("first_load_year"))
