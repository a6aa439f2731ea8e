"""Streaming jobs over arriving sales and customer data.

Each ``start_*`` function takes a streaming DataFrame, an output folder and
a checkpoint folder (both on storage shared by the cluster), and returns the
started :class:`~pyspark.sql.streaming.StreamingQuery`.  Progress and state
live in the checkpoint, so a stopped query restarted with the same folders
resumes where it stopped.  ``read_*`` functions return the current result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tierwise.operators.aggregates import total
from tierwise.operators.cleanse import audit_stamp
from tierwise.operators.joins import bounded_broadcast, shuffled
from tierwise.operators.windows import latest_per_key
from tierwise.params import ERROR_BUDGET, LOADED_AT
from tierwise.plans.silver import clean_customers, clean_sales_columns, customer_preference
from tierwise.schemas import BRONZE, SILVER
from tierwise.sources import extracts
from tierwise.sources.warehouse import Warehouse
from tierwise.streaming.sinks import committed_batches, read_batches, read_latest_batch, write_attempt

SALES = "crm_sales_details"
SALES_COLUMNS = BRONZE[SALES].names


def _writer(stream: DataFrame, checkpoint: str, available_now: bool):
    w = stream.writeStream.option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if available_now else w


# Landing files into bronze sales.

BRONZE_SALES_LINES = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("line_no", T.IntegerType())] + BRONZE[SALES].fields
)
REJECTED_LINES = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("line_no", T.IntegerType()),
     T.StructField("line", T.StringType()), T.StructField("reason", T.StringType())]
)


FOLDERS_PER_TABLE = 50
"""Folders that micro-batches add to a table before it is written into one."""


def append_batch(wh: Warehouse, stream: str, batch_id: int, rows: dict[tuple[str, str], DataFrame]) -> bool:
    """Append one micro-batch to tables of the warehouse, exactly once.

    ``rows`` gives the new rows by layer and table.  They are released together with the
    number of the batch, so a batch that is replayed after a stop adds nothing (False).
    ``stream`` names the query; a new checkpoint needs a new name."""
    mark = f"stream/{stream}"
    last = wh.reached(mark)
    if last is not None and last >= batch_id:
        return False
    written = [wh.write(df, *table, release=False) for table, df in rows.items()]
    released = wh.release(appended=written, marks={mark: batch_id})
    for table in rows:
        wh.compact(*table, above=FOLDERS_PER_TABLE)
    return released


def start_sales_landing(
    lines: DataFrame, wh: Warehouse, checkpoint: str, budget: int = ERROR_BUDGET, available_now: bool = False,
    stream: str = "sales_landing",
) -> StreamingQuery:
    """Append the accepted lines of arriving sales extracts to the warehouse's bronze sales and
    quarantine the rejected ones.

    ``lines`` streams landing files as rows ``(path, line_no, line)``; a file
    arrives whole, so its error budget is judged within one micro-batch.
    Accepted rows keep their file and line number beside the bronze columns."""

    def load(batch: DataFrame, batch_id: int) -> None:
        mine = batch.where(extracts.source_table(F.col("path")) == SALES)
        classified = extracts.classify_lines(mine).persist()
        try:
            append_batch(wh, stream, batch_id, {
                ("bronze", SALES): extracts.accepted_rows(classified, SALES, budget, keep_position=True),
                ("quarantine", "rejected_lines"): extracts.rejected_lines(classified)})
        finally:
            classified.unpersist()

    return _writer(lines, checkpoint, available_now).foreachBatch(load).start()


def read_sales_landing(wh: Warehouse) -> DataFrame:
    """Bronze sales rows that :func:`start_sales_landing` has loaded so far."""
    return wh.read("bronze", SALES, BRONZE_SALES_LINES).where("path is not null")


def read_sales_quarantine(wh: Warehouse) -> DataFrame:
    return wh.read("quarantine", "rejected_lines", REJECTED_LINES)


# Daily totals.

DAILY_TOTALS = T.StructType([
    T.StructField("order_date", T.DateType()), T.StructField("lines", T.LongType()),
    T.StructField("sales_amount", T.LongType()),
])


def daily_sales(sales: DataFrame) -> DataFrame:
    """Lines and 64-bit sales amount per cleaned order date (NULL one group)."""
    clean = clean_sales_columns(sales)
    return clean.groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.count(F.lit(1)).alias("lines"), total("sls_sales").alias("sales_amount")
    )


def start_daily_sales(sales: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Maintain daily sales totals over a stream of bronze sales lines.

    No watermark: a line arriving months late still counts in its own day.
    The state holds one row per order date, so it stays small; each
    micro-batch publishes the full table of totals."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        write_attempt(batch, out, batch_id)

    totals = daily_sales(sales)
    return _writer(totals, checkpoint, available_now).outputMode("complete").foreachBatch(publish).start()


def read_daily_sales(spark: SparkSession, out: str) -> DataFrame:
    return read_latest_batch(spark, out, DAILY_TOTALS)


def read_dedup_sales(spark: SparkSession, out: str) -> DataFrame:
    return Warehouse(spark, out).read("bronze", SALES, BRONZE[SALES])


def read_incremental_silver_sales(wh: Warehouse) -> DataFrame:
    return wh.read("silver", SALES, SILVER[SALES])


# De-duplication.

LINE_HASH = "line_hash"
HASHED_LINES = T.StructType(BRONZE[SALES].fields + [T.StructField(LINE_HASH, T.LongType())])


def _sent(hashes: DataFrame) -> DataFrame:
    """Have a join send hashes to every task, or each task its part where they are too many."""
    shipped = bounded_broadcast(hashes)
    return shuffled(hashes) if shipped is hashes else shipped


@contextmanager
def new_lines(lines: DataFrame, stored: DataFrame) -> Iterator[DataFrame]:
    """Distinct sales lines of ``lines`` that equal none of ``stored`` (NULL equal to NULL).

    ``stored`` has the hash of each line beside it, and so has the result.  Lines whose hash
    occurs once are new; only the others are compared as a whole."""
    hashed = lines.select(*SALES_COLUMNS, F.xxhash64(*SALES_COLUMNS).alias(LINE_HASH))
    hashes = hashed.groupBy(LINE_HASH).agg((F.count(F.lit(1)) > 1).alias("repeated")).persist()
    arrived = _sent(hashes.select(LINE_HASH))
    again = hashes.where("repeated").select(LINE_HASH).union(
        stored.select(LINE_HASH).join(arrived, LINE_HASH, "left_semi")).persist()
    compared = _sent(again)
    known = stored.join(compared, LINE_HASH, "left_semi").withColumn("known", F.lit(True))
    repeated = (
        hashed.join(compared, LINE_HASH, "left_semi").withColumn("known", F.lit(False)).unionByName(known)
        .groupBy(*HASHED_LINES.names).agg(F.max("known").alias("known")).where(~F.col("known")).drop("known"))
    try:
        yield hashed.join(compared, LINE_HASH, "left_anti").unionByName(repeated)
    finally:
        again.unpersist()
        hashes.unpersist()


def start_dedup_sales(sales: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Drop sales lines equal in all nine columns (NULL equal to NULL) to an
    earlier line.

    The stored lines are themselves the memory of what was seen, so no task
    keeps them between micro-batches.  Each micro-batch is read several times
    and stored exactly once."""

    def load(batch: DataFrame, batch_id: int) -> None:
        wh = Warehouse(batch.sparkSession, out)
        stored = wh.read("bronze", SALES, HASHED_LINES)
        with new_lines(batch, stored) as new:
            append_batch(wh, "distinct_sales", batch_id, {("bronze", SALES): new})

    return _writer(sales, checkpoint, available_now).foreachBatch(load).start()


# Incremental silver sales.

def start_incremental_silver_sales(
    sales: DataFrame, wh: Warehouse, checkpoint: str, loaded_at: dt.datetime = LOADED_AT, available_now: bool = False,
    stream: str = "silver_sales",
) -> StreamingQuery:
    """Clean each arriving batch of bronze sales as the silver rules do and
    append it once to the warehouse's silver sales; a restart resumes at the first batch not released."""
    clean = audit_stamp(clean_sales_columns(sales), loaded_at)

    def load(batch: DataFrame, batch_id: int) -> None:
        append_batch(wh, stream, batch_id, {("silver", SALES): batch})

    return _writer(clean, checkpoint, available_now).foreachBatch(load).start()


# Customer upserts.

CUSTOMER_RECORDS = BRONZE["crm_customer_info"]


COMPACT_EVERY = 20
"""Micro-batches between compactions of the customer merge table."""


def preferred_customer_records(spark: SparkSession, out: str) -> DataFrame:
    """The preferred bronze record per customer id stored so far: the newest
    compacted base plus every batch committed after it."""
    bases = committed_batches(spark, f"{out}/base")
    after = max(bases) if bases else -1
    parts = read_batches(spark, out, CUSTOMER_RECORDS, after=after)
    if bases:
        parts = spark.read.schema(CUSTOMER_RECORDS).parquet(bases[after]).unionByName(parts)
    return latest_per_key(parts, ["cst_id"], customer_preference())


def start_customer_merge(
    customers: DataFrame, out: str, checkpoint: str, available_now: bool = False, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    """Upsert arriving CRM customer records by id, keeping each customer's
    preferred record.

    Each micro-batch stores the preferred record per id among its own rows;
    every ``compact_every`` batches the preferred records so far are written
    as a new base, so reading never has to merge more than that many
    batches.  Choosing the preferred record is associative, commutative and
    idempotent, so the table (:func:`read_customer_merge`) is independent of
    batch sizes and order, and unchanged by a replayed batch."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("cst_id").isNotNull())
        write_attempt(latest_per_key(rows, ["cst_id"], customer_preference()), out, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            write_attempt(preferred_customer_records(batch.sparkSession, out), f"{out}/base", batch_id)

    return _writer(customers, checkpoint, available_now).foreachBatch(merge).start()


def read_customer_merge(spark: SparkSession, out: str, loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    """The current-customer table: one cleaned, preferred record per id."""
    return clean_customers(preferred_customer_records(spark, out), loaded_at)
