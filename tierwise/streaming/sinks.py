"""Idempotent micro-batch output for ``foreachBatch`` sinks.

Each micro-batch writes into ``<base>/batch=<id>/attempt=<stamp>``.  A batch
replayed after a restart writes another attempt; readers take one complete
attempt per batch, so a replay neither loses nor repeats rows, and no file is
ever deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierwise.sources import storage


def batch_folder(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/batch={batch_id:012d}"


def write_attempt(df: DataFrame, base: str, batch_id: int) -> str:
    """Write one attempt of a micro-batch's output and return its folder."""
    path = f"{batch_folder(base, batch_id)}/attempt={int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def committed_batches(spark: SparkSession, base: str) -> dict[int, str]:
    """Batch id to the folder of its first complete attempt."""
    out = {}
    for name, path in storage.subdirs(spark, base):
        if not name.startswith("batch="):
            continue
        for attempt, attempt_path in storage.subdirs(spark, path):
            if attempt.startswith("attempt=") and storage.is_complete(spark, attempt_path):
                out[int(name.split("=", 1)[1])] = attempt_path
                break
    return out


def read_batches(spark: SparkSession, base: str, schema: StructType, after: int = -1) -> DataFrame:
    """All committed batch outputs with an id above ``after``, as one DataFrame."""
    paths = [p for b, p in sorted(committed_batches(spark, base).items()) if b > after]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def read_latest_batch(spark: SparkSession, base: str, schema: StructType) -> DataFrame:
    """The output of the newest committed batch (for sinks that rewrite a full result)."""
    batches = committed_batches(spark, base)
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batches[max(batches)])
