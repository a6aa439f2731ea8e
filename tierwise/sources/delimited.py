"""Comma-separated files that give back exactly the rows written to them.

UTF-8 with a header in every file.  NULL is an empty field, an empty text a quoted one.
Text with a comma, quote or line break is quoted, with its quotes doubled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

ROWS_PER_FILE = 5_000_000
"""A quoted line break keeps a reader from splitting a file, so files stay small enough for one task."""

_RULES = {
    "header": True, "encoding": "UTF-8", "quote": '"', "escape": '"', "dateFormat": "yyyy-MM-dd", "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, folder: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` to a new folder, with a subfolder for each value of ``partition_by``."""
    writer = df.write.mode("errorifexists").options(**_RULES, nullValue="", emptyValue='""', maxRecordsPerFile=ROWS_PER_FILE)
    (writer.partitionBy(*partition_by) if partition_by else writer).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The rows of :func:`write_csv`.  A value that doesn't fit ``schema`` is an error."""
    never = f"null-{uuid.uuid4().hex}"  # what an unquoted empty field reads as, so that a quoted one stays a text
    return spark.read.schema(schema).options(**_RULES, multiLine=True, mode="FAILFAST", nullValue=never, emptyValue="").csv(folder)
