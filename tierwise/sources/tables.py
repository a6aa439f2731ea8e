"""Reading a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``root``, with its declared schema when given."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))


def conform_schema(df: DataFrame, schema: StructType, text_limit: int | None = 50, overlong: str = "error") -> DataFrame:
    """Make rows fit a declared layer table: its column order and types, and
    at most ``text_limit`` characters per text value.

    ``overlong="error"`` fails the query on a longer value (as the declared
    tables refuse it); ``"flag"`` keeps every row and adds ``within_limit``."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    out = df.select(cols)
    if text_limit is None:
        return out
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    fits = F.lit(True)
    for name in texts:
        fits = fits & F.coalesce(F.char_length(F.col(name)) <= text_limit, F.lit(True))
    if overlong == "flag":
        return out.withColumn("within_limit", fits)
    if overlong == "error":
        message = F.lit(f"text value longer than {text_limit} characters")
        return out.where(F.when(fits, F.lit(True)).otherwise(F.raise_error(message)))
    raise ValueError(f"overlong must be 'error' or 'flag', not {overlong!r}")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a query by name; it is evaluated afresh on every read of the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
