"""Parsing of landing extracts: comma-separated lines into typed bronze rows.

A landing file is a set of rows ``(path, line_no, line)``.  Its file name
stem picks the bronze table.  Line 1 is a header.  One trailing carriage
return is dropped and a line left empty is ignored.  Fields split at every
comma and bind by position; quotes are data and spaces are kept; an empty
field is NULL.  A line is rejected when its field count differs from the
table's, or a field does not convert: integers are an optional sign and
digits within the column type's range, dates and timestamps are
``yyyy-MM-dd`` (timestamps at midnight).  A file with more rejected lines
than the error budget loads nothing.

Everything is a column expression evaluated where the lines are; per-file
figures come from one aggregation, and only the (few) refused file paths
are joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwise.operators.joins import bounded_broadcast
from tierwise.params import ERROR_BUDGET
from tierwise.schemas import BRONZE, SOURCE_STEMS
from tierwise.sources.warehouse import scratch_table

FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"

_STEM = r"^(.*/)?(" + "|".join(SOURCE_STEMS) + r")(_[0-9]+)?\.csv$"
_INTEGER = r"^[+-]?[0-9]+\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def source_table(path: Column) -> Column:
    """Bronze table named by a landing file's name stem; NULL for other files."""
    stem = F.regexp_extract(path, _STEM, 2)
    out = None
    for s, table in SOURCE_STEMS.items():
        out = F.when(stem == s, F.lit(table)) if out is None else out.when(stem == s, F.lit(table))
    return out


def _text(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def _typed(raw: Column, dtype: T.DataType) -> Column:
    """The field's value in the column type (NULL when empty or invalid)."""
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return F.when(raw.rlike(_INTEGER), raw.try_cast(dtype))
    if isinstance(dtype, T.DateType):
        return F.when(raw.rlike(_DATE), F.try_to_date(raw, "yyyy-MM-dd"))
    if isinstance(dtype, T.TimestampNTZType):
        return F.when(raw.rlike(_DATE), F.try_to_date(raw, "yyyy-MM-dd")).cast("timestamp_ntz")
    return F.nullif(raw, F.lit(""))


def _field(i: int) -> Column:
    return F.get(F.col("_fields"), i)


def _fits(table: str | T.StructType) -> Column:
    """True when every field of a line of ``table`` converts (empty fields are NULL)."""
    schema = BRONZE[table] if isinstance(table, str) else table
    ok = F.lit(True)
    for i, f in enumerate(schema.fields):
        raw = _field(i)
        if not isinstance(f.dataType, T.StringType):
            ok = ok & ((raw == F.lit("")) | _typed(raw, f.dataType).isNotNull())
    return ok


def classify_lines(lines: DataFrame) -> DataFrame:
    """Each landing line with its table, whether it is a data line, its fields,
    and its rejection reason (NULL for an accepted or non-data line)."""
    table = source_table(F.col("path"))
    text = _text(F.col("line"))
    out = lines.select("path", "line_no", "line", table.alias("table_name"), text.alias("_text"))
    out = out.withColumn("is_data", (F.col("line_no") > 1) & (F.col("_text") != F.lit("")))
    out = out.withColumn("_fields", F.when(F.col("is_data"), F.split(F.col("_text"), ",", -1)))
    width, fits = None, None
    for t, schema in BRONZE.items():
        is_t = F.col("table_name") == t
        width = F.when(is_t, F.lit(len(schema.fields))) if width is None else width.when(is_t, F.lit(len(schema.fields)))
        fits = F.when(is_t, _fits(t)) if fits is None else fits.when(is_t, _fits(t))
    reason = (
        F.when(~F.col("is_data") | F.col("table_name").isNull(), F.lit(None).cast("string"))
        .when(F.size("_fields") != width, F.lit(FIELD_COUNT))
        .when(~fits, F.lit(BAD_VALUE))
    )
    return out.withColumn("reason", reason).drop("_text")


def file_report(classified: DataFrame, budget: int = ERROR_BUDGET) -> DataFrame:
    """One row per landing file: data lines, rejected lines, refusal and rows loaded."""
    stats = classified.groupBy("path").agg(
        F.first("table_name", ignorenulls=True).alias("table_name"),
        F.count_if(F.col("is_data")).alias("data_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("rows_rejected"),
    )
    failed = F.col("rows_rejected") > budget
    return stats.select(
        "path", "table_name", "data_lines",
        F.when(failed, F.lit(0)).otherwise(F.col("data_lines") - F.col("rows_rejected")).cast("bigint").alias("rows_loaded"),
        "rows_rejected", failed.alias("failed"),
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Every rejected line exactly as stored, with its reason, refused files included."""
    return classified.where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason")


def held_lines(classified: DataFrame, refused: DataFrame) -> DataFrame:
    """The fit lines of ``refused`` files exactly as stored, kept for when the file is accepted."""
    fit = classified.where(F.col("table_name").isNotNull() & F.col("is_data") & F.col("reason").isNull())
    return fit.join(refused, fit["path"] == refused["_refused"], "left_semi").select("path", "line_no", "line")


def refused_files(classified: DataFrame, budget: int = ERROR_BUDGET) -> DataFrame:
    """Paths of files with more rejected lines than the budget."""
    return (
        classified.where(F.col("reason").isNotNull())
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("_rejected"))
        .where(F.col("_rejected") > budget)
        .select(F.col("path").alias("_refused"))
    )


def accepted_rows(
    classified: DataFrame,
    table: str,
    budget: int = ERROR_BUDGET,
    keep_position: bool = False,
    refused: DataFrame | None = None,
) -> DataFrame:
    """Typed bronze rows of ``table`` from its accepted lines in files that are
    not refused.  ``refused`` may pass in :func:`refused_files` computed once
    for several tables."""
    mine = classified.where((F.col("table_name") == table) & F.col("is_data") & F.col("reason").isNull())
    if refused is None:
        refused = bounded_broadcast(refused_files(classified.where(F.col("table_name") == table), budget))
    kept = mine.join(refused, mine["path"] == refused["_refused"], "left_anti")
    cols = [_typed(_field(i), f.dataType).alias(f.name) for i, f in enumerate(BRONZE[table].fields)]
    position = [F.col("path"), F.col("line_no")] if keep_position else []
    return kept.select(*position, *cols)


def read_landing_files(spark, paths: str | list[str]) -> DataFrame:
    """Landing text files, also in folders below ``paths``, as rows ``(path, line_no, line)``.

    Lines split at ``\\n`` only, so a carriage return before it stays part of
    the line, as in the landing tables.  Files are read in splits like any
    text source; each line's number is its position within its split plus
    the line count of the file's earlier splits.  The lines are written to
    the shared folder first, which pins those positions, and the per-split
    counts (one row per split) are small enough to broadcast.
    """
    raw = (
        spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(paths)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.col("value").alias("line"),
            F.monotonically_increasing_id().alias("_pos"),
        )
    )
    pinned = scratch_table(raw, "landing-lines")
    splits = pinned.groupBy("path", "_start").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        F.col("path").alias("_p"), F.col("_start").alias("_s"), "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
    )
    splits = bounded_broadcast(splits)
    joined = pinned.join(splits, (pinned["path"] == splits["_p"]) & (pinned["_start"] == splits["_s"]))
    line_no = (F.col("_before") + F.col("_pos") - F.col("_first") + F.lit(1)).cast("int")
    return joined.select("path", line_no.alias("line_no"), "line")


def classify_for_schema(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Like :func:`classify_lines`, with every line bound to one given schema."""
    text = _text(F.col("line"))
    out = lines.select("path", "line_no", "line", text.alias("_text"))
    out = out.withColumn("is_data", (F.col("line_no") > 1) & (F.col("_text") != F.lit("")))
    out = out.withColumn("_fields", F.when(F.col("is_data"), F.split(F.col("_text"), ",", -1)))
    reason = (
        F.when(~F.col("is_data"), F.lit(None).cast("string"))
        .when(F.size("_fields") != len(schema.fields), F.lit(FIELD_COUNT))
        .when(~_fits(schema), F.lit(BAD_VALUE))
    )
    return out.withColumn("reason", reason).drop("_text")


def typed_rows(classified: DataFrame, schema: T.StructType, refused: DataFrame) -> DataFrame:
    """Typed rows of the accepted lines of files that are not ``refused``."""
    mine = classified.where(F.col("is_data") & F.col("reason").isNull())
    kept = mine.join(refused, mine["path"] == refused["_refused"], "left_anti")
    return kept.select(*[_typed(_field(i), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])


def csv_ingest(spark, path: str | list[str], schema: T.StructType, max_errors: int = 0, skip_refused: bool = False) -> DataFrame:
    """Load comma-separated files by position into ``schema``.

    Line 1 of each file is a header.  Quotes are data, spaces are kept and an
    empty field is NULL.  A file with more than ``max_errors`` rejected lines
    is refused: an error names it, or with ``skip_refused`` it loads nothing."""
    classified = classify_for_schema(read_landing_files(spark, path), schema)
    refused = refused_files(classified, max_errors)
    if not skip_refused and (named := [r[0] for r in refused.take(5)]):
        raise ValueError(f"more than {max_errors} rejected lines in {', '.join(named)}")
    return typed_rows(classified, schema, bounded_broadcast(refused))
