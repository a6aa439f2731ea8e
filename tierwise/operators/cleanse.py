"""Column-cleansing operators over whole DataFrames (usable with ``df.transform``)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise import functions as tf
from tierwise.schemas import UNKNOWN


def project_rename(df: DataFrame, mapping: Mapping[str, str] | Sequence[tuple[str, str]]) -> DataFrame:
    """Select, order and rename columns: ``{source: target}`` in output order."""
    pairs = mapping.items() if isinstance(mapping, Mapping) else mapping
    return df.select([F.col(src).alias(dst) for src, dst in pairs])


def drop_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Remove rows with a NULL in any of the business key columns."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def current_rows(df: DataFrame, end_col: str) -> DataFrame:
    """Keep open-ended versions, those whose end column is NULL."""
    return df.where(F.col(end_col).isNull())


def map_codes(df: DataFrame, col: str, mapping: Mapping[str, str], default: str = UNKNOWN) -> DataFrame:
    """Decode a code column in place; unknown, blank and NULL give ``default``."""
    return df.withColumn(col, tf.decode(col, mapping, default))


def map_codes_passthrough(
    df: DataFrame, col: str, mapping: Mapping[str, str], blank: str = UNKNOWN
) -> DataFrame:
    """Decode known codes in place; blank or NULL gives ``blank``; others stay, trimmed."""
    return df.withColumn(col, tf.decode_passthrough(col, mapping, blank))


def prefer_source(
    df: DataFrame, out: str, cols: Sequence[str], unknown: str = UNKNOWN
) -> DataFrame:
    """Take the first column's value unless it is ``unknown`` or NULL, then the next."""
    value = F.coalesce(*[F.nullif(F.col(c), F.lit(unknown)) for c in cols], F.lit(unknown))
    return df.withColumn(out, value)


def null_future_dates(df: DataFrame, col: str, as_of: dt.date) -> DataFrame:
    """Set dates after ``as_of`` to NULL."""
    return df.withColumn(col, tf.null_after(col, as_of))


def trim_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Strip leading and trailing spaces (not tabs) from text columns."""
    return df.withColumns({c: tf.trim_spaces(c) for c in cols})


def split_composite_key(
    df: DataFrame, col: str, prefix_out: str, suffix_out: str, width: int = 5
) -> DataFrame:
    """Split ``CO-RF-FR-R92B-58`` into category ``CO_RF`` and number ``FR-R92B-58``."""
    return df.withColumns(
        {prefix_out: tf.key_category(col, width), suffix_out: tf.key_suffix(col, width + 2)}
    )


def strip_characters(df: DataFrame, col: str, chars: str = "-") -> DataFrame:
    """Remove separator characters from an id column."""
    return df.withColumn(col, tf.strip_chars(col, chars))


def strip_prefix(df: DataFrame, col: str, prefix: str = "NAS") -> DataFrame:
    """Remove one leading prefix, matched ignoring ASCII case."""
    return df.withColumn(col, tf.strip_prefix(col, prefix))


def fill_defaults(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULL with a constant per column; other values, negatives included, stay."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def parse_int_dates(df: DataFrame, cols: Iterable[str], on_invalid: str = "null") -> DataFrame:
    """Turn ``yyyyMMdd`` integer columns into dates (see :func:`int_to_date`)."""
    return df.withColumns({c: tf.int_to_date(c, on_invalid) for c in cols})


def timestamps_to_dates(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop the time of day."""
    return df.withColumns({c: F.col(c).cast("date") for c in cols})


def repair_measures(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Repair amount and unit price together, both from the unrepaired values."""
    return df.withColumns(
        {
            amount: tf.repaired_sales(amount, qty, price),
            price: tf.repaired_price(amount, qty, price),
        }
    )


def repair_amount(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """If the amount is NULL or 0, use quantity times absolute price."""
    return df.withColumn(amount, tf.repaired_sales(amount, qty, price))


def repair_unit_price(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """If the price is NULL or not positive, use amount over quantity, truncated."""
    return df.withColumn(price, tf.repaired_price(amount, qty, price))


def audit_stamp(df: DataFrame, loaded_at: dt.datetime, col: str = "dwh_create_date") -> DataFrame:
    """Add the load time to every row, as a wall-clock time (no time zone)."""
    return df.withColumn(col, F.lit(loaded_at.isoformat(sep=" ")).cast("timestamp_ntz"))
