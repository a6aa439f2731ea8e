"""Column expressions: the scalar cleaning rules, each a built-in Spark expression."""

from tierwise.functions.codes import decode, decode_passthrough
from tierwise.functions.dates import int_to_date, null_after
from tierwise.functions.measures import repaired_price, repaired_sales
from tierwise.functions.text import (
    ascii_upper,
    fold_key,
    key_category,
    key_suffix,
    strip_chars,
    strip_prefix,
    trim_spaces,
)

__all__ = [
    "ascii_upper",
    "decode",
    "decode_passthrough",
    "fold_key",
    "int_to_date",
    "key_category",
    "key_suffix",
    "null_after",
    "repaired_price",
    "repaired_sales",
    "strip_chars",
    "strip_prefix",
    "trim_spaces",
]
