"""Decoding of short source codes into readable labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierwise.functions.text import ColumnOrName, _col, ascii_upper, trim_spaces
from tierwise.schemas import UNKNOWN


def decode(c: ColumnOrName, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Trim, upper-case and look up a code; unknown, blank and NULL give ``default``."""
    code = ascii_upper(trim_spaces(_col(c)))
    out = None
    for key, label in mapping.items():
        cond = code == F.lit(key.upper())
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def decode_passthrough(
    c: ColumnOrName, mapping: Mapping[str, str], blank: str = UNKNOWN
) -> Column:
    """Decode known codes ignoring ASCII case; blank or NULL gives ``blank``;
    anything else is kept, trimmed."""
    value = trim_spaces(_col(c))
    code = ascii_upper(value)
    out = F.when(value.isNull() | (value == F.lit("")), F.lit(blank))
    for key, label in mapping.items():
        out = out.when(code == F.lit(key.upper()), F.lit(label))
    return out.otherwise(value)
