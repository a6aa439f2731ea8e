"""Text rules.  Only U+0020 spaces are trimmed and only ASCII letters change case."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_LOWER = string.ascii_lowercase
_UPPER = string.ascii_uppercase
_MAX_LEN = 2147483647


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_upper(c: ColumnOrName) -> Column:
    """Upper-case ASCII letters only; other characters are left as they are."""
    return F.translate(_col(c), _LOWER, _UPPER)


def trim_spaces(c: ColumnOrName) -> Column:
    """Strip leading and trailing spaces; tabs and other blanks stay."""
    return F.trim(_col(c))


def fold_key(c: ColumnOrName) -> Column:
    """A key as a case- and trailing-space-insensitive database compares it."""
    return ascii_upper(F.rtrim(_col(c)))


def strip_chars(c: ColumnOrName, chars: str = "-") -> Column:
    """Remove every occurrence of the given characters."""
    return F.translate(_col(c), chars, "")


def strip_prefix(c: ColumnOrName, prefix: str = "NAS") -> Column:
    """Remove one leading ``prefix``, matched ignoring ASCII case; keep the rest."""
    c = _col(c)
    n = len(prefix)
    head = ascii_upper(F.substring(c, 1, n))
    return F.when(head == F.lit(prefix.upper()), F.substring(c, n + 1, _MAX_LEN)).otherwise(c)


def key_category(c: ColumnOrName, width: int = 5) -> Column:
    """Category id of a composite product key: its first characters, '-' as '_'."""
    return F.translate(F.substring(_col(c), 1, width), "-", "_")


def key_suffix(c: ColumnOrName, start: int = 7) -> Column:
    """Product number of a composite key: everything from ``start`` on, '' if shorter."""
    return F.substring(_col(c), start, _MAX_LEN)
