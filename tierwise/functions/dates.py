"""Date rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierwise.functions.text import ColumnOrName, _col


def int_to_date(c: ColumnOrName, on_invalid: str = "null") -> Column:
    """Turn a ``yyyyMMdd`` integer into a date.

    The decimal text must have exactly eight characters; 0, short, long and
    negative numbers give NULL.  A well-formed number that is no calendar date
    (month 13, 30 February) gives NULL, or raises with ``on_invalid="error"``.
    """
    n = _col(c)
    if on_invalid == "error":
        text = n.cast("string")
        return F.when(F.length(text) == 8, F.to_date(text, "yyyyMMdd"))
    if on_invalid != "null":
        raise ValueError(f"on_invalid must be 'null' or 'error', not {on_invalid!r}")
    # Eight decimal characters and a valid date: positive 10000000..99999999
    # (negative numbers of eight characters are never dates).  Decoding by
    # arithmetic avoids formatting and parsing text for every value.
    year = F.call_function("div", n, F.lit(10000))
    month = F.call_function("div", n, F.lit(100)) % 100
    day = n % 100
    eight = (n >= 10000000) & (n <= 99999999)
    first = F.when(eight & (month >= 1) & (month <= 12), F.make_date(year.cast("int"), month.cast("int"), F.lit(1)))
    return F.when((day >= 1) & (day <= F.dayofmonth(F.last_day(first))), F.date_add(first, (day - 1).cast("int")))


def null_after(c: ColumnOrName, as_of: dt.date) -> Column:
    """NULL for dates after ``as_of``; ``as_of`` itself and any earlier date stay."""
    c = _col(c)
    return F.when(c <= F.lit(as_of), c)
