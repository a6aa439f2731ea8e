"""Repair of sales measures.  Both rules read the unrepaired source values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierwise.functions.text import ColumnOrName, _col


def repaired_sales(sales: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """Keep the amount unless it is NULL or 0, else quantity times absolute price.

    NULL where the product does not fit the columns' type."""
    s, q, p = _col(sales), _col(quantity), _col(price)
    return F.when(s.isNull() | (s == 0), F.try_multiply(q, F.abs(p))).otherwise(s)


def repaired_price(sales: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """Keep a positive price, else amount divided by quantity, truncated toward zero.

    NULL when the quantity is 0 or NULL or the amount is NULL.  The result keeps
    the integer type of the price column.
    """
    s, q, p = _col(sales), _col(quantity), _col(price)
    derived = F.call_function("div", s, F.nullif(q, F.lit(0)))
    return F.when(p > 0, p).otherwise(derived.cast("int"))
