"""Text and number expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One run of non-white-space characters; (?U) makes \S follow Unicode white space, so
# no-break and ideographic spaces separate tokens too.
_TOKEN = r"(?U)\S+"


def flight_code(carrier: Column, number: Column) -> Column:
    """Carrier code followed by flight number, unpadded; NULL if either part is NULL."""
    return F.concat(carrier, number)


def name_token(c: Column, i: int) -> Column:
    """The i-th (0-based) white-space separated token of ``c``, NULL if there is none.

    Leading, trailing and repeated spaces never produce empty tokens.
    """
    return F.get(F.regexp_extract_all(c, F.lit(_TOKEN), 0), i)


def plain_number(c: Column) -> Column:
    """Plain decimal text as a double; NULL for anything else, such as NaN, Infinity or 1.5d."""
    return F.when(c.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), c.try_cast("double"))


def grouped_number(c: Column) -> Column:
    """Text with thousands commas read as a double; NULL when empty or not a number."""
    return plain_number(F.regexp_replace(c, ",", ""))


def decimal_half_up(c: Column) -> Column:
    """Decimal text as DECIMAL(38,0), rounded half up ('100.50' gives 101); NULL if invalid."""
    return c.try_cast("decimal(38,0)")


def strip_breaks(c: Column) -> Column:
    """Removes every carriage return and line feed."""
    return F.translate(c, "\r\n", "")
