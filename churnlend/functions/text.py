"""Text parsing and printing helpers, all built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^-?[0-9]+\z"
"""An optional minus sign and ASCII digits only (no '+', exponent, separator or point)."""

DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
"""An optional minus sign, ASCII digits, optionally a point and more digits."""


def _c(value: str | Column) -> Column:
    return F.col(value) if isinstance(value, str) else value


def blank_to_null(value: str | Column) -> Column:
    """NULL when the text is NULL or only spaces, otherwise the text as delivered."""
    v = _c(value)
    return F.when(F.trim(v) != F.lit(""), v)


def is_missing(value: str | Column) -> Column:
    """True when the text is NULL or empty after trimming spaces."""
    v = _c(value)
    return v.isNull() | (F.trim(v) == F.lit(""))


def parse_integer(value: str | Column, sql_type: str) -> Column:
    """Parse trimmed text as ``sql_type`` (int or bigint); NULL when it does not fit the rule."""
    t = F.trim(_c(value))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast(sql_type))


def parse_decimal(value: str | Column, precision: int, scale: int) -> Column:
    """Parse trimmed plain decimal text, rounding half away from zero to ``scale``.

    NULL when the text breaks the rule or the rounded value needs more than
    ``precision`` digits.
    """
    t = F.trim(_c(value))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(f"decimal({precision},{scale})"))


def utf8_length(value: str | Column) -> Column:
    """Length of the text in bytes of its UTF-8 encoding."""
    return F.octet_length(_c(value))


def plain_number(value: str | Column) -> Column:
    """Print a number the way the bank's reports do.

    No trailing fractional zeros, no bare point and no zero before the point:
    1200.00 prints '1200', 1200.50 '1200.5', 0.50 '.5', -0.50 '-.5' and 0.00
    '0'. NULL prints as empty text.
    """
    s = _c(value).cast("string")
    s = F.when(s.contains("."), F.regexp_replace(s, r"0+$", "")).otherwise(s)
    s = F.regexp_replace(s, r"\.$", "")
    s = F.regexp_replace(s, r"^(-?)0\.", "$1.")
    s = F.when(s == F.lit("-0"), F.lit("0")).otherwise(s)
    return F.coalesce(s, F.lit(""))
