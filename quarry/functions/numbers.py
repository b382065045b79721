"""Numeric column expressions: typed reads of text counts, ratios, money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.common import to_col

# An optional sign followed by decimal digits, nothing else (not even a line end).
_INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
_DECIMAL_TEXT = r"\A[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_integer(c, dtype: str = "bigint") -> Column:
    """Read an integer held as text, as a SQL database would cast it.

    Surrounding spaces are ignored, an empty string reads as 0, an optional
    sign plus digits reads as its value, NULL stays NULL and any other text
    (``'12.0'``, ``'n/a'``) gives NULL instead of failing the job.
    """
    t = F.trim(to_col(c))
    return (
        F.when(t == "", F.lit(0).cast(dtype))
        .when(t.rlike(_INTEGER_TEXT), t.try_cast(dtype))
        .otherwise(F.lit(None).cast(dtype))
    )


def is_malformed_integer(c) -> Column:
    """True where a count text is present but ``parse_integer`` reads it as NULL:
    it is no integer, or one that doesn't fit 64 bits."""
    return to_col(c).isNotNull() & parse_integer(c).isNull()


def parse_number(c) -> Column:
    """Read a decimal number held as text as a double; '' is 0, junk is NULL."""
    t = F.trim(to_col(c))
    return F.when(t == "", F.lit(0.0)).when(t.rlike(_DECIMAL_TEXT), t.try_cast("double"))


def parse_whole_number(c, precision: int = 18) -> Column:
    """Read text as ``decimal(precision, 0)``; decimals round half away from zero."""
    t = F.trim(to_col(c))
    dtype = f"decimal({precision},0)"
    return F.when(t == "", F.lit(0).cast(dtype)).otherwise(
        t.try_cast("decimal(38,10)").try_cast(dtype)
    )


def truncate_to_long(c) -> Column:
    """Whole-number part of a floating value, truncated toward zero."""
    return to_col(c).cast("bigint")


def percent(num, den) -> Column:
    """``num / den * 100`` as a double; NULL when either side is NULL or den is 0."""
    return F.try_divide(to_col(num).cast("double"), to_col(den).cast("double")) * F.lit(100.0)


def stay_revenue(weekend_nights, week_nights, rate) -> Column:
    """Room revenue of one stay: nights times the nightly rate; NULL propagates."""
    return (to_col(weekend_nights) + to_col(week_nights)) * to_col(rate)
