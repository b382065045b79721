"""Small helpers shared by the column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_col(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def sql_text_key(c) -> Column:
    """Comparison form of text under a case-insensitive, trailing-space-blind collation."""
    return F.lower(F.rtrim(to_col(c)))


def sql_equals(c, value: str) -> Column:
    """``c = value`` as a case-insensitive SQL database compares text; NULL is not equal."""
    return sql_text_key(c) == F.lit(value.rstrip(" ").lower())


def sql_in(c, values) -> Column:
    """``c IN (values)`` under the same collation as ``sql_equals``."""
    return sql_text_key(c).isin([v.rstrip(" ").lower() for v in values])


def ends_with_ci(c, suffix: str) -> Column:
    """``c LIKE '%suffix'`` ignoring case."""
    return F.lower(to_col(c)).endswith(F.lit(suffix.lower()))
