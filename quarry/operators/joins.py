"""Joins and subqueries, with broadcast used only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest lookup table (in rows) that a join ships whole to every task.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it is cheap even for a
    large input; beyond the bound the join is left to a shuffle (and to
    adaptive execution, which may still pick a broadcast at run time).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def enrich(fact: DataFrame, dimensions: list[tuple[DataFrame, str]],
           max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left-join each ``(dimension, key)`` onto ``fact``.

    Unmatched facts stay once with NULL attributes, a key repeated in a
    dimension multiplies the fact row, and each key column appears once (the
    fact's).  Fact columns keep their order, dimension attributes follow.
    """
    out = fact
    order = list(fact.columns)
    for dim, key in dimensions:
        attrs = [c for c in dim.columns if c != key]
        out = out.join(broadcast_if_small(dim, max_broadcast_rows), key, "left")
        order += attrs
        out = out.select(*order)
    return out


def semi_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among ``other``'s: ``key IN (SELECT ...)``."""
    return df.join(other.select(key), key, "left_semi")


def fill_from_group(df: DataFrame, key: str, column: str) -> DataFrame:
    """Fill NULLs in ``column`` with the smallest non-NULL value of the same ``key``.

    Only rows that need a value take part in the join: complete rows pass
    through untouched, and the per-key minimum is an aggregate, reduced on
    each task before it is shuffled.  A NULL key never matches.  The row
    count is unchanged and no non-NULL value changes.
    """
    donors = (df.where(F.col(column).isNotNull() & F.col(key).isNotNull())
              .groupBy(key).agg(F.min(column).alias("__fill")))
    complete = df.where(F.col(column).isNotNull())
    missing = (df.where(F.col(column).isNull())
               .join(donors, key, "left")
               .withColumn(column, F.col("__fill"))
               .select(*df.columns))
    return complete.unionByName(missing)


def as_of_join(left: DataFrame, right: DataFrame, key: str, on: str, name: str) -> DataFrame:
    """Each row of ``left`` with the latest row of ``right`` of the same ``key`` at or before its ``on``.

    That row becomes the struct column ``name`` (NULL if there is none).
    Both sides are laid in one order and the last row seen is carried
    forward, so no row is ever paired with more than one other.  ``right``
    has one row for each ``key`` and ``on``; a NULL key matches a NULL key.
    All rows of a key pass through one task: summarise hot keys first.
    """
    rows = (left.select(key, on, F.struct(*left.columns).alias("__left"))
            .unionByName(right.select(key, on, F.struct(*right.columns).alias(name)), allowMissingColumns=True))
    until_now = Window.partitionBy(key).orderBy(on).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn(name, F.last(name, ignorenulls=True).over(until_now))
            .where(F.col("__left").isNotNull()).select("__left.*", name))
