"""Filters, aggregates, sets and windows over whole tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# ---- filters -------------------------------------------------------------

def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows holding a NULL or a NaN in any column."""
    return df.dropna(how="any")


# ---- aggregates ----------------------------------------------------------

def value_counts(df: DataFrame, column: str, name: str = "n") -> DataFrame:
    """Non-NULL count per distinct value, the NULL group counting 0, largest first."""
    return (df.groupBy(column).agg(F.count(column).alias(name))
            .orderBy(F.col(name).desc(), F.col(column).asc_nulls_first()))


def group_peak_rate(df: DataFrame, keys: list[str], num: str, den: str,
                    peak_name: str, rate_name: str) -> DataFrame:
    """Per group: the largest ``num``, and the largest ``num / den`` times 100.

    A row whose ratio is NULL (either side NULL or ``den`` zero) is skipped
    for the rate.
    """
    ratio = F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))
    return df.groupBy(*keys).agg(F.max(num).alias(peak_name),
                                 (F.max(ratio) * F.lit(100.0)).alias(rate_name))


# ---- sets ----------------------------------------------------------------

def union_all(*frames: DataFrame) -> DataFrame:
    """Stack frames by column name, keeping duplicates; missing columns are NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def union_distinct(*frames: DataFrame, columns: list[Column | str] | None = None) -> DataFrame:
    """``UNION``: stack same-layout frames and keep each distinct row once.

    Rows compare on every column, NULL equal to NULL.  Duplicates collapse in
    a partial aggregate on each task before the shuffle, so a value repeated
    a great many times costs little network.

    ``columns`` picks what is needed of each distinct row, which may then
    repeat.  Rows still compare on every column, but 128 bits of hash stand
    for the whole row in the shuffle.  Arrays, maps and structs are refused
    there, as the hash does not see where a NULL stands inside them.
    """
    rows = reduce(lambda a, b: a.unionByName(b), frames)
    if columns is None:
        return rows.distinct()
    if nested := [f.name for f in rows.schema if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))]:
        raise ValueError(f"cannot pick columns of distinct rows with nested values: {nested}")
    nulls = [F.col(c).isNull() for c in rows.columns]
    row = [F.xxhash64(F.lit(i), *rows.columns, *nulls).alias(f"__row{i}") for i in range(2)]
    return rows.select(*columns, *row).distinct().drop("__row0", "__row1")


def keep_first_per_key(df: DataFrame, keys: list[str], order_by: str) -> DataFrame:
    """Keep the row with the smallest ``order_by`` in each group of equal ``keys``.

    Written as an aggregate (``min_by`` over the whole row), which is reduced
    on each task before the shuffle, so a hot key never gathers in one task.
    NULL keys form one group.
    """
    cols = df.columns
    best = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(order_by)).alias("__row")
    return df.groupBy(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)]).agg(best).select("__row.*")


def distinct_in_order(df: DataFrame, keys: list[str], value: str, order_by: list[str]) -> DataFrame:
    """Each distinct ``(keys, value)`` with the ``order_by`` fields of its first occurrence."""
    first = F.min(F.struct(*[F.col(c) for c in order_by])).alias("__first")
    return df.groupBy(*keys, value).agg(first).select(*keys, value, "__first.*")


# ---- windows -------------------------------------------------------------

def with_global_avg(df: DataFrame, column: str, name: str) -> DataFrame:
    """Average of ``column`` over the whole table beside every row.

    Same values as ``AVG(x) OVER ()``, but computed as an aggregate and
    attached as a scalar subquery: the window form moves all rows to one task.
    """
    return df.withColumn(name, df.agg(F.avg(column)).scalar())

