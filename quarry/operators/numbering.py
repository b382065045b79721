"""Row numbering that stays exact and balanced on skewed data.

A window ``row_number() OVER (PARTITION BY keys ORDER BY ...)`` puts every
row of one key into one task; a hot key then stalls the job, and a window
with no key at all runs in a single task.  Here rows are range-partitioned
on ``keys + order`` instead, so one key may span many partitions.  A row's
number is its place among the rows of its key in its partition, plus the
rows of that key in earlier partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root


def _placed(df: DataFrame, sort_cols: list, partitions: int | None) -> DataFrame:
    """``df`` in ``sort_cols`` order, with the partition and position of each row."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
    # Range boundaries are sampled; a reliable checkpoint pins one outcome so
    # that every later pass (and every retried task) sees the same partitions.
    return (ranged.withColumn("__pid", F.spark_partition_id())
            .withColumn("__pos", F.monotonically_increasing_id()).checkpoint(eager=True))


def _runs(placed: DataFrame, keys: list[str]) -> DataFrame:
    """First position of each key in each partition, and the key's rows in earlier partitions."""
    before = Window.partitionBy(*keys).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    return (placed.groupBy("__pid", *keys).agg(F.count(F.lit(1)).alias("__n"), F.min("__pos").alias("__first"))
            .withColumn("__before", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n"))


def with_row_index(df: DataFrame, order_by: list, name: str = "index",
                   partitions: int | None = None) -> DataFrame:
    """Add a contiguous 0-based row number in ``order_by`` order.

    Needs no shuffle beyond the range partitioning: the counts of earlier
    partitions come from one row per partition, small enough to broadcast
    by construction.
    """
    placed = _placed(df, list(order_by), partitions)
    out = placed.join(F.broadcast(_runs(placed, [])), "__pid")
    index = (F.col("__pos") - F.col("__first") + F.col("__before")).cast("bigint")
    return out.select(*df.columns, index.alias(name))


def number_within_groups(df: DataFrame, keys: list[str], order_by: list[str],
                         name: str = "row_num", start: int = 1,
                         partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` within each group of equal ``keys``.

    Same result as ``row_number() OVER (PARTITION BY keys ORDER BY order_by)``
    (NULL keys form one group, NaN keys another; ties in ``order_by`` get an
    arbitrary but fixed order), but a large group is spread over several tasks.
    """
    if not keys:
        indexed = with_row_index(df, order_by, name, partitions)
        return indexed.withColumn(name, F.col(name) + F.lit(start))
    placed = _placed(df, [*keys, *order_by], partitions)
    runs = _runs(placed, keys).select(F.col("__pid").alias("__rpid"), "__first", "__before",
                                      *[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)])
    same = F.col("__pid") == F.col("__rpid")
    for i, k in enumerate(keys):
        same = same & placed[k].eqNullSafe(F.col(f"__k{i}"))
    number = (F.col("__pos") - F.col("__first") + F.col("__before") + F.lit(start)).cast("bigint")
    return placed.join(runs, same).select(*[placed[c] for c in df.columns], number.alias(name))


def zip_by_position(frames: list[DataFrame], order_by: list[list[str]], keys: tuple[str, ...] = (),
                    name: str = "position") -> DataFrame:
    """Put frames side by side by row position, padding shorter ones with NULL.

    Each frame is numbered from 0 in its own ``order_by`` order, within each
    group of equal ``keys``.  All are then joined on keys and number with
    full outer joins, so no frame's rows are lost.
    """
    out = None
    for df, order in zip(frames, order_by):
        numbered = number_within_groups(df, list(keys), order, name=name, start=0)
        out = numbered if out is None else out.join(numbered, [*keys, name], "full")
    return out
