"""House price index from parcels that were sold more than once.

A pair of sales of one parcel tells how prices moved between two quarters,
whatever the house is like.  The index is the level of each quarter that
fits all pairs best, by least squares on logarithms.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.housing import clean_sales, resales
from quarry.sources.tables import scan_table

# Sales below this price are nominal transfers.
LEAST_PRICE = 100


def fit_levels(moves: list[tuple[int, int, int, float]], size: int) -> list[float | None]:
    """Level of each of ``size`` quarters, 0 for the first; None where no chain of pairs leads there.

    ``moves`` holds the quarter sold from, the quarter sold to, the number
    of such pairs and the sum of their log price ratios, which is all that
    the least-squares fit needs to know of the pairs.
    """
    normal, right = np.zeros((size, size)), np.zeros(size)
    for a, b, pairs, ratio in moves:
        if a != b:
            normal[[a, b], [a, b]] += pairs
            normal[[a, b], [b, a]] -= pairs
            right[[a, b]] += -ratio, ratio
    linked, stack = {0}, [0]
    while stack:
        near = set(np.flatnonzero(normal[stack.pop()]).tolist()) - linked
        linked |= near
        stack.extend(near)
    free = sorted(linked - {0})
    found = dict(zip(free, np.linalg.solve(normal[np.ix_(free, free)], right[free]).tolist())) | {0: 0.0}
    return [found.get(q) for q in range(size)]


def price_index(pairs: DataFrame) -> DataFrame:
    """Index per quarter from the pairs of ``resales``.

    The pairs are summed by their two quarters; the driver gets one row for
    each such combination, whose number depends on the years covered alone.
    """
    quarter = lambda day: (4 * F.year(day) + F.quarter(day) - 1)
    moves = (pairs.where((F.col("SalePrice") >= LEAST_PRICE) & (F.col("previous_SalePrice") >= LEAST_PRICE))
             .groupBy(quarter("previous_date").alias("a"), quarter("sale_date").alias("b"))
             .agg(F.count(F.lit(1)).alias("pairs"), F.sum(F.ln("SalePrice") - F.ln("previous_SalePrice")).alias("ratio"))
             .where("a is not null").collect())
    quarters = sorted({q for m in moves for q in (m.a, m.b)})
    place = {q: i for i, q in enumerate(quarters)}
    levels = fit_levels([(place[m.a], place[m.b], m.pairs, m.ratio) for m in moves], len(quarters)) if moves else []
    rows = [(dt.date(q // 4, q % 4 * 3 + 1, 1), sum(m.pairs for m in moves if q in (m.a, m.b)),
             None if level is None else float(100 * np.exp(level))) for q, level in zip(quarters, levels)]
    return pairs.sparkSession.createDataFrame(rows, "quarter date, pairs long, price_index double")


def repeat_sales_price_index(spark: SparkSession, base: str) -> DataFrame:
    """Quarterly house price index from parcels sold more than once; the first quarter is 100."""
    return price_index(resales(clean_sales(scan_table(spark, base, "housing_sales"), dedupe=True)))
