"""Waves of an epidemic: weeks that stand out from the weeks around them."""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.epidemic import daily_counts
from quarry.sources.tables import scan_table


def falls_before_exceeded(peak: float, weeks: Iterable[float], tie_counts: bool) -> bool:
    """Whether ``weeks`` end or fall to half of ``peak`` before one of them exceeds it (or equals it, if ties count)."""
    for cases in weeks:
        if cases > peak or (tie_counts and cases == peak):
            return False
        if cases <= peak / 2:
            return True
    return True


def waves_of(weeks: list, cases: list[float]) -> list[tuple]:
    """Number, first, peak and last week, peak cases and all cases of each wave of one place."""
    peaks = [i for i, c in enumerate(cases) if c > 0 and falls_before_exceeded(c, reversed(cases[:i]), True)
             and falls_before_exceeded(c, cases[i + 1:], False)]
    # Between two peaks, a wave starts in the latest of the weeks with fewest cases.
    starts = [0] + [min(range(a + 1, b), key=lambda i: (cases[i], -i)) for a, b in zip(peaks, peaks[1:])]
    ends = [s - 1 for s in starts[1:]] + [len(weeks) - 1]
    return [(number, weeks[s], weeks[p], weeks[e], cases[p], sum(cases[s:e + 1]))
            for number, (s, p, e) in enumerate(zip(starts, peaks, ends), 1)]


def weekly_waves(deaths: DataFrame) -> DataFrame:
    """Waves of each country in weekly cases.

    Days are summed to weeks first, so a task sees one row for each week of
    its countries, however many rows report them.
    """
    weeks = (daily_counts(deaths.where(F.col("continent").isNotNull()), "location")
             .groupBy("location", F.trunc("day", "week").alias("week")).agg(F.sum("new_cases").alias("cases"))
             .where(F.col("cases").isNotNull()))
    columns = ["wave", "first_week", "peak_week", "last_week", "peak_cases", "cases"]

    def find(country: pd.DataFrame) -> pd.DataFrame:
        country = country.sort_values("week")
        waves = waves_of(country["week"].tolist(), country["cases"].tolist())
        out = pd.DataFrame(waves, columns=columns)
        out.insert(0, "location", country["location"].iloc[0])
        return out

    return weeks.groupBy("location").applyInPandas(
        find, "location string, wave int, first_week date, peak_week date, last_week date, peak_cases double, cases double")


def epidemic_waves(spark: SparkSession, base: str) -> DataFrame:
    """When each country's waves began, peaked and ended, and how many cases they brought."""
    return weekly_waves(scan_table(spark, base, "covid_deaths"))
