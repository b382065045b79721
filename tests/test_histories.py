"""Reports over time: latest reports, waves, price intervals and quantiles, against plain versions."""

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from quarry.operators.joins import as_of_join
from quarry.plans import epidemic, epidemic_sql, housing, price_quantiles
from quarry.plans.epidemic_waves import waves_of
from quarry.plans.listings import price_intervals
from quarry.session import output_root
from quarry.sources.tables import scan_table
from tests.helpers import compare, data_dir

DAY = dt.date(2023, 3, 1)


def test_latest_report_before_each_day(spark, base):
    for folder in (base, data_dir("odd")):
        compare(epidemic.deaths_and_vaccination_level(spark, folder), folder, epidemic_sql.DEATHS_AND_VACCINATION_LEVEL_SQL)


def test_as_of_join_equals_a_lookup(spark):
    rng = random.Random(1)
    left = [(rng.choice("abc"), rng.randrange(50), i) for i in range(200)]
    right = {(rng.choice("ab"), rng.randrange(50)): i for i in range(40)}
    frame = spark.createDataFrame(left, "k string, t int, i int")
    other = spark.createDataFrame([(*k, v) for k, v in right.items()], "k string, t int, v int")
    got = {r.i: r.past and (r.past.t, r.past.v) for r in as_of_join(frame, other, "k", "t", "past").collect()}
    want = {i: max(((u, v) for (key, u), v in right.items() if key == k and u <= t), default=None) for k, t, i in left}
    assert got == want


def test_waves_follow_their_definition():
    rng = random.Random(2)

    def sides(cases, i, of):
        fall = min((k for k, c in enumerate(of) if c <= cases[i] / 2), default=len(of))
        return fall, of
    for _ in range(400):
        cases = [float(rng.choice([0, 1, 2, 3, 4, 5, 8, -1, 12])) for _ in range(rng.randrange(1, 25))]
        peaks = []
        for i, c in enumerate(cases):
            back, ahead = sides(cases, i, cases[:i][::-1]), sides(cases, i, cases[i + 1:])
            if c > 0 and all(x < c for x in back[1][:back[0]]) and all(x <= c for x in ahead[1][:ahead[0]]):
                peaks.append(i)
        waves = waves_of(list(range(len(cases))), cases)
        assert [w[2] for w in waves] == peaks
        assert [w[0] for w in waves] == list(range(1, len(waves) + 1))
        if waves:  # the waves cover the series without gaps, and start where the cases are lowest
            assert waves[0][1] == 0 and waves[-1][3] == len(cases) - 1
            assert all(a[3] + 1 == b[1] for a, b in zip(waves, waves[1:]))
            assert sum(w[5] for w in waves) == sum(cases)
            for a, b in zip(waves, waves[1:]):
                between = cases[a[2] + 1:b[2]]
                assert cases[b[1]] == min(between) and min(between) not in cases[b[1] + 1:b[2]]


def test_price_intervals_expand_to_the_daily_prices(spark):
    rng = random.Random(3)
    rows = [(i, DAY + dt.timedelta(rng.randrange(20)), f"u{rng.randrange(9)}", rng.choice(["450,000", "450000", "0"])) for i in range(250)]
    daily = {}
    for i, day, url, price in sorted(rows, reverse=True):
        daily[url, day] = price
    got, runs = {}, defaultdict(list)
    for r in price_intervals(spark.createDataFrame(rows, "page_id long, run_date date, url string, price string")).collect():
        days = [r.first_day + dt.timedelta(k) for k in range(r.days)]
        assert days[-1] == r.last_day and not any((r.url, d) in got for d in days)
        got |= {(r.url, d): r.price for d in days}
        runs[r.url, r.price].append((r.first_day, r.last_day))
    assert got == daily
    for spans in runs.values():
        assert all(a[1] + dt.timedelta(1) < b[0] for a, b in zip(sorted(spans), sorted(spans)[1:]))


def within_error(prices, value, q):
    return sum(p < value for p in prices) <= (q + 0.01) * len(prices) and sum(p <= value for p in prices) >= (q - 0.01) * len(prices)


def test_price_quantiles_stay_within_their_error(spark, base):
    sales = defaultdict(list)
    for r in housing.clean_sales(scan_table(spark, base, "housing_sales"), dedupe=True).collect():
        sales[r.PropertySplitCity and r.PropertySplitCity.strip(" ")].append((r.SaleDateConverted.year, r.SalePrice))
    rows = price_quantiles.sale_price_quantiles(spark, base).collect()
    assert sorted((str(r.city), r.sale_year) for r in rows) == sorted({(str(c), y) for c, found in sales.items() for y, _ in found})
    for r in rows:
        prices = [p for y, p in sales[r.city] if y <= r.sale_year]
        assert r.sales == len(prices) and r.p10 <= r.p50 <= r.p90
        assert all(within_error(prices, r[n], q) for n, q in price_quantiles.QUANTILES.items())


def test_price_summaries_of_many_sales_are_added_by_year(spark):
    path = f"{output_root(spark)}/summaries-test"
    sales = spark.range(200_000).select(F.lit("X ").alias("PropertySplitCity"), (F.rand(1) * F.col("id")).alias("SalePrice"),
                                        F.make_date(2013 + F.col("id") % 3, F.lit(5), F.lit(1)).alias("SaleDateConverted")).checkpoint()
    for year in (2013, 2014, 2013, 2015):
        price_quantiles.add_year(sales, year, path)
    rows = price_quantiles.quantiles_so_far(spark.read.parquet(path)).orderBy("sale_year").collect()
    for r in rows:
        prices = [p.SalePrice for p in sales.where(F.year("SaleDateConverted") <= r.sale_year).collect()]
        assert r.sales == len(prices) and all(within_error(prices, r[n], q) for n, q in price_quantiles.QUANTILES.items())
    assert len(rows) == 3
