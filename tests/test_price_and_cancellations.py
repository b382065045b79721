"""Price index, cancellation chances and the published listings, on small rows made up for the tests."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans import cancellations, housing, hotels, listings, price_index
from quarry.sources import jdbc
from tests.helpers import data_dir


def pairs_frame(spark, rows):
    return spark.createDataFrame(rows, "previous_date date, previous_SalePrice double, sale_date date, SalePrice double")


def test_price_index_follows_planted_levels(spark):
    day = lambda q: dt.date(2013 + q // 4, q % 4 * 3 + 2, 5)
    level = [1.0, 1.1, 0.9, 1.3, 1.2]
    rows = [(day(a), 1000.0 * k * level[a], day(b), 1000.0 * k * level[b]) for k in (1, 2) for a, b in [(0, 1), (1, 3), (0, 2), (2, 4), (3, 3)]]
    rows += [(day(8), 500.0, day(9), 600.0), (day(0), 1.0, day(20), 900.0)]  # not linked to the start; a nominal price
    got = {r.quarter: r for r in price_index.price_index(pairs_frame(spark, rows)).collect()}
    assert [got[dt.date(2013 + q // 4, q % 4 * 3 + 1, 1)].price_index for q in range(5)] == pytest.approx([100 * x for x in level])
    assert got[dt.date(2015, 1, 1)].price_index is None and len(got) == 7
    assert got[dt.date(2013, 10, 1)].pairs == 4


def test_price_index_is_the_least_squares_fit(spark, base):
    pairs = housing.resales(housing.clean_sales(housing._sales(spark, base), dedupe=True)).toPandas()
    pairs = pairs[(pairs.SalePrice >= 100) & (pairs.previous_SalePrice >= 100)]
    a, b = ([d.year * 4 + (d.month - 1) // 3 for d in pairs[c]] for c in ("previous_date", "sale_date"))
    quarters = sorted({*a, *b})
    matrix = np.zeros((len(pairs), len(quarters)))
    for i, (x, y) in enumerate(zip(a, b)):
        matrix[i, quarters.index(y)] += 1
        matrix[i, quarters.index(x)] -= 1
    levels = np.linalg.lstsq(matrix[:, 1:], np.log(pairs.SalePrice / pairs.previous_SalePrice), rcond=None)[0]
    got = price_index.repeat_sales_price_index(spark, base).orderBy("quarter").toPandas()
    assert got.price_index.tolist() == pytest.approx([100, *100 * np.exp(levels)])


def test_price_index_of_no_pairs_is_empty(spark):
    assert price_index.price_index(pairs_frame(spark, [])).count() == 0


def test_chances_are_no_worse_than_the_plain_share_and_ignore_the_outcome(spark, base):
    scored = cancellations.booking_cancellation_model(spark, base)
    bookings = hotels.hotel_bookings_union(spark, base)
    assert scored.columns == [*bookings.columns, "cancel_probability"]
    shares = bookings.where("arrival_date_year < 2020").groupBy("hotel").agg(F.avg("is_canceled").alias("share"))
    loss = lambda p: F.avg(-F.ln(F.when(F.col("is_canceled") == 1, F.col(p)).otherwise(1 - F.col(p))))
    row = scored.join(shares, "hotel").agg(loss("cancel_probability").alias("model"), loss("share").alias("plain"),
                                           F.min("cancel_probability").alias("low"), F.max("cancel_probability").alias("high")).first()
    assert row.model <= 1.01 * row.plain and 0 < row.low and row.high < 1
    one = bookings.where("arrival_date_year = 2020").limit(1)
    flipped = one.withColumns({"is_canceled": 1 - F.col("is_canceled"), "reservation_status": F.lit("No-Show")})
    earlier = bookings.where("arrival_date_year < 2020")
    chances = [r[0] for r in cancellations.cancel_chances(earlier, one.union(flipped)).select("cancel_probability").collect()]
    assert chances[0] == chances[1]


def test_chances_without_both_outcomes(spark, base):
    bookings = hotels.hotel_bookings_union(spark, base).where("is_canceled = 0").limit(3)
    assert {r.cancel_probability for r in cancellations.cancel_chances(bookings, bookings).collect()} == {0.2}
    assert {r.cancel_probability for r in cancellations.cancel_chances(bookings.limit(0), bookings).collect()} == {0.5}


def test_published_listings_changes_replay_to_the_last_day(spark):
    base = data_dir("sf0.001")
    records = listings.listing_records(spark, base).orderBy("run_date", "page_id").collect()
    days = {}
    for r in records:
        days.setdefault(r.run_date, {}).setdefault(r.url, r.price)
    expected, table = set(), {}
    for day, now in sorted(days.items()):
        for url in table.keys() | now.keys():
            if table.get(url) != now.get(url):
                change = "new" if url not in table else "gone" if url not in now else "price"
                expected.add((day, url, change, table.get(url), now.get(url)))
        table = now
    got = listings.published_listings_sync(spark, base)
    assert [t for _, t in got.dtypes] == ["date", "string", "string", "string", "string"]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected))
    assert {r.url: r.price for r in spark.table("current_listings").collect()} == table


def test_tables_are_read_back_from_the_database_they_went_to(spark, monkeypatch):
    stored = {}
    monkeypatch.setattr("pyspark.sql.DataFrameWriter.jdbc", lambda self, url, table, mode, properties: stored.update({(url, table): (self._df, mode)}))
    monkeypatch.setattr("pyspark.sql.DataFrameReader.jdbc", lambda self, url, table: stored[url, table][0])
    spark.conf.set(jdbc.URL_CONF, "jdbc:made-up:db")
    try:
        assert jdbc.publish_table(spark, spark.range(3), "numbers", "/nowhere") == "OK"
        assert jdbc.published_table(spark, "numbers").count() == 3
        assert stored["jdbc:made-up:db", "numbers"][1] == "overwrite"
    finally:
        spark.conf.unset(jdbc.URL_CONF)
