"""Shards that come late or never, staff that don't fit, maps on other pages, and booking pace."""

import datetime as dt
import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.operators import html as H
from quarry.operators.relational import union_distinct
from quarry.plans import hotels, hotels_sql, listings, staff, staff_sql
from quarry.session import table_path
from quarry.sources.files import write_snapshot
from quarry.sources.tables import scan_table
from quarry.streaming import listings_sql
from quarry.streaming.backfill import late_shard_backfill
from quarry.streaming.missing_shards import missing_shard_alerts
from tests.helpers import compare, data_dir


def folder_with(name, rows):
    folder = tempfile.mkdtemp(prefix="late-")
    rows.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_late_shards_are_added(spark, base):
    for _ in range(2):  # a rerun gives the same rows
        compare(late_shard_backfill(spark, base), base, listings_sql.LATE_SHARD_BACKFILL_SQL)


def test_a_late_date_without_its_other_shard_is_refused(spark, base, caplog):
    raw = scan_table(spark, base, "raw_listings").where("run_date <> date'2023-03-10' or shard = 1")
    assert late_shard_backfill(spark, folder_with("raw_listings", raw)).isEmpty()
    assert "03.10.2023 refused" in caplog.text and "[2]" in caplog.text


@pytest.mark.parametrize("reverse", [False, True])
def test_alerts_in_any_order_of_landing_and_after_restarts(spark, base, reverse):
    raw = scan_table(spark, base, "raw_listings").cache()
    times = sorted((r.landed_at for r in raw.select("landed_at").distinct().collect()), reverse=reverse)
    parts = [times[:3], times[3:11], times[11:]]
    folder = folder_with("raw_listings", raw.where(F.col("landed_at").isin(parts[0])))
    for part in [None, *parts[1:], None]:
        if part:
            raw.where(F.col("landed_at").isin(part)).write.mode("append").parquet(f"{folder}/raw_listings.parquet")
            spark.catalog.refreshByPath(folder)
        compare(missing_shard_alerts(spark, folder), folder, listings_sql.MISSING_SHARD_ALERTS_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_roster_and_pace_equal_their_sql(spark, scale):
    folder = data_dir(scale)
    for _ in range(2):
        compare(staff.staff_roster_corrections(spark, folder), folder, staff_sql.STAFF_ROSTER_CORRECTIONS_SQL)
    compare(hotels.hotel_booking_pace(spark, folder), folder, hotels_sql.HOTEL_BOOKING_PACE_SQL)


def test_pace_counts_whole_bookings_and_odd_ones(spark):
    schema = ("hotel string, arrival_date_year int, arrival_date_month string, arrival_date_day_of_month int, lead_time int, is_canceled int, "
              "reservation_status_date timestamp_ntz, stays_in_weekend_nights int, stays_in_week_nights int, agent long")
    may, june = dt.datetime(2019, 5, 20, 8), dt.datetime(2019, 6, 3)
    rows = [("h", 2019, "June", 2, 10, 0, june, 1, 1, 1), ("h", 2019, "June", 2, 10, 0, june, 1, 1, 1), ("h", 2019, "June", 2, 10, 0, june, 1, 1, None),
            ("h", 2019, "June", 2, 10, 1, may, 0, 3, 1), ("h", 2019, "June", 2, 10, 1, june, 0, 3, 1), ("h", 2019, "June", 2, None, 1, None, 0, 1, 1),
            ("h", 2019, "June", 31, 1, 0, june, 1, 1, 1), (None, 2019, "June", 2, 0, None, None, None, 1, 1)]
    bookings = union_distinct(*[spark.createDataFrame(r, schema) for r in (rows[:3], rows)], columns=hotels.pace_columns())
    first, day = dt.date(2019, 6, 1), lambda m, d: dt.date(2019, m, d)
    assert {tuple(r) for r in hotels.booking_pace(bookings).collect()} == {
        ("h", first, None, 1, 1, 0, 0), ("h", first, day(5, 23), 4, 1, 3, 7), ("h", first, day(6, 3), 0, 1, 2, 4), (None, first, day(6, 2), 1, 0, 1, None)}


def test_pace_shuffles_only_what_it_needs_of_a_booking(spark, base):
    plan = hotels.hotel_booking_pace(spark, base)._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert dealt and not any(f"{c}#" in line for line in dealt for c in ("adr", "country", "agent", "reservation_status"))


def test_unfit_staff_are_set_aside_unchanged(spark):
    rows = [("7", "a", "1"), ("007", "b", None), ("8", "x" * 101, "1"), ("9", None, " 12.50"), ("-5", "c", "1"), ("99999999999", "d", "1"), ("10", "e", "")]
    folder = folder_with("staff_rows", spark.createDataFrame([(*r, "temp") for r in rows], "EmployeeID string, Jobtitle string, Salary string, target string"))
    got = {tuple(r) for r in staff.staff_roster_corrections(spark, folder).where("EmployeeID > 4").collect()}
    assert got == {(7, "b", None), (10, "e", 0)}
    aside = spark.read.parquet(table_path(spark, "staff_roster_set_aside", folder))
    assert {tuple(r[:3]) for r in aside.collect()} == set(rows[2:6])


def test_long_titles_are_refused_by_both_staff_tables(spark):
    for target in ("temp", "permanent"):
        rows = spark.createDataFrame([("1", "x" * 101, "1", target)], "EmployeeID string, Jobtitle string, Salary string, target string")
        with pytest.raises(Exception, match="(?i)exceed"):
            staff.staff_tables_load(spark, folder_with("staff_rows", rows)).collect()


def test_maps_are_laid_beside_pages(spark, base):
    pages, maps = defaultdict(list), defaultdict(list)
    stored = listings.listing_pages(scan_table(spark, base, "listing_pages")).select("run_date", "page_id", "html").orderBy("page_id").collect()
    for r in stored:
        pages[r.run_date].append(r.page_id)
        maps[r.run_date] += [r.page_id] * len(H.find_all(H.parse(r.html), "div", "listing-map"))
    got = {(r.run_date, r.position): (r.page_id, r.map_page_id, r.misplaced) for r in listings.misplaced_coordinates(spark, base).collect()}
    at = lambda rows, i: rows[i] if i < len(rows) else None
    want = {(d, i): (p := at(pages[d], i), m := at(maps[d], i), p != m) for d in pages for i in range(max(len(pages[d]), len(maps[d])))}
    assert got == want and any(m for *_, m in got.values())


def test_files_of_a_snapshot_follow_its_size(spark, tmp_path):
    rows = spark.range(4000).select(F.date_add(F.lit(dt.date(2023, 3, 1)), (F.col("id") % 20).cast("int")).alias("run_date"), "id").repartition(16)
    write_snapshot(rows, str(tmp_path / "days"))
    files = [f for _, _, names in os.walk(tmp_path) for f in names if f.endswith(".parquet")]
    assert len(files) == 20
