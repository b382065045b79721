"""Listing snapshots on empty, late and changed input."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quarry.plans import housing, listings
from quarry.plans import listings_sql as reports_sql
from quarry.session import table_path
from quarry.streaming import listings as listings_stream
from quarry.streaming import listings_sql
from tests.helpers import compare, data_dir


def folder_with(spark, **tables):
    folder = tempfile.mkdtemp(prefix="snapshots-")
    for name, rows in tables.items():
        rows.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture
def raw(spark):
    return spark.read.parquet(f"{data_dir('sf0.001')}/raw_listings.parquet")


def test_no_complete_date_gives_no_rows(spark, raw):
    assert listings.clean_listings(spark, folder_with(spark, raw_listings=raw.where("shard = 1"))).isEmpty()
    assert listings.clean_listings(spark, folder_with(spark, raw_listings=raw.limit(0))).isEmpty()


def test_a_date_refused_later_leaves_the_result(spark, raw):
    folder = folder_with(spark, raw_listings=raw)
    day = raw.agg(F.min("run_date")).first()[0]
    assert not listings.clean_listings(spark, folder).where(F.col("run_date") == day).isEmpty()
    less = raw.where((F.col("run_date") != day) | (F.col("shard") == 1))
    less.write.mode("overwrite").parquet(f"{folder}/raw_listings.parquet")
    spark.catalog.refreshByPath(folder)
    after = listings.clean_listings(spark, folder)
    assert after.where(F.col("run_date") == day).isEmpty() and not after.isEmpty()


def test_harvest_without_search_pages(spark):
    pages = spark.read.parquet(f"{data_dir('sf0.001')}/listing_pages.parquet")
    folder = folder_with(spark, listing_pages=pages.where(~F.col("url").contains("searchtypes")))
    assert listings.harvest_listings(spark, folder).isEmpty()


def test_rejects_of_a_clean_rerun_are_not_listed(spark):
    pages = spark.read.parquet(f"{data_dir('sf0.001')}/listing_pages.parquet")
    folder = folder_with(spark, listing_pages=pages)
    lists = table_path(spark, "listing_fetch_rejects", folder).removeprefix("file:")
    assert not listings.listing_fetch_rejects(spark, folder).isEmpty() and len(os.listdir(lists)) == 1
    pages.limit(0).write.mode("overwrite").parquet(f"{folder}/listing_pages.parquet")
    spark.catalog.refreshByPath(folder)
    assert listings.listing_fetch_rejects(spark, folder).isEmpty() and len(os.listdir(lists)) == 1


@pytest.mark.parametrize("order", [(1, 2), (2, 1)])
def test_stream_takes_shards_in_any_order(spark, raw, order):
    folder = folder_with(spark, raw_listings=raw.where(F.col("shard") == order[0]))
    listings_stream.clean_listings_stream(spark, folder)
    raw.where(F.col("shard") == order[1]).write.mode("append").parquet(f"{folder}/raw_listings.parquet")
    spark.catalog.refreshByPath(folder)
    for _ in range(2):  # a restart without new files changes nothing
        compare(listings_stream.clean_listings_stream(spark, folder), folder, listings_sql.CLEAN_LISTINGS_STREAM_SQL)


def test_stream_with_late_shards_alone(spark, raw):
    late = raw.withColumn("landed_at", F.col("landed_at") + F.expr("INTERVAL 30 DAYS"))
    assert listings_stream.clean_listings_stream(spark, folder_with(spark, raw_listings=late)).isEmpty()


def test_merge_keeps_sales_without_parcel(spark):
    sales = spark.read.parquet(f"{data_dir('sf0.001')}/housing_sales.parquet").limit(5).withColumn("ParcelID", F.lit(None).cast("string"))
    target = spark.createDataFrame([], housing.with_clean_columns(sales).schema)
    merged = housing.merge_sales_batch(target, sales)
    assert merged.count() == 5 and housing.merge_sales_batch(merged, sales).count() == 5


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_csv_equals_sql_and_reruns(spark, scale):
    for _ in range(2):
        compare(listings.daily_listing_csv(spark, data_dir(scale)), data_dir(scale), reports_sql.DAILY_LISTING_CSV_SQL)


def test_csv_cells_keep_their_text(spark, raw):
    odd = ['a, "b"', "back\\slash\\", " padded ", "two\nlines", "r\r\nn", "007", "1,200", "NA", "NaN", "", None, "N/A", '"', "\\"]
    rows = raw.limit(1).crossJoin(spark.createDataFrame([(x,) for x in odd], "cell string")).withColumn("address", F.col("cell"))
    got = listings.csv_snapshot(spark, rows, table_path(spark, "csv-cells"), {"run_date": "date"})
    assert sorted(str(r.address) for r in got.collect()) == sorted(str(None if x in ("NA", "NaN", "") else x) for x in odd)


def test_a_merge_writes_only_what_it_changes(spark, base):
    sales = housing._sales(spark, base)
    early, late = housing.sale_year_batches(sales)[:2]
    target = spark.createDataFrame([], housing.with_clean_columns(sales).schema)
    target = housing.merge_sales_batch(target, early).checkpoint()
    changed = housing.changed_sales(target, late).checkpoint()
    assert late.count() <= changed.count() < late.count() + target.count() / 10
    assert housing.changed_sales(housing.merge_sales_batch(target, late), late).count() == 0
