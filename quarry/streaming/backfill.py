"""Cleaning run dates again whose shards landed too late for the stream."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import date_stamp
from quarry.plans.listings import TEXT_FIELDS, clean_rows
from quarry.session import table_path
from quarry.sources.files import read_snapshot, write_snapshot
from quarry.sources.tables import scan_table
from quarry.streaming.listings import clean_listings_stream, deadline

log = logging.getLogger(__name__)


def late_shard_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Clean each run date with a late shard again and return the rows that this adds to the stream's result.

    Landed shards are laid out by the date stamp that daily files carry.  Only
    the shards of a late date are loaded, and only its part of the cleaned
    output is replaced, so a rerun leaves that output as it is.  A late date
    that still lacks a shard is refused; the log names the shard.  A row that
    is now there more often than before is returned as often as it was added.
    """
    before = clean_listings_stream(spark, base)
    raw = scan_table(spark, base, "raw_listings")
    landed, cleaned = (table_path(spark, f"listing_backfill/{part}", base) for part in ("landed", "cleaned"))
    write_snapshot(raw.withColumn("file_stamp", date_stamp("run_date")), landed, ["file_stamp", "shard"])
    late = raw.where(F.col("landed_at") >= deadline()).select("run_date", date_stamp("run_date").alias("stamp")).distinct()
    done = []
    for run_date, stamp in late.orderBy("run_date").collect():  # a row for each late day
        try:
            shards = read_snapshot(spark, landed, stamp, stamped=True)
        except ValueError as missing:
            log.warning("backfill of %s refused: %s", stamp, missing)
            continue
        write_snapshot(clean_rows(shards), cleaned, ["run_date"])
        done.append(run_date)
    columns = ["run_date", *TEXT_FIELDS]
    after = spark.read.schema(before.schema).parquet(cleaned) if done else before.limit(0)
    of_late_dates = F.col("run_date").isin(done)
    added = after.where(of_late_dates).select(columns).exceptAll(before.where(of_late_dates).select(columns))
    return added.select("run_date", date_stamp("run_date").alias("file_stamp"), *TEXT_FIELDS)
