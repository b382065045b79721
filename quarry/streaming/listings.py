"""Cleaning listing shards as they land.

A shard is on time when it lands before its run date plus a grace period
(two days); rows of late shards are left out here and picked up by the
batch clean-up, which reprocesses whole dates.  Every micro-batch stores its
on-time rows under its own number, then cleans the run dates it touched
again from all their stored rows.  So the order of landings doesn't matter,
nothing is held in memory between batches, and a replayed batch replaces
what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.listings import TEXT_FIELDS, clean_rows
from quarry.session import stream_folder
from quarry.sources.files import write_snapshot
from quarry.sources.tables import scan_table, stream_location, stream_table
from quarry.streaming.common import run_available

ON_TIME_DAYS = 2


def deadline(days: int = ON_TIME_DAYS) -> Column:
    """The moment from which a shard of a run date is late."""
    return F.date_add(F.col("run_date"), days).cast("timestamp_ntz")


def on_time(rows: DataFrame, days: int = ON_TIME_DAYS) -> DataFrame:
    """Rows whose shard landed before ``run_date + days``.

    A shard file lands at one time, so testing each row's ``landed_at``
    keeps or drops whole shards.
    """
    return rows.where(F.col("landed_at") < deadline(days))


def clean_into(landed: str, out: str):
    """``foreachBatch`` sink: store the on-time rows in ``landed``, clean their run dates into ``out``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = on_time(batch).withColumn("batch", F.lit(batch_id))
        write_snapshot(rows, landed, ["batch", "run_date"])
        stored = spark.read.schema(rows.schema).parquet(landed)
        touched = stored.where(F.col("batch") == batch_id).select("run_date").distinct()
        write_snapshot(clean_rows(stored.join(touched, "run_date", "left_semi")), out, ["run_date"])
    return sink


def clean_listings_stream(spark: SparkSession, base: str) -> DataFrame:
    """Clean landed listing shards as a stream into a table partitioned by run date."""
    folder = stream_folder(spark, "clean_listings", stream_location(base, "raw_listings"))
    run_available(stream_table(spark, base, "raw_listings").writeStream
                  .foreachBatch(clean_into(f"{folder}/landed", f"{folder}/table"))
                  .option("checkpointLocation", f"{folder}/state"))
    schema = clean_rows(scan_table(spark, base, "raw_listings")).schema
    return spark.read.schema(schema).parquet(f"{folder}/table").select("run_date", *TEXT_FIELDS)
