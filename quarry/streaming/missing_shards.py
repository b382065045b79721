"""Alerts for daily listing shards that have not landed in time.

The landing times are the stream's clock.  Its state holds one entry for
each run date and shard, with the first and the last landing.  Every
micro-batch derives the alerts from these entries anew and replaces the small
table of alerts.  So an alert appears as soon as the clock passes its time,
appears once, and goes if a shard turns out to have landed in time after all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.listings import EXPECTED_SHARDS
from quarry.session import stream_folder
from quarry.sources.tables import stream_location, stream_table
from quarry.streaming.common import overwrite_with, run_available
from quarry.streaming.listings import ON_TIME_DAYS


def landings(rows: DataFrame) -> DataFrame:
    """First and last landing of each shard of each run date."""
    return rows.groupBy("run_date", "shard").agg(F.min("landed_at").alias("first"), F.max("landed_at").alias("last"))


def overdue_shards(landed: DataFrame, expected=EXPECTED_SHARDS, days: int = ON_TIME_DAYS) -> DataFrame:
    """Expected shards without a landing before ``due``, once any landing has reached that moment."""
    due = F.date_add("run_date", days)
    seen = [F.min(F.when(F.col("shard") == s, F.col("first"))).alias(f"first{s}") for s in expected]
    clock = landed.agg(F.max("last"))
    dates = landed.groupBy("run_date").agg(*seen).withColumn("due", due).withColumn("clock", clock.scalar())
    shards = F.explode(F.array(*[F.struct(F.lit(s).alias("shard"), F.col(f"first{s}").alias("first")) for s in expected])).alias("s")
    moment = F.col("due").cast("timestamp_ntz")
    return (dates.where(F.col("clock") >= moment).select("run_date", "due", shards)
            .where(F.col("s.first").isNull() | (F.col("s.first") >= moment))
            .select("run_date", F.col("s.shard").alias("shard"), "due"))


def missing_shard_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Watch the listing shards land and raise an alert for each that is overdue."""
    folder = stream_folder(spark, "missing_shards", stream_location(base, "raw_listings"))
    run_available(landings(stream_table(spark, base, "raw_listings")).writeStream.outputMode("complete")
                  .foreachBatch(overwrite_with(f"{folder}/table", overdue_shards))
                  .option("checkpointLocation", f"{folder}/state"))
    return spark.read.schema("run_date date, shard int, due date").parquet(f"{folder}/table")
