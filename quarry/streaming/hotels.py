"""Hotel revenue kept current as yearly booking exports arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import sql_equals, stay_revenue
from quarry.session import stream_folder
from quarry.sources.tables import stream_table
from quarry.streaming.common import overwrite_with, run_available

# Glob matching the yearly booking exports in a folder.
YEARLY_EXPORTS = "hotels_[0-9][0-9][0-9][0-9].parquet"


def revenue_state(bookings: DataFrame, excluded_deposit: str = "No Deposit") -> DataFrame:
    """Revenue per (arrival year, hotel, deposit type) over distinct bookings.

    The deduplication state holds every distinct booking row seen, so a
    repeat counts once whichever export it arrives in.
    """
    kept = bookings.where(~sql_equals("deposit_type", excluded_deposit)).dropDuplicates()
    revenue = stay_revenue("stays_in_weekend_nights", "stays_in_week_nights", "adr")
    return kept.groupBy("arrival_date_year", "hotel", "deposit_type").agg(F.sum(revenue).alias("revenue"))


def hotel_revenue_stream(spark: SparkSession, base: str) -> DataFrame:
    """Read the yearly exports as one stream and keep revenue current.

    The result has one row per group, so each micro-batch republishes the
    whole table; the checkpoint makes restarts exact.  All files that have
    arrived go into one micro-batch, as each has a fixed cost: an export may
    be a folder of many files.
    """
    source = f"{base.rstrip('/')}/{YEARLY_EXPORTS}"
    folder = stream_folder(spark, "hotel_revenue", source)
    out = f"{folder}/table"
    stream = stream_table(spark, base, "hotels_2018", pattern=YEARLY_EXPORTS)
    writer = (revenue_state(stream).writeStream.outputMode("complete")
              .foreachBatch(overwrite_with(out))
              .option("checkpointLocation", f"{folder}/state"))
    run_available(writer)
    return spark.read.parquet(out)
