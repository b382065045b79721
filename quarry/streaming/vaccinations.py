"""Vaccination running totals kept current as vaccination rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import parse_integer
from quarry.session import stream_folder
from quarry.sources.tables import stream_location, stream_table
from quarry.streaming.common import overwrite_with, run_available


def daily_vaccinations(rows: DataFrame) -> DataFrame:
    """Per (location, date): the sum of new vaccinations over distinct rows.

    On a stream, the deduplication remembers every distinct row seen, so an
    exact repeat counts once wherever it arrives; the sums are kept in the
    aggregation state.  Both live in the checkpoint.
    """
    return (rows.dropDuplicates()
            .groupBy("location", "date")
            .agg(F.sum(parse_integer("new_vaccinations")).alias("day_vaccinations")))


def with_running_total(days: DataFrame) -> DataFrame:
    """Per-location running total of the daily sums (NULL while all are NULL)."""
    w = (Window.partitionBy("location").orderBy("date")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return days.withColumn("running_total", F.sum("day_vaccinations").over(w))


def vaccination_running_totals_stream(spark: SparkSession, base: str) -> DataFrame:
    """Read the vaccinations table as a stream and keep daily and running totals.

    Each micro-batch republishes the totals table; a restart resumes from
    the checkpoint, neither losing nor double-counting rows.
    """
    source = stream_location(base, "covid_vaccinations")
    folder = stream_folder(spark, "vaccination_running_totals", source)
    out = f"{folder}/table"
    writer = (daily_vaccinations(stream_table(spark, base, "covid_vaccinations"))
              .writeStream.outputMode("complete")
              .foreachBatch(overwrite_with(out, with_running_total))
              .option("checkpointLocation", f"{folder}/state"))
    run_available(writer)
    return spark.read.parquet(out).select("location", "date", "day_vaccinations", "running_total")
