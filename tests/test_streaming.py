"""Streaming jobs equal their batch forms and survive a restart."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from quarry.plans import hotels_sql, listings
from quarry.session import stream_folder
from quarry.sources.tables import scan_table
from quarry.streaming import hotels, vaccinations, vaccinations_sql
from quarry.streaming import listings as listings_stream
from tests.helpers import compare, data_dir


def copy_tables(names, scale="sf0.01"):
    folder = tempfile.mkdtemp(prefix="stream-src-")
    for n in names:
        shutil.copy(f"{data_dir(scale)}/{n}.parquet", f"{folder}/{n}.parquet")
    return folder


def test_hotel_revenue_stream_restart(spark):
    folder = copy_tables(["hotels_2018", "hotels_2019", "hotels_2020"])
    compare(hotels.hotel_revenue_stream(spark, folder), folder, hotels_sql.HOTEL_REVENUE_SQL)
    # a second run resumes from the checkpoint and changes nothing
    compare(hotels.hotel_revenue_stream(spark, folder), folder, hotels_sql.HOTEL_REVENUE_SQL)


def test_files_of_an_export_share_a_batch(spark, tmp_path):
    # Made-up bookings, in a folder of three files; one comes twice.
    schema = "hotel string, arrival_date_year int, deposit_type string, stays_in_weekend_nights int, stays_in_week_nights int, adr double"
    rows = [("City", 2018, "Refundable", 1, n, 100.0) for n in (1, 2, 2)]
    for row in rows:
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/hotels_2018.parquet")
    assert [r.revenue for r in hotels.hotel_revenue_stream(spark, str(tmp_path)).collect()] == [500.0]
    folder = stream_folder(spark, "hotel_revenue", f"{tmp_path}/{hotels.YEARLY_EXPORTS}").removeprefix("file:")
    assert [f for f in os.listdir(f"{folder}/state/commits") if f.isdigit()] == ["0"]


def test_vaccination_totals_stream(spark):
    base = copy_tables(["covid_vaccinations"], "odd")
    compare(vaccinations.vaccination_running_totals_stream(spark, base), base,
            vaccinations_sql.VACCINATION_RUNNING_TOTALS_STREAM_SQL)


def test_clean_listings_stream_equals_batch_for_on_time_shards(spark):
    base = copy_tables(["raw_listings"])
    streamed = listings_stream.clean_listings_stream(spark, base)
    raw = scan_table(spark, base, "raw_listings")
    batch = listings.clean_rows(listings_stream.on_time(raw))
    cols = ["run_date", *listings.TEXT_FIELDS]
    assert streamed.select(cols).exceptAll(batch.select(cols)).count() == 0
    assert batch.select(cols).exceptAll(streamed.select(cols)).count() == 0
    late = raw.where(~F.col("landed_at").isin([r[0] for r in listings_stream.on_time(raw)
                                               .select("landed_at").distinct().collect()]))
    assert late.count() > 0


def _land_in_parts(spark, name: str, scale: str = "odd"):
    """A table stored as a folder of part files, with its rows split in two landings."""
    rows = spark.read.parquet(f"{data_dir(scale)}/{name}.parquet")
    folder = tempfile.mkdtemp(prefix="stream-parts-")
    target = f"{folder}/{name}.parquet"
    first, second = rows.randomSplit([0.5, 0.5], seed=3)
    os.makedirs(target)
    _write(first, f"{target}/part-0.parquet")
    # the second landing repeats part of the first, so repeats cross batches
    later = second.unionByName(first.limit(50))
    return folder, target, later


def _write(df, path: str) -> None:
    """One Parquet file with microsecond timestamps, as landed tables hold them."""
    import pyarrow as pa
    import pyarrow.parquet as pq
    pq.write_table(pa.Table.from_pandas(df.toPandas(), preserve_index=False), path,
                   coerce_timestamps="us", allow_truncated_timestamps=True)


def test_vaccination_totals_stream_picks_up_new_files(spark):
    folder, target, later = _land_in_parts(spark, "covid_vaccinations")
    vaccinations.vaccination_running_totals_stream(spark, folder)
    _write(later, f"{target}/part-1.parquet")
    compare(vaccinations.vaccination_running_totals_stream(spark, folder), folder,
            vaccinations_sql.VACCINATION_RUNNING_TOTALS_STREAM_SQL)


def test_clean_listings_stream_dedupes_across_landings(spark):
    import datetime as dt

    from quarry.streaming import listings_sql
    rows = spark.read.parquet(f"{data_dir('sf0.01')}/raw_listings.parquet")
    folder = tempfile.mkdtemp(prefix="stream-shards-")
    target = f"{folder}/raw_listings.parquet"
    os.makedirs(target)
    cut = dt.date(2023, 3, 7)
    # shard 1 of the cut-off date lands with the first batch, shard 2 with the second
    first = rows.where((F.col("run_date") < cut) | ((F.col("run_date") == cut) & (F.col("shard") == 1)))
    second = rows.subtract(first).unionByName(first.where(F.col("run_date") == cut).limit(20))
    _write(first, f"{target}/part-0.parquet")
    listings_stream.clean_listings_stream(spark, folder)
    _write(second, f"{target}/part-1.parquet")
    compare(listings_stream.clean_listings_stream(spark, folder), folder, listings_sql.CLEAN_LISTINGS_STREAM_SQL)
