"""Hotel booking reports over three yearly booking exports and two lookups.

The yearly tables share one layout.  ``UNION`` semantics apply: a booking
row repeated within a year or across years counts once, comparing every
column (NULL equal to NULL), before anything is summed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import as_date, sql_equals, sql_in, stay_revenue
from quarry.operators.joins import enrich
from quarry.operators.relational import union_all, union_distinct
from quarry.sources.tables import scan_table

YEAR_TABLES = ("hotels_2018", "hotels_2019", "hotels_2020")


def yearly_bookings(spark: SparkSession, base: str, tables=YEAR_TABLES) -> list[DataFrame]:
    return [scan_table(spark, base, t) for t in tables]


def with_status_day(df: DataFrame) -> DataFrame:
    """Add ``reservation_status_date_upd``, the calendar date of the status change."""
    return df.withColumn("reservation_status_date_upd", as_date("reservation_status_date"))


def hotel_bookings_union(spark: SparkSession, base: str, columns: list[Column | str] | None = None) -> DataFrame:
    """Every distinct booking row of the three yearly exports, or only ``columns`` of each."""
    return union_distinct(*yearly_bookings(spark, base), columns=columns)


def status_date_span(years: list[DataFrame]) -> DataFrame:
    """Earliest and latest status date per arrival year.

    Minimum and maximum ignore repeats, so the rows are not deduplicated
    first: the result equals the one over distinct rows, with one shuffle of
    per-task partial results instead of two.
    """
    rows = union_all(*[y.select("arrival_date_year", "reservation_status_date") for y in years])
    day = as_date("reservation_status_date")
    return rows.groupBy("arrival_date_year").agg(F.min(day).alias("min_"), F.max(day).alias("max_"))


def booking_status_date_span(spark: SparkSession, base: str) -> DataFrame:
    """Earliest and latest reservation status date per arrival year."""
    return status_date_span(yearly_bookings(spark, base))


def bookings_on_status_date(spark: SparkSession, base: str, status_date: str = "2014-10-17",
                            arrival_year: int = 2019) -> DataFrame:
    """Distinct bookings of one arrival year whose status changed on one calendar date.

    The day is written as a timestamp range so the filter reaches the
    Parquet reader of every yearly table before the union.
    """
    day = F.lit(status_date).cast("date")
    start = day.cast("timestamp_ntz")
    end = F.date_add(day, 1).cast("timestamp_ntz")
    picked = [y.where((F.col("arrival_date_year") == arrival_year)
                      & (F.col("reservation_status_date") >= start)
                      & (F.col("reservation_status_date") < end))
              for y in yearly_bookings(spark, base)]
    return with_status_day(union_distinct(*picked))


def deposit_status_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (deposit_type, reservation_status) combinations over all bookings."""
    return union_distinct(*[y.select("deposit_type", "reservation_status")
                            for y in yearly_bookings(spark, base)])


REFUNDABLE_DEPOSITS = ("Non Refund", "Refundable")


def refundable_bookings(spark: SparkSession, base: str, deposits=REFUNDABLE_DEPOSITS) -> DataFrame:
    """Distinct bookings whose deposit type is one of ``deposits`` (case, trailing spaces ignored)."""
    picked = [y.where(sql_in("deposit_type", deposits)) for y in yearly_bookings(spark, base)]
    return with_status_day(union_distinct(*picked))


def revenue_by_year(years: list[DataFrame], excluded_deposit: str = "No Deposit") -> DataFrame:
    """Room revenue per arrival year, hotel and deposit type over distinct bookings.

    Bookings with the excluded deposit type (or none) are left out.  The
    filter is applied to each year before the union; being a row test it
    does not change which rows are distinct.  The sum is reduced on every
    task before the shuffle, so the few (year, hotel, deposit) groups never
    gather raw rows in one task.
    """
    kept = [y.where(~sql_equals("deposit_type", excluded_deposit)) for y in years]
    rows = union_distinct(*kept)
    revenue = stay_revenue("stays_in_weekend_nights", "stays_in_week_nights", "adr")
    return rows.groupBy("arrival_date_year", "hotel", "deposit_type").agg(F.sum(revenue).alias("revenue"))


def hotel_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Room revenue per arrival year, hotel and deposit type, without no-deposit bookings."""
    return revenue_by_year(yearly_bookings(spark, base))


def enriched_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct booking with its market segment discount and meal cost.

    The two lookups are broadcast only after a check of their size.
    """
    bookings = with_status_day(union_distinct(*yearly_bookings(spark, base)))
    segments = scan_table(spark, base, "market_segments").select("market_segment", "Discount")
    meals = scan_table(spark, base, "meal_costs").select("meal", "Cost")
    return enrich(bookings, [(segments, "market_segment"), (meals, "meal")])


MONTHS = ("January", "February", "March", "April", "May", "June", "July", "August", "September", "October",
          "November", "December")


def arrival_date() -> Column:
    """Arrival date of a booking from its year, English month name and day; NULL if there is no such date."""
    month = F.array_position(F.array(*map(F.lit, MONTHS)), F.col("arrival_date_month")).cast("int")
    zero = F.lit(0)
    return F.try_make_timestamp_ntz("arrival_date_year", month, "arrival_date_day_of_month", zero, zero, zero).cast("date")


def nightly_occupancy(bookings: DataFrame) -> DataFrame:
    """Rooms, arrivals, guests and revenue per hotel and night of the bookings that were kept.

    Stays of one hotel, arrival day and length are summed before they are
    spread over their nights, so what is spread does not grow with the
    number of bookings.  A stay of no nights or with an impossible date
    occupies nothing.
    """
    zero = F.lit(0)
    guests = sum((F.coalesce(c, zero) for c in ("children", "babies")), F.coalesce("adults", zero))
    stays = (bookings.where("is_canceled = 0")
             .select("hotel", arrival_date().alias("arrival"), "adr", guests.alias("guests"),
                     (F.col("stays_in_weekend_nights") + F.col("stays_in_week_nights")).alias("nights"))
             .where("nights > 0 and arrival is not null").groupBy("hotel", "arrival", "nights")
             .agg(F.count(F.lit(1)).alias("rooms"), F.sum("guests").alias("guests"), F.sum("adr").alias("revenue")))
    return (stays.withColumn("nth", F.explode(F.sequence(zero, F.col("nights") - 1)))
            .groupBy("hotel", F.date_add("arrival", F.col("nth")).alias("night"))
            .agg(F.sum("rooms").alias("rooms_occupied"), F.sum(F.when(F.col("nth") == 0, F.col("rooms")).otherwise(0)).alias("arrivals"),
                 F.sum("guests").alias("guests"), F.sum("revenue").alias("room_revenue")))


def hotel_nightly_occupancy(spark: SparkSession, base: str) -> DataFrame:
    """Occupied rooms, arrivals, guests and room revenue per hotel and calendar night."""
    return nightly_occupancy(hotel_bookings_union(spark, base))


def pace_columns() -> list[Column]:
    """What ``booking_pace`` needs of a booking.  Only a cancelled booking needs the day of its last status."""
    cancelled = F.col("is_canceled") == 1
    return [F.col("hotel"), arrival_date().alias("arrival"), F.col("lead_time"), cancelled.alias("is_cancelled"),
            F.when(cancelled, as_date("reservation_status_date")).alias("status_day"),
            (F.col("stays_in_weekend_nights") + F.col("stays_in_week_nights")).alias("nights")]


def booking_pace(bookings: DataFrame) -> DataFrame:
    """Bookings made, cancelled and on hand per hotel, arrival month and day.

    ``bookings`` has the ``pace_columns`` of each booking, which becomes one
    or two events.  They are summed per day before the running totals, which
    therefore see one row a day.
    """
    dated = bookings.where(F.col("arrival").isNotNull()).withColumn("made_on", F.date_sub("arrival", F.col("lead_time")))
    event = lambda day, made, cancelled: F.struct(
        day.alias("day"), F.lit(made).alias("made"), F.lit(cancelled).alias("cancelled"), (F.col("nights") * (made - cancelled)).alias("nights"))
    made = event(F.col("made_on"), 1, 0)
    cancelled = event(F.greatest("made_on", "status_day"), 0, 1)
    events = F.explode(F.when(F.col("is_cancelled"), F.array(made, cancelled)).otherwise(F.array(made)))
    days = (dated.select("hotel", F.trunc("arrival", "month").alias("arrival_month"), events.alias("e"))
            .groupBy("hotel", "arrival_month", "e.day")
            .agg(*[F.sum(f"e.{c}").alias(c) for c in ("made", "cancelled", "nights")]))
    so_far = Window.partitionBy("hotel", "arrival_month").orderBy("day")
    return days.select("hotel", "arrival_month", "day", "made", "cancelled",
                       F.sum(F.col("made") - F.col("cancelled")).over(so_far).alias("on_hand"),
                       F.sum("nights").over(so_far).alias("nights_on_hand"))


def hotel_booking_pace(spark: SparkSession, base: str) -> DataFrame:
    """How bookings for each arrival month build up day by day."""
    return booking_pace(hotel_bookings_union(spark, base, pace_columns()))
