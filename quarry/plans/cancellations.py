"""Chance that a hotel booking gets cancelled, learned from earlier years.

A logistic regression over hashed categories and scaled numbers.  What
reveals the outcome (the cancellation flag, the final status and its date)
is no input, and neither is the year, which the scored bookings don't share
with those learned from.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.hotels import hotel_bookings_union

CATEGORIES = ("hotel", "arrival_date_month", "meal", "country", "market_segment", "distribution_channel", "reserved_room_type",
              "assigned_room_type", "deposit_type", "customer_type", "agent", "company", "is_repeated_guest")
NUMBERS = ("lead_time", "stays_in_weekend_nights", "stays_in_week_nights", "adults", "children", "babies", "adr",
           "previous_cancellations", "previous_bookings_not_canceled", "booking_changes", "days_in_waiting_list",
           "required_car_parking_spaces", "total_of_special_requests")
FEATURES = 1 << 14
# Strength of the pull towards 0; it mutes categories with under about half a percent of the bookings.
PENALTY = 0.002
# A chance never gets closer to 0 or 1.
MARGIN = 1e-6


def with_features(bookings: DataFrame) -> DataFrame:
    """Add the vector ``__features``: categories as hashed flags, numbers on a log scale around 0 to 1."""
    inputs = {f"__{c}": F.col(c).cast("string") for c in CATEGORIES}
    inputs |= {f"__{c}": F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))) / 5 for c in NUMBERS}
    hasher = FeatureHasher(inputCols=list(inputs), outputCol="__features", numFeatures=FEATURES)
    return hasher.transform(bookings.withColumns(inputs)).drop(*inputs)


def cancel_chances(earlier: DataFrame, bookings: DataFrame) -> DataFrame:
    """``bookings`` with ``cancel_probability``, learned from ``earlier`` ones.

    Where those hold one outcome only, or nothing, every booking gets their
    smoothed share of cancellations.
    """
    rows, cancelled = earlier.agg(F.count("is_canceled"), F.coalesce(F.sum("is_canceled"), F.lit(0))).first()
    if cancelled in (0, rows):
        return bookings.withColumn("cancel_probability", F.lit((cancelled + 1) / (rows + 2)))
    known = with_features(earlier.where("is_canceled is not null")).select("__features", F.col("is_canceled").cast("double").alias("__label"))
    model = LogisticRegression(featuresCol="__features", labelCol="__label", probabilityCol="__chance", rawPredictionCol="__raw",
                               predictionCol="__predicted", regParam=PENALTY, standardization=False, maxIter=100).fit(known)
    chance = F.least(F.greatest(vector_to_array("__chance")[1], F.lit(MARGIN)), F.lit(1 - MARGIN))
    return model.transform(with_features(bookings)).select(*bookings.columns, chance.alias("cancel_probability"))


def booking_cancellation_model(spark: SparkSession, base: str) -> DataFrame:
    """Every booking of the latest arrival year with its chance of cancellation."""
    bookings = hotel_bookings_union(spark, base)
    latest = bookings.agg(F.max("arrival_date_year")).first()[0]
    year = F.col("arrival_date_year")
    return cancel_chances(bookings.where(year < latest), bookings.where(year == latest))
