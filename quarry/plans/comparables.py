"""Prices of listings beside those of similar ones nearby."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import parse_number
from quarry.operators.spatial import nearest_on_sphere
from quarry.operators.stats import checkpointed
from quarry.plans.listings import listing_records

COMPARABLES = 5


def located_prices(records: DataFrame) -> DataFrame:
    """Latest record of each url that has a position, a price and an area, with its price per square metre."""
    latest = (records.groupBy("url").agg(F.max_by(F.struct("property_type", "price", "area", "coordinates"),
                                                  F.struct("run_date", "page_id")).alias("r")).select("url", "r.*"))
    degrees = lambda i: F.when(F.get("coordinates", F.lit(i)).rlike(r"\A-?[0-9]+[.][0-9]+\z"), F.get("coordinates", F.lit(i)).try_cast("double"))
    amount = lambda c: parse_number(F.translate(F.col(c), ", ", ""))
    return (latest.select("url", "property_type", degrees(0).alias("latitude"), degrees(1).alias("longitude"),
                          amount("price").alias("price"), amount("area").alias("area"))
            .where("latitude is not null and longitude is not null and price > 0 and area > 0")
            .select("url", "property_type", "latitude", "longitude", (F.col("price") / F.col("area")).alias("price_per_m2")))


def with_comparables(listings: DataFrame, count: int = COMPARABLES) -> DataFrame:
    """Each listing with the urls of its ``count`` nearest ones of the same type and their median price."""
    prices = F.array_sort(F.transform("nearest", lambda n: n["price_per_m2"]))
    middle = (F.get(prices, F.floor((F.size("nearest") - 1) / 2).cast("int")) + F.get(prices, F.floor(F.size("nearest") / 2).cast("int"))) / 2
    return nearest_on_sphere(listings, "url", "property_type", count).select(
        "url", "property_type", "price_per_m2", F.transform("nearest", lambda n: n["url"]).alias("comparables"),
        middle.alias("comparable_price_per_m2"))


def listing_comparables(spark: SparkSession, base: str) -> DataFrame:
    """Each listing's price per square metre beside the median of the five nearest listings of its type."""
    return with_comparables(checkpointed(located_prices(listing_records(spark, base))))
