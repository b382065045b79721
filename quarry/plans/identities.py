"""Listing records that describe the same property, found without any id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import strip_whitespace
from quarry.operators.components import connected_components
from quarry.operators.stats import checkpointed
from quarry.plans.listings import TEXT_FIELDS
from quarry.sources.tables import scan_table

RECORD = ["run_date", "shard", "row_no"]


def text_key(*parts: Column | str) -> Column:
    """Short key of named texts: 16 bytes of a SHA-256, enough to tell any number of records apart."""
    return F.substring(F.unhex(F.sha2(F.to_json(F.struct(*parts)), 256)), 1, 16)


def same_properties(raw: DataFrame) -> DataFrame:
    """The first record of the property that each record describes.

    Records match if at most one of their seven texts differs, and matches
    chain.  Two such records agree on one of the seven ways to leave a text
    out, so each way is a key and records meet at equal keys; no pair is
    compared.  Each key links its records to the first of them alone.
    Records with equal texts are one from the start, and only the first of
    them gets keys.
    """
    records = (raw.select(*RECORD, *[strip_whitespace(c).alias(c) for c in TEXT_FIELDS])
               .withColumn("texts", text_key(*TEXT_FIELDS)))
    keys = [text_key(F.lit(left_out).alias("without"), *[f"first.{c}" for c in TEXT_FIELDS if c != left_out])
            for left_out in TEXT_FIELDS]
    distinct = checkpointed(records.groupBy("texts").agg(F.min(F.struct(*RECORD, *TEXT_FIELDS)).alias("first"))
                            .select("texts", F.struct(*[f"first.{c}" for c in RECORD]).alias("record"), F.array(*keys).alias("keys")))
    keyed = distinct.select("record", F.explode("keys").alias("key"))
    first = keyed.groupBy("key").agg(F.min("record").alias("first"), F.count("*").alias("n")).where("n > 1").select("key", "first")
    links = keyed.join(first, "key").select(F.col("record").alias("a"), F.col("first").alias("b"))
    parts = connected_components(links).withColumnRenamed("node", "record")
    chosen = (distinct.join(parts, "record", "left")
              .select("texts", F.coalesce("component", "record").alias("first")))
    # Every record's texts are among the chosen; an inner join would work the keys out twice, once to rule out NULL.
    return records.join(chosen, "texts", "left").select(*RECORD, *[F.col(f"first.{c}").alias(f"first_{c}") for c in RECORD])


def listing_identities(spark: SparkSession, base: str) -> DataFrame:
    """Which landed listing records, on any day and in either shard, are one property."""
    return same_properties(scan_table(spark, base, "raw_listings"))
