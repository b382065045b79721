"""House price quantiles per city, from one stored summary for each city and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.housing import housing_sales_deduplicated
from quarry.session import table_path
from quarry.sources.files import write_snapshot

# Numbers that a summary keeps at its finest.  It is exact up to so many sales;
# beyond, ranks are off by about 0.1 percent, a tenth of what the report allows.
SUMMARY_SIZE = 4096
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def price_summaries(sales: DataFrame) -> DataFrame:
    """Number of sales and a mergeable summary of their prices, per city and year."""
    return (sales.groupBy(F.trim("PropertySplitCity").alias("city"), F.year("SaleDateConverted").alias("sale_year"))
            .agg(F.count("SalePrice").alias("sales"), F.kll_sketch_agg_double("SalePrice", F.lit(SUMMARY_SIZE)).alias("prices")))


def add_year(sales: DataFrame, year: int, path: str) -> None:
    """Store the summaries of one year's sales; a rerun replaces that year alone."""
    write_snapshot(price_summaries(sales.where(F.year("SaleDateConverted") == year)), path, ["sale_year"])


def quantiles_so_far(summaries: DataFrame) -> DataFrame:
    """Price quantiles of each city over all years up to and including each year in which it has sales."""
    later = summaries.select(F.struct("city").alias("place"), F.col("sale_year").alias("until"))
    earlier = summaries.withColumn("place", F.struct("city"))  # a struct, as cities without name are one city
    merged = (later.join(earlier, "place").where("sale_year <= until").groupBy("place", "until")
              .agg(F.sum("sales").alias("sales"), F.kll_merge_agg_double("prices").alias("prices")))
    return merged.select("place.city", F.col("until").alias("sale_year"), "sales",
                         *[F.kll_sketch_get_quantile_double("prices", F.lit(q)).alias(n) for n, q in QUANTILES.items()])


def sale_price_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Low, middle and high house prices per city over all years so far, one year added after the other."""
    sales = housing_sales_deduplicated(spark, base)
    path = table_path(spark, "sale_price_summaries", base)
    years = sorted(r.year for r in sales.select(F.year("SaleDateConverted").alias("year")).distinct().collect())
    for year in years:
        add_year(sales, year, path)
    stored = spark.read.schema(price_summaries(sales).schema).parquet(path) if years else price_summaries(sales)
    return quantiles_so_far(stored.where(F.col("sale_year").isin(years)))
