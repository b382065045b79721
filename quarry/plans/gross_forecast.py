"""Gross of the latest year's films, learned from what earlier films earned.

The budget tells most.  A line through the logarithms of budget and gross
gives a first guess, and a ridge regression over genre, people and the like
learns how far films of each kind end above or below it.  Gross, votes and
score are known only after the release and are no inputs.
"""

from __future__ import annotations

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.stats import checkpointed
from quarry.sources.tables import scan_table

CATEGORIES = ("rating", "genre", "director", "writer", "star", "country", "company")
FEATURES = 1 << 16
# Strength of the pull towards the line; it mutes names with few films.
PENALTY = 0.03


def log_amount(name: str) -> Column:
    """Logarithm of an amount above 0; NULL for any other."""
    return F.when((F.col(name) > 0) & (F.col(name) < float("inf")), F.ln(name))


def with_features(films: DataFrame) -> DataFrame:
    """Add the vector ``__features``: categories as hashed flags, and the running time in units of about 20 minutes around 0."""
    inputs = {f"__{c}": F.col(c) for c in CATEGORIES}
    minutes = F.when(F.col("runtime").between(1, 1000), F.col("runtime"))
    inputs["__runtime"] = F.coalesce((minutes - 110) / 20, F.lit(0.0))
    hasher = FeatureHasher(inputCols=list(inputs), outputCol="__features", numFeatures=FEATURES)
    return hasher.transform(films.withColumns(inputs)).drop(*inputs)


def forecast_gross(earlier: DataFrame, films: DataFrame) -> DataFrame:
    """``films`` with ``predicted_gross``, learned from the ``earlier`` ones that have a gross above 0.

    A film without a budget starts from the mean instead of the line.  No
    forecast leaves the range of what earlier films earned; without any
    earlier film each one is 1.
    """
    budget, gross = log_amount("budget"), log_amount("gross")
    known = earlier.where(gross.isNotNull())
    line = known.agg(F.regr_slope(gross, budget).alias("slope"), F.regr_intercept(gross, budget).alias("start"),
                     F.avg(gross).alias("mean"), F.min(gross).alias("low"), F.max(gross).alias("high")).first()
    if line.mean is None:
        return films.withColumn("predicted_gross", F.lit(1.0))
    guess = F.lit(line.mean) if line.slope is None else F.coalesce(line.start + line.slope * budget, F.lit(line.mean))
    learned = with_features(known).select("__features", (gross - guess).alias("__beyond"))
    model = LinearRegression(featuresCol="__features", labelCol="__beyond", predictionCol="__more", solver="l-bfgs",
                             regParam=PENALTY, standardization=False, maxIter=100).fit(learned)
    forecast = F.exp(F.least(F.greatest(guess + F.col("__more"), F.lit(line.low)), F.lit(line.high)))
    return model.transform(with_features(films)).select(*films.columns, forecast.alias("predicted_gross"))


def movie_gross_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Every different film of the latest year with the gross to expect of it."""
    films = checkpointed(scan_table(spark, base, "movies").distinct())
    latest = films.agg(F.max("year")).first()[0]
    return forecast_gross(films.where(F.col("year") < latest), films.where(F.col("year") == latest))
