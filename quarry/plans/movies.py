"""Movie table profiling and correlation analysis.

The prepared table drops incomplete rows, makes budget and gross whole
numbers and derives ``yearcorrect``, the release year as text.  Text
columns can be replaced by category codes (their rank in code-point
order) so that every column enters one correlation matrix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import release_year, truncate_to_long
from quarry.operators.relational import drop_incomplete
from quarry.operators.stats import (
    category_codes, checkpointed, correlation_matrix, encode_categories, profile_columns, strong_pairs,
)
from quarry.sources.tables import scan_table

NUMERIC_COLUMNS = ["year", "score", "votes", "budget", "gross", "runtime"]
TEXT_COLUMNS = ["name", "rating", "genre", "released", "director", "writer", "star", "country",
                "company", "yearcorrect"]
PREPARED_COLUMNS = ["name", "rating", "genre", "year", "released", "score", "votes", "director",
                    "writer", "star", "country", "budget", "gross", "company", "runtime", "yearcorrect"]


def _movies(spark: SparkSession, base: str) -> DataFrame:
    return scan_table(spark, base, "movies")


def prepare(movies: DataFrame) -> DataFrame:
    """Complete rows with integer budget and gross and a release-year text (unordered)."""
    return (drop_incomplete(movies)
            .withColumns({"budget": truncate_to_long("budget"), "gross": truncate_to_long("gross")})
            .withColumn("yearcorrect", release_year("released")))


def movie_column_profile(spark: SparkSession, base: str) -> DataFrame:
    """Declared type and missing share of every movie column, before cleaning."""
    return profile_columns(_movies(spark, base))


def prepare_movies(spark: SparkSession, base: str) -> DataFrame:
    """Prepared movie rows listed by gross, largest first."""
    return prepare(_movies(spark, base)).orderBy(F.col("gross").desc())


def top_grossing_movies(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The ``n`` prepared movies with the highest gross (a top-k, not a full sort)."""
    return prepare(_movies(spark, base)).orderBy(F.col("gross").desc()).limit(n)


def movie_numeric_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Pearson r between every pair of numeric columns of the prepared movies."""
    return correlation_matrix(prepare(_movies(spark, base)), NUMERIC_COLUMNS)


def movie_category_codes(spark: SparkSession, base: str) -> DataFrame:
    """Code of every value of every text column of the prepared movies."""
    return category_codes(prepare(_movies(spark, base)), TEXT_COLUMNS)


def encoded_correlations(prepared: DataFrame) -> DataFrame:
    """Correlations of all prepared columns after encoding the text columns.

    The dictionary is checkpointed once: it is read by every column's join.
    """
    codes = checkpointed(category_codes(prepared, TEXT_COLUMNS))
    encoded = encode_categories(prepared, codes, TEXT_COLUMNS)
    return correlation_matrix(encoded, PREPARED_COLUMNS)


def movie_encoded_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Pearson r between every pair of prepared columns, text replaced by codes."""
    return encoded_correlations(prepare(_movies(spark, base)))


def movie_strong_pairs(spark: SparkSession, base: str, lo: float = 0.5, hi: float = 1.0) -> DataFrame:
    """Pairs of different columns with ``lo <= r < hi`` after encoding, by r ascending."""
    return strong_pairs(encoded_correlations(prepare(_movies(spark, base))), lo, hi)
