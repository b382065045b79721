"""Film gross forecasts against a plain line through the budgets; films altered or added here are made up for the test."""

import numpy as np
from pyspark.sql import functions as F

from quarry.plans.gross_forecast import forecast_gross, movie_gross_forecast
from quarry.sources.tables import scan_table
from tests.helpers import data_dir


def test_forecasts_are_no_worse_than_a_line_through_the_budgets(spark):
    films = scan_table(spark, data_dir("sf0.1"), "movies")
    scored = movie_gross_forecast(spark, data_dir("sf0.1"))
    assert scored.columns == [*films.columns, "predicted_gross"]
    every, got = films.toPandas().drop_duplicates(), scored.toPandas()
    latest = every.year.max()
    assert len(got) == (every.year == latest).sum() and set(got.year) == {latest}
    assert np.isfinite(got.predicted_gross).all() and (got.predicted_gross > 0).all()
    known = every[(every.year < latest) & (every.gross > 0)]
    priced = known[known.budget > 0]
    slope, start = np.polyfit(np.log(priced.budget), np.log(priced.gross), 1)
    got = got[got.gross > 0]
    plain = np.where(got.budget > 0, start + slope * np.log(got.budget.where(got.budget > 0, 1)), np.log(known.gross).mean())
    error = lambda guess: np.sqrt(np.mean((guess - np.log(got.gross)) ** 2))
    assert error(np.log(got.predicted_gross)) <= 1.02 * error(plain)


def test_forecasts_learn_from_names_and_ignore_what_is_known_later(spark, base):
    films = scan_table(spark, base, "movies").where("gross > 0 and budget > 0")
    better = films.withColumns({"gross": F.col("budget") * F.when(F.col("genre") == "Comedy", 8).otherwise(1)})
    one = films.limit(1).withColumns({"budget": F.lit(2e7), "star": F.lit("nobody yet"), "genre": F.lit("Comedy")})
    later = one.withColumns({"gross": F.lit(None).cast("double"), "votes": F.lit(1.0), "score": F.lit(float("nan"))})
    drama = one.withColumn("genre", F.lit("Drama"))
    comedy, same, other = [r.predicted_gross for r in forecast_gross(better, one.union(later).union(drama)).collect()]
    assert comedy == same > 2 * other


def test_odd_films_get_a_forecast(spark, base):
    films = scan_table(spark, base, "movies")
    empty = films.limit(1).select(*[F.lit(None).cast(t).alias(c) for c, t in films.dtypes])
    odd = empty
    for amount in (0.0, -5.0, float("nan"), float("inf"), 1e300):
        odd = odd.union(empty.withColumns({"budget": F.lit(amount), "runtime": F.lit(amount)}))
    for earlier in (films, films.where("budget is null"), films.where("gross > 0").limit(1), films.limit(0)):
        got = [r.predicted_gross for r in forecast_gross(earlier, odd).collect()]
        assert len(got) == 6 and all(g > 0 and np.isfinite(g) for g in got)
    assert set(got) == {1.0} and forecast_gross(films, films.limit(0)).count() == 0
