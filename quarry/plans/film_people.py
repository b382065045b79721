"""How central people are in the network of those who made films together.

A person's standing is shared among those they worked with, in proportion to
the films in common, and everybody gets a small equal share besides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.stats import checkpointed
from quarry.sources.tables import scan_table

DAMPING = 0.85
# The largest relative change of a standing in a step that still counts as settled.
SETTLED = 1e-6
MOST_STEPS = 100
ROLES = ["director", "writer", "star"]


def film_ties(films: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Number of films of each person, and of each ordered pair of people with films in common."""
    people = films.distinct().select(F.array_distinct(F.array_compact(F.array(*ROLES))).alias("people"))
    counts = people.select(F.explode("people").alias("person")).groupBy("person").agg(F.count("*").alias("films"))
    pairs = people.select("people", F.explode("people").alias("giver")).select("giver", F.explode("people").alias("taker"))
    return counts, pairs.where("giver <> taker").groupBy("giver", "taker").agg(F.count("*").alias("films"))


def standings(people: DataFrame, ties: DataFrame, damping: float = DAMPING) -> DataFrame:
    """``standing`` of each row of ``people``; all are above 0 and add up to 1.

    ``ties`` has a weight ``films`` for each ordered pair (giver, taker), the
    same in both directions.  People without ties stand alone, and what they
    would pass on goes to everybody in equal parts; this part is known
    beforehand.  The others are found step by step.  As ties go both ways,
    each step may overshoot by a known amount (Chebyshev's method), which
    needs about a third of the steps of plain repetition.  A step joins and
    sums the ties; its result is checkpointed to shared storage.  All joins
    merge sorted rows: Spark takes the ties for smaller than they are, as one
    film makes many, and would gather them in its driver to broadcast them.
    """
    total = ties.groupBy("giver").agg(F.sum("films").alias("total"))
    flows = checkpointed(ties.join(total.hint("merge"), "giver").select("giver", "taker", (F.col("films") / F.col("total")).alias("share")))
    tied = total.select(F.col("giver").alias("person"))
    n, n_tied = people.count(), tied.count()
    if not n:
        return people.withColumn("standing", F.lit(0.0))
    base = (1 - damping) / (n - damping * (n - n_tied))  # standing of a person without ties
    now = checkpointed(tied.select("person", F.lit(1 / n).alias("now"), F.lit(0.0).alias("before")))
    stretch = 1.0
    for step in range(MOST_STEPS if n_tied else 0):
        given = (flows.join(now.select(F.col("person").alias("giver"), "now").hint("merge"), "giver")
                 .groupBy(F.col("taker").alias("person")).agg(F.sum(F.col("share") * F.col("now")).alias("given")))
        following = base + damping * F.col("given")
        now = checkpointed(now.join(given.hint("merge"), "person").select(
            "person", (stretch * (following - F.col("before")) + F.col("before")).alias("now"), F.col("now").alias("before")))
        if now.agg(F.max(F.abs(F.col("now") / F.col("before") - 1))).first()[0] < SETTLED:
            break
        stretch = 1 / (1 - damping ** 2 / 2) if step == 0 else 1 / (1 - damping ** 2 * stretch / 4)
    return people.join(now.hint("merge"), "person", "left").withColumn("standing", F.coalesce("now", F.lit(base))).drop("now", "before")


def film_people_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Films and standing of every director, writer and star."""
    people, ties = film_ties(scan_table(spark, base, "movies"))
    return standings(checkpointed(people), checkpointed(ties))
