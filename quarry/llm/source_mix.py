"""Mixing the sources of a corpus to target weights, without sorting documents.

Each source has a target in words.  A document is taken as often as the
target covers its whole source, and once more if its hash lies below the
source's threshold.  The thresholds come from histograms: words are summed
by source and leading hash bits, which shows the bucket in which the budget
runs out; only the documents of that one bucket are summed again by the
next bits, until it holds a single hash.  A larger budget has a higher
threshold, so the documents of a smaller mix are part of every larger one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.words import WORD_PATTERN
from quarry.operators.joins import broadcast_if_small
from quarry.session import checkpoint_root
from quarry.sources.tables import scan_table

WEIGHTS = (3, 1, 2)  # of the sources in order of their names, repeating
SHARE = 1.5          # size of the mix, as a share of the corpus
MOST_COPIES = 2.0    # a source gives at most so many times its size
HASH_BITS, STEP_BITS = 60, 12


def _size() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def _place() -> Column:
    """60 bits of a hash over the document, equal for repeated rows."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_COPIES) -> dict[str | None, float]:
    """Target of each source: ``share`` of all words, dealt by weight.

    No target exceeds ``most`` times its source; what lies above is dealt
    again by weight among the others.  Sources are ordered by code point,
    a missing name last.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    open_ = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, targets = share * sum(sizes.values()), {}
    while open_:
        unit = left / sum(open_.values())
        full = [s for s, w in open_.items() if unit * w > most * sizes[s]]
        if not full:
            return targets | {s: unit * w for s, w in open_.items()}
        for s in full:
            targets[s] = most * sizes[s]
            left -= targets[s]
            del open_[s]
    return targets


def _thresholds(sized: DataFrame, budgets: dict[str | None, float]) -> dict[str | None, int]:
    """For each source the hash below which its documents sum up to its budget, to the nearest document."""
    spark = sized.sparkSession
    edges = {s: 0 for s in budgets}
    open_ = {s: b for s, b in budgets.items() if b > 0}
    for shift in range(HASH_BITS - STEP_BITS, -1, -STEP_BITS):
        if not open_:
            break
        start = spark.createDataFrame([(s, edges[s], float(b)) for s, b in open_.items()],
                                      "name string, edge long, budget double")
        inside = (sized.join(start, F.col("source").eqNullSafe(F.col("name")))
                  .where((F.col("place") >= F.col("edge")) &
                         (F.col("place") < F.col("edge") + F.lit(1 << (shift + STEP_BITS)))))
        histogram = (inside.groupBy("name", "budget", F.shiftright("place", shift).alias("bucket"))
                     .agg(F.sum("size").alias("size"), F.min("place").alias("low"), F.max("place").alias("high")))
        before = F.sum("size").over(Window.partitionBy("name").orderBy("bucket")) - F.col("size")
        crossed = (histogram.withColumn("before", before).where("before + size > budget")
                   .groupBy("name", "budget").agg(F.min_by(F.struct("bucket", "size", "before", "low", "high"), "bucket").alias("b")))
        found = {r.name: r for r in crossed.collect()}
        for s in list(open_):
            if s not in found:  # the budget covers all that is left
                edges[s] += 1 << (shift + STEP_BITS)
                del open_[s]
                continue
            bucket = found[s].b
            open_[s] -= bucket.before
            edges[s] = bucket.bucket << shift
            if bucket.low == bucket.high or shift == 0:  # one hash: take its documents if that comes nearer
                edges[s] = bucket.low + (open_[s] > bucket.size / 2)
                del open_[s]
    return edges


def mix_plan(documents: DataFrame, **mix) -> tuple[DataFrame, DataFrame]:
    """Sizes of all documents and, for each source, its size, target, whole copies and threshold.

    The plan has one row for each source, which the driver holds: sources
    are what the weights are given for.
    """
    checkpoint_root(documents.sparkSession)
    sized = documents.select("doc_id", "source", _size().alias("size"), _place().alias("place")).checkpoint()
    sizes = {r.source: r.size for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(sizes, **mix)
    copies = {s: int(targets[s] // sizes[s]) if sizes[s] else 0 for s in sizes}
    edges = _thresholds(sized, {s: targets[s] - copies[s] * sizes[s] for s in sizes})
    plan = documents.sparkSession.createDataFrame(
        [(s, sizes[s], float(targets[s]), copies[s], edges[s]) for s in sizes],
        "name string, source_size long, target double, copies int, threshold long")
    return sized, plan


def mix_sizes(documents: DataFrame, **mix) -> DataFrame:
    """What a mix takes of each row of ``documents``.

    Returns ``doc_id``, ``size`` (words; 0 for a missing text),
    ``source_size``, ``target`` (of its source) and ``taken`` (words that
    the mix takes, repeats counted: 0, 1 or 2 times the size).  The choice
    depends on nothing but the rows, so reruns agree.  Repeated rows are
    taken or left together; documents without source form a source.
    """
    sized, plan = mix_plan(documents, **mix)
    times = F.col("copies") + (F.col("place") < F.col("threshold")).cast("int")
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("name")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken")))


def mix_documents(documents: DataFrame, **mix) -> DataFrame:
    """The mix itself: rows of ``documents``, each as often as the mix takes it.

    The plan goes to the documents, so no text is moved.
    """
    _, plan = mix_plan(documents, **mix)
    plan = broadcast_if_small(plan.select(F.struct("*").alias("_plan")))
    times = F.col("_plan.copies") + (_place() < F.col("_plan.threshold")).cast("int")
    return (documents.join(plan, F.col("source").eqNullSafe(F.col("_plan.name")))
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), times))).select(documents.columns))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The standard mix over all ``documents``."""
    return mix_sizes(scan_table(spark, sf_dir, "documents"))
