"""Toxicity of texts from subword embeddings, learned from labelled documents.

A word is the average of the vectors of its character n-grams, so a
misspelling shares most of its vectors with the word it hides.  A window of
words is the average of its words, and a linear softmax turns that into the
probability of being toxic.  Vectors and softmax are trained together.  A
text counts as its most toxic window: a few insults make a long document
toxic, and an average over all of it would drown them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import map_rows
from quarry.sources.tables import scan_table

GRAMS = (3, 4, 5)
BUCKET_BITS = 17
DIMENSIONS = 8
WINDOW = 3
# The model is fitted on up to so many labelled documents of each class, none longer than this.
TRAIN_ROWS, TRAIN_CHARS = 2000, 20_000
EPOCHS, WARM_EPOCHS, RATE = 50, 10, 0.5
# Score from which a document is predicted toxic.
TOXIC_FROM = 0.3
CACHED_WORDS = 500_000
EDGES = ".,;:!?\"'()[]"


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the character n-grams of ``words``, and the number of the word each belongs to."""
    marked = [f"<{w}>" for w in words]
    codes = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, marked), np.int64, len(marked))
    owner = np.repeat(np.arange(len(words)), lengths)
    room = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(codes))  # characters to the end of the word
    owners, buckets = [], []
    for n in GRAMS:
        at = np.flatnonzero(room >= n)
        mixed = np.full(len(at), n, np.uint64)
        for j in range(n):
            mixed = (mixed ^ codes[at + j]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(32)
        owners.append(owner[at])
        buckets.append((mixed & np.uint64((1 << BUCKET_BITS) - 1)).astype(np.int64))
    return np.concatenate(owners), np.concatenate(buckets)


def split_words(text: str | None) -> list[str]:
    """Lower-case words without punctuation around them; at least one, which may be empty."""
    words = [w.strip(EDGES) for w in text.lower().split()] if isinstance(text, str) else []
    return [w for w in words if w] or [""]


def window_means(scores: np.ndarray) -> np.ndarray:
    """Mean score of each window of words; a shorter text is one window."""
    width = min(WINDOW, len(scores))
    sums = np.cumsum(np.concatenate([[0.0], scores]))
    return (sums[width:] - sums[:-width]) / width


@dataclass
class SubwordModel:
    """Log-odds that each n-gram bucket adds, and the bias.

    The softmax is linear in the averaged vectors, so after training a
    bucket's vector matters only through its product with the weights.
    """

    odds: np.ndarray
    bias: float

    def word_odds(self, words: list[str]) -> np.ndarray:
        owner, bucket = subwords(words)
        grams = np.bincount(owner, minlength=len(words))
        return np.bincount(owner, self.odds[bucket], len(words)) / np.maximum(grams, 1)


def train(texts: list[str], toxic: np.ndarray, seed: int = 0) -> SubwordModel:
    """Fit embeddings and softmax together, on random windows first and then on each text's most toxic ones."""
    rng = np.random.default_rng(seed)
    size = 1 << BUCKET_BITS
    vectors, weights, bias = rng.normal(0, 0.1, (size, DIMENSIONS)), rng.normal(0, 1, DIMENSIONS), 0.0
    if not len(texts) or toxic.all() or not toxic.any():
        return SubwordModel(np.zeros(size), 3.0 if len(texts) and toxic.all() else -3.0)
    docs = [split_words(t) for t in texts]
    number = {w: i for i, w in enumerate(dict.fromkeys(w for d in docs for w in d))}
    docs = [np.fromiter(map(number.__getitem__, d), np.int64, len(d)) for d in docs]
    owner, bucket = subwords(list(number))
    order = np.argsort(owner, kind="stable")
    bucket, grams = bucket[order], np.bincount(owner, minlength=len(number))
    starts = np.cumsum(grams) - grams
    squares = [np.full_like(vectors, 1e-8), np.full_like(weights, 1e-8), 1e-8]
    for epoch in range(EPOCHS):
        odds = np.add.reduceat((vectors @ weights)[bucket], starts) / grams
        picks, labels = [], []
        for doc, label in zip(docs, toxic):
            means = window_means(odds[doc])
            if epoch < WARM_EPOCHS:
                chosen = rng.integers(0, len(means), 4)
            else:
                chosen = [int(means.argmax())] + ([] if label else [int(rng.integers(0, len(means)))])
            for at in chosen:
                picks.append(doc[at:at + WINDOW])
                labels.append(label)
        labels = np.array(labels, float)
        lengths = np.fromiter(map(len, picks), np.int64, len(picks))
        words, window = np.concatenate(picks), np.repeat(np.arange(len(picks)), lengths)
        # All n-grams of the picked windows, each with its share in the window's average.
        count = grams[words]
        gram = bucket[np.repeat(starts[words] - np.cumsum(count) + count, count) + np.arange(count.sum())]
        of, share = np.repeat(window, count), np.repeat(1 / (count * lengths[window]), count)
        means = np.stack([np.bincount(of, vectors[gram, k] * share, len(picks)) for k in range(DIMENSIONS)], 1)
        error = 1 / (1 + np.exp(-(means @ weights + bias))) - labels
        error *= np.where(labels > 0, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())
        steps = [np.outer(np.bincount(gram, error[of] * share, size), weights), means.T @ error, error.sum()]
        for total, step in zip(squares[:2], steps):
            total += step * step
        squares[2] += steps[2] ** 2
        vectors -= RATE * steps[0] / np.sqrt(squares[0])
        weights -= RATE * steps[1] / np.sqrt(squares[1])
        bias -= RATE * steps[2] / np.sqrt(squares[2])
    odds = vectors @ weights
    words = np.add.reduceat(odds[bucket], starts) / grams
    slope, bias = calibrate(np.array([window_means(words[doc]).max() for doc in docs]), toxic)
    return SubwordModel(slope * odds, bias)


def calibrate(scores: np.ndarray, toxic: np.ndarray, rounds: int = 100) -> tuple[float, float]:
    """Slope and bias that make log-odds of the texts' scores, by Newton steps with a light penalty.

    Both classes weigh the same, whatever their numbers in the sample.
    """
    middle, spread = scores.mean(), scores.std() + 1e-9
    features = np.stack([(scores - middle) / spread, np.ones(len(scores))], 1)
    share = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum()) * len(toxic)
    at = np.zeros(2)
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(features @ at, -30, 30)))
        slope = features.T @ (share * (chance - toxic)) + [0.01 * at[0], 0]
        curve = (features * (share * chance * (1 - chance))[:, None]).T @ features + np.diag([0.01, 1e-6])
        at = at - np.clip(np.linalg.solve(curve, slope), -1, 1)
    return at[0] / spread, float(at[1] - at[0] * middle / spread)


class TextScorer:
    """Scores texts with a model, remembering the words it has seen."""

    def __init__(self, model: SubwordModel):
        self.model, self.known = model, {}

    def __call__(self, texts: list[str | None]) -> list[float]:
        docs = [split_words(t) for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = list({w for d in docs for w in d if w not in self.known})
        if new:
            self.known.update(zip(new, self.model.word_odds(new).tolist()))
        best = [window_means(np.fromiter(map(self.known.__getitem__, d), float, len(d))).max() if d != [""] else -np.inf for d in docs]
        with np.errstate(over="ignore"):
            return (1 / (1 + np.exp(-(np.array(best) + self.model.bias)))).tolist()


def held_out(doc_id: Column) -> Column:
    """The quarter of the documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def first_of_each_class(labelled: DataFrame, rows: int) -> DataFrame:
    """Up to ``rows`` rows of each class by hash; every task keeps only its own first ones."""
    toxic, other = (labelled.where(is_class).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
                    for is_class in ("toxic = 1", "toxic <> 1"))
    return toxic.unionAll(other)


def fit_toxicity(documents: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> SubwordModel:
    """A model from up to ``rows`` labelled documents of each class, chosen by hash.

    Conflicting labels of a document count as toxic; documents without a
    label, and those held out, are not used.
    """
    known = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    texts = documents.where(F.length("text") <= TRAIN_CHARS).select("doc_id")
    chosen = first_of_each_class(known.join(texts, "doc_id"), rows).distinct()
    sample = (documents.where(F.length("text") <= TRAIN_CHARS).select("doc_id", "text")
              .join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id")).toPandas())
    return train(sample["text"].tolist(), sample["toxic"].to_numpy() == 1)


def score_toxicity(documents: DataFrame, model: SubwordModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.3) for each row of ``documents``.

    The whole text counts and nothing else.  A missing text or one without
    words scores 0; repeated rows score alike; other columns are ignored.
    """
    learned = documents.sparkSession.sparkContext.broadcast((model.odds, model.bias))  # 1 MB, fixed by BUCKET_BITS

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = TextScorer(SubwordModel(*learned.value))
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at:at + 1000]
                yield pd.DataFrame({"doc_id": part["doc_id"], "score": scorer(part["text"].tolist())})

    return (map_rows(documents.select("doc_id", "text"), score, "doc_id long, score double")
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, by a model learned from the labelled ones that aren't held out."""
    documents = scan_table(spark, sf_dir, "documents")
    model = fit_toxicity(documents, scan_table(spark, sf_dir, "labels"))
    return score_toxicity(documents, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
