"""Packing tokenised documents into sequences of bounded length, best fit first.

Documents go from the longest to the shortest, each into the open sequence
that it fills most tightly.  Only lengths decide that, so the plan is made
from the count of documents of each length, which is as small for any
corpus: a segment tree over the free space of open sequences finds the
tightest one in logarithmic time, and documents of one length that would
follow each other into equal sequences move together.  Spark then numbers
the documents of each length and reads every one's place off the plan.
"""

from __future__ import annotations

import json
import os
import struct
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.words import encoded, map_rows
from quarry.session import checkpoint_root
from quarry.sources.tables import scan_table

CAPACITY = 2048
END_ID = 0  # follows the tokens of each document
# A worker forgets its cached words beyond so many.
CACHED_WORDS = 500_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class OpenSequences:
    """Runs of sequences by free space, under a segment tree that finds the tightest."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.any = [False] * (2 * self.leaves)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _mark(self, free: int) -> None:
        i = free + self.leaves
        self.any[i] = bool(self.runs[free])
        while i > 1:
            i //= 2
            self.any[i] = self.any[2 * i] or self.any[2 * i + 1]

    def add(self, free: int, first: int, count: int) -> None:
        if free and count:
            self.runs[free].append((first, count))
            self._mark(free)

    def take(self, free: int) -> tuple[int, int]:
        run = self.runs[free].pop()
        self._mark(free)
        return run

    def tightest(self, need: int) -> int | None:
        """Smallest free space of at least ``need`` that an open sequence has."""
        i = need + self.leaves
        if not self.any[i]:
            while i > 1 and (i % 2 or not self.any[i + 1]):
                i //= 2
            if i <= 1:
                return None
            i += 1
            while i < self.leaves:
                i = 2 * i if self.any[2 * i] else 2 * i + 1
        return i - self.leaves


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Best-fit-decreasing places for ``counts[length]`` documents of each length.

    Rows of (length, rank, sequence, offset, each): from the ``rank``-th
    document of that length on, ``each`` documents in a row share a
    sequence, from ``sequence`` and ``offset`` on.  The number of rows
    depends on the capacity, not on the number of documents.
    """
    open_, made, plan = OpenSequences(capacity), 0, []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            free = open_.tightest(length)
            each = (free or capacity) // length
            if free is None:
                free, first, bins = capacity, made, -(-left // each)
                made += bins
            else:
                first, bins = open_.take(free)
            used = min(bins, -(-left // each))
            placed = min(left, used * each)
            plan.append((length, rank, first, capacity - free, each))
            last = placed - (used - 1) * each  # the last sequence may get fewer
            full = used - (last < each)
            open_.add(free - each * length, first, full)
            if full < used:
                open_.add(free - last * length, first + full, 1)
            open_.add(free, first + used, bins - used)
            rank, left = rank + placed, left - placed
    return np.array(plan, np.int64).reshape(-1, 5)


# How a byte-level vocabulary writes each byte: printable ones as themselves, the others from U+0100 on.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTED)}


class WordIds(dict):
    """Token ids of words as little-endian unsigned 32-bit integers, each worked out when it is first met.

    The vocabulary drops white space and never joins across it, so a text's
    ids are those of its words in a row.  A word is split by the vocabulary's
    own pattern and its parts go straight to the model.  Words that this
    might treat otherwise than the whole tokenizer does go through that.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model
        (split,) = [step for step in json.loads(vocabulary)["pre_tokenizer"]["pretokenizers"] if step["type"] == "Split"]
        self.pattern = regex.compile(split["pattern"]["Regex"])

    def __missing__(self, word: bytes) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        text = word.decode("utf-8", "replace")
        if b"<|" in word or not text.isprintable():  # may be a special token, or hold white space of another kind
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            if not text.isascii():
                text = "".join(map(str.lower, unicodedata.normalize("NFC", text)))
            parts = [text] if text.isalpha() else self.pattern.findall(text)
            if not text.isascii():
                parts = [part.encode().decode("latin-1").translate(BYTE_LETTERS) for part in parts]
            ids = [token.id for part in parts for token in self.model.tokenize(part)]
        self[word] = found = struct.pack(f"<{len(ids)}I", *ids)
        return found


def _words(text: str | None) -> list[bytes]:
    """Words in lower case, as the vocabulary has them, unless the text may hold the name of a special token."""
    data = encoded(text)
    return [w if b"<|" in w else w.lower() for w in data.split()] if b"<|" in data else data.lower().split()


def _pieces(batches: Iterator[pd.DataFrame], vocabulary: str, capacity: int) -> Iterator[pd.DataFrame]:
    known, part = WordIds(vocabulary), TaskContext.get().partitionId()
    seen = np.zeros(capacity + 1, np.int64)
    end = np.array([END_ID], "<u4").tobytes()
    for batch in batches:
        for at in range(0, len(batch), 500):
            rows = []
            for doc_id, text in zip(batch["doc_id"].iloc[at:at + 500], batch["text"].iloc[at:at + 500]):
                ids = b"".join(map(known.__getitem__, _words(text))) + end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[start:start + 4 * capacity]
                    length = len(own) // 4
                    rows.append((doc_id, piece, start // 4, length, zlib.crc32(own), part, seen[length]))
                    seen[length] += 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"])


def default_vocabulary() -> str:
    """Path of the word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(documents: DataFrame, vocabulary_path: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    A document is its token ids and an end id.  Longer ones are cut into
    pieces of ``capacity`` tokens, the last of which may be shorter.
    Returns a row for each piece: ``doc_id``, ``piece``, ``start`` (its
    document's tokens before it), ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset`` (its place in the sequence).

    A missing or empty text is its end id alone.  Repeated rows and rows
    without doc_id are packed like any others; other columns are ignored.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    with open(vocabulary_path or default_vocabulary(), encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())  # 2 MB; executors need no file of their own
    pieces = map_rows(documents.select("doc_id", "text"), lambda batches: _pieces(batches, vocabulary.value, capacity),
                      PIECES + ", part int, nth long").checkpoint()

    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    ranks = (pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
             .withColumn("before", before).checkpoint())
    counts = {r.length: r.n for r in ranks.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_sequences(counts, capacity)
    wide = max(counts.values(), default=0) + 1

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys = plan[:, 0] * wide + plan[:, 1]
        order = np.argsort(keys)
        for batch in batches:
            rank = (batch["before"] + batch["nth"]).to_numpy()
            row = plan[order[np.searchsorted(keys[order], batch["length"].to_numpy() * wide + rank, "right") - 1]]
            nth = rank - row[:, 1]
            yield batch.drop(columns=["before", "nth"]).assign(
                sequence_id=row[:, 2] + nth // row[:, 4], offset=row[:, 3] + nth % row[:, 4] * row[:, 0])

    ranked = (pieces.join(ranks.drop("n"), ["part", "length"])
              .select("doc_id", "piece", "start", "length", "ids_crc32", "before", "nth"))
    return map_rows(ranked, place, PIECES + ", sequence_id long, offset long")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of 2,048 tokens."""
    return pack_documents(scan_table(spark, sf_dir, "documents"))
