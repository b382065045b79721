"""Words and word shingles of a text, as the corpus operators count them.

A word is a run of characters other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage
return).  Other Unicode spaces belong to words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The same definition for Spark's regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Odd 64-bit multipliers that mix the hashes of consecutive words.
_MULTIPLIERS = np.random.default_rng(20).integers(1, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def encoded(text: str | None) -> bytes:
    """UTF-8 bytes of a text; empty for a missing one."""
    return text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""


def words_of(text: str | None) -> list[bytes]:
    """Words of a text as UTF-8 bytes.  ``bytes.split`` breaks at exactly the six ASCII spaces."""
    return encoded(text).split()


def shingle_hashes(words: list[bytes], width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``width``-word shingles.

    Fewer words than ``width`` make one shingle of them all; no words, none.
    """
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(hashes))
    count = len(hashes) - width + 1
    mixed = np.full(count, width, np.uint64)
    for j in range(width):
        mixed ^= hashes[j:j + count]
        mixed *= _MULTIPLIERS[j]
        mixed ^= mixed >> np.uint64(31)
    mixed.sort()
    return mixed[np.r_[True, mixed[1:] != mixed[:-1]]]


def map_rows(rows: DataFrame, function: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """``rows.mapInPandas(function, schema)`` with exact ids, whatever else a batch holds.

    The first column of ``schema`` is the id, a ``long``.  It travels as text,
    as pandas turns whole numbers into floats beside a missing one, and
    those keep 53 bits.
    """
    name, kind, rest = schema.split(maxsplit=2)
    carried = rows.withColumn(name, F.col(name).cast("string"))
    return carried.mapInPandas(function, f"{name} string, {rest}").withColumn(name, F.col(name).cast(kind.strip(",")))
