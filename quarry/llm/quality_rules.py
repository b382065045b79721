"""Quality rules for documents, run as a short-circuit cascade.

Every document gets its base measures.  Those that pass the base limits go
through further rules, and the first rule that rejects a document ends its
cascade.  What the rules cost and how many documents they reject is first
measured on a bounded sample; the rules then run in order of rejections per
second.  The order changes the running time alone, never a verdict.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import encoded, map_rows
from quarry.sources.tables import scan_table

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
WINDOW = 5
# Documents on which the rules' cost and selectivity are measured, and the longest of them.
SAMPLE_ROWS, SAMPLE_CHARS = 1000, 20_000


class Measured(NamedTuple):
    """What the rules see of a document."""

    text: str
    words: list[bytes]
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


@dataclass(frozen=True)
class Rule:
    name: str
    accepts: Callable[[Measured], bool]


def _capitals(m: Measured) -> float:
    upper = sum(map(str.isupper, m.text))
    return upper / max(1, upper + sum(map(str.islower, m.text)))


def _lettered(m: Measured) -> float:
    return len(re.findall(r"[^ \t-\r]*[^\W\d_][^ \t-\r]*", m.text)) / max(1, len(m.words))


def _commonest(m: Measured) -> float:
    _, counts = np.unique(np.array(m.words, dtype=object), return_counts=True)
    return counts.max() / len(m.words)


# Limits in the spirit of published web-text filters, loose enough to spare short but proper texts.
RULES = (
    Rule("symbols", lambda m: m.n_symbols <= 0.1 * len(m.words)),
    Rule("word length", lambda m: 2 * len(m.words) <= m.word_chars <= 15 * len(m.words)),
    Rule("repeated lines", lambda m: m.n_dup_lines <= max(2, 0.3 * (m.text.count("\n") + 1))),
    Rule("capitals", lambda m: _capitals(m) <= 0.5),
    Rule("words with letters", lambda m: _lettered(m) >= 0.5),
    Rule("commonest word", lambda m: _commonest(m) <= 0.3),
)


def repeated_words(words: list[bytes], width: int = WINDOW) -> int:
    """Words that lie in a ``width``-word window found at least twice in ``words``."""
    if len(words) <= width:
        return 0
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    count = len(ids) - width + 1
    key, bound = ids[:count], len(number)
    for j in range(1, width):
        if bound * len(number) >= 2**63:  # number the windows so far anew, to stay within 64 bits
            seen, key = np.unique(key, return_inverse=True)
            bound = len(seen)
        key, bound = key * len(number) + ids[j:j + count], bound * len(number)
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    starts = np.concatenate([order[1:][same], order[:-1][same]])
    if not len(starts):
        return 0
    edges = np.zeros(len(ids) + 1, np.int64)
    starts = np.unique(starts)
    edges[starts] += 1
    edges[starts + width] -= 1
    return int((np.cumsum(edges) > 0).sum())


def measure(text: str | None) -> Measured:
    """Base measures of a text; a missing text counts as empty."""
    text = text if isinstance(text, str) else ""
    words = encoded(text).split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return Measured(text, words, len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
                    len(lines) - len(set(lines)), repeated_words(words))


def base_fails(m: Measured) -> bool:
    """Too short, or more than a fifth of the words lie in repeated windows."""
    return len(m.words) < 10 or 100 * m.n_repeat_words > 20 * len(m.words)


def cascade_order(documents: DataFrame, rules: tuple[Rule, ...] = RULES, rows: int = SAMPLE_ROWS) -> tuple[Rule, ...]:
    """``rules`` by rejected documents per second, measured on up to ``rows`` documents.

    Taking the first documents found reads a few partitions, however many
    the table has.  Texts above ``SAMPLE_CHARS`` are not sampled, which
    bounds what the driver holds.
    """
    sample = documents.where(F.length("text") <= SAMPLE_CHARS).select("text").head(rows)
    passing = [m for m in (measure(r.text) for r in sample) if not base_fails(m)]

    def rejected_per_second(rule: Rule) -> float:
        began = time.perf_counter()
        rejected = sum(not rule.accepts(m) for m in passing)
        return rejected / max(time.perf_counter() - began, 1e-9)

    return tuple(sorted(rules, key=rejected_per_second, reverse=True))


def _judged(batches: Iterator[pd.DataFrame], rules: tuple[Rule, ...]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            m = measure(text)
            failed = base_fails(m)
            rows.append((len(m.words), *m[2:], failed, not failed and all(rule.accepts(m) for rule in rules)))
        columns = ["n_words", *Measured._fields[2:], "base_failed", "kept"]
        yield pd.concat([batch[["doc_id"]], pd.DataFrame(rows, columns=columns, index=batch.index)], axis=1)


def judge_documents(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Base measures and verdict for each row of ``documents``.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier
    one), ``n_repeat_words`` (words in five-word windows found twice or
    more), ``base_failed`` and ``kept``.  A missing text counts as empty
    and fails; repeated rows get equal verdicts; other columns are ignored.
    """
    ordered = cascade_order(documents, rules)
    return map_rows(
        documents.select("doc_id", "text"), lambda batches: _judged(batches, ordered),
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean")


def keep_good_documents(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``documents`` that pass all rules, with all their columns."""
    ordered = cascade_order(documents, rules)

    @F.pandas_udf("boolean")
    def passes(texts: pd.Series) -> pd.Series:
        return pd.Series([not base_fails(m) and all(r.accepts(m) for r in ordered) for m in map(measure, texts)], dtype=bool)

    return documents.where(passes("text"))  # the other columns stay in Spark, as they are


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures and verdicts for all ``documents``."""
    return judge_documents(scan_table(spark, sf_dir, "documents"))
