"""Secrets in texts: known forms, and random-looking strings found by their entropy.

Known forms are key assignments, access key ids and long hexadecimal runs.
Beyond those, a window slides over every long string of key characters and
the Shannon entropy of its characters is kept up by incremental counts; a
string of each character class has its own limit.  Strings that an allow
list explains (identifiers, addresses, placeholders) are not reported.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import map_rows
from quarry.sources.tables import scan_table

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "entropy")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
# Character classes from narrow to wide, with the entropy in bits from which a window looks random.
CLASSES = (
    (re.compile(r"[0-9]+"), math.inf),
    (re.compile(r"[0-9A-Fa-f]+"), 2.9),
    (re.compile(r"[a-z]+|[A-Z]+"), 3.6),  # long words come close: a third of such keys of 20 letters is missed, 4% of 32
    (re.compile(r"[a-z0-9]+|[A-Z0-9]+"), 3.3),
    (re.compile(r"[A-Za-z]+"), 3.5),
    (re.compile(r"[A-Za-z0-9]+"), 3.6),
    (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.5),
)
SEPARATED = re.compile(r"[^-_/=+]+")
# Names around a key, as in sample_key=... or path/to/...; they say nothing about the rest.
NAME = re.compile(r"[A-Za-z]?[a-z]{2,18}|[A-Z]{3,19}")
# A word or a name of several, perhaps with a number, or a number; taken whole or not at all, so no text is tried twice.
PART = (r"(?>(?:(?:[a-z]*(?:[A-Z][a-z]{2,}|By|To|Of|In|Is|On|At|Or|As|If|Id|No)*[A-Z]{0,4}|[A-Z]+)[0-9]{0,4}|[A-Za-z]{1,6}|[0-9]{1,8})"
        r"(?![A-Za-z0-9]))")
UUID = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
PLACEHOLDER = re.compile(r"(?i).*(example|placeholder|changeme|your[-_]|dummy|sample|x{6}|0{8}|1234567)")
# Paths, slugs, dates, snake_case names; a run of separators is never split, which would double the time with each one.
NAMES = re.compile(rf"{PART}([-_/=+]++{PART})*+")
_PLOGP = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]

MASK = "[SECRET]"

Span = tuple[int, int, int]  # start, number of the kind, end


def without_names(string: str) -> tuple[int, int]:
    """Start and end of ``string`` without the names before and after it."""
    parts = [m.span() for m in SEPARATED.finditer(string)]
    first, last = 0, len(parts)
    while first < last and NAME.fullmatch(string, *parts[first]):
        first += 1
    while first < last and NAME.fullmatch(string, *parts[last - 1]):
        last -= 1
    return (parts[first][0], len(string) if last == len(parts) else parts[last - 1][1]) if first < last else (0, 0)


def random_part(string: str) -> tuple[int, int] | None:
    """From the first to the end of the last window of ``string`` that looks random."""
    if UUID.fullmatch(string):
        return None
    skipped, end = without_names(string)
    if end - skipped < WINDOW:  # too short by itself, so what looks like a name may be part of a key
        skipped, end = 0, len(string)
    string = string[skipped:end]
    limit = next(limit for cls, limit in CLASSES if cls.fullmatch(string))
    one_case = string.isalpha() and (string.islower() or string.isupper())
    if limit == math.inf or PLACEHOLDER.match(string) or (not one_case and NAMES.fullmatch(string)):
        return None
    counts = Counter(string[:WINDOW])
    total = sum(_PLOGP[n] for n in counts.values())
    first = last = None
    for end in range(WINDOW, len(string) + 1):
        if math.log2(WINDOW) - total / WINDOW >= limit:
            first = end - WINDOW if first is None else first
            last = end
        if end < len(string):
            for char, step in ((string[end - WINDOW], -1), (string[end], 1)):
                total -= _PLOGP[counts[char]]
                counts[char] += step
                total += _PLOGP[counts[char]]
    return None if first is None else (skipped + first, skipped + last)


def find_secrets(text: str | None) -> list[Span]:
    """Spans of all secrets by start, then kind; positions are code points, ends exclusive."""
    if not isinstance(text, str) or not text:
        return []
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known = sorted(spans)
    for m in CANDIDATE.finditer(text):
        if part := random_part(m[0]):
            start, end = m.start() + part[0], m.start() + part[1]
            if not any(a < end and start < b for a, _, b in known):
                spans.append((start, 3, end))
    return sorted(spans)


def listed(spans: list[Span]) -> str:
    """``kind:start:end`` of each span, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def masked(text: str | None) -> str | None:
    """``text`` with every secret replaced by a mark."""
    out, at = [], 0
    for start, _, end in (spans := find_secrets(text)):
        if start >= at:
            out += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*out, text[at:]]) if spans else text


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Secrets in each row of ``documents``.

    Returns ``doc_id``, the number of finds of each known form
    (``n_assign``, ``n_access``, ``n_hex``), ``base_sha256`` (digest of the
    list of those finds) and ``spans`` (the list of all finds).  A missing
    text counts as empty and has none; other columns are ignored.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [find_secrets(text) for text in batch["text"]]
            kinds = [Counter(kind for _, kind, _ in spans) for spans in found]
            base = [listed([s for s in spans if s[1] < 3]) for spans in found]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                **{f"n_{KINDS[k]}": [c[k] for c in kinds] for k in range(3)},
                "base_sha256": [hashlib.sha256(b.encode()).hexdigest() for b in base],
                "spans": [listed(spans) for spans in found]})

    return map_rows(
        documents.select("doc_id", "text"), scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def mask_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with secrets masked in ``text`` and ``n_chars`` brought up to date where that changed it."""
    @F.pandas_udf("string")
    def hidden(texts: pd.Series) -> pd.Series:
        return pd.Series([masked(text) for text in texts], dtype=object)

    changed = documents.withColumn("__masked", hidden("text"))
    length = F.when(F.col("__masked") == F.col("text"), F.col("n_chars")).otherwise(
        F.coalesce(F.length("__masked"), "n_chars").cast(documents.schema["n_chars"].dataType))
    return changed.withColumns({"n_chars": length, "text": F.col("__masked")}).select(*documents.columns)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in all ``documents``."""
    return scan_secrets(scan_table(spark, sf_dir, "documents"))
