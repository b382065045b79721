"""Licences in documents, found by the digest of a canonical form.

A text is brought to one form whatever its layout: lower case, words alone,
copyright lines dropped, spellings that licence guidelines treat as equal
made one.  Its digest is then looked up among those of known licence texts and
notices.  Any run of whole lines in a document is a text of its own, so
notices inside prose and licences below other text are found too.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.licence_texts import LICENCES, NOTICES
from quarry.llm.words import map_rows
from quarry.sources.tables import scan_table

# A line that names the holder of rights; "all rights reserved" alone is a notice, not such a line.
COPYRIGHT_LINE = re.compile(r"^\W*(?:(?:copyright|\(c\)|©)\s*)+(?:\(c\)|©|[0-9]{4}|by\b|<|\[).*$", re.M | re.I)
WORD = re.compile(r"[^\W_]+")
# Spellings that count as equal.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense",
    "acknowledgement": "acknowledgment", "analogue": "analog", "analyse": "analyze", "artefact": "artifact",
    "authorisation": "authorization", "authorised": "authorized", "calibre": "caliber", "cancelled": "canceled",
    "catalogue": "catalog", "categorise": "categorize", "centre": "center", "emphasised": "emphasized",
    "favour": "favor", "favourite": "favorite", "fulfil": "fulfill", "fulfilment": "fulfillment",
    "initialise": "initialize", "judgement": "judgment", "labelling": "labeling", "labour": "labor",
    "maximise": "maximize", "modelled": "modeled", "modelling": "modeling", "offence": "offense",
    "optimise": "optimize", "organisation": "organization", "organise": "organize", "practise": "practice",
    "programme": "program", "realise": "realize", "recognise": "recognize", "signalling": "signaling",
    "utilisation": "utilization", "whilst": "while", "wilful": "willful", "noncommercial": "non commercial",
    "http": "https", "v2": "version 2", "v3": "version 3",
}


def canonical(text: str) -> list[str]:
    """Words of a text in canonical form."""
    return [SPELLINGS.get(w, w) for w in WORD.findall(COPYRIGHT_LINE.sub(" ", text).lower())]


def digest(words: list[str]) -> str:
    return hashlib.sha256(" ".join(words).encode("utf-8", "surrogatepass")).hexdigest()


Texts = dict[str, list[str]]


def known_texts(text: str, known: dict[str, tuple[str, str]], sizes: dict[str, list[int]]) -> Iterator[tuple[str, str, str]]:
    """Name, form and scope of the longest known text at each line that none found before covers.

    ``known`` has name and form by digest, ``sizes`` the numbers of words by
    first word, largest first.
    """
    lines = [words for words in map(canonical, text.split("\n")) if words]
    words, starts = [w for line in lines for w in line], [0, *accumulate(map(len, lines))]
    line_at, first = {start: line for line, start in enumerate(starts)}, 0
    while first < len(lines):
        start, after = starts[first], first + 1
        for size in sizes.get(words[start], ()):
            if start + size in line_at and (found := known.get(digest(words[start:start + size]))):
                after = line_at[start + size]
                yield *found, "document" if first == 0 and after == len(lines) else "passage"
                break
        first = after


def scan_licences(documents: DataFrame, licences: Texts = LICENCES, notices: Texts = NOTICES) -> DataFrame:
    """Known licence texts and notices in ``documents``.

    Returns ``doc_id``, ``licence``, ``form`` (licence or notice), ``scope``
    (document if it holds nothing else, else passage) and ``n_found`` (how
    often it was found), one row for each document and licence found.  Documents without any, missing and
    empty texts give no row.  Repeated rows add up; other columns are
    ignored.  ``licences`` and ``notices`` hold the known texts by name.
    """
    known, sizes = {}, {}
    for form, named in (("licence", licences), ("notice", notices)):
        for name, variants in named.items():
            for words in filter(None, map(canonical, variants)):
                known[digest(words)] = name, form
                sizes.setdefault(words[0], set()).add(len(words))
    sizes = {word: sorted(counts, reverse=True) for word, counts in sizes.items()}

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc_id, *found) for doc_id, text in zip(batch["doc_id"], batch["text"]) if isinstance(text, str)
                    for found in known_texts(text, known, sizes)]
            yield pd.DataFrame(rows, columns=["doc_id", "licence", "form", "scope"])

    return (map_rows(documents.select("doc_id", "text"), find, "doc_id long, licence string, form string, scope string")
            .groupBy("doc_id", "licence", "form").agg(F.min("scope").alias("scope"), F.count("*").alias("n_found")))


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences and notices in all ``documents``."""
    return scan_licences(scan_table(spark, sf_dir, "documents"))
