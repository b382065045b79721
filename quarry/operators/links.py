"""Ordered link suppression, an inherently sequential fold per group."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame

_DIGITS = re.compile(r"\d")


def signature(href: str) -> list[str]:
    """Digits of a link without its last two characters."""
    return _DIGITS.findall(href[:-2]) if href is not None else []


def fold_links(hrefs) -> list[int]:
    """Indexes of the links kept by the suppression fold, in input order.

    A link is kept when no kept link has the same text and its digit
    signature differs from that of the last *kept* link (empty before the
    first).  A dropped link may be kept later.
    """
    kept_set: set = set()
    last_sig: list[str] = []
    out = []
    for i, href in enumerate(hrefs):
        if href in kept_set:
            continue
        sig = signature(href)
        if sig != last_sig:
            kept_set.add(href)
            last_sig = sig
            out.append(i)
    return out


def _fold_group(order: list[str], carry: list[str]):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort").reset_index(drop=True)
        idx = fold_links(pdf["href"].tolist())
        kept = pdf.iloc[idx].reset_index(drop=True)
        out = kept[carry + ["href"]].copy()
        out["seq"] = range(len(out))
        return out[carry + ["seq", "href"]]
    return run


def suppress_link_variants(links: DataFrame, group: list[str], order: list[str],
                           carry: list[str] | None = None) -> DataFrame:
    """Run the suppression fold over each ``group`` in ``order``.

    The fold compares each link with the links kept before it, so it cannot
    be split inside a group; groups are bounded by construction (a shard
    covers a fixed number of search pages) and are processed in parallel.
    ``seq`` numbers kept links from 0 within their group.
    """
    carry = list(dict.fromkeys([*group, *(carry or [])]))
    fields = {f.name: f.dataType.simpleString() for f in links.schema.fields}
    schema = ", ".join(f"`{c}` {fields[c]}" for c in carry) + ", seq int, href string"
    cols = list(dict.fromkeys([*carry, *order, "href"]))
    return links.select(*cols).groupBy(*group).applyInPandas(_fold_group(order, carry), schema)
