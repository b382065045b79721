"""Spark jobs that turn stored web pages into tables.

Each job is one ``mapInPandas`` pass: every page is parsed once, inside a
Python worker, and only the extracted fields leave it.  Pages are
independent, so the work spreads over all tasks; nothing is collected.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators import html as H

# Where links to listings sit on a search page and on a project page.
RESULTS_LIST = {"tag": "ul", "cls": "tier-one-listing-table"}
PROJECT_ITEM = {"tag": "li", "cls": "listing"}
LISTING_HREF = "/international/br"

# Fields of a listing page: (name, element selector, descendant tag).  For a
# repeated element the last one counts.
LISTING_FIELDS = (
    ("property_type", {"tag": "li", "cls": "property-type"}, "span"),
    ("address", {"tag": "li", "cls": "address"}, "span"),
    ("bedroom", {"attr": ("title", "Bedrooms")}, "strong"),
    ("bathroom", {"attr": ("title", "Bathrooms")}, "strong"),
    ("area", {"attr": ("title", "House Size")}, "strong"),
    ("price", {"tag": "p", "cls_exact": "listing-price specified"}, "strong"),
)
MAP_ELEMENT = {"tag": "div", "cls": "listing-map"}

# Fields shown on search-result cards: (field, element selector, descendant tag).
CARD_FIELDS = (
    ("price", {"tag": "p", "cls_exact": "listing-price specified"}, "strong"),
    ("bedrooms", {"tag": "li", "cls": "Bedrooms"}, "strong"),
    ("badge", {"tag": "div", "cls": "badges"}, "span"),
    ("neighbourhood", {"tag": "div", "cls": "info"}, "h5"),
    ("city", {"tag": "div", "cls": "info"}, "h4"),
)
SPEC_ITEM = ({"tag": "div", "cls": "spec-item"}, "span")

SEARCH_URL = r"/international/br/p([0-9]+)/"


def search_pages(pages: DataFrame) -> DataFrame:
    """Stored search-result pages that opened, with their page number."""
    ok = pages.where((F.col("status") == 200) & F.col("html").isNotNull()
                     & F.col("url").rlike(SEARCH_URL))
    return ok.withColumn("page_no", F.regexp_extract("url", SEARCH_URL, 1).cast("int"))


def listing_pages(pages: DataFrame) -> DataFrame:
    """Stored listing pages that opened: neither search pages nor project pages."""
    return pages.where((F.col("status") == 200) & F.col("html").isNotNull()
                       & ~F.col("url").rlike(SEARCH_URL) & ~F.col("url").contains("/project/"))


def site_of(url_col: str = "url"):
    """Scheme and host of a URL, e.g. ``https://www.example.org``."""
    return F.regexp_extract(F.col(url_col), r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1)


def _explode_links(container: dict, keep: list[str]):
    def run(batches):
        for pdf in batches:
            rows = {c: [] for c in keep}
            rows["pos"], rows["href"] = [], []
            for rec in pdf.itertuples(index=False):
                doc = H.parse(rec.html)
                for pos, href in enumerate(H.links_in(doc, container, LISTING_HREF)):
                    for c in keep:
                        rows[c].append(getattr(rec, c))
                    rows["pos"].append(pos)
                    rows["href"].append(href)
            yield pd.DataFrame(rows)
    return run


def extract_links(pages: DataFrame, container: dict = RESULTS_LIST, keep: list[str] | None = None) -> DataFrame:
    """One row per listing anchor inside the first ``container`` of each page.

    ``pos`` is the anchor's 0-based position on its page; ``keep`` columns
    are carried over from the page row.
    """
    keep = keep or ["page_id"]
    fields = [f for f in pages.schema.fields if f.name in keep]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    schema = (schema + ", " if schema else "") + "pos int, href string"
    return pages.select(*keep, "html").mapInPandas(_explode_links(container, keep), schema)


def _records(want_coordinates: bool, want_fields: bool):
    def run(batches):
        for pdf in batches:
            out = {name: [] for name, _, _ in LISTING_FIELDS} if want_fields else {}
            maps = []
            for html in pdf["html"]:
                doc = H.parse(html)
                if want_fields:
                    for name, sel, child in LISTING_FIELDS:
                        out[name].append(H.last_child_text(doc, sel, child))
                if want_coordinates:
                    found = H.find_all(doc, **MAP_ELEMENT)
                    if not found:
                        maps.append(None)
                    else:
                        ns = H.find(found[-1], "noscript")
                        maps.append("None" if ns is None else ns.markup())
            frame = pdf.drop(columns=["html"]).reset_index(drop=True)
            for name, values in out.items():
                frame[name] = values
            if want_coordinates:
                frame["map_markup"] = maps
            yield frame
    return run


def extract_fields(pages: DataFrame, coordinates: bool = True, fields: bool = True) -> DataFrame:
    """Listing fields of each page (the last match of each), plus the map markup.

    Field values are the raw element texts (NULL when absent); the markup of
    the last map's ``noscript`` feeds ``extract_coordinates``.
    """
    base_fields = [f for f in pages.schema.fields if f.name != "html"]
    cols = [f"`{f.name}` {f.dataType.simpleString()}" for f in base_fields]
    if fields:
        cols += [f"{name} string" for name, _, _ in LISTING_FIELDS]
    if coordinates:
        cols.append("map_markup string")
    return pages.mapInPandas(_records(coordinates, fields), ", ".join(cols))


def _maps(batches):
    for pdf in batches:
        found = [[ns and ns.markup() for ns in (H.find(m, "noscript") for m in H.find_all(H.parse(html), **MAP_ELEMENT))]
                 for html in pdf["html"]]
        yield pdf.drop(columns=["html"]).assign(markups=found)


def extract_maps(pages: DataFrame) -> DataFrame:
    """Every map of each page in document order: ``page_id``, ``run_date``, ``nth`` and its markup (NULL if it has none)."""
    maps = pages.select("page_id", "run_date", "html").mapInPandas(_maps, "page_id bigint, run_date date, markups array<string>")
    return maps.select("page_id", "run_date", F.posexplode("markups").alias("nth", "map_markup"))


def _cards():
    def run(batches):
        for pdf in batches:
            rows = {"page_id": [], "field": [], "pos": [], "value": []}
            for page_id, html in zip(pdf["page_id"], pdf["html"]):
                doc = H.parse(html)
                for field, sel, child in CARD_FIELDS:
                    for pos, value in enumerate(H.child_texts(doc, sel, child)):
                        rows["page_id"].append(page_id)
                        rows["field"].append(field)
                        rows["pos"].append(pos)
                        rows["value"].append(value)
            yield pd.DataFrame(rows)
    return run


def extract_repeated(pages: DataFrame) -> DataFrame:
    """Every card field match on each page: ``(page_id, field, pos, value)``."""
    return pages.select("page_id", "html").mapInPandas(
        _cards(), "page_id bigint, field string, pos int, value string")


def _specs():
    sel, child = SPEC_ITEM

    def run(batches):
        for pdf in batches:
            items = [H.child_texts(H.parse(h), sel, child) for h in pdf["html"]]
            yield pd.DataFrame({"page_id": pdf["page_id"].to_numpy(), "items": items})
    return run


def extract_spec_items(pages: DataFrame) -> DataFrame:
    """Texts of the specification items of each page, in document order."""
    return pages.select("page_id", "html").mapInPandas(_specs(), "page_id bigint, items array<string>")


def chunk_to_records(df: DataFrame, array_col: str, names: list[str], chunk: str = "chunk") -> DataFrame:
    """Cut each row's list into consecutive groups of ``len(names)`` fields.

    Groups never cross rows; a short last group is padded with NULL.  Done
    with array functions on each row, so it needs no shuffle.
    """
    width = len(names)
    arr = F.col(array_col)
    n_chunks = F.ceil(F.size(arr) / F.lit(width)).cast("int")
    starts = F.when(n_chunks > 0, F.sequence(F.lit(0), n_chunks - 1)).otherwise(F.array().cast("array<int>"))
    rows = F.transform(starts, lambda i: F.struct(
        i.alias(chunk), *[F.try_element_at(arr, i * width + (k + 1)).alias(n) for k, n in enumerate(names)]))
    keep = [c for c in df.columns if c != array_col]
    return df.select(*keep, F.explode(rows).alias("__r")).select(*keep, "__r.*")
