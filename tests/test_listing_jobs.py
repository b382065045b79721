"""Listing jobs over the stored tables against brute-force versions in plain Python."""

import html
import re
from collections import defaultdict

import pytest

from quarry.operators.links import signature
from quarry.plans import listings as L
from quarry.sources.tables import scan_table
from tests.helpers import data_dir

SCALES = ["sf0.01", "odd"]
SEARCH = re.compile(r"/international/br/p([0-9]+)/")
TOKEN = re.compile(r"<(/?)(ul|li|a)\b([^>]*)>", re.I)
CLASS = re.compile(r"""class\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
HREF = re.compile(r"""href\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


def scan_result_links(page: str, box: str = "ul", token: str = "tier-one-listing-table") -> list[str]:
    """Anchors inside the first ``box`` element with class ``token``, found by counting its tags."""
    body = re.sub(r"<script\b.*?</script>", "", page, flags=re.S | re.I)
    depth, out, started = 0, [], False
    for m in TOKEN.finditer(body):
        closing, tag, attrs = m.group(1), m.group(2).lower(), m.group(3)
        if tag == box:
            if not started and not closing:
                cls = CLASS.search(attrs)
                if cls and token in next(g for g in cls.groups() if g is not None).split():
                    started, depth = True, 1
                continue
            if started:
                depth += -1 if closing else 1
                if depth == 0:
                    break
        elif started and not closing:
            h = HREF.search(attrs)
            if h:
                href = html.unescape(next(g for g in h.groups() if g is not None))
                if "/international/br" in href:
                    out.append(href)
    return out


@pytest.fixture(scope="module", params=SCALES)
def tables(request, spark):
    base = data_dir(request.param)
    return base, scan_table(spark, base, "listing_pages")


def test_result_links_match_tag_scan(spark, tables):
    base, pages = tables
    got = defaultdict(list)
    for r in L.search_result_links(spark, base).orderBy("page_id", "pos").collect():
        got[r.page_id].append(r.href)
    expected = {}
    for r in pages.where("status = 200 AND html IS NOT NULL").collect():
        if SEARCH.search(r.url):
            links = scan_result_links(r.html)
            if links:
                expected[r.page_id] = links
    assert dict(got) == expected


def _links(spark, base):
    return [r.asDict() for r in L.search_result_links(spark, base).collect()]


def test_suppression_matches_python_fold(spark, tables):
    base, _ = tables
    groups = defaultdict(list)
    for r in _links(spark, base):
        groups[(r["run_date"], (r["page_no"] - 1) // 100)].append(r)
    expected = set()
    for key, rows in groups.items():
        kept, last = [], []
        for r in sorted(rows, key=lambda r: (r["page_no"], r["pos"], r["page_id"])):
            if r["href"] in kept:
                continue
            if signature(r["href"]) != last:
                kept.append(r["href"])
                last = signature(r["href"])
        expected |= {(key[0], key[1], i, h) for i, h in enumerate(kept)}
    got = {(r.run_date, r.shard, r.seq, r.href) for r in L.suppress_link_variants(spark, base).collect()}
    assert got == expected


def test_distinct_links_keep_first_position(spark, tables):
    base, _ = tables
    first = {}
    for r in sorted(_links(spark, base), key=lambda r: (r["page_no"], r["pos"], r["page_id"])):
        first.setdefault((r["run_date"], r["href"]), (r["page_no"], r["pos"]))
    got = {(r.run_date, r.href): (r.page_no, r.pos) for r in L.distinct_links_in_order(spark, base).collect()}
    assert got == first


def test_rejects_are_kept_links_without_an_opened_page(spark, tables):
    base, pages = tables
    site = {r.run_date: re.match(r"^[a-z]+://[^/]+", r.url).group(0)
            for r in pages.collect() if SEARCH.search(r.url)}
    opened = {(r.run_date, r.url) for r in pages.where("status = 200 AND html IS NOT NULL").collect()}
    kept = {(r.run_date, site[r.run_date] + r.href) for r in L.suppress_link_variants(spark, base).collect()}
    got = {(r.run_date, r.url) for r in L.listing_fetch_rejects(spark, base).collect()}
    assert got == kept - opened


def test_card_specs_are_pages_cut_in_fives(spark, tables):
    from quarry.operators.pages import extract_spec_items, search_pages
    base, pages = tables
    expected = set()
    for r in extract_spec_items(search_pages(pages)).collect():
        cleaned = []
        for x in r["items"]:
            for unit in ("quartos", "suítes", "m²", "banheiros", "garagens"):
                x = x.replace(" " + unit, "")
            x = x.replace(".", "")
            for unit in ("suíte", "banheiro", "garagem", "quarto"):
                x = x.replace(" " + unit, "")
            cleaned.append(x)
        for c in range(0, len(cleaned), 5):
            chunk = cleaned[c:c + 5] + [None] * (5 - len(cleaned[c:c + 5]))
            expected.add((r.page_id, c // 5, *chunk))
    got = {tuple(r) for r in L.listing_card_specs(spark, base).collect()}
    assert got == expected


def _strip_tags(s: str) -> str:
    return html.unescape(re.sub(r"<[^>]*>", "", s))


def _last_child(page: str, opener: str, child: str):
    opens = list(re.finditer(opener, page))
    if not opens:
        return None
    m = re.search(rf"<{child}\b[^>]*>(.*?)</{child}>", page[opens[-1].end():], re.S)
    return _strip_tags(m.group(1)) if m else None


FIELD_OPENERS = {
    "address": (r'<li\b[^>]*class="[^"]*\baddress\b[^"]*"[^>]*>', "span"),
    "property_type": (r'<li\b[^>]*class="[^"]*\bproperty-type\b[^"]*"[^>]*>', "span"),
    "bedroom": (r'<[a-z]+\b[^>]*title="Bedrooms"[^>]*>', "strong"),
    "bathroom": (r'<[a-z]+\b[^>]*title="Bathrooms"[^>]*>', "strong"),
    "area": (r'<[a-z]+\b[^>]*title="House Size"[^>]*>', "strong"),
    "price": (r'<p\b[^>]*class="listing-price specified"[^>]*>', "strong"),
}


def test_listing_fields_match_pattern_scan(spark, tables):
    _, pages = tables
    bodies = {r.page_id: re.sub(r"<script\b.*?</script>", "", r.html, flags=re.S)
              for r in pages.where("html IS NOT NULL").collect()}
    records = L.listing_fields(pages).collect()
    assert records
    for r in records:
        page = bodies[r.page_id]
        for field, (opener, child) in FIELD_OPENERS.items():
            assert getattr(r, field) == _last_child(page, opener, child), (r.page_id, field)
        maps = list(re.finditer(r'<div\b[^>]*class="[^"]*\blisting-map\b[^"]*"[^>]*>', page))
        if not maps:
            assert r.coordinates is None
        else:
            ns = re.search(r"<noscript>.*?</noscript>", page[maps[-1].end():], re.S)
            text = ns.group(0).replace("&amp;", "&").replace("&", "&amp;") if ns else ""
            assert r.coordinates == re.findall(r"\D\d{2}.\d{6}", text)[:2], r.page_id


def test_project_expansion_matches_tag_scan(spark, tables):
    base, pages = tables
    opened = {}
    for r in pages.where("status = 200 AND html IS NOT NULL").orderBy("page_id").collect():
        opened.setdefault((r.run_date, r.url), r.html)
    site = {r.run_date: re.match(r"^[a-z]+://[^/]+", r.url).group(0)
            for r in pages.collect() if SEARCH.search(r.url)}
    expected = set()
    for r in _links(spark, base):
        if "href" not in r["href"]:
            expected.add((r["run_date"], r["page_no"], r["pos"], 0, r["href"]))
            continue
        page = opened.get((r["run_date"], site[r["run_date"]] + r["href"]))
        if page is not None:
            for i, h in enumerate(scan_result_links(page, "li", "listing")):
                expected.add((r["run_date"], r["page_no"], r["pos"], i, h))
    got = {tuple(x) for x in L.expand_project_links(spark, base).collect()}
    assert got == expected


CARD_SELECTORS = {
    "price": ("p", lambda cls: cls == "listing-price specified", "strong"),
    "bedrooms": ("li", lambda cls: "Bedrooms" in cls.split(), "strong"),
    "badge": ("div", lambda cls: "badges" in cls.split(), "span"),
    "neighbourhood": ("div", lambda cls: "info" in cls.split(), "h5"),
    "city": ("div", lambda cls: "info" in cls.split(), "h4"),
}


def scan_children(page: str, tag: str, test, child: str) -> list[str]:
    """Text of the first ``child`` inside each ``tag`` element passing ``test`` on its class."""
    body = re.sub(r"<script\b.*?</script>", "", page, flags=re.S | re.I)
    tokens = list(re.finditer(rf"<(/?){tag}\b([^>]*)>", body, re.I))
    out = []
    for i, m in enumerate(tokens):
        if m.group(1):
            continue
        cls = CLASS.search(m.group(2))
        if not cls or not test(next(g for g in cls.groups() if g is not None)):
            continue
        depth, end = 1, len(body)
        for n in tokens[i + 1:]:
            depth += -1 if n.group(1) else 1
            if depth == 0:
                end = n.start()
                break
        found = re.search(rf"<{child}\b[^>]*>(.*?)</{child}>", body[m.end():end], re.S)
        if found:
            out.append(html.unescape(re.sub(r"<[^>]*>", "", found.group(1))))
    return out


def test_card_fields_match_element_scan(spark, tables):
    base, pages = tables
    expected = set()
    for r in pages.where("status = 200 AND html IS NOT NULL").collect():
        if SEARCH.search(r.url):
            for field, (tag, test, child) in CARD_SELECTORS.items():
                for pos, value in enumerate(scan_children(r.html, tag, test, child)):
                    expected.add((r.page_id, field, pos, value))
    got = {tuple(x) for x in L.search_card_fields(spark, base).collect()}
    assert got == expected


def test_spec_items_match_element_scan(spark, tables):
    from quarry.operators.pages import extract_spec_items, search_pages
    _, pages = tables
    got = {r.page_id: list(r["items"]) for r in extract_spec_items(search_pages(pages)).collect()}
    for r in pages.where("status = 200 AND html IS NOT NULL").collect():
        if SEARCH.search(r.url):
            assert got[r.page_id] == scan_children(r.html, "div", lambda c: "spec-item" in c.split(), "span")


@pytest.mark.parametrize("scale", SCALES)
def test_median_price_matches_sorted_lists(spark, scale):
    base = data_dir(scale)
    rows, _ = L.complete_days(scan_table(spark, base, "raw_listings"))
    prices = defaultdict(list)
    for r in L.clean_rows(rows).collect():
        city = r.address.split(", ")[-1] if r.address is not None else None
        try:
            value = float(r.price.replace(".", "").replace(",", ".")) if r.price is not None else None
        except ValueError:
            value = None
        prices[(r.run_date, city)].append(value or None)  # 0 marks a missing price
    expected = {}
    for key, values in prices.items():
        known = sorted(v for v in values if v is not None)
        expected[key] = (len(known), known[(len(known) - 1) // 2] if known else None)
    got = {(r.run_date, r.city): (r.priced_listings, r.median_price)
           for r in L.listing_price_median_by_city(spark, base).collect()}
    assert got == expected
