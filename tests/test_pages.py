"""Page extraction and listing jobs on small pages written for the test.

All pages, links and addresses below are made up for the test.
"""

import datetime as dt

from quarry.operators import html as H
from quarry.plans import listings as L

SITE = "https://site.test"
DAY = dt.date(2023, 3, 1)

SEARCH = """<html><head><script>var s='</p>';</script></head><body>
<ul class="nav"><li><a href="/international/br/not-this-9/">x</a></ul>
<ul class="tier-one-listing-table results">
<li class="listing"><a href="/international/br/casa-101/">a</a><a href="/international/br/casa-101/?p=2">b</a>
 <div class="badges"><span>House</span></div>
 <p class="listing-price specified"><strong>BRL R$1,000</strong></p>
 <ul><li class="Bedrooms"><strong>3</strong></li></ul>
 <div class="spec-item"><span>1.200 m²</span></div><div class="spec-item"><span>3 quartos</span></div>
 <div class="spec-item"><span>1 suíte</span></div><div class="spec-item"><span>2 banheiros</span></div>
 <div class="spec-item"><span>1 garagens</span></div>
 <div class="info"><h5>Centro</h5><h4>Natal</h4></div>
<li class="listing"><a href="/international/br/project/obra-7/?ref=href-list">p</a>
 <div class="badges"><span>New &amp; shiny</span></div>
 <div class="spec-item"><span>80 m²</span></div><div class="spec-item"><span>2 quartos</span></div>
 <div class="info"><h5>Praia</h5></div>
</ul>
<ul class="tier-one-listing-table"><li><a href="/international/br/ignored-5/">later list</a></ul>
</body></html>"""

PROJECT = """<html><body><ul><li class="listing"><span><a href="/international/br/unit-201/">u</a></span>
<span><a href="/elsewhere/">no</a></span><span><a href="/international/br/unit-310/">u</a></span></li>
<li class="listing"><a href="/international/br/unit-999/">second item</a></li></ul></body></html>"""

LISTING = """<html><body><ul class="facts"><li class="property-type"><span> Condo House </span></li>
<li class="address"><span>First, Street</span></li><li class="address detail"><span>Rua B, 12, Natal</span></li>
<li title="Bedrooms"><strong>3</strong> quartos</li><li title="House Size"><strong>120</strong> m²</li></ul>
<div class="listing-map"><noscript><img src="/m?c=-5.812345,-35.211111&z=1"></noscript></div>
<div class="listing-map"><noscript><img src="/m?c=-23.550520,-46.633308&amp;z=15"></noscript></div>
<p class="listing-price specified">
   <strong>
     From BRL R$450,000
   </strong></p><p>unclosed <b>tags</div></body></html>"""

NO_MAP = """<html><body><li class="address"><span>Only address</span></li><p>text</body></html>"""


def pages(spark):
    rows = [
        (1, DAY, f"{SITE}/international/br/p1/?searchtypes=house", 200, SEARCH),
        (2, DAY, f"{SITE}/international/br/casa-101/", 200, LISTING),
        (3, DAY, f"{SITE}/international/br/project/obra-7/?ref=href-list", 200, PROJECT),
        (4, DAY, f"{SITE}/international/br/unit-201/", 200, NO_MAP),
        (5, DAY, f"{SITE}/international/br/unit-310/", 503, None),
        (6, DAY, f"{SITE}/international/br/casa-101/", 200, NO_MAP),
    ]
    fetched = dt.datetime(2023, 3, 1, 8, 0)
    return spark.createDataFrame([(*r[:4], fetched, r[4]) for r in rows],
                                 "page_id bigint, run_date date, url string, status int, "
                                 "fetched_at timestamp_ntz, html string")


def test_parser_closes_tags_and_keeps_script_text():
    doc = H.parse(SEARCH)
    lists = H.find_all(doc, "ul", cls="tier-one-listing-table")
    assert len(lists) == 2
    items = H.find_all(lists[0], "li", cls="listing")
    assert len(items) == 2 and H.find(items[1], "a").get("href").startswith("/international/br/project")
    assert H.find(doc, "script").text() == "var s='</p>';"


def test_result_links_first_list_in_order(spark):
    links = L.result_links(pages(spark)).orderBy("pos").collect()
    assert [r.href for r in links] == ["/international/br/casa-101/", "/international/br/casa-101/?p=2",
                                       "/international/br/project/obra-7/?ref=href-list"]
    assert {r.page_no for r in links} == {1} and {r.site for r in links} == {SITE}


def test_expand_project_links(spark):
    df = pages(spark)
    out = L.expand_links(L.result_links(df), df).orderBy("pos", "sub_pos").collect()
    assert [(r.pos, r.sub_pos, r.href) for r in out] == [
        (0, 0, "/international/br/casa-101/"), (1, 0, "/international/br/casa-101/?p=2"),
        (2, 0, "/international/br/unit-201/"), (2, 1, "/international/br/unit-310/")]


def test_listing_record_takes_last_match_and_fills_missing(spark):
    recs = {r.page_id: r for r in L.with_missing_values(L.listing_fields(pages(spark))).collect()}
    r = recs[2]
    assert r.address == "Rua B, 12, Natal" and r.property_type == "CondoHouse"
    assert (r.bedroom, r.bathroom, r.area, r.price) == ("3", "0", "120", "450,000")
    assert r.coordinates == ["-23.550520", "-46.633308"]
    assert recs[4].coordinates is None and recs[4].address == "Only address"
    assert 3 not in recs and 1 not in recs


def test_card_fields_and_specs(spark):
    search = L.search_pages(pages(spark))
    from quarry.operators.pages import extract_repeated, extract_spec_items
    cards = {(r.field, r.pos): r.value for r in extract_repeated(search).collect()}
    assert cards[("badge", 1)] == "New & shiny" and cards[("city", 0)] == "Natal"
    assert ("city", 1) not in cards and cards[("neighbourhood", 1)] == "Praia"
    items = extract_spec_items(search).first()["items"]
    assert items[:2] == ["1.200 m²", "3 quartos"] and len(items) == 7


def test_harvest_and_rejects(spark):
    records, rejects = L.harvest(pages(spark))
    assert records.columns == L.LANDED_COLUMNS
    got = {r.row_no: r for r in records.collect()}
    # casa-101 is stored twice; the lower page id wins
    assert got[0].address == "Rua B, 12, Natal" and got[0].shard == 1
    assert got[0].coordinates == "['-23.550520', '-46.633308']"
    assert any(r.coordinates == "NA - latitude/longitude" for r in got.values())
    # the landed records feed the daily clean-up unchanged
    assert L.clean_rows(records).count() == records.count()
    # the ?p=2 variant signs as 101, the plain link as 10, so both are kept; neither variant nor unit-310 opened
    assert sorted(r.url for r in rejects.collect()) == [f"{SITE}/international/br/casa-101/?p=2",
                                                        f"{SITE}/international/br/unit-310/"]


def test_clean_rows_dedupe_before_address_cleaning(spark):
    raw = spark.createDataFrame([
        (DAY, 1, "House", "2", "1", "85", "Rua A, Natal", "['-5.8']", " 100 "),
        (DAY, 2, "House", "2", "1", "85", "Rua B, Natal", "['-5.8']", "100"),
        (DAY, 2, "House", "2", "1", "85", "Rua B, Natal", "['-5.8']", "100\n"),
    ], "run_date date, shard int, property_type string, bedroom string, bathroom string, area string, "
       "address string, coordinates string, price string")
    out = L.clean_rows(raw).collect()
    assert sorted(r.address for r in out) == ["Natal", "Natal"]
    assert {r.price for r in out} == {"100,00"} and {r.area for r in out} == {"85"}


def test_snapshot_check_and_refusal(spark):
    raw = spark.createDataFrame([(DAY, 1), (DAY, 2), (dt.date(2023, 3, 2), 1)], "run_date date, shard int")
    check = {r.run_date: r for r in L.snapshot_check(raw).collect()}
    assert check[DAY].complete and check[DAY].missing_shards == []
    assert check[dt.date(2023, 3, 2)].missing_shards == [2] and not check[dt.date(2023, 3, 2)].complete
    kept, _ = L.complete_days(raw)
    assert {r.run_date for r in kept.collect()} == {DAY}


def test_suppression_per_shard(spark):
    links = spark.createDataFrame(
        [(DAY, 1, 0, 1, "/1a/", SITE), (DAY, 1, 1, 1, "/1b/", SITE), (DAY, 101, 0, 9, "/1b/", SITE)],
        "run_date date, page_no int, pos int, page_id bigint, href string, site string")
    kept = L.suppressed_links(links, ["page_no", "pos", "page_id"]).orderBy("shard", "seq").collect()
    assert [(r.shard, r.seq, r.href) for r in kept] == [(0, 0, "/1a/"), (1, 0, "/1b/")]
