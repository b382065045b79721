"""Exact ids, ties and whole archives; every text and page is made up for the test."""

import io
import os
import uuid
from contextlib import redirect_stdout

import pytest

from quarry.llm import licence_scan, main_text, near_duplicates, packing, quality_rules, secret_scan, source_mix, toxicity
from quarry.llm.web_archive import ArchiveError, parse_record, read_archive, read_archives, write_archives
from quarry.session import output_root

IDS = [2**60 + 1, 2**60 + 3, None]
TEXTS = ["The first of these texts has more than ten plain words in it.\nLicensed under the MIT License.",
         "Here is another one, with other words and also long enough to be kept.\nLicensed under the MIT License.",
         "A third text without any id stands in the same partition as the other two.\nLicensed under the MIT License."]


@pytest.fixture(scope="module")
def beside_missing(spark):
    rows = [(i, t, "s", 2**60 + 5 if i else None) for i, t in zip(IDS, TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long").coalesce(1)


@pytest.mark.parametrize("operator", [
    quality_rules.judge_documents, quality_rules.keep_good_documents, secret_scan.scan_secrets, secret_scan.mask_secrets,
    near_duplicates.near_duplicate_groups, near_duplicates.drop_near_duplicates, licence_scan.scan_licences, packing.pack_documents,
    source_mix.mix_sizes, lambda d: toxicity.score_toxicity(d, toxicity.train(["bad words", "good words"], __import__("numpy").array([True, False])))])
def test_ids_stay_exact_beside_missing_ones(beside_missing, operator):
    out = operator(beside_missing)
    assert {r.doc_id for r in out.collect()} == set(IDS)
    assert out.schema["doc_id"].dataType.simpleString() == "bigint"
    if "n_chars" in out.columns:
        assert {r.n_chars for r in out.collect()} == {2**60 + 5, None}


def test_page_ids_stay_exact(spark):
    pages = spark.createDataFrame([(i, "u", f"<p>{t}</p>") for i, t in zip(IDS, TEXTS)], "page_id long, url string, html string").coalesce(1)
    assert {r.page_id for r in main_text.extract_main_text(pages).collect()} == set(IDS)


def test_a_cut_archive_is_refused_wherever_it_ends(spark, monkeypatch):
    folder = f"{output_root(spark)}/archives-{uuid.uuid4()}"
    pages = spark.createDataFrame([(i, "u", f"<p>page {i} of the archive</p>" * 9) for i in range(40)], "page_id long, url string, html string")
    write_archives(pages.coalesce(1), folder)
    (name,) = [n for n in os.listdir(folder) if n.startswith("part")]
    with open(f"{folder}/{name}", "rb") as file:
        data = file.read()
    assert data.startswith(b"\x5d\x2a\x4d\x18") and len(list(read_archive(data))) == 40  # it starts with the dictionary
    whole = 0
    for end in range(1, len(data), 7):
        try:
            whole += len([parse_record(r) for r in read_archive(data[:end])]) > 0
        except (ArchiveError, ValueError):
            continue
    assert whole <= 40  # only between two frames can an archive end


def test_archives_are_closed_at_their_size(spark, monkeypatch):
    monkeypatch.setattr("quarry.llm.web_archive.ARCHIVE_BYTES", 2000)
    folder = f"{output_root(spark)}/archives-{uuid.uuid4()}"
    pages = spark.createDataFrame([(i, "u", os.urandom(300).hex()) for i in range(60)], "page_id long, url string, html string")
    write_archives(pages.coalesce(1), folder)
    assert len([n for n in os.listdir(folder) if n.startswith("part")]) > 5
    assert sorted(r.page_id for r in read_archives(spark, folder).collect()) == list(range(60))


def test_mixing_moves_no_text(beside_missing):
    plan = io.StringIO()
    with redirect_stdout(plan):
        source_mix.mix_documents(beside_missing).explain()
    assert "BroadcastHashJoin" in plan.getvalue() and "hashpartitioning" not in plan.getvalue()
