"""Web archives by round trip, nearest neighbours against a full search."""

import hashlib
import math
import uuid

import numpy as np
import pandas as pd
import pytest
import zstandard

from quarry.llm import web_archive
from quarry.session import output_root

LONG = "<p>the same page</p>" * 10


def archived(spark, rows):
    folder = f"{output_root(spark)}/archives-{uuid.uuid4()}"
    web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, first long, digest string"), folder)
    return folder


def test_archives_give_back_every_page(spark):
    rows = [(3, "http://a/ü\r\nX: y", LONG), (1, "http://b", LONG), (2, None, LONG), (4, "http://c", None), (5, "http://d", ""), (6, "u", "short"),
            (7, "u", "short"), (8, "u", "ß" * 100_000), (1, "http://b", LONG), (None, "u", LONG), *((i, "u", f"page {i} " * 30) for i in range(20, 60))]
    folder = archived(spark, [(*r, 0, "x") for r in rows])
    got = web_archive.read_archives(spark, folder).collect()
    assert len(got) == len(rows)
    for r in got:
        texts = [(t or "").encode() for i, _, t in rows if i == r.page_id]
        assert (r.payload_bytes, r.payload_digest) in {(len(t), hashlib.sha256(t).hexdigest()) for t in texts}
        if r.payload_bytes == len(LONG) and r.page_id != 1:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", 1, None)
        else:
            assert (r.record_type, r.refers_to) == ("response", None) and bytes(r.payload) in texts


def test_archives_of_no_pages(spark):
    assert web_archive.read_archives(spark, archived(spark, [])).isEmpty()


def test_damaged_archives_are_refused():
    record = web_archive.record_bytes(1, "u", b"payload", hashlib.sha256(b"payload").hexdigest(), None, "2020-01-01T00:00:00Z")
    assert web_archive.parse_record(record)[:5] == (1, 7, hashlib.sha256(b"payload").hexdigest(), "response", None)
    for broken in (record[:-1], record.replace(b"payload", b"payloaf"), record.replace(b"WARC/1.1", b"XARC/1.1")):
        with pytest.raises(web_archive.ArchiveError):
            web_archive.parse_record(broken)
    frame = zstandard.compress(record)
    assert list(web_archive.read_archive(frame + web_archive.EMPTY_FRAME.encode() + frame)) == [record, record]
    with pytest.raises(web_archive.ArchiveError):
        list(web_archive.read_archive(frame[:-3]))


def full_search(rows, query_ids, count=10):
    found = {}
    for q in query_ids:
        near = sorted((min(math.dist(v, w) for i, v in rows if i == q for j, w in rows if j == other), other)
                      for other in {i for i, _ in rows} if other != q)[:count]
        found[q] = [i for _, i in near]
    return found
