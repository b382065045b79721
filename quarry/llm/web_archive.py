"""WARC archives compressed with Zstandard: one frame for each record.

An archive opens with a skippable frame that holds the dictionary of its
records; each record is a frame of its own, so a reader can start at any of
them.  Spark's text writer lays the frames down, so archives land on any
storage Spark writes to and survive lost executors like any other output.
The line separator it puts after each frame is an empty skippable frame,
which Zstandard readers pass over.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import checkpoint_root, output_root
from quarry.sources.tables import scan_table

SKIPPABLE = range(0x184D2A50, 0x184D2A60)
DICTIONARY_FRAME = 0x184D2A5D
EMPTY_FRAME = struct.pack("<II", SKIPPABLE[0], 0).decode("ascii")
# Payloads from which the dictionary is made, how much of each, and its size.
SAMPLE_ROWS, SAMPLE_BYTES, DICTIONARY_BYTES = 500, 32_000, 64_000
# Shorter payloads are stored in full each time.
REVISIT_BYTES = 100
# An archive is closed when it has grown to so many bytes.
ARCHIVE_BYTES = 64_000_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_COLUMNS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


class ArchiveError(ValueError):
    """An archive that breaks the format, or whose lengths or digests don't agree."""


def make_dictionary(payloads: list[bytes]) -> bytes:
    """A compression dictionary for payloads like these; empty if there are too few to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, payloads).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; one that revisits another page carries the HTTP head alone."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
              ("WARC-Date", date), ("WARC-Payload-Digest", f"sha256:{digest}"), ("Content-Type", "application/http; msgtype=response"),
              ("Content-Length", len(block))]
    if url is not None:
        fields.append(("WARC-Target-URI", quote(url, safe="%/:?#[]@!$&'()*+,;=~")))
    if revisit:
        fields += [("WARC-Profile", PROFILE), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def _head(data: bytes, first: bytes) -> tuple[dict[str, str], bytes]:
    head, found, rest = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8").split("\r\n")
    if not found or not lines[0].encode().startswith(first):
        raise ArchiveError(f"expected a {first.decode()} head")
    return {k.lower(): v for k, _, v in (line.partition(": ") for line in lines[1:])}, rest


def _page(urn: str) -> int | None:
    number = urn.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def parse_record(data: bytes) -> tuple[int | None, int, str, str, int | None, bytes]:
    """Page, payload length, digest, type, page referred to and payload of a record, checked against its headers."""
    fields, rest = _head(data, b"WARC/1.")
    size = int(fields["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ArchiveError("a record's length differs from its header")
    http, payload = _head(rest[:size], b"HTTP/1.")
    length, digest, kind = int(http["content-length"]), fields["warc-payload-digest"].removeprefix("sha256:"), fields["warc-type"]
    if kind == "response" and (len(payload) != length or hashlib.sha256(payload).hexdigest() != digest):
        raise ArchiveError("a payload differs from its header")
    refers = _page(fields["warc-refers-to"]) if kind == "revisit" else None
    return _page(fields["warc-record-id"]), length, digest, kind, refers, payload


def read_archive(data: bytes) -> Iterator[bytes]:
    """Records of an archive, one for each frame, under the dictionary of its leading frame."""
    view, at, reader, started = memoryview(data), 0, zstandard.ZstdDecompressor(), False
    while at < len(view):
        if len(view) - at < 8:
            raise ArchiveError("the archive ends inside a frame")
        magic, size = struct.unpack_from("<II", view, at)
        if magic in SKIPPABLE:
            if at + 8 + size > len(view):
                raise ArchiveError("the archive ends inside a frame")
            if magic == DICTIONARY_FRAME and not started:
                words = bytes(view[at + 8:at + 8 + size])
                if words.startswith(zstandard.FRAME_HEADER):  # the dictionary may be compressed itself
                    words = zstandard.ZstdDecompressor().decompressobj().decompress(words)
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(words))
            at, started = at + 8 + size, True
            continue
        started, frame, parts = True, reader.decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ArchiveError("the archive ends inside a frame")
            part = view[at:at + 65536]
            parts.append(frame.decompress(part))
            at += len(part) - len(frame.unused_data)
        yield b"".join(parts)


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a WARC record for each row of ``pages`` (page_id, url, html) into archives in a new ``folder``.

    Of records with equal payloads of at least 100 bytes, the one with the
    smallest page_id holds the payload and the others refer to it.  A
    missing html is an empty payload.  Rows that repeat the smallest
    page_id hold the payload too.  ``date`` is the capture time.  An archive
    is closed at ``ARCHIVE_BYTES``, and the next one starts with the
    dictionary again, so readers hold little at a time.
    """
    checkpoint_root(pages.sparkSession)
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", html.alias("html"), F.sha2(html.cast("binary"), 256).alias("digest"))
    first = (keyed.where(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest")
             .agg(F.count("*").alias("n"), F.min("page_id").alias("first")).where("n > 1").drop("n").checkpoint())
    # ``head`` reads a few partitions; a limit inside a plan would shuffle so many pages of each.
    sample = [r.part.encode()[:SAMPLE_BYTES] for r in pages.where("html <> ''")
              .select(F.substring("html", 1, SAMPLE_BYTES).alias("part")).head(SAMPLE_ROWS)]
    dictionary = make_dictionary(sample)

    def archives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        writer = zstandard.ZstdCompressor(level=3, dict_data=words)
        leading = struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary if dictionary else b""
        out, size = [leading], 0
        for batch in batches:
            for page_id, url, text, digest, of in batch.itertuples(index=False, name=None):
                page_id, of = (None if pd.isna(x) else int(x) for x in (page_id, of))
                out.append(writer.compress(record_bytes(page_id, url, text.encode("utf-8"), digest, None if of == page_id else of, date)))
                size += len(out[-1])
                if size >= ARCHIVE_BYTES:
                    yield pd.DataFrame({"archive": [b"".join(out)]})
                    out, size = [leading], 0
        if len(out) > 1:
            yield pd.DataFrame({"archive": [b"".join(out)]})

    # Ids travel as text: pandas would turn a column with nulls into floats.
    rows = keyed.join(first, "digest", "left").select(F.col("page_id").cast("string"), "url", "html", "digest", F.col("first").cast("string"))
    (rows.mapInPandas(archives, "archive binary").select(F.col("archive").cast("string"))
     .write.option("lineSep", EMPTY_FRAME).option("maxRecordsPerFile", 1).text(folder))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all archives in ``folder``: page_id, payload length and digest, type, page referred to, and payload.

    A record that revisits another page has a null payload.  An archive
    whose frames, lengths or digests don't agree fails the job.
    """
    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                for record in map(parse_record, read_archive(content)):
                    rows.append(record if record[3] == "response" else (*record[:5], None))
                    size += len(record[5])
                    if size > 16_000_000:
                        yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInPandas(records, RECORD_COLUMNS + ", payload binary")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all ``pages`` and return what the archives hold, without the payloads."""
    folder = f"{output_root(spark)}/web_archives/{uuid.uuid4()}"
    write_archives(scan_table(spark, sf_dir, "pages"), folder)
    return read_archives(spark, folder).drop("payload")
