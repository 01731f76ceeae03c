"""WARC archives: writing pages as records, and reading records back whole.

A long record is written in segments: the first has the record's own type, the
others are ``continuation`` records that name the first one's id and their
number, and the last also gives the total length.  Reading groups the segments
by that id, puts them in order, verifies the length, and takes off the HTTP
header and the chunked transfer framing.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe._workers import ship_by_value
from tickframe.llm.shared import pieces, saved
from tickframe.session import fresh_path

SEGMENT_BYTES = 1 << 20
CHUNK_BYTES = 1 << 16
RECORDS_PER_FILE = 2000
# Payloads from this size on are written once and then referred to.
MIN_REVISIT_BYTES = 100
_DATE = "2000-01-01T00:00:00Z"
_ENDING = "\r\n\r\n"


def chunked(payload: bytes) -> bytes:
    """HTTP chunked framing of a payload."""
    parts = [payload[k:k + CHUNK_BYTES] for k in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(x), x) for x in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The payload within chunked framing; None where the framing is broken."""
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        size = re.fullmatch(rb"\s*([0-9A-Fa-f]{1,16})\s*(;.*)?", body[at:end], re.DOTALL) if end >= 0 else None
        if not size:
            return None
        at = end + 2 + int(size[1], 16)
        if at == end + 2:
            return b"".join(parts)
        parts.append(body[end + 2:at])
        if body[at:at + 2] != b"\r\n":
            return None
        at += 2


def record(fields: list[tuple[str, str | int]], block: bytes) -> bytes:
    """A record without the two line ends that follow it."""
    head = "".join(f"{k}: {v}\r\n" for k, v in [*fields, ("Content-Length", len(block))])
    return f"WARC/1.1\r\n{head}\r\n".encode() + block


def records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Lower-case header fields and block of each record; stops at the first byte that starts no whole record."""
    at = 0
    while archive.startswith(b"WARC/", at) and (end := archive.find(b"\r\n\r\n", at)) >= 0:
        lines = archive[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        size = fields.get("content-length", "")
        if not size.isdecimal() or end + 4 + int(size) > len(archive):
            return
        at = end + 4 + int(size)
        yield fields, archive[end + 4:at]
        while archive[at:at + 2] == b"\r\n":
            at += 2


def _name(page: int) -> str:
    return f"<urn:page:{page}>"


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record for each row of ``pages(page_id, url, html)`` to gzipped archives under ``path``.

    Of pages with equal html of at least 100 bytes, the one with the smallest
    page_id becomes a ``response`` record and the others are ``revisit`` records
    that refer to it.  NULL html is an empty payload; rows without an id are left out.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page"), F.coalesce("url", F.lit("")).alias("url"),
                         F.coalesce("html", F.lit("")).alias("html")).where("page is not null")
    digests = saved(pages.select("page", F.sha2("html", 256).alias("digest"), F.octet_length("html").alias("size")), "digests").where(
        F.col("size") >= MIN_REVISIT_BYTES)
    first = digests.groupBy("digest").agg(F.min("page").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = saved(digests.join(first, "digest").where("page <> first").select("page", "first").distinct(), "revisits")

    def write(batches):
        for batch in pieces(batches):
            lines = [x for row in zip(*(c.to_pylist() for c in batch.columns)) for x in _page_records(*row)]
            # Spark keeps the bytes of a string column as they are, also where they are no text.
            yield pa.record_batch([pa.array(lines, pa.binary())], names=["value"])

    rows = pages.join(revisits, "page", "left").select("page", "url", "html", "first").mapInArrow(write, "value binary")
    rows.select(F.col("value").cast("string")).write.option("lineSep", _ENDING).option("compression", "gzip").option(
        "maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _page_records(page: int, url: str, html: str, first: int | None) -> Iterator[bytes]:
    payload = html.encode()
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    target = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    shared = [("WARC-Record-ID", _name(page)), ("WARC-Date", _DATE), ("WARC-Target-URI", target), ("Content-Type", "application/http; msgtype=response")]
    if first is not None:
        yield record([("WARC-Type", "revisit"), *shared, ("WARC-Refers-To", _name(first)),
                      ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")], head)
        return
    block = head + chunked(payload)
    parts = [block[k:k + SEGMENT_BYTES] for k in range(0, len(block), SEGMENT_BYTES)]
    segment = [("WARC-Segment-Number", 1)] if len(parts) > 1 else []
    yield record([("WARC-Type", "response"), *shared, *segment], parts[0])
    for n, part in enumerate(parts[1:], 2):
        total = [("WARC-Segment-Total-Length", len(block))] if n == len(parts) else []
        yield record([("WARC-Type", "continuation"), ("WARC-Record-ID", f"<urn:page:{page}:{n}>"), ("WARC-Date", _DATE), ("WARC-Target-URI", target),
                      ("WARC-Segment-Origin-ID", _name(page)), ("WARC-Segment-Number", n), *total], part)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``(record_id, record_type, url, refers_to, payload, problem)`` for each response, revisit or resource record.

    Reads all archives under ``path``, gzipped or not; each file is held in memory
    by one task.  Segments are reassembled across files, and a segment met twice counts once.
    ``payload`` is the body without HTTP header and framing; it is NULL, with a
    ``problem`` named, if segments are missing, the total length differs, or the framing is broken.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content")
    # One file at a time goes to Python, so a task holds one.
    parts = saved(files.repartition(max(1, files.count())).mapInArrow(_split, (
        "record_id string, record_type string, url string, refers_to string, segment int, total long, block binary")), "segments")
    whole = parts.where("segment = 0")
    pieces = parts.where("segment > 0").dropDuplicates(["record_id", "segment"])

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("segment")
        numbers, total = table["segment"].to_numpy(), max((x for x in table["total"].to_pylist() if x is not None), default=-1)
        block = b"".join(table["block"].to_pylist())
        right = len(block) == total and (numbers == np.arange(1, len(numbers) + 1)).all()
        row = {name: [table[name][0].as_py()] for name in ("record_id", "record_type", "url", "refers_to")}
        return pa.table(row | {"segment": [0 if right else -1], "total": [total], "block": [block if right else b""]}, schema=table.schema)

    rows = whole.union(pieces.groupBy("record_id").applyInArrow(join, parts.schema))
    return rows.mapInArrow(_payloads, "record_id string, record_type string, url string, refers_to string, payload binary, problem string")


def _split(batches):
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.string()),
                        ("segment", pa.int32()), ("total", pa.int64()), ("block", pa.binary())])
    for batch in batches:
        for content in batch["content"]:
            rows = []
            for fields, block in records(_plain(content.as_py())):
                kind, number = fields.get("warc-type", ""), fields.get("warc-segment-number", "")
                if kind in ("response", "revisit", "resource", "continuation"):
                    total = fields.get("warc-segment-total-length", "")
                    rows.append((fields.get("warc-segment-origin-id") if kind == "continuation" else fields.get("warc-record-id"), kind,
                                 fields.get("warc-target-uri"), fields.get("warc-refers-to"), int(number) if number.isdecimal() else 0,
                                 int(total) if total.isdecimal() else None, block))
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [()] * 7, schema)], schema=schema)


def _plain(data: bytes) -> bytes:
    """The contents of all gzip members; other data as it is."""
    parts = []
    while data[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        parts.append(member.decompress(data))
        data = member.unused_data
    return b"".join(parts) if parts else data


def _payloads(batches):
    for batch in batches:
        rows = []
        for kind, segment, block in zip(batch["record_type"].to_pylist(), batch["segment"].to_pylist(), batch["block"].to_pylist()):
            head, gap, body = block.partition(b"\r\n\r\n")
            if segment < 0:
                rows.append((None, "incomplete segments"))
            elif kind == "revisit":
                rows.append((None, None))
            elif not block.startswith(b"HTTP/") or not gap:
                rows.append((block, None))
            elif re.search(rb"\r\ntransfer-encoding:[^\r]*chunked", head, re.IGNORECASE):
                body = unchunked(body)
                rows.append((body, "broken chunks" if body is None else None))
            else:
                rows.append((body, None))
        payload, problem = zip(*rows) if rows else [(), ()]
        yield pa.record_batch([*map(batch.column, ("record_id", "record_type", "url", "refers_to")), pa.array(payload, pa.binary()),
                               pa.array(problem, pa.string())], names=["record_id", "record_type", "url", "refers_to", "payload", "problem"])


def page_records(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in the shared work folder and read them back, one row for each record.

    ``(page_id, payload_bytes, payload_digest, record_type, refers_to, problem)``; size and
    SHA-256 of a revisit are those of the page it refers to.
    """
    spark, path = pages.sparkSession, fresh_path(pages.sparkSession, "archives")
    write_archives(pages, path)
    number = lambda column: F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).cast("long")
    found = saved(read_archives(spark, path).select(
        number("record_id").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"), "problem"), "payloads")
    source = found.where("record_type = 'response'").select(F.col("page_id").alias("_page"), F.col("payload_bytes").alias("_bytes"), F.col("payload_digest").alias("_digest"))
    return found.join(source, F.col("refers_to") == F.col("_page"), "left").select(
        "page_id", F.coalesce("payload_bytes", "_bytes").alias("payload_bytes"), F.coalesce("payload_digest", "_digest").alias("payload_digest"),
        "record_type", "refers_to", "problem")


ship_by_value(__name__)
