"""Web archives: writing WARC records and reading damaged archives.

Every record is a gzip member of its own. The reader checks each one (the
member's checksum, the record's length and its payload digest); after a
failed check it looks for the next place where a valid member or a version
line begins, goes on from there and reports the bytes in between.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.storage import read_binary_files, stage, write_binary_files

MEMBER, VERSION = b"\x1f\x8b\x08", b"WARC/"
NEXT_START = re.compile(rb"\x1f\x8b\x08|(?:(?<=\n)|^)WARC/\d")
# Members are written with an empty member after each, which readers pass over.
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
RECORDS_PER_FILE = 5_000
CHUNK, LONGEST_HEAD = 1 << 16, 1 << 20
RECORD = ("path string, offset long, length long, type string, record_id string, target string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary, damage string")


# ------------------------------------------------------------------- writing


def make_record(record_id: str, target: str | None, payload: bytes, digest: str, refers_to: str | None,
                date: str) -> bytes:
    """One response record, or a revisit without payload if ``refers_to`` is given."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<urn:page:{record_id}>",
        "WARC-Date": date, "WARC-Target-URI": quote(target or f"urn:page:{record_id}", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        **({"WARC-Refers-To": f"<urn:page:{refers_to}>",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"} if refers_to else {}),
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, min_revisit_bytes: int = 1000, key: str = "page_id", url: str = "url",
                   html: str = "html") -> str:
    """Write a record per row of ``pages`` and return the archives' folder.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the largest key is stored and the others refer to it. A NULL page is
    an empty payload, a NULL key is written as ``null``, a NULL URL as the
    record's own name.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    sized = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), payload.alias("payload"))
    sized = sized.withColumn("digest", F.sha1("payload"))
    stored = (sized.where(F.length("payload") >= min_revisit_bytes).groupBy("digest")
              .agg(F.max("id").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n"))
    # Written first, so that Spark knows the size and moves the pages only if it must.
    sized = sized.join(stage(stored, "repeated-payloads"), "digest", "left").withColumn(
        "refers_to", F.when(F.col("stored") != F.col("id"), F.col("stored").cast("string")))

    def members(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = zip(b["id"], b["url"], b["payload"], b["digest"], b["refers_to"])
            yield pd.DataFrame({"member": [gzip.compress(make_record(i, u, p, d, r, date), 6, mtime=0)
                                           for i, u, p, d, r in rows]})

    records = sized.select(F.coalesce(F.col("id").cast("string"), F.lit("null")).alias("id"), "url", "payload",
                           "digest", "refers_to").mapInPandas(members, "member binary")
    return write_binary_files(records, "member", EMPTY_MEMBER, "archives", RECORDS_PER_FILE)


# ------------------------------------------------------------------- reading


def read_member(data: memoryview, start: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``start`` and where it ends."""
    reader, out, at = zlib.decompressobj(31), [], start
    while not reader.eof:
        if at >= len(data):
            raise ValueError("cut short")
        out.append(reader.decompress(data[at:at + CHUNK]))
        at += CHUNK
    return b"".join(out), min(at, len(data)) - len(reader.unused_data)


def parse_record(data: bytes | memoryview, start: int) -> tuple[dict, int]:
    """The record whose version line is at ``start`` and where it ends; fails if it is damaged."""
    head = bytes(data[start:start + LONGEST_HEAD])
    size = head.find(b"\r\n\r\n")
    if not head.startswith(VERSION) or size < 0:
        raise ValueError("no record header")
    lines = head[:size].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    begin = start + size + 4
    end = begin + int(fields["content-length"])
    if bytes(data[end:end + 4]) != b"\r\n\r\n":
        raise ValueError("wrong content length")
    block = bytes(data[begin:end])
    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "").removeprefix("sha1:")
    http, _, payload = block.partition(b"\r\n\r\n") if fields.get("content-type", "").startswith(
        "application/http") else (b"", b"", block)
    if kind == "revisit":
        full = re.search(rb"(?im)^content-length:\s*(\d+)", http)
        payload, n_bytes = None, int(full[1]) if full else None
    else:
        n_bytes, own = len(payload), hashlib.sha1(payload).hexdigest()
        if re.fullmatch("[0-9a-f]{40}", digest) and digest != own:
            raise ValueError("payload doesn't match its digest")
        digest = own
    return {"type": kind, "record_id": fields.get("warc-record-id"), "target": fields.get("warc-target-uri"),
            "refers_to": fields.get("warc-refers-to"), "payload_digest": digest or None, "payload_bytes": n_bytes,
            "payload": payload}, end + 4


def salvage(content: bytes) -> Iterator[dict]:
    """Every readable record of an archive, compressed or not, and every damaged stretch.

    Both carry ``offset`` and ``length``; a stretch has ``damage``, the first
    failed check, and no other fields.
    """
    data, at, bad, why = memoryview(content), 0, None, ""
    while at < len(data):
        try:
            if data[at:at + 3] == MEMBER:
                inner, end = read_member(data, at)
                record = None
                if inner:
                    record, inner_end = parse_record(inner, 0)
                    if inner_end != len(inner):
                        raise ValueError("more than one record in a member")
            else:
                record, end = parse_record(data, at)
        except (ValueError, zlib.error) as error:
            if bad is None:
                bad, why = at, str(error)
            found = NEXT_START.search(content, at + 1)
            at = found.start() if found else len(data)
            continue
        if bad is not None:
            yield {"offset": bad, "length": at - bad, "damage": why}
            bad = None
        if record:
            yield {"offset": at, "length": end - at, **record}
        at = end
    if bad is not None:
        yield {"offset": bad, "length": len(data) - bad, "damage": why}


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the archives below ``folder``, with damaged stretches as rows with ``damage``.

    An empty file has no rows. Without ``payloads`` that column is NULL; the
    digest and size are still those of the whole payload.
    """
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in RECORD.split(", "))])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"].to_pylist()):
                rows, held = [], 0
                for record in salvage(content):
                    held += (record.get("payload_bytes") or 0) if payloads else 0
                    rows.append(record | {"path": path} | ({} if payloads else {"payload": None}))
                    if held > 8_000_000 or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return read_binary_files(spark, folder).mapInArrow(read, RECORD)
