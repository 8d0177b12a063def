"""Web archives: writing pages as WARC records, and reading archives that may be damaged.

Each record is a gzip member of its own. Spark's text writer puts the members
into files, so any storage that Spark knows can hold them and a lost task leaves
no half-written archive; the line separator is an empty gzip member, which adds
nothing when the file is read.

The reader checks every member and record. Where a check fails, it looks for the
next gzip member or version line that begins a valid record, goes on from there,
and reports the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_SHARED = 1000
ARCHIVE_RECORDS = 20_000
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_MAGIC = b"\x1f\x8b\x08"
_VERSION = re.compile(rb"WARC/\d\.\d\r\n")
_CANDIDATE = re.compile(rb"\x1f\x8b\x08|WARC/\d\.\d\r\n")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "record_id string, record_type string, url string, refers_to string, payload_digest string, payload_bytes long, payload binary"
_READ = f"archive string, first long, after long, problem string, {_RECORD}"


def build_record(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One response or revisit record. A revisit keeps the HTTP header with the full length, not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{record_id}>", "WARC-Date: 1970-01-01T00:00:00Z"]
    if url:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    head += [f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Block-Digest: sha1:{hashlib.sha1(block).hexdigest()}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(lines: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines.decode("utf-8", "replace").split("\r\n"))}


def _sha1(told: str) -> str | None:
    """The SHA-1 that a header names in hexadecimal or, as most archives do, in base32."""
    kind, _, code = told.partition(":")
    try:
        value = {40: bytes.fromhex, 32: lambda x: base64.b32decode(x.upper())}[len(code)](code)
    except (KeyError, ValueError):
        return None
    return value.hex() if kind.strip().lower() in ("sha1", "sha-1") else None


def parse_record(data: bytes, at: int, checked: bool = False) -> tuple[dict | None, int, str]:
    """The record that begins at ``at``, where it ends, and what is wrong with it; with ``checked``, a missing digest is wrong too."""
    version = _VERSION.match(data, at)
    end = data.find(b"\r\n\r\n", at)
    if not version or end < 0:
        return None, at, "no record header"
    head = _headers(data[version.end():end])
    if not head.get("content-length", "").isdigit():
        return None, at, "no length"
    block = data[end + 4:end + 4 + int(head["content-length"])]
    after = end + 4 + int(head["content-length"])
    if len(block) < int(head["content-length"]) or data[after:after + 4] != b"\r\n\r\n":
        return None, at, "wrong length"
    told = _sha1(head.get("warc-block-digest", ""))
    if told and hashlib.sha1(block).hexdigest() != told or checked and not told:
        return None, at, "wrong digest"
    payload, length = block, len(block)
    if "application/http" in head.get("content-type", ""):
        http, _, payload = block.partition(b"\r\n\r\n")
        length = len(payload)
    if revisit := head.get("warc-type") == "revisit":
        told = _headers(http).get("content-length", "") if "application/http" in head.get("content-type", "") else ""
        payload, length = None, int(told) if told.isdigit() else None
    digest = _sha1(head.get("warc-payload-digest", "")) or (None if revisit else hashlib.sha1(payload).hexdigest())
    if not told and not revisit and hashlib.sha1(payload).hexdigest() != digest:
        return None, at, "wrong digest"
    bare = lambda name: head[name].strip("<>") if name in head else None
    return {"record_id": bare("warc-record-id"), "record_type": head.get("warc-type"), "url": head.get("warc-target-uri"), "refers_to": bare("warc-refers-to"),
            "payload_digest": digest, "payload_bytes": length, "payload": payload}, after + 4, ""


def _member(data: bytes, at: int) -> tuple[bytes, int, str]:
    """What can be read of the gzip member at ``at``, where it ends, and what is wrong with it."""
    reader = zlib.decompressobj(31)
    out, step = [], 1 << 16
    try:
        for k in range(at, len(data), step):
            out.append(reader.decompress(data[k:k + step]))
            if reader.eof:
                return b"".join(out), min(k + step, len(data)) - len(reader.unused_data), ""
    except zlib.error:
        return b"".join(out), at, "damaged member"
    return b"".join(out), at, "member cut off"


def salvage(data: bytes, checked: bool = False) -> Iterator[tuple[int, int, str | None, dict]]:
    """First byte, end, problem and fields of each record and each gap of an archive.

    Records before the damage in a member are kept, from a damaged one only those whose digest is right.
    The member's bytes are told as a gap all the same.
    """
    at, gap, why = 0, -1, ""
    while at < len(data):
        found, after, problem = [], at, "neither a member nor a version line"
        if data.startswith(_MAGIC, at):
            content, after, problem = _member(data, at)
            found = list(salvage(content, checked or problem == "damaged member")) if content else []
            if problem:
                yield from ((at, at, None, r) for _, _, p, r in found if not p)
            elif found and all(p for _, _, p, _ in found):
                after, problem = at, found[0][2]  # nothing in it can be used
            else:  # records beside a damaged one are kept, and the member is told as a gap once
                found = [(at, after, p, r) for _, _, p, r in found]
        elif _VERSION.match(data, at):
            record, after, problem = parse_record(data, at, checked)
            found = [(at, after, None, record)] if record else []
        if problem:
            if gap < 0:
                gap, why = at, problem
            following = _CANDIDATE.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap >= 0:
            yield gap, at, why, {}
            gap = -1
        yield from found
        at = after
    if gap >= 0:
        yield gap, len(data), why, {}


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least: int = LEAST_SHARED) -> None:
    """Write a WARC record for each page into new archives in ``folder``.

    The payload is the page in UTF-8; null is an empty payload. Of equal payloads
    of at least ``least`` bytes, the one with the largest id is a response and
    the others are revisits that refer to it. Rows that repeat an id are all
    written; a page without an id is always a response. A record's id is
    urn:page: followed by the page's.
    """
    payload = F.coalesce(F.encode(F.col(html_col).cast("string"), "UTF-8"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    shared = rows.where((F.octet_length("payload") >= least) & F.col("id").isNotNull()).groupBy("digest").agg(F.max("id").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    refers_to = F.when(F.col("id") < F.col("kept"), F.concat(F.lit("urn:page:"), F.col("kept")))
    rows = rows.join(shared, "digest", "left").select(F.concat(F.lit("urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).alias("record_id"), "url", "payload", "digest", refers_to.alias("refers_to"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [gzip.compress(build_record(*(x.as_py() for x in row)), 4, mtime=0) for row in zip(*batch.columns, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    (rows.mapInArrow(pack, "record binary").select(F.col("record").cast("string").alias("value"))
     .write.option("encoding", "ISO-8859-1").option("lineSep", _EMPTY_MEMBER.decode("latin-1")).option("maxRecordsPerFile", ARCHIVE_RECORDS).text(folder))


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """A row for each record in the archives of ``folder``, and for each gap.

    Archives may be plain or gzipped, by record or as a whole, up to 2 GB each.
    A gap has a ``problem`` and the byte range [first, after) in its archive,
    and null record columns. ``payload_bytes`` and ``payload_digest`` (hex SHA-1)
    are those of the full payload, for revisits too; a revisit's ``payload`` is null.
    Without ``payloads`` that column is null throughout.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("archive", pa.string()), ("first", pa.int64()), ("after", pa.int64()), ("problem", pa.string()), ("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()),
                            ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows, held = [], 0
                for first, after, problem, record in salvage(content.as_buffer().to_pybytes()):
                    record = record if payloads else record | {"payload": None}
                    rows.append({"archive": path, "first": first, "after": after, "problem": problem} | record)
                    held += len(record.get("payload") or b"") + 300
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(read, _READ)
