"""Archives: exact round trip, revisits, and recovery from deliberately corrupted bytes made for the test."""

import base64
import gzip
import hashlib
import os

import pytest

from pairfold.llm.warc import build_record, read_archives, salvage, write_archives


def test_pages_come_back_whole(spark, tmp_path):
    big = "<p>ü WARC/1.1\r\n</p>" * 100
    rows = [(1, "http://a.example/x y\n", big), (7, None, big), (3, "u", big), (4, "u", None), (5, "u", ""), (6, "u", "small"), (8, "u", "small"), (None, "u", big), (9, "u", "\x1f\x00é\r\n\r\n"), (5, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as digest")
    write_archives(pages.repartition(3), str(tmp_path / "out"))
    got = read_archives(spark, str(tmp_path / "out")).collect()
    assert len(got) == len(rows) and not [r for r in got if r.problem]
    by_id = {r.record_id: r for r in got}
    for i, _, html in rows:
        r, payload = by_id[f"urn:page:{i or ''}"], (html or "").encode()
        revisit = i in (1, 3)
        assert (r.record_type, r.refers_to) == (("revisit", "urn:page:7") if revisit else ("response", None))
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert r.payload == (None if revisit else payload)
    write_archives(pages.limit(0), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).collect() == []


@pytest.mark.parametrize("packed", [True, False])
def test_later_records_are_recovered(packed):
    records = [build_record(f"r{k}", "u", os.urandom(300) * 3, "0" * 40, None) for k in range(6)]
    parts = [gzip.compress(r) if packed else r for r in records]
    begins = [sum(map(len, parts[:k])) for k in range(7)]
    data = bytearray(b"".join(parts))
    data[begins[1] + 500] ^= 255
    del data[begins[4] + 400:begins[4] + 450]
    got = list(salvage(b"noise" + bytes(data) + b"\x1f\x8b\x08"))
    assert [r["record_id"] for _, _, _, r in got if r] == ["r0", "r2", "r3", "r5"]
    gaps = [(a, e) for a, e, problem, _ in got if problem]
    assert gaps == [(0, 5), (5 + begins[1], 5 + begins[2]), (5 + begins[4], 5 + begins[5] - 50), (5 + begins[6] - 50, 8 + begins[6] - 50)]
    assert gzip.decompress(b"".join(gzip.compress(r) for r in records)) == b"".join(records)


def test_whole_file_member_with_a_damaged_record():
    records = [build_record(f"r{k}", None, b"x" * 50, "0" * 40, None) for k in range(3)]
    got = list(salvage(gzip.compress(records[0] + records[1][:-60] + records[2])))
    assert [r.get("record_id") for _, _, _, r in got] == ["r0", None, "r2"]


def test_base32_digests_are_checked():
    block = b"HTTP/1.1 200 OK\r\n\r\nhello"
    code = base64.b32encode(hashlib.sha1(b"hello").digest()).decode()
    for kind, own in ("Block", block), ("Payload", b"hello"):
        told = base64.b32encode(hashlib.sha1(own).digest()).decode()
        head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-{kind}-Digest: sha1:{told}\r\nContent-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n".encode()
        record = head + block + b"\r\n\r\n"
        (_, _, problem, got), = salvage(record)
        assert problem is None and got["payload_digest"] == hashlib.sha1(b"hello").hexdigest() == base64.b32decode(code).hex()
        (_, _, problem, got), = salvage(record.replace(b"hello", b"jello"))
        assert problem == "wrong digest" and not got


def test_archive_gzipped_as_a_whole_and_cut_off():
    records = [build_record(f"r{k}", None, os.urandom(40_000), "0" * 40, None) for k in range(5)]
    data = gzip.compress(b"".join(records))
    got = list(salvage(data[:len(data) * 7 // 10]))
    assert [r["record_id"] for _, _, _, r in got if r] == ["r0", "r1", "r2"]
    assert [(a, e) for a, e, problem, _ in got if problem] == [(0, len(data) * 7 // 10)]
    damaged = bytearray(data)
    damaged[len(data) // 2] ^= 255
    assert [r["record_id"] for _, _, _, r in salvage(bytes(damaged)) if r][:2] == ["r0", "r1"]
