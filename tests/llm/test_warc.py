"""Archives written and read back."""

from __future__ import annotations

import base64
import hashlib

import zstandard

from furorscope.llm.warc import BETWEEN, build_record, compress_records, mark_revisits, read_archives, records_of, write_archives


def expected(pages) -> dict:
    first = {}
    for i, _, html in sorted(pages):
        first.setdefault(html or "", i)
    out = {}
    for i, _, html in pages:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        response = first[html or ""] == i
        out[i] = (len(payload), digest, "response" if response else "revisit", None if response else first[html or ""])
    return out


def round_trip(spark, pages, path) -> list:
    write_archives(mark_revisits(pages), path)
    return read_archives(spark, path).collect()


def test_round_trip(spark, scratch):
    # Pages made up for the test.
    pages = [(i, f"http://a.example/{i}\n?q=ü", f"<p>page {i % 40} é</p>" * (i % 7)) for i in range(300)]
    pages += [(1000, None, None), (1001, "", ""), (1002, "u", "long \r\n\r\n WARC/1.1 " * 40_000)]
    got = round_trip(spark, spark.createDataFrame(pages, "page_id int, url string, html string"), f"{scratch}/a")
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got} == expected(pages)
    html = {i: (h or "").encode() for i, _, h in pages}
    assert all(bytes(r.payload) == html[r.page_id] for r in got if r.record_type == "response")
    assert len(got) == len(pages) and not any(r.problem for r in got)


def test_whole_table(spark, data_root, scratch):
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    got = round_trip(spark, pages, f"{scratch}/a")
    want = expected([tuple(r) for r in pages.select("page_id", "url", "html").collect()])
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got} == want


def test_broken_archives_are_reported():
    records = [build_record(i, "u", b"text %d " % i * 50, "", None, "2000-01-01T00:00:00Z") for i in range(200)]
    frames = list(compress_records(iter(records)))
    assert len(frames) == 201
    # A wrong digest, a cut frame and bytes that are no frame.
    assert {r["problem"] for r in records_of(BETWEEN.join(frames))} == {"the payload differs from its length or digest"}
    assert [r["problem"] for r in records_of(frames[0] + frames[1][:-9])] == ["no whole frame"]
    assert [r["problem"] for r in records_of(b"no archive at all")] == ["no whole frame"]
    plain = zstandard.ZstdCompressor().compress(b"WARC/1.1\r\nWARC-Type: response\r\n\r\n")
    assert [r["problem"] for r in records_of(plain)] == ["no warc-record-id"]


def test_empty_table(spark, scratch):
    assert round_trip(spark, spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/a") == []
