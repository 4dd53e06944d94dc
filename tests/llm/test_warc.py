"""Archives written and read back, and records damaged on purpose; all pages are made up for the tests."""

import gzip
import hashlib
import os

from tripkit.llm.warc import archived_pages, chunked, http_payload, joined_segments, page_records, parse_records, read_archive, write_archive

SCHEMA = "page_id long, url string, html string, payload string, row long"


def pages(spark, rows):
    return spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)


def test_round_trip(spark, scratch):
    long, other = "é<p>\r\n\r\nWARC/1.1\r\n" * 5000, "x" * 1000
    rows = [(1, "http://a/ b\r\n", long), (2, None, long), (3, "u", other), (4, "u", other), (5, "u", "short"), (6, "u", "short"), (7, "u", None),
            (8, "u", ""), (9, "u", "y" * 999), (10, "u", "y" * 999), (None, "u", other), (3, "u", other), (11, "u", "0\r\n\r\n" * 300)]
    write_archive(pages(spark, rows), f"{scratch}/warc", segment=700)
    found = sorted(archived_pages(spark, f"{scratch}/warc").collect(), key=lambda r: (r.page_id or 0))
    want = {1: 2, 3: 4, None: 4}
    assert len(found) == len(rows) and all(r.problem is None for r in found)
    texts = {p: (t or "").encode() for p, _, t in rows}
    for r in found:
        assert (r.payload_bytes, r.payload_digest) == (len(texts[r.page_id]), hashlib.sha1(texts[r.page_id]).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", want[r.page_id]) if r.page_id in want else ("response", None))
    read = {r.page_id: bytes(r.payload) for r in read_archive(spark, f"{scratch}/warc").where("payload is not null").collect()}
    assert read == {p: t for p, t in texts.items() if p not in want}


def test_repeated_rows_keep_one_response(spark, scratch):
    write_archive(pages(spark, [(1, "u", "z" * 2000)] * 3), f"{scratch}/warc")
    found = archived_pages(spark, f"{scratch}/warc").collect()
    assert sorted((r.record_type, r.refers_to) for r in found if r.refers_to) == [("revisit", 1)] * 2 and len(found) == 3


def test_empty(spark, scratch):
    write_archive(pages(spark, []), f"{scratch}/warc")
    assert archived_pages(spark, f"{scratch}/warc").collect() == []


def test_damaged_records(spark, scratch):
    records = [list(page_records("a", k, k, "u", b"abc" * 1000, None, "2024-01-01T00:00:00Z", 1000)) for k in range(6)]
    del records[1][1]  # a middle segment
    del records[2][-1]  # the last one, with the total length
    del records[3][0]  # the first one
    records[4][1] = records[4][1].replace(b"abc", b"abd", 1)
    records[5] *= 2
    os.makedirs(f"{scratch}/warc")
    for name, half in (("a.warc", records[::2]), ("b.warc.gz", records[1::2])):
        data = [r + b"\r\n\r\n" for page in half for r in page]
        with open(f"{scratch}/warc/{name}", "wb") as file:
            file.write(b"".join(map(gzip.compress, data)) if name.endswith("gz") else b"".join(data))
    found = {r.page_id: r.problem for r in archived_pages(spark, f"{scratch}/warc").collect()}
    assert found == {0: None, 1: "missing segment", 2: "missing segment", None: "missing segment", 4: "wrong digest", 5: None}


def test_framing():
    head = b"HTTP/1.1 200 OK\r\ntransfer-encoding: gzip, Chunked\r\n\r\n"
    assert http_payload(head + b"3;name=x\r\nabc\r\n0\r\nTrailer: 1\r\n\r\n") == (b"abc", None)
    assert http_payload(head + b"5\r\nabc\r\n0\r\n\r\n")[1] == http_payload(head + b"zz\r\n")[1] == "broken chunk"
    assert http_payload(b"HTTP/1.1 200 OK\r\n\r\nabc") == (b"abc", None)
    assert http_payload(b"nothing")[1] == "no end of the HTTP headers"
    for size in (0, 1, 8192, 8193):
        assert http_payload(head + chunked(b"q" * size)) == (b"q" * size, None)
    assert joined_segments([(2, 5, b"de"), (1, None, b"abc")]) == (b"abcde", None)
    assert joined_segments([(2, 6, b"de"), (1, None, b"abc")])[1] == "wrong total length"
    assert [b for _, b in parse_records(b"WARC/1.0\r\nContent-Length: 9\r\n\r\nabc")] == [b"abc"]
