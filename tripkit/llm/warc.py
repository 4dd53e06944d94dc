"""Web pages in WARC archives: written with repeated payloads stored once, and read back whole.

A page is an HTTP response in chunked transfer framing. A long one is cut into segments, so that records and files stay
small: the first is the response, the others continuation records that name it as their origin. The reader groups
segments by origin, puts them in order, checks their total length and then takes the framing off. A payload that
another page has too is stored with one of them, and the others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.staging import staged
from tripkit.session import run_folder

SMALLEST = 1000  # bytes from which a repeated payload is stored once
SEGMENT = 32 * 1024  # bytes of a record's block
FILE_RECORDS = 2000  # with the above: at most 64 MB a file
CHUNK = 8192
CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n")
PIECE = 8 << 20  # bytes of payloads that the reader hands on at a time
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


# ---------------------------------------------------------------- writing


def chunked(payload: bytes) -> bytes:
    """``payload`` in chunked transfer framing."""
    parts = [payload[k:k + CHUNK] for k in range(0, len(payload), CHUNK)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block


def page_records(archive: str, row: int, page: int | None, url: str | None, payload: bytes, refers: int | None,
                 date: str, segment: int = SEGMENT) -> Iterator[bytes]:
    """The records of one page, without the blank lines between records. ``refers`` is the row that holds its payload."""
    name = lambda *of: f"<urn:uuid:{uuid.UUID(bytes=hashlib.md5(repr((archive, *of)).encode()).digest())}>"
    about = {"WARC-Record-ID": name(row), "WARC-Date": date, "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
             "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url), "Page-ID": page,
             "Content-Type": "application/http;msgtype=response"}
    if refers is not None:
        yield _record({"WARC-Type": "revisit", **about, "WARC-Profile": REVISIT, "WARC-Refers-To": name(refers)}, HTTP)
        return
    block = HTTP + chunked(payload)
    parts = [block[k:k + segment] for k in range(0, len(block), segment)]
    yield _record({"WARC-Type": "response", **about, "WARC-Segment-Number": 1 if len(parts) > 1 else None}, parts[0])
    for k, part in enumerate(parts[1:], 2):
        yield _record({"WARC-Type": "continuation", "WARC-Record-ID": name(row, k), "WARC-Date": date, "WARC-Segment-Origin-ID": name(row),
                       "WARC-Segment-Number": k, "WARC-Segment-Total-Length": len(block) if k == len(parts) else None}, part)


def write_archive(pages: DataFrame, path: str, smallest: int = SMALLEST, segment: int = SEGMENT) -> None:
    """Write ``pages`` (page_id, url, html) as gzip-compressed WARC files into the new folder ``path``.

    The payload is the html in UTF-8, empty for null. Of pages with equal payloads of at least ``smallest`` bytes,
    that with the largest page_id is a response and the others revisit it; of rows with the same id, one is. Pages
    without an id come last in that order. Every row gets its record, repeated ones too; other columns are ignored,
    and an empty table writes no record.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = staged(pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload")).select(
        "*", F.monotonically_increasing_id().alias("row"), F.octet_length("payload").alias("size"), F.sha1("payload").alias("sha1"),
        F.xxhash64("payload").alias("check")), "archive-pages")
    same = ["sha1", "check", "size"]
    kept = rows.where(F.col("size") >= smallest).groupBy(*same).agg(F.max(F.struct("page_id", "row")).alias("kept"), F.count("*").alias("copies"))
    stored = rows.join(staged(kept.where("copies > 1").drop("copies"), "repeated-payloads"), same, "left")
    archive, date = uuid.uuid4().hex, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    whole = lambda x: None if pd.isna(x) else int(x)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [r for row, page, url, data, refers in zip(*(batch[c] for c in ("row", "page_id", "url", "payload", "refers")))
                     for r in page_records(archive, row, whole(page), url, data, whole(refers), date, segment)]
            yield pd.DataFrame({"record": pd.Series(found, dtype=object)})

    refers = F.when(F.col("kept.row") != F.col("row"), F.col("kept.row")).alias("refers")
    records = stored.select("row", "page_id", "url", "payload", refers).mapInPandas(run, "record binary")
    (records.select(F.col("record").cast("string"))  # the text writer puts out the bytes as they are
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(path))


# ---------------------------------------------------------------- reading


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers by lower-case name, block) of each record in a WARC file, compressed or not."""
    file = gzip.open(io.BytesIO(data)) if data[:2] == b"\x1f\x8b" else io.BytesIO(data)
    for line in iter(file.readline, b""):
        if not line.startswith(b"WARC/"):
            continue  # the blank lines between records
        headers = {}
        for field in iter(file.readline, b""):
            if not field.strip():
                break
            name, _, value = field.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, file.read(int(headers.get("content-length", 0)))


def http_payload(block: bytes) -> tuple[bytes, str | None]:
    """(payload, problem) of an HTTP response, with chunked transfer framing taken off."""
    head, gap, body = block.partition(b"\r\n\r\n")
    if not gap:
        return b"", "no end of the HTTP headers"
    if not re.search(rb"^transfer-encoding:.*\bchunked\b", head, re.I | re.M):
        return body, None
    parts, at = [], 0
    while True:
        size = CHUNK_SIZE.match(body, at)
        if not size:
            return b"".join(parts), "broken chunk"
        n, at = int(size[1], 16), size.end()
        if not n:
            return b"".join(parts), None
        parts.append(body[at:at + n])
        if body[at + n:at + n + 2] != b"\r\n":
            return b"".join(parts), "broken chunk"
        at += n + 2


def joined_segments(segments: list[tuple[int, int | None, bytes]]) -> tuple[bytes, str | None]:
    """(block, problem) from (number, total length, part) of each segment, in any order; repeated ones count once."""
    parts = {number: part for number, _, part in segments}
    block = b"".join(parts[k] for k in sorted(parts))
    totals = {total for _, total, _ in segments if total is not None}
    if sorted(parts) != list(range(1, len(parts) + 1)) or not totals:
        return block, "missing segment"
    return block, None if totals == {len(block)} else "wrong total length"


FIELDS = ["record_id", "record_type", "page_id", "url", "refers_to", "named"]
ABOUT = "record_id string, record_type string, page_id long, url string, refers_to string, named string"


def _fields(headers: dict[str, str]) -> tuple:
    page, digest = headers.get("page-id"), headers.get("warc-payload-digest", "")
    named = base64.b32decode(digest[5:]).hex() if digest.startswith("sha1:") and len(digest) == 37 else None
    return (headers.get("warc-record-id"), headers.get("warc-type"), int(page) if page else None, headers.get("warc-target-uri"), headers.get("warc-refers-to"), named)


def _in_pieces(rows: Iterator[tuple], columns: list[str], sized: int) -> Iterator[pd.DataFrame]:
    """Rows as frames of about PIECE bytes in the column at place ``sized``."""
    held, size = [], 0
    frame = lambda: pd.DataFrame(held, columns=columns, dtype=object)
    for row in rows:
        held.append(row)
        size += len(row[sized] or b"") + 500
        if size > PIECE:
            yield frame()
            held, size = [], 0
    yield frame()


def _whole_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def rows():
        for batch in batches:
            for data in batch["content"]:
                for headers, block in parse_records(data):
                    if "warc-segment-number" in headers:
                        continue
                    cut = None if len(block) == int(headers.get("content-length", 0)) else "cut off"
                    kind = headers.get("content-type", "").startswith("application/http")
                    payload, problem = http_payload(block) if kind and headers.get("warc-type") != "revisit" else (block, None)
                    yield *_fields(headers), None if headers.get("warc-type") == "revisit" else payload, cut or problem
    return _in_pieces(rows(), [*FIELDS, "payload", "problem"], -2)


def _segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def rows():
        for batch in batches:
            for data in batch["content"]:
                for headers, block in parse_records(data):
                    if "warc-segment-number" in headers:
                        total = headers.get("warc-segment-total-length")
                        about = _fields(headers) if headers.get("warc-type") != "continuation" else (None,) * len(FIELDS)
                        yield (*about, headers.get("warc-segment-origin-id") or headers.get("warc-record-id"), int(headers["warc-segment-number"]),
                               int(total) if total else None, block)
    return _in_pieces(rows(), [*FIELDS, "origin", "number", "total", "part"], -1)


def _reassembled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def rows():
        for batch in batches:
            for row in batch.itertuples(index=False):
                block, problem = joined_segments([(s["number"], s["total"], s["part"]) for s in row.segments])
                payload, broken = http_payload(block)
                about = row.about or dict.fromkeys(FIELDS)
                yield *(about[f] for f in FIELDS), payload, problem or broken
    return _in_pieces(rows(), [*FIELDS, "payload", "problem"], -2)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files in the folder ``path``, segments joined: their headers, payload and any problem.

    ``named`` is the payload's SHA-1 by the record's own header; revisits have no payload. ``problem`` says what is
    wrong with a damaged record, else it is null; what can be read of it is returned. A file is read by one task
    and has to fit there. Only records in segments are shuffled.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    result = f"{ABOUT}, payload binary, problem string"
    whole = files.mapInPandas(_whole_records, result)
    segments = files.mapInPandas(_segments, f"{ABOUT}, origin string, number int, total long, part binary")
    about = F.first(F.when(F.col("record_id").isNotNull(), F.struct(*FIELDS)), ignorenulls=True)
    joined = segments.groupBy("origin").agg(about.alias("about"), F.collect_list(F.struct("number", "total", "part")).alias("segments"))
    return whole.unionByName(joined.select("about", "segments").mapInPandas(_reassembled, result))


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to, problem) of each page in an archive.

    Revisits take the size and digest of the payload they refer to, and ``refers_to`` is that page's id. A payload that
    doesn't match the digest in its header, or a revisit of a missing record, is a problem too.
    """
    size, digest = F.octet_length("payload").cast("long"), F.sha1("payload")
    read = staged(read_archive(spark, path).select(*FIELDS, size.alias("size"), digest.alias("digest"), "problem"), "archive-records")
    told = F.struct("page_id", "size", "digest", "named", "problem")
    own = read.where("record_type <> 'revisit' OR record_type IS NULL").select("record_type", told.alias("told"), F.lit(None).cast("struct<page_id: long, size: long, digest: string>").alias("of"))
    target = read.where("record_type = 'response'").groupBy(F.col("record_id").alias("refers_to")).agg(F.first(F.struct("page_id", "size", "digest")).alias("of"))
    # Revisits of one payload are joined with it in runs, so that a very frequent payload doesn't fill one task.
    runs = read.where("record_type = 'revisit'").groupBy("refers_to", F.shiftright(F.monotonically_increasing_id(), 10).alias("run")).agg(F.collect_list(told).alias("run_told"))
    revisits = runs.join(target, "refers_to", "left").select(F.lit("revisit").alias("record_type"), F.explode("run_told").alias("told"), "of")
    found = F.coalesce("told.digest", "of.digest")
    problem = F.coalesce("told.problem", F.when(found.isNull(), "missing payload").when(found != F.col("told.named"), "wrong digest"))
    return own.unionByName(revisits).select("told.page_id", F.coalesce("told.size", "of.size").alias("payload_bytes"), found.alias("payload_digest"),
                                            "record_type", F.col("of.page_id").alias("refers_to"), problem.alias("problem"))


def run_web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write the landed pages into an archive and give each page's record as read back from it."""
    path = run_folder(spark, "web-archive") + "/warc"
    write_archive(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return archived_pages(spark, path)
