"""Find secrets in texts: named assignments, access keys and hex strings, and encoded keys and tokens.

Encoded candidates are reported only once their structure is confirmed. Base64 and hex strings are decoded; a
private key must parse as one, with every nested length fitting its parent, a signed token must have a header
naming its algorithm, and any other decoded text must itself hold a named secret or an access key.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tripkit.llm.staging import text_slices

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
PEM = re.compile(r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY-----((?:[^-]|-(?!----))++)-----END [A-Z0-9 ]*PRIVATE KEY-----")
BREAKS = re.compile(r"\\+[nr]")  # line breaks and slashes as JSON strings write them
SLASHES = re.compile(r"\\+(?=/)")
HEADER = re.compile(r"[A-Za-z-]+: .*|[ \t]+\S.*")  # a line of a key's header, or one that goes on with it
SIGNED = re.compile(r"(?<![\w.-])(eyJ[A-Za-z0-9_-]{5,})\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]*")
ENCODED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+={0,2}")  # 16 encode the shortest named secret, token=abcdef
WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]{40,}+\r?\n)++[A-Za-z0-9+/_-]*+={0,2}")
PRINTED = re.compile(rb"[^\x00-\x08\x0b\x0c\x0e-\x1f\x7f]*")
KINDS = ("assign", "access", "hex", "key", "signed", "encoded")
OPENSSH = b"openssh-key-v1\0"
PASSWORD_BASED = (bytes.fromhex("060b2a864886f70d010c"), bytes.fromhex("06092a864886f70d0105"), bytes.fromhex("060a2a864886f70d010c"))  # ciphers of encrypted keys


def _base64(text: str) -> bytes:
    """The decoded bytes of standard or URL-safe base64 with or without padding; none if it isn't that."""
    bare = "".join(text.split()).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(bare + "=" * (-len(bare) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """The (tag, content) elements that fill ``data`` exactly, or None if a length doesn't fit."""
    out, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at:at + width], "big"), at + width
        if at + size > len(data):
            return None
        out.append((tag, data[at:at + size]))
        at += size
    return out


def _fills(data: bytes, at: int) -> bool:
    """Whether a sequence that begins at ``at`` ends with the data, by its length alone."""
    if data[at:at + 1] != b"\x30" or at + 2 > len(data):
        return False
    size, at = data[at + 1], at + 2
    width = size & 0x7F if size >= 0x80 else 0
    return at + width + (int.from_bytes(data[at:at + width], "big") if width else size) == len(data)


def is_private_key(data: bytes) -> bool:
    """Whether the bytes are one private key: a sequence that starts with a version number or, if it is encrypted, with
    a password-based cipher; or an OpenSSH key."""
    if data.startswith(OPENSSH):
        at = len(OPENSSH)
        for _ in range(3):  # cipher, key derivation and its options
            at += 4 + int.from_bytes(data[at:at + 4], "big")
        return at + 4 < len(data)
    outer = _elements(data) if data[:1] == b"\x30" else None
    if not outer or len(outer) != 1:
        return False
    inner = _elements(outer[0][1])
    if inner and [tag for tag, _ in inner] == [0x30, 4]:
        return inner[0][1].startswith(PASSWORD_BASED) and _elements(inner[0][1]) is not None
    return bool(inner) and len(inner) >= 2 and inner[0][0] == 2 and inner[0][1] in (b"\0", b"\1") and all(
        tag != 0x30 or _elements(content) is not None for tag, content in inner)


def _is_signed_token(head: str, body: str) -> bool:
    try:
        header = json.loads(_base64(head))
        return isinstance(header, dict) and "alg" in header and isinstance(json.loads(_base64(body)), dict)
    except ValueError:
        return False


def _named(text: str) -> Iterator[tuple[str, int, int]]:
    if ":" in text or "=" in text:
        yield from (("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6)
    if "AKIA" in text:
        yield from (("access", *m.span()) for m in ACCESS.finditer(text))


def _is_key_block(body: str) -> bool:
    """Whether the text between the lines of a key block is a key. One encrypted as its header says shows no structure."""
    lines = SLASHES.sub("", BREAKS.sub("\n", body)).strip().splitlines()
    size = next((k for k, line in enumerate(lines) if not HEADER.fullmatch(line)), len(lines))
    data = _base64("".join(lines[size:]))
    return is_private_key(data) or bool(data) and "ENCRYPTED" in "".join(lines[:size]) and len(data) % 8 == 0


def _encoded(run: str) -> tuple[str, int] | None:
    """(kind, start) of a secret in a stretch of base64 or hex characters.

    What is encoded may begin after any separator, as in a path. Those a multiple of four characters apart are decoded
    together, so the whole takes four passes at most.
    """
    if len(run) % 2 == 0 and re.fullmatch("[0-9a-fA-F]+", run):
        data = bytes.fromhex(run)
        if is_private_key(data):
            return "key", 0
        if any(True for _ in _named(data.decode("utf-8", "replace"))):
            return "encoded", 0
    starts = [0, *(m.end() for m in re.finditer("[+/_-]", run))]
    for shift in range(4):
        own = [s for s in starts if s % 4 == shift and len(run) - s >= 16]
        if not own:
            continue
        bare = run[own[0]:].rstrip("=")
        data = _base64(bare[:-1] if len(bare) % 4 == 1 else bare)
        at = [(s, (s - own[0]) // 4 * 3) for s in own]
        for start, place in at:
            if (_fills(data, place) or data.startswith(OPENSSH, place)) and is_private_key(data[place:]):
                return "key", start
        named = next(iter(_named(data.decode("latin-1"))), None)
        if named:
            before = [(s, p) for s, p in at if p <= named[1]]
            return "encoded", next((s for s, p in before[-8:] if PRINTED.fullmatch(data, p, named[1])), before[-1][0])
    return None


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in ``text`` by start, then kind; offsets count code points.

    Matches of one kind don't overlap; those of different kinds may. A null or empty text has none.
    """
    text = text or ""
    found = [*_named(text), *(("hex", *m.span()) for m in HEX.finditer(text))]
    if "PRIVATE KEY-----" in text:
        found += [("key", *m.span()) for m in PEM.finditer(text) if _is_key_block(m[1])]
    if "eyJ" in text:
        found += [("signed", *m.span()) for m in SIGNED.finditer(text) if _is_signed_token(m[1], m[2])]
    blocks = [(a, b) for kind, a, b in found if kind in ("key", "signed")]
    for pattern in (WRAPPED, ENCODED):
        for m in pattern.finditer(text):
            run = m[0].rstrip()
            if pattern is ENCODED and run[1:].islower() and run.isalpha() or any(a <= m.start() < b for a, b in blocks):
                continue  # a long word, or part of what is already confirmed
            lines = run.split()
            if len(lines) == 1 and pattern is WRAPPED or len({*map(len, lines[:-1])}) > 1 or len(lines[-1]) > len(lines[0]):
                continue  # not one text wrapped at a fixed width
            if kind := _encoded("".join(lines)):
                start = m.start() if pattern is WRAPPED else m.start() + kind[1]
                found.append((kind[0], start, m.start() + len(run)))
                if pattern is WRAPPED:
                    blocks.append(found[-1][1:])
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in text_slices(batches):
        rows = [(doc, [{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(text)]) for doc, text in zip(part["doc_id"], part["text"])]
        yield pd.DataFrame(rows, columns=["doc_id", "secrets"])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, secrets) for every row of ``docs``: the kind, start and end of each secret in its text.

    Rows are scanned one by one: repeated rows and missing ids come back as they are, null and empty texts hold
    nothing, other columns are ignored, and an empty table gives an empty result.
    """
    return docs.select("doc_id", F.col("text").cast("string")).mapInPandas(
        _scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, secrets array<struct<kind: string, start: long, end: long>>")


@F.pandas_udf(StringType())
def redacted(texts: pd.Series) -> pd.Series:
    """The texts with every stretch covered by secrets replaced by ``[secret]``; clean and null texts stay."""
    def one(text: str | None) -> str | None:
        spans = find_secrets(text)
        if not spans:
            return text
        out, done = [], 0
        for _, start, end in spans:
            if start >= done:
                out += [text[done:start], "[secret]"]
            done = max(done, end)
        return "".join(out) + text[done:]
    return texts.map(one)


def run_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of the landed documents: counts of the named kinds, their digest, and every span as text."""
    found = scan_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    spans = lambda own: F.array_join(F.transform(own, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    named = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(spans(named), 256).alias("base_sha256"),
                        spans(F.col("secrets")).alias("spans"))
