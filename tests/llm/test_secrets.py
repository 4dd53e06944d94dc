"""Secret spans; every credential in this file is made up for the test."""

import base64
import json
import time

import pytest

from tripkit.llm.secrets import find_secrets, redacted, scan_secrets


def der(tag, *parts):
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


# Made up for the test: the outline of a key with no key in it, and a token signed by nobody.
KEY = der(0x30, der(2, b"\0"), der(0x30, der(6, b"\x2b\x65\x70")), der(4, bytes(range(200)) * 2))
TOKEN = ".".join(base64.urlsafe_b64encode(json.dumps(p).encode()).decode().rstrip("=") for p in ({"alg": "HS256"}, {"sub": "x"})) + ".c2ln"


@pytest.mark.parametrize("text, expected", [
    (None, []), ("", []), ("password is short", []), ("token=abc", []),
    ("é Api_Key : 'abcdef-1'", [("assign", 2, 21)]),
    ("token: token: abcdef", []),  # a match that is too short still uses up its text
    ("ſecret=abcdefgh", []),  # a long s isn't a letter of the keyword
    ("AKIA" + "A" * 15, []), ("xAKIA" + "A" * 16, [("access", 1, 21)]),
    ("g" + "0f" * 12, [("hex", 1, 25)]), ("0f" * 11 + "F0", []),
    ("k " + base64.b64encode(KEY).decode(), [("key", 2, 2 + len(base64.b64encode(KEY)))]),
    ("k " + base64.b64encode(KEY[:-1]).decode(), []),  # a nested length doesn't fit
    (KEY.hex().upper(), [("key", 0, 2 * len(KEY)), ("hex", 24, 57)]),  # 33 digits in a row are hex in either case
    ("K" + KEY.hex().upper(), [("hex", 25, 58)]),
    ("see " + TOKEN, [("signed", 4, 4 + len(TOKEN))]),
    (base64.b64encode(b"db password=hunter22").decode(), [("encoded", 0, 28)]),
    ("thenonethingthatislongerthantwentyfour", []),
    (base64.b64encode(b"password=hunter2").decode(), [("encoded", 0, 24)]), (base64.b64encode(b"token=abcdef").decode(), [("encoded", 0, 16)]),
    (base64.b64encode("né password=hunter22".encode()).decode(), [("encoded", 0, 28)]),
    (base64.b64encode("né password=hunter22".encode("latin-1")).decode(), [("encoded", 0, 28)]),
])
def test_spans(text, expected):
    assert find_secrets(text) == expected


ENCRYPTED = der(0x30, der(0x30, der(6, bytes.fromhex("2a864886f70d01050d")), der(0x30)), der(4, bytes(96)))
LONG = base64.b64encode(b"the nightly job logs in with password=hunter2222 and then copies all of the tables").decode()


def block(label, *lines):
    return "\n".join([f"-----BEGIN {label}-----", *lines, f"-----END {label}-----"])


@pytest.mark.parametrize("text, kind", [
    (block("ENCRYPTED PRIVATE KEY", base64.encodebytes(ENCRYPTED).decode().strip()), "key"),
    (block("RSA PRIVATE KEY", "Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF", "", base64.encodebytes(bytes(range(64))).decode().strip()), "key"),
    (json.dumps(block("RSA PRIVATE KEY", "Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF", "", base64.encodebytes(bytes(range(64))).decode().strip()))[1:-1], "key"),
    (block("RSA PRIVATE KEY", "Comment: made up", "", base64.encodebytes(KEY).decode().strip()), "key"),
    (base64.encodebytes(KEY).decode().strip(), "key"), (LONG[:60] + "\n" + LONG[60:], "encoded"), (base64.b64encode(ENCRYPTED).decode(), "key"),
])
def test_whole_keys_and_wrapped_lines(text, kind):
    assert find_secrets(f"see {text} there") == [(kind, 4, 4 + len(text))]


@pytest.mark.parametrize("before", ["/", "_", "-", "cfg/", "a/b/cd-", "-----"])
def test_encoded_text_after_a_separator(before):
    for data, kind in ((b"password=hunter2 for all", "encoded"), (KEY, "key")):
        text = base64.b64encode(data).decode()
        (found, start, end), = find_secrets(f"x {before}{text}")
        assert found == kind and start <= 2 + len(before) and end == 2 + len(before) + len(text)


def test_blocks_without_a_key():
    for lines in (["Proc-Type: 4,ENCRYPTED"], ["nothing"], [base64.b64encode(KEY[:-1]).decode()]):
        assert find_secrets(block("RSA PRIVATE KEY", *lines)) == []


def test_long_runs_take_linear_time():
    for text in ("ab+/" * 250_000, "MII/" * 250_000, "-----BEGIN PRIVATE KEY-----" * 40_000, ("A" * 64 + "\n") * 15_000):
        start = time.process_time()
        find_secrets(text)
        assert time.process_time() - start < 5


def test_key_blocks_and_redaction(spark):
    block = "-----BEGIN PRIVATE KEY-----\n" + base64.encodebytes(KEY).decode() + "-----END PRIVATE KEY-----"
    assert find_secrets(f"a {block} b") == [("key", 2, 2 + len(block))]
    for escaped in (json.dumps(block), json.dumps(json.dumps(block)), json.dumps(block.replace("\n", "\r\n")).replace("/", "\\/")):
        assert [kind for kind, *_ in find_secrets(escaped)] == ["key"]
        assert find_secrets(escaped)[0][2] == escaped.rindex("-----") + 5
    rows = [(1, f"a {block} b", 1), (2, "clean", 1), (3, None, 1), (4, "token=" + "0f" * 12 + "; end", 1), (4, "token=" + "0f" * 12 + "; end", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, secrets int")
    assert [r[0] for r in df.select(redacted("text")).collect()] == ["a [secret] b", "clean", None, "[secret]; end", "[secret]; end"]
    assert sorted((r.doc_id, len(r.secrets)) for r in scan_secrets(df).collect()) == [(1, 1), (2, 0), (3, 0), (4, 2), (4, 2)]
    assert scan_secrets(df.limit(0)).count() == 0
