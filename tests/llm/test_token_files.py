"""Exact round trips of token files, damaged blocks, and the order of documents."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tripkit.llm.token_files import decode_ids, encode_ids, read_token_files, write_token_files


@pytest.mark.parametrize("n, kinds", [(0, 1), (1, 1), (5, 3), (8192, 2), (8193, 5000), (50000, 200000), (100000, 40)])
def test_round_trip(n, kinds):
    rnd = np.random.default_rng(n)
    ids = np.minimum(rnd.geometric(8 / kinds if kinds > 8 else 0.9, n), 2**32 - 1).astype(np.uint32) if n else np.zeros(0, np.uint32)
    data = encode_ids(ids)
    assert np.array_equal(decode_ids(data), ids)
    assert np.array_equal(decode_ids(data, range(1, 2)), ids[8192:16384])


def test_size_is_near_entropy_and_damage_is_found():
    ids = np.random.default_rng(0).geometric(0.05, 200000).astype(np.uint32)
    counts = np.unique(ids, return_counts=True)[1] / len(ids)
    data = encode_ids(ids)
    assert len(data) * 8 < 1.1 * len(ids) * -(counts * np.log2(counts)).sum()
    damaged = bytearray(data)
    damaged[len(data) // 2] ^= 1  # made up for the test: one flipped bit
    with pytest.raises(ValueError):
        decode_ids(bytes(damaged))


def test_documents_come_back_in_order(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(k * 7 % 101, None if k % 20 == 0 else f"text {k} " * (k % 9), 0) for k in range(101)] + [(500, "again", 0), (500, "again", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, sizes int").repartition(6)
    write_token_files(df, path, f"{scratch}/files")
    found = sorted(read_token_files(spark, f"{scratch}/files").collect(), key=lambda r: r.start)
    library, start = Tokenizer.from_file(path), 0
    for r, (doc, text, _) in zip(found, sorted(rows, key=lambda r: r[0]), strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (r.doc_id, r.start, r.n_tokens, zlib.crc32(r.ids)) == (doc, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    write_token_files(df.limit(0), path, f"{scratch}/none")
    assert read_token_files(spark, f"{scratch}/none").count() == 0
