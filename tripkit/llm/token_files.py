"""Token ids in compressed files that many readers decode in parallel.

Ids are coded with a static range asymmetric numeral system. Each file has one table of id frequencies, shared by its
blocks. A block interleaves many coder states, so numpy advances all of them, in all blocks of a file, in one step.
A checkpoint for each block holds its states, its place in the stream and a checksum of its ids, and any block can
be decoded without the others.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripkit.llm.staging import text_slices
from tripkit.llm.tokens import encoder
from tripkit.session import run_folder

MAGIC = b"TKF1"
LANES, STEPS = 32, 256  # ids of a block: LANES * STEPS
LOW = np.uint64(1 << 31)  # states stay in [LOW, LOW << 32)
WORD = np.uint64(32)
FILE_IDS = 1 << 22  # ids after which a writer starts another file


def _frequencies(counts: np.ndarray, scale: int) -> np.ndarray:
    """Counts scaled to sum to ``1 << scale``, none below 1."""
    total = 1 << scale
    out = np.maximum(1, counts * total // counts.sum()).astype(np.int64)
    spare = total - int(out.sum())
    if spare > 0:
        out[np.argmax(out)] += spare
    while spare < 0:
        largest = np.argsort(-out, kind="stable")[:-spare]
        largest = largest[out[largest] > 1]
        out[largest] -= 1
        spare += len(largest)
    return out


def _alphabet(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(distinct ids, the place of each id among them, their counts); ids as low as a vocabulary's need no sort."""
    if ids.max() >= 1 << 24:
        return np.unique(ids, return_inverse=True, return_counts=True)
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    return symbols, (np.cumsum(counts > 0) - 1)[ids], counts[symbols]


def encode_ids(ids: np.ndarray) -> bytes:
    """One file's bytes: header, frequency table, checkpoints, then the blocks' streams."""
    if not len(ids):
        return MAGIC + struct.pack("<QBII", 0, 0, 0, 0)
    symbols, at, counts = _alphabet(ids)
    scale = max(12, int(len(symbols)).bit_length() + 2)
    freq = _frequencies(counts, scale)
    blocks = -(-len(ids) // (LANES * STEPS))
    coded = np.full(blocks * LANES * STEPS, int(np.argmax(freq)), np.int64)  # padding takes the cheapest id
    coded[:len(ids)] = at
    coded = coded.reshape(blocks, STEPS, LANES)
    first, freq = (np.cumsum(freq) - freq).astype(np.uint64), freq.astype(np.uint64)
    state = np.full((blocks, LANES), LOW, np.uint64)
    words, sent = np.zeros(coded.shape, np.uint32), np.zeros(coded.shape, bool)
    for step in range(STEPS - 1, -1, -1):
        s = coded[:, step]
        f = freq[s]
        full = state >= (f << np.uint64(63 - scale))
        words[:, step], sent[:, step] = state.astype(np.uint32), full
        state = np.where(full, state >> WORD, state)
        state = ((state // f) << np.uint64(scale)) + state % f + first[s]
    sums = np.array([zlib.crc32(ids[k:k + LANES * STEPS].astype("<u4").tobytes()) for k in range(0, len(ids), LANES * STEPS)], "<u4")
    table = zlib.compress(np.diff(symbols, prepend=0).astype("<u4").tobytes() + freq.astype("<u4").tobytes(), 6)
    places = np.concatenate(([0], np.cumsum(sent.sum(axis=(1, 2))))).astype("<u8")
    return b"".join((MAGIC, struct.pack("<QBII", len(ids), scale, len(symbols), len(table)), table, places.tobytes(), sums.tobytes(),
                     state.astype("<u8").tobytes(), words[sent].astype("<u4").tobytes()))


def decode_ids(data: bytes, blocks: range | None = None) -> np.ndarray:
    """The ids of a file, or of some of its blocks; raises ValueError if a block doesn't match its checksum."""
    if data[:4] != MAGIC:
        raise ValueError("not a token file")
    n, scale, kinds, size = struct.unpack_from("<QBII", data, 4)
    if not n:
        return np.zeros(0, np.uint32)
    at, count = 4 + struct.calcsize("<QBII"), -(-n // (LANES * STEPS))
    table = np.frombuffer(zlib.decompress(data[at:at + size]), "<u4").reshape(2, kinds)
    symbols, freq = np.cumsum(table[0], dtype=np.uint32), table[1].astype(np.int64)
    at += size
    places = np.frombuffer(data, "<u8", count + 1, at).astype(np.int64)
    sums = np.frombuffer(data, "<u4", count, at := at + 8 * (count + 1))
    states = np.frombuffer(data, "<u8", count * LANES, at := at + 4 * count).reshape(count, LANES)
    stream = np.frombuffer(data, "<u4", int(places[-1]), at + 8 * count * LANES)
    wanted = np.arange(count)[blocks.start:blocks.stop] if blocks is not None else np.arange(count)
    stream = np.append(stream, np.uint32(0)).astype(np.uint64)
    slots = np.repeat(np.arange(kinds), freq)
    first, freq = (np.cumsum(freq) - freq).astype(np.uint64), freq.astype(np.uint64)
    state, place = states[wanted].astype(np.uint64), places[wanted]
    out = np.zeros((len(wanted), STEPS, LANES), np.int64)
    for step in range(STEPS):
        slot = state & np.uint64((1 << scale) - 1)
        out[:, step] = s = slots[slot.astype(np.int64)]
        state = freq[s] * (state >> np.uint64(scale)) + slot - first[s]
        low = state < LOW
        rank = np.cumsum(low, axis=1)
        word = stream[np.minimum(place[:, None] + rank - 1, len(stream) - 1)]
        state = np.where(low, (state << WORD) | word, state)
        place = place + rank[:, -1]
    ids = symbols[out.reshape(len(wanted), STEPS * LANES)]
    parts = [own[:n - k * LANES * STEPS] if k == count - 1 else own for k, own in zip(wanted, ids)]
    for k, own in zip(wanted, parts):
        if zlib.crc32(own.astype("<u4").tobytes()) != sums[k]:
            raise ValueError(f"block {k} doesn't match its checksum")
    return np.concatenate(parts) if parts else np.zeros(0, np.uint32)


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end: int = 1) -> None:
    """Write the ids of every text, each followed by ``end``, in ascending order of ``doc_id``.

    ``path`` becomes a Parquet folder with one row for each token file: its place (part, number), the documents in it
    with their numbers of ids, and its bytes in ``data``. ``tokenizer`` is a file that all workers can read. Null and
    empty texts have the end id alone; rows without an id come first; repeated ids stay next to each other in the
    order of their texts. Other columns are ignored and an empty table writes no file.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number, held, docs_held, sizes = TaskContext.get().partitionId(), 0, [], [], []

        def file() -> pd.DataFrame:
            return pd.DataFrame({"part": [part], "number": [number], "docs": [list(docs_held)], "sizes": [np.concatenate(sizes)],
                                 "data": [encode_ids(np.concatenate(held))]})

        for batch in text_slices(batches):
            ids, lengths = encoder(tokenizer).encode_with_end(batch["text"].tolist(), end)
            held.append(ids)
            docs_held += [None if pd.isna(d) else int(d) for d in batch["doc_id"]]
            sizes.append(lengths)
            if sum(map(len, held)) >= FILE_IDS:
                yield file()
                number, held, docs_held, sizes = number + 1, [], [], []
        if held:
            yield file()

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInPandas(run, "part int, number int, docs array<long>, sizes array<long>, data binary").write.parquet(path)


def _decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for part, number, docs, sizes, data in zip(*(batch[c] for c in ("part", "number", "docs", "sizes", "data"))):
            ids, ends = decode_ids(data).astype("<u4"), np.cumsum(sizes)
            own = [ids[b - n:b].tobytes() for b, n in zip(ends, sizes)]
            yield pd.DataFrame({"part": part, "number": number, "doc_id": pd.array([None if pd.isna(d) else int(d) for d in docs], "Int64"),
                                "before": ends - sizes, "n_tokens": sizes, "ids_crc32": [zlib.crc32(b) for b in own], "ids": own})


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32, ids) of every document in ``path``, as little-endian 32-bit integers.

    ``start`` counts the ids of all documents before it, from the files' sizes: one small row for each file. A
    reader that leaves out ``ids`` moves none of them between tasks.
    """
    files = spark.read.parquet(path)
    order = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    total = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n)
    offsets = files.select("part", "number", total.alias("total")).select("part", "number", F.coalesce(F.sum("total").over(order), F.lit(0)).alias("offset"))
    found = files.mapInPandas(_decoded, "part int, number int, doc_id long, before long, n_tokens long, ids_crc32 long, ids binary")
    return found.join(offsets, ["part", "number"]).select("doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", "ids")


def run_token_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write the landed documents' ids, read them back, and give each document's place, size and checksum.

    ``tokenizers`` is the folder of tokenizer files; by default the one that TOKENIZER_DIR names.
    """
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = run_folder(spark, "token-files") + "/files"
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer, path)
    return read_token_files(spark, path).drop("ids")
