"""Pack documents into fixed-length training sequences next to documents with similar words.

Every full window of a long document is a sequence of its own. What is left over is packed by lexical retrieval, in two
rounds. First one remainder in a hundred is a seed: an inverted BM25 index over all remainders returns its neighbours,
each neighbour goes to the seed it is closest to, and they fill the seed's window in order of score, the last one cut to
fit. Then everything unused goes to slices of close remainders, each with an index of its own, in which every one left
is a seed. The ids that remain at the end are cut into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripkit.llm.lexical_index import B, K1, nearest
from tripkit.llm.staging import staged, text_slices
from tripkit.llm.tokens import encoder, ranges
from tripkit.llm.wordhash import mix, window_hashes

SHARD = 1024  # remainders in one slice
SEEDS = 100  # documents whose id this divides are seeds for the whole corpus
PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
COLUMNS = [c.split()[0] for c in PIECE.split(", ")]


def _crc(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def _windows(tokenizer: str, length: int, end: int, keep_ids: bool):
    """Full windows as finished pieces; remainders with their ids and a key that similar ones tend to share."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence = TaskContext.get().partitionId() << 32
        for part in text_slices(batches):
            ids, sizes = encoder(tokenizer).encode_with_end(part["text"].tolist(), end)
            rests, ends, rows = sizes % length, np.cumsum(sizes), []
            first = np.cumsum(rests) - rests
            pairs = window_hashes(mix(ids[ranges(ends - rests, rests)].astype(np.uint64)), 2) >> np.uint64(1)
            for doc, b, n, at_rest in zip(part["doc_id"], ends.tolist(), sizes.tolist(), first.tolist()):
                a, doc = b - n, None if pd.isna(doc) else int(doc)
                for at in range(0, n - length + 1, length):
                    own = ids[a + at:a + at + length]
                    rows.append((doc, at, length, _crc(own), n, 2 * sequence, 0, own.astype("<u4").tobytes() if keep_ids else None, None))
                    sequence += 1
                if rest := n % length:
                    near = int(pairs[at_rest:at_rest + rest - 1].min()) if rest > 1 else 0
                    rows.append((doc, n - rest, rest, None, n, None, None, ids[b - rest:b].astype("<u4").tobytes(), near))
            frame = pd.DataFrame(rows, columns=[*COLUMNS, "near"])
            yield frame.astype({c: "Int64" for c in ("doc_id", "ids_crc32", "sequence_id", "offset", "near")})
    return run


class Index:
    """An inverted BM25 index over the distinct ids of a shard's texts.

    An id in over half of the texts has no weight in BM25, so its postings are left out.
    """

    def __init__(self, texts: list[np.ndarray]):
        sizes = np.array([len(t) for t in texts])
        pairs = np.concatenate(texts).astype(np.int64) * len(texts) + np.repeat(np.arange(len(texts)), sizes)
        pairs, times = np.unique(pairs, return_counts=True)
        terms, self.docs = np.divmod(pairs, len(texts))
        self.terms, first, df = np.unique(terms, return_index=True, return_counts=True)
        idf = np.maximum(0, np.log((len(texts) - df + 0.5) / (df + 0.5)))
        self.weights = np.repeat(idf, df) * times * (K1 + 1) / (times + K1 * (1 - B + B * sizes[self.docs] / sizes.mean()))
        self.first, self.df, self.size = first, np.where(idf > 0, df, 0), len(texts)
        weighty = np.repeat(idf > 0, df)
        owners, own = self.docs[weighty], np.repeat(np.arange(len(df)), df)[weighty]
        self.own = np.split(own[np.argsort(owners, kind="stable")], np.cumsum(np.bincount(owners, minlength=len(texts)))[:-1])

    def scores(self, text: np.ndarray) -> np.ndarray:
        """The BM25 score of every text for the ids of ``text``."""
        return self._sums(np.searchsorted(self.terms, np.unique(text)))

    def scores_for(self, k: int) -> np.ndarray:
        """The same for the ids of text ``k`` of the shard."""
        return self._sums(self.own[k])

    def _sums(self, at: np.ndarray) -> np.ndarray:
        n = self.df[at]
        places = ranges(self.first[at], n)
        return np.bincount(self.docs[places], self.weights[places], self.size).astype(float)


def fill_windows(texts: list[np.ndarray], length: int, window: list[tuple[int, int, int]], room: int) -> Iterator[list[tuple[int, int, int]]]:
    """Windows of (text, from, to) pieces that hold ``length`` ids each, over all of ``texts``; the last may have room.

    ``window`` is a window begun earlier with ``room`` ids left. Seeds are taken in order; ties in score go to the
    earlier text.
    """
    index, done = Index(texts), np.zeros(len(texts), np.int64)
    sizes = np.array([len(t) for t in texts])
    free, seed = np.ones(len(texts), bool), 0
    while True:
        while seed < len(texts) and not free[seed]:
            seed += 1
        if seed == len(texts):
            break
        near = index.scores_for(seed)
        near[seed] = np.inf
        near[~free] = -1
        taken = 0
        while room and taken < len(texts):
            count = min(len(texts), max(16, 4 * taken))
            best = np.argpartition(-near, count - 1)[:count] if count < len(texts) else np.arange(len(texts))
            for k in best[np.lexsort((best, -near[best]))][taken:]:
                taken += 1
                if not free[k] or not room:
                    continue
                n = min(room, int(sizes[k] - done[k]))
                window.append((int(k), int(done[k]), int(done[k]) + n))
                done[k] += n
                room -= n
                free[k] = done[k] < sizes[k]
        if not room:
            yield window
            window, room = [], length
    yield window


def _pack(length: int, keep_ids: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence = TaskContext.get().partitionId() << 32
        begun: list[tuple[tuple, int, np.ndarray]] = []  # (document row, start, ids) of the window that still has room

        def rows_of(pieces: list[tuple[tuple, int, np.ndarray]]) -> list[tuple]:
            nonlocal sequence
            out, offset = [], 0
            for (doc, _, total), start, ids in pieces:
                out.append((doc, start, len(ids), _crc(ids), total, 2 * sequence + 1, offset, ids.astype("<u4").tobytes() if keep_ids else None))
                offset += len(ids)
            sequence += 1
            return out

        for batch in batches:
            for k in range(0, len(batch), SHARD):
                part, rows = batch.iloc[k:k + SHARD], []
                docs = [(None if pd.isna(d) else int(d), int(s), int(n)) for d, s, n in zip(part["doc_id"], part["start"], part["doc_tokens"])]
                texts = [np.frombuffer(b, "<u4") for b in part["ids"]]
                held, begun = begun, []
                for window in fill_windows(texts, length, [], length - sum(len(i) for _, _, i in held)):
                    pieces = held + [(docs[d], docs[d][1] + a, texts[d][a:b]) for d, a, b in window]
                    held = []
                    if sum(len(i) for _, _, i in pieces) == length:
                        rows += rows_of(pieces)
                    else:
                        begun = pieces
                yield _frame(rows)
        rows, left = [], sum(len(i) for _, _, i in begun)
        while left:
            room, pieces = 1 << (left.bit_length() - 1), []
            left -= room
            while room:
                doc, start, ids = begun.pop(0)
                pieces.append((doc, start, ids[:room]))
                if len(ids) > room:
                    begun.insert(0, (doc, start + room, ids[room:]))
                room -= len(pieces[-1][2])
            rows += rows_of(pieces)
        yield _frame(rows)
    return run


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=COLUMNS).astype({"doc_id": "Int64"})


def seed_windows(rest: DataFrame, length: int) -> DataFrame:
    """(row, seed, offset_in, taken): the remainders that fill a seed's window, and how many of their first ids it takes.

    ``rest`` holds row, doc_id, length and ids. A remainder is used once, by the seed it scores highest for. Windows that
    the unused neighbours can't fill are given up, so their remainders stay free.
    """
    seeds = rest.where(F.col("doc_id") % SEEDS == 0)
    others = rest.where(~F.coalesce(F.col("doc_id") % SEEDS == 0, F.lit(False)))
    closest = Window.partitionBy("row").orderBy(F.desc("score"), "query")
    used = nearest(others, seeds).withColumn("choice", F.row_number().over(closest)).where("choice = 1").select("row", F.col("query").alias("seed"), "score")
    sizes = rest.select("row", F.col("length").alias("size"))
    members = used.join(sizes, "row").unionByName(seeds.select("row", F.col("row").alias("seed"), F.lit(float("inf")).alias("score"), F.col("length").alias("size")))
    window = Window.partitionBy("seed")
    placed = members.withColumn("offset", F.sum("size").over(window.orderBy(F.desc("score"), "row")) - F.col("size")).withColumn("total", F.sum("size").over(window))
    return placed.where((F.col("total") >= length) & (F.col("offset") < length)).select("row", "seed", F.col("offset").alias("offset_in"), F.least("size", length - F.col("offset")).cast("int").alias("taken"))


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 1024, end: int = 0, keep_ids: bool = True) -> DataFrame:
    """Pieces of documents in sequences of ``length`` ids; each id of each text lies in exactly one piece.

    Returns doc_id, start (ids of the document before the piece), length, ids_crc32, doc_tokens, sequence_id, offset
    (place in the sequence) and ids (little-endian 32-bit integers, null unless ``keep_ids``). A text's ids end with
    ``end``; a null or empty text is that id alone. Rows are packed one by one, so repeated rows and missing ids keep
    their pieces; other columns are ignored; an empty table gives no pieces. ``length`` is a power of two.

    In the second round, remainders are ordered by the smallest hash of their neighbouring id pairs, which close texts
    tend to share, and dealt in that order, so copies lie together but no task has more than its share of them.
    """
    pieces = staged(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        _windows(tokenizer, length, end, keep_ids), PIECE + ", near long").withColumn("row", F.monotonically_increasing_id()), "packing")
    rest = pieces.where("near is not null")
    placed = rest.join(staged(seed_windows(rest, length), "seed-windows"), "row", "left").withColumn("taken", F.coalesce("taken", F.lit(0)))
    own = F.substring(F.col("ids"), F.lit(1), 4 * F.col("taken"))
    seeded = placed.where("taken > 0").select("doc_id", "start", F.col("taken").cast("long").alias("length"), F.crc32(own).alias("ids_crc32"), "doc_tokens",
                                              (-1 - F.col("seed")).alias("sequence_id"), F.col("offset_in").alias("offset"), own.alias("ids"))
    free = placed.where("taken < length").select("near", "doc_id", (F.col("start") + F.col("taken")).alias("start"), "doc_tokens",
                                                 F.substring(F.col("ids"), 4 * F.col("taken") + 1, 4 * F.col("length").cast("int")).alias("ids"))
    ordered = free.repartitionByRange("near", "doc_id", "start").sortWithinPartitions("near", "doc_id", "start")
    packed = ordered.select("doc_id", "start", "doc_tokens", "ids").mapInPandas(_pack(length, keep_ids), PIECE)
    done = pieces.where("near is null").drop("near", "row").unionByName(seeded)
    return (done if keep_ids else done.withColumn("ids", F.lit(None).cast("binary"))).unionByName(packed)


def run_packing(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The landed documents packed into sequences of 1024 ids, as places and checksums.

    ``tokenizers`` is the folder of tokenizer files; by default the one that TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), path, keep_ids=False).drop("ids")
