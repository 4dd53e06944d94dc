"""Remove passages that an earlier document already holds, at word precision.

Repeats are found level by level. The first level looks at runs half as long as a removable passage: every
passage is represented by the smallest hash among the short runs inside it, so equal passages always share a
representative and only a few per cent of all runs travel. Runs found in one document alone are dropped; around
the others, and nowhere else, runs of twice the length are compared. No longer level is needed, since the words
under a longer repeat are the same as those under the repeats of the asked length inside it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.staging import staged, text_slices
from tripkit.llm.wordhash import CHECK_BASE, WORD_BASE, Words, window_hashes

EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()


def _representatives(words: np.ndarray, window: int) -> np.ndarray:
    """For every run of ``window`` words, the smallest hash among the half-length runs inside it."""
    half = window // 2
    low, width, need = window_hashes(words, half), 1, window - half + 1
    while width * 2 <= need:
        low = np.minimum(low[:-width], low[width:]) if len(low) > width else low[:0]
        width *= 2
    rest = need - width
    return np.minimum(low[:-rest], low[rest:]) if rest and len(low) > rest else low if not rest else low[:0]


def _summaries(window: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in text_slices(batches):
            words = Words(part["text"].tolist())
            hashes, rows = words.hashes(), []
            for doc, a, b in zip(part["doc_id"], words.first[:-1], words.first[1:]):
                own = hashes[a:b]
                if b - a < window:
                    continue
                seeds = np.unique(_representatives(own, window)).view(np.int64)
                whole = [int(window_hashes(own, len(own), base).view(np.int64)[0]) for base in (WORD_BASE, CHECK_BASE)]
                rows.append((doc, b - a, *whole, seeds))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "whole", "check", "seeds"])
    return run


def _candidates(window: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in text_slices(batches):
            words = Words(part["text"].tolist())
            hashes, rows = words.hashes(), []
            for doc, text, copy, seeds, a, b in zip(part["doc_id"], part["text"], part["copy"], part["seeds"],
                                                    words.first[:-1], words.first[1:]):
                n, at = int(b - a), np.zeros(0, np.int64)
                if seeds is not None and n >= window:
                    at = np.flatnonzero(np.isin(_representatives(hashes[a:b], window), np.asarray(seeds).view(np.uint64)))
                if copy is True:
                    rows.append((doc, n, n, EMPTY_SHA256, None, None, None, None))
                elif not len(at):
                    own = words.data[words.start[a]:words.end[b - 1]].split() if n else []
                    rows.append((doc, n, 0, hashlib.sha256(b" ".join(own)).hexdigest(), None, None, None, None))
                else:
                    own = hashes[a:b]
                    rows.append((doc, n, None, None, text, at.astype(np.int32), window_hashes(own, window)[at].view(np.int64),
                                 (window_hashes(own, window, CHECK_BASE)[at] >> np.uint64(33)).astype(np.int32)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept_sha256", "text", "at", "run", "check"])
    return run


def _cut(window: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            rows = []
            for doc, n, removed, digest, text, found in zip(part["doc_id"], part["n_words"], part["n_removed"],
                                                            part["kept_sha256"], part["text"], part["found"]):
                kept, spans = None, []
                if digest is None:
                    cover = np.zeros(n + 1, np.int64)
                    if found is not None:
                        np.add.at(cover, np.asarray(found), 1)
                        np.add.at(cover, np.asarray(found) + window, -1)
                    gone = np.cumsum(cover)[:n] > 0
                    edges = np.flatnonzero(np.diff(np.concatenate(([0], gone.astype(np.int8), [0]))))
                    spans = [{"start": int(s), "end": int(e)} for s, e in zip(edges[::2], edges[1::2])]
                    words = text.encode("utf-8", "surrogatepass").split()
                    body = b" ".join([w for w, g in zip(words, gone.tolist()) if not g])
                    removed, digest = int(gone.sum()), hashlib.sha256(body).hexdigest()
                    kept = body.decode("utf-8", "surrogatepass") if removed else None
                elif removed:
                    kept, spans = "", [{"start": 0, "end": int(n)}]
                rows.append((doc, n, int(removed), digest, kept, spans))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text", "removed"])
    return run


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Find every word covered by a run of ``window`` words that also starts in a document with a smaller id.

    ``docs`` needs ``doc_id`` (long, one per document) and ``text``; other columns are ignored. Returns one row
    per input row: doc_id, n_words, n_removed, kept_sha256 (of the kept words joined by one space), kept_text
    (null where nothing is removed, as the text is then as it was) and removed (word ranges, end exclusive).

    Runs are judged on the input, never on what is left. A null or empty text has no words; a text shorter than
    the window keeps all of them; repeats inside one document stay. A row repeated under one id counts as one
    document. Rows without an id are kept whole. Whole copies are settled by a digest of all their words, so
    large groups of copies cost one row each; runs are grouped by hash with partial aggregates, and the answers
    are written before they are joined back, which lets Spark split the rows of a very frequent run.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    summary = staged(docs.where("doc_id is not null").mapInPandas(
        _summaries(window), "doc_id long, n_words long, whole long, check long, seeds array<long>"), "repeat-seeds")
    whole = ["n_words", "whole", "check"]
    first = staged(summary.groupBy(*whole).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last"), "repeat-copies")
    copies = summary.select("doc_id", *whole).join(first, whole).where("doc_id > first").select("doc_id").distinct()
    seeds = summary.select("doc_id", "seeds").join(copies, "doc_id", "left_anti").select("doc_id", F.explode("seeds").alias("seed"))
    seeds = staged(seeds, "repeat-seeds")
    shared = staged(seeds.groupBy("seed").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("seed"), "repeat-seeds")
    near = seeds.join(shared, "seed").groupBy("doc_id").agg(F.collect_set("seed").alias("seeds")).select(
        "doc_id", "seeds", F.lit(False).alias("copy"))
    known = near.unionByName(copies.select("doc_id", F.lit(None).cast("array<long>").alias("seeds"), F.lit(True).alias("copy")))
    judged = staged(docs.join(known, "doc_id", "left").mapInPandas(
        _candidates(window), "doc_id long, n_words long, n_removed long, kept_sha256 string, text string, "
        "at array<int>, run array<long>, check array<int>"), "repeat-runs")
    runs = judged.where("at is not null").select("doc_id", F.explode(F.arrays_zip("at", "run", "check")).alias("r")).select(
        "doc_id", "r.at", "r.run", "r.check")
    earliest = staged(runs.groupBy("run", "check").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").drop("b"), "repeat-runs")
    found = runs.join(earliest, ["run", "check"]).where("doc_id > a").groupBy("doc_id").agg(F.collect_set("at").alias("found"))
    return judged.drop("at", "run", "check").join(found, "doc_id", "left").mapInPandas(
        _cut(window), "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string, "
        "removed array<struct<start: long, end: long>>")


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of 50 words and more over the landed documents, as counts and digests per document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", "kept_sha256")
