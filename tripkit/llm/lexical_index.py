"""A BM25 inverted index over a whole corpus, in shards that are searched on their own.

Each shard holds the postings of some thousand texts. How many texts hold an id, and how long texts are on average, is
counted over all shards, so scores are those of one index over everything. Queries go to every shard in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripkit.llm.staging import staged
from tripkit.llm.tokens import encoder, ranges

K1, B = 1.2, 0.75
TEXTS = 4_096  # in a shard
QUERIES = 1_024  # in a block
PARTS = 12  # of the index; each gives its own best texts for a query, however many shards it has
COMMON = 512  # ids at most whose scores are a matrix product


def _shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Postings by id: ``ids`` has each id of the shard once, ``held`` in how many texts, then those texts with their counts."""
    encoder.cache_clear()  # a worker that made the ids may still hold all words it has seen
    rows: list[int] = []
    texts: list[np.ndarray] = []

    def shard() -> pd.DataFrame:
        sizes = np.array([len(t) for t in texts])
        pairs, times = np.unique(np.concatenate(texts).astype(np.int64) << 16 | np.repeat(np.arange(len(texts)), sizes), return_counts=True)
        ids, held = np.unique(pairs >> 16, return_counts=True)
        packed = [np.array(x).astype(kind).tobytes() for x, kind in ((rows, "<i8"), (sizes, "<u4"), (ids, "<u4"), (held, "<u4"), (pairs & 0xFFFF, "<u2"), (times, "<u4"))]
        return pd.DataFrame([packed], columns=["rows", "sizes", "ids", "held", "texts", "times"])

    for batch in batches:
        for row, data in zip(batch["row"], batch["ids"]):
            rows.append(row)
            texts.append(np.frombuffer(data, "<u4"))
            if len(rows) == TEXTS:
                yield shard()
                rows, texts = [], []
    if rows:
        yield shard()


def _totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many texts of a task each id is; the key -1 has the texts, -2 their ids in all."""
    held, texts, size = np.zeros(0, np.int64), 0, 0
    for batch in batches:
        for ids, own, sizes in zip(batch["ids"], batch["held"], batch["sizes"]):
            ids, own, sizes = (np.frombuffer(x, "<u4") for x in (ids, own, sizes))
            held = np.concatenate((held, np.zeros(max(0, int(ids[-1]) + 1 - len(held)), np.int64)))
            held[ids] += own
            texts, size = texts + len(sizes), size + int(sizes.sum())
    found = np.flatnonzero(held)
    yield pd.DataFrame({"id": [-1, -2, *found], "n": [texts, size, *held[found]]})


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for k in range(0, len(batch), QUERIES):
            part = batch.iloc[k:k + QUERIES]
            ids = [np.unique(np.frombuffer(b, "<u4")) for b in part["ids"]]
            packed = [np.array(x).astype(kind).tobytes() for x, kind in ((part["row"], "<i8"), (np.concatenate(ids), "<u4"), ([len(i) for i in ids], "<u4"))]
            yield pd.DataFrame([packed], columns=["queries", "asked", "lengths"])


def _search(idf: np.ndarray, common: np.ndarray, mean: float, best: int):
    """The ``best`` texts of each query over all shards that a task is given.

    Ids in ``common`` are held by many texts, so their scores are one matrix product; the others go by their postings.
    """
    column = np.full(len(idf), -1)
    column[common] = np.arange(len(common))

    def scores_of(p, queries: int, texts_in: int) -> np.ndarray:
        sizes, ids, held, times, asked, lengths = (np.frombuffer(x, "<u4").astype(np.int64) for x in (p.sizes, p.ids, p.held, p.times, p.asked, p.lengths))
        texts, owner = np.frombuffer(p.texts, "<u2").astype(np.int64), np.repeat(np.arange(queries), lengths)
        weights = np.repeat(idf[ids], held) * times * (K1 + 1) / (times + K1 * (1 - B + B * sizes[texts] / mean))
        owner, asked = owner[asked < len(idf)], asked[asked < len(idf)]
        by_posting, by_ask = np.repeat(column[ids], held), column[asked]
        weight, wanted = np.zeros((len(common), texts_in)), np.zeros((queries, len(common)))
        weight[by_posting[by_posting >= 0], texts[by_posting >= 0]] = weights[by_posting >= 0]
        wanted[owner[by_ask >= 0], by_ask[by_ask >= 0]] = 1
        at = np.minimum(np.searchsorted(ids, asked), len(ids) - 1)
        rare = (ids[at] == asked) & (by_ask < 0) & (idf[asked] > 0)
        at, count = at[rare], held[at[rare]]
        places = ranges((np.cumsum(held) - held)[at], count)
        cells = np.repeat(owner[rare] * texts_in, count) + texts[places]
        return wanted @ weight + np.bincount(cells, weights[places], queries * texts_in).reshape(queries, texts_in)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: dict[int, tuple] = {}  # by block: its queries, the lowest score that is still among the best, and the best
        for batch in batches:
            for p in batch.itertuples(index=False):
                rows, queries = (np.frombuffer(x, "<i8") for x in (p.rows, p.queries))
                _, floor, *old = kept.get(int(queries[0]), (queries, np.zeros(len(queries)), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)))
                scores = scores_of(p, len(queries), len(rows))
                better = scores > floor[:, None] + 1e-9
                many = np.flatnonzero(better.sum(axis=1) > best)
                if len(many):
                    better[many] = False
                    better[many[:, None], np.argpartition(-scores[many], best - 1, axis=1)[:, :best]] = True
                query, text = np.nonzero(better)
                # Rounded, so that equal texts score the same wherever they stand in a shard.
                query, row, score = map(np.concatenate, zip(old, (query, rows[text], scores[query, text].round(9))))
                order = np.lexsort((row, -score, query))
                query, row, score = query[order], row[order], score[order]
                place = np.arange(len(query)) - np.searchsorted(query, query)
                floor = np.zeros(len(queries))
                floor[query[place == best - 1]] = score[place == best - 1]
                kept[int(queries[0])] = queries, floor, query[place < best], row[place < best], score[place < best]
        for queries, _, query, row, score in kept.values():
            yield pd.DataFrame({"query": queries[query], "row": row, "score": score})
    return run


def nearest(texts: DataFrame, queries: DataFrame, best: int = 32) -> DataFrame:
    """(query, row, score): for each query the ``best`` texts by BM25 over all of ``texts``.

    Both tables hold ``row`` (long, unique) and ``ids`` (little-endian 32-bit integers, at least one). An id in over half
    of the texts has no weight. Texts without a common id are no neighbours; ties go to the smaller row within the best of a
    part of the index. The vocabulary's counts pass through the driver, texts and queries don't.

    Every query is scored against every text, so the time grows with the product of both numbers; the rows that tasks
    give back grow with the queries alone.
    """
    index = staged(texts.select("row", "ids").mapInPandas(_shards, "rows binary, sizes binary, ids binary, held binary, texts binary, times binary"), "lexical-index")
    totals = {r.id: r.n for r in index.select("ids", "held", "sizes").mapInPandas(_totals, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()}
    n, size = totals.pop(-1, 0), totals.pop(-2, 0)
    held = np.zeros(max(totals, default=0) + 1)
    held[list(totals)] = list(totals.values())
    idf = np.maximum(0, np.log((n - held + 0.5) / (held + 0.5)))
    common = np.argsort(-np.where(idf > 0, held, 0), kind="stable")[:COMMON]
    common = common[(idf[common] > 0) & (held[common] > n / 16)]
    asked = staged(queries.select("row", "ids"), "queries")
    blocks = asked.coalesce(max(1, -(-asked.count() // QUERIES))).mapInPandas(_blocks, "queries binary, asked binary, lengths binary")
    pairs = index.coalesce(PARTS).hint("shuffle_replicate_nl").crossJoin(staged(blocks, "query-blocks"))
    found = pairs.mapInPandas(_search(idf, common, size / max(n, 1), best), "query long, row long, score double")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "row")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= best).drop("place")
