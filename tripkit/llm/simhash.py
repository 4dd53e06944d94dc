"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprints are compared exactly, tile against tile, with numpy's exclusive-or and bit counts. Two fingerprints
within ``radius`` bits agree on at least one of ``radius + 1`` bit bands, so tiles are cut from the fingerprints
that share a band; inside them, tiles whose numbers of set bits differ by more than the radius are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.components import components
from tripkit.llm.staging import staged, text_slices

SEED = 42
LANES = np.uint64(0x0101010101010101)  # one bit in each byte
ROUND = 255  # sums of single bits that fit a byte


def _majority(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For consecutive groups of hashes (``sizes`` entries each, none empty): bits set in over half of a group."""
    starts = np.cumsum(sizes) - sizes
    rounds = -(-sizes // ROUND)
    first = np.cumsum(rounds) - rounds
    inner = np.arange(int(rounds.sum())) - np.repeat(first, rounds)
    cuts = np.repeat(starts, rounds) + inner * ROUND
    out = np.zeros(len(sizes), np.uint64)
    for shift in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(shift)) & LANES, cuts)
        counts = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), first, axis=0)
        for lane in range(8):
            out |= (2 * counts[:, lane] > sizes).astype(np.uint64) << np.uint64(8 * lane + shift)
    return out


def _fingerprints(shingle: int, keys: tuple[str, ...] = ("doc_id",)):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest = xxhash.xxh64_intdigest
        for part in text_slices(batches):
            hashes, sizes = [], []
            for text in part["text"]:
                words = (text or "").encode("utf-8", "surrogatepass").lower().split()
                line = b" ".join(words)
                if len(words) <= shingle:
                    own = [digest(line, SEED)] if words else []
                else:
                    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
                    starts = np.concatenate(([0], ends[:-shingle] + 1)).tolist()
                    own = [digest(line[a:b], SEED) for a, b in zip(starts, ends[shingle - 1:].tolist())]
                hashes.append(np.array(own, np.uint64))
                sizes.append(len(own))
            sizes, found = np.array(sizes, np.int64), np.zeros(len(part), np.uint64)
            if sizes.any():
                found[sizes > 0] = _majority(np.concatenate(hashes), sizes[sizes > 0])
            yield part[[*keys]].assign(bits=found.view(np.int64))
    return run


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, bits) for every row: the 64-bit SimHash of the text's lower-cased word shingles.

    A bit is 1 if it is set in over half of the shingles' XXH64 hashes, repeats included. A text with fewer words
    than a shingle is hashed whole; a null text or one without words has the fingerprint 0.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        _fingerprints(shingle), "doc_id long, bits long")


def _stars(i: np.ndarray, j: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The links (i, j) among ``n`` entries as one link from each entry to the smallest one it reaches."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if np.array_equal(new, label):
            at = np.flatnonzero(label != np.arange(n))
            return at, label[at]
        label = new


def tile_links(left: np.ndarray, right: np.ndarray | None, radius: int, tile: int = 1024) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints at most ``radius`` bits apart: within ``left``, or from ``left`` to ``right``.

    Each pair of tiles gives at most one link per fingerprint, which joins the same fingerprints as all its pairs.
    """
    count = np.bitwise_count
    order = lambda x: x[np.argsort(count(x), kind="stable")]
    rows = order(left)
    columns = rows if right is None else order(right)
    row_bits, column_bits, found = count(rows).astype(int), count(columns).astype(int), []
    for a in range(0, len(rows), tile):
        x, low, high = rows[a:a + tile], row_bits[a], row_bits[min(a + tile, len(rows)) - 1]
        for b in range(a if right is None else 0, len(columns), tile):
            y = columns[b:b + tile]
            if column_bits[b] > high + radius or column_bits[min(b + tile, len(columns)) - 1] < low - radius:
                continue
            i, j = np.nonzero(count(x[:, None] ^ y[None, :]) <= radius)
            both = np.concatenate((x, y))
            u, v = _stars(i, j + len(x), len(both))
            found.append((both[u], both[v]))
    if not found:
        return rows[:0], rows[:0]
    return np.concatenate([u for u, _ in found]), np.concatenate([v for _, v in found])


def _compare(radius: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            us, vs = [], []
            for left, right in zip(part["left"], part["right"]):
                left, right = (np.asarray(x).view(np.uint64) for x in (left, right))
                u, v = tile_links(left, right if len(right) else None, radius)
                keep = u != v
                us.append(u[keep])
                vs.append(v[keep])
            yield pd.DataFrame({"u": np.concatenate(us).view(np.int64), "v": np.concatenate(vs).view(np.int64)})
    return run


def near_links(prints: DataFrame, radius: int = 2, share: int = 4096) -> DataFrame:
    """(u, v) links that connect all of the distinct ``bits`` in ``prints`` lying at most ``radius`` bits apart.

    A band value shared by more than ``share`` fingerprints is split into parts, and every pair of parts is
    compared in a task of its own.
    """
    edges = np.linspace(0, 64, radius + 2).astype(int)
    bands = [F.struct(F.lit(k).alias("band"), F.shiftrightunsigned("bits", int(a)).bitwiseAND(F.lit((1 << int(b - a)) - 1)).alias("value"))
             for k, (a, b) in enumerate(zip(edges[:-1], edges[1:]))]
    keyed = prints.select("bits", F.explode(F.array(*bands)).alias("k")).select("bits", "k.*")
    sizes = keyed.groupBy("band", "value").agg(F.ceil(F.count("*") / share).cast("int").alias("parts"), F.count("*").alias("n"))
    dealt = keyed.join(sizes.where("n > 1").drop("n"), ["band", "value"]).withColumn("own", F.expr("pmod(xxhash64(bits), parts)"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0L, parts - 1L)")))
    groups = dealt.groupBy("band", "value", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")).agg(
        F.collect_list(F.when(F.col("own") <= F.col("other"), F.col("bits"))).alias("left"),
        F.collect_list(F.when(F.col("own") > F.col("other"), F.col("bits"))).alias("right"))
    return groups.where("size(left) + size(right) > 1").select("left", "right").mapInPandas(_compare(radius), "u long, v long").distinct()


def _groups(prints: DataFrame, first: Column, radius: int) -> DataFrame:
    """(bits, root, lowest) for each distinct fingerprint: what names its group, and the smallest ``first`` among its rows."""
    nodes = staged(prints.groupBy("bits").agg(F.min(first).alias("lowest")), "fingerprints")
    joined = components(near_links(nodes.select("bits"), radius))
    return nodes.join(joined, nodes.bits == joined.node, "left").select("bits", "lowest", F.coalesce("component", "bits").alias("root"))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, bits, component_id) for every document: its fingerprint and the smallest id in its group.

    Two documents are linked if their fingerprints differ in at most ``radius`` bits, and a group holds all that
    links reach. Equal fingerprints are merged first, so large groups of copies are one node. Documents without
    words share the fingerprint 0 and are linked like any other. Repeated rows come back repeated; rows without
    an id get the group of their fingerprint. An empty table gives an empty result.
    """
    prints = staged(fingerprints(docs, shingle), "fingerprints")
    root = _groups(prints, F.col("doc_id"), radius)
    groups = root.groupBy("root").agg(F.min("lowest").alias("component_id"))
    named = root.join(groups, "root").select("bits", "component_id")
    return prints.join(named, "bits").select("doc_id", "bits", "component_id")


def keep_first_of_each_group(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: the one with the smallest id.

    Rows without an id come last, so they stay only if no row of their group has one. Of rows that share the
    smallest id, repeated rows among them, one stays. An empty table gives an empty result.
    """
    rows = staged(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered")
    place = F.coalesce(F.col("doc.doc_id").cast("long"), F.lit(2**63 - 1)).alias("place")
    prints = staged(rows.select(place, "row", F.col("doc.text").cast("string").alias("text")).mapInPandas(
        _fingerprints(shingle, ("place", "row")), "place long, row long, bits long"), "fingerprints")
    kept = _groups(prints, F.struct("place", "row"), radius).groupBy("root").agg(F.min("lowest").alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the landed documents: three-word shingles, at most two bits apart."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
