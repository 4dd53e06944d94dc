"""The trie of conversation beginnings: how many conversations share each one, and what storing it once would save.

Conversations are sorted, and the number of first turns that neighbours share is put into a sparse table for minima.
Each candidate beginning then finds the run of conversations that start with it by two binary searches, one to each
side, whatever the other candidates do. The sorted order is cut into slices for separate tasks. Sums over a beginning
that reaches beyond its slice are added up afterwards, and each slice knows what it shares with its neighbours, so
that nothing is counted twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripkit.llm.staging import staged

SLICE = 250_000  # turns of distinct conversations that one task looks at
IDS = 10  # conversation ids that agree but for their last bits are joined before hashing
TURNS = "array<struct<key: binary, bytes: long>>"
NONE = hashlib.sha256().hexdigest()  # of no conversation


def conversation_turns(rows: DataFrame) -> DataFrame:
    """(conv_id, turns) for each conversation in ``rows`` (conv_id, turn, role, text): its turns' digests and sizes.

    Turns are ordered by number, missing numbers first; equal numbers by role, then digest, and repeated rows are all
    kept. A null role or text counts as empty, rows without a conv_id make up a conversation of their own, and other
    columns are ignored. Texts are digested before any shuffle. The digests of a conversation have to fit in a row.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    key = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    said = F.struct(F.col("turn"), role.alias("role"), key.alias("key"), F.octet_length(text).cast("long").alias("bytes"))
    grouped = rows.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(said)).alias("said"))
    return grouped.select("conv_id", F.transform("said", lambda s: F.struct(s["key"].alias("key"), s["bytes"].alias("bytes"))).cast(TURNS).alias("turns"))


def _paths(turns: Column) -> Column:
    """The key of every beginning of a conversation: a digest over the one before and the next turn."""
    return F.aggregate(turns, F.array().cast("array<binary>"), lambda done, t: F.concat(done, F.array(F.unhex(F.md5(
        F.concat(F.coalesce(F.get(done, F.size(done) - 1), F.lit(b"")), t["key"]))))))


def _joined_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each distinct conversation, from rows in the order of their keys and ids."""
    columns = ["path", "bytes", "first", "n", "ends"]
    key = None
    for batch in batches:
        out = []
        for row in batch.itertuples(index=False):
            if row.end != key:
                if key is not None:
                    out.append((path, sizes, first, n, digest.hexdigest()))
                key, path, sizes, first, n, digest = row.end, row.path, row.bytes, row.first, 0, hashlib.sha256()
            digest.update((("," if n else "") + row.ids).encode())
            n += row.n
        yield pd.DataFrame(out, columns=columns)
    if key is not None:
        yield pd.DataFrame([(path, sizes, first, n, digest.hexdigest())], columns=columns)


def distinct_conversations(conversations: DataFrame) -> DataFrame:
    """(path, bytes, first, n, ends) for each distinct list of turns in ``conversations`` (conv_id, turns).

    ``first`` is the smallest id that has it, ``n`` how many do and ``ends`` the digest of their ids in order. Ids are
    joined in short runs first, so the task that hashes a very frequent conversation reads few rows, one at a time.
    """
    path = _paths(F.col("turns"))
    keyed = conversations.where("conv_id IS NOT NULL").select("conv_id", path.alias("path"), F.transform("turns", lambda t: t["bytes"]).alias("bytes"))
    end = F.coalesce(F.get("path", F.size("path") - 1), F.lit(b""))
    runs = keyed.groupBy(end.alias("end"), F.shiftright("conv_id", IDS).alias("run")).agg(
        F.any_value("path").alias("path"), F.any_value("bytes").alias("bytes"), F.sort_array(F.collect_list("conv_id")).alias("ids"))
    joined = runs.select("end", "run", "path", "bytes", F.get("ids", F.lit(0)).alias("first"), F.size("ids").cast("long").alias("n"),
                         F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    return joined.repartition("end").sortWithinPartitions("end", "run").mapInPandas(
        _joined_ids, "path array<binary>, bytes array<long>, first long, n long, ends string")


class Minima:
    """Minima over any range of ``values``, each from two overlapping ranges of a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << (len(self.levels) - 1) <= len(values):
            last, half = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def over(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The minimum of each non-empty range [start, stop)."""
        out = np.empty(len(start), self.levels[0].dtype)
        level = np.frexp(stop - start)[1] - 1
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.levels[k][start[at]], self.levels[k][stop[at] - (1 << k)])
        return out


def extents(shared: Minima, at: np.ndarray, depth: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(first, last) of the conversations that share their first ``depth`` turns with the one ``at`` each place.

    ``shared`` holds at place k the number of turns that conversation k shares with the one before.
    """
    low, high = np.zeros_like(at), at.copy()  # the first one lies in [low, high]
    while (low < high).any():
        open_ = low < high
        middle = (low + high) // 2
        fits = np.zeros(len(at), bool)
        fits[open_] = shared.over(middle[open_] + 1, at[open_] + 1) >= depth[open_]
        high, low = np.where(open_ & fits, middle, high), np.where(open_ & ~fits, middle + 1, low)
    first = low
    low, high = at.copy(), np.full_like(at, n - 1)
    while (low < high).any():
        open_ = low < high
        middle = (low + high + 1) // 2
        fits = np.zeros(len(at), bool)
        fits[open_] = shared.over(at[open_] + 1, middle[open_] + 1) >= depth[open_]
        low, high = np.where(open_ & fits, middle, low), np.where(open_ & ~fits, middle - 1, high)
    return first, low


NODE = ("key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
        "n_leaves long, saved_tokens long, ends_sha256 string")


def slice_nodes(slice_: pd.DataFrame) -> pd.DataFrame:
    """The nodes of one slice of distinct conversations, with ``before`` and ``after``: turns shared with its neighbours.

    A node that reaches beyond the slice has a ``key``, and its sums cover this slice alone; a node whose parent does
    has a ``parent_key``.
    """
    paths = [tuple(p) for p in slice_["path"]]
    order = sorted(range(len(paths)), key=paths.__getitem__)
    paths = [paths[k] for k in order]
    rows = slice_.iloc[order]
    n, before, after = len(paths), int(rows["before"].iloc[0]), int(rows["after"].iloc[0])
    size = np.array([len(p) for p in paths])
    shared = np.full(n + 1, -1)  # at both ends: nothing in this slice
    for k in range(1, n):
        a, b = paths[k - 1], paths[k]
        same = 0
        while same < len(a) and same < len(b) and a[same] == b[same]:
            same += 1
        shared[k] = same
    minima = Minima(shared[:n])

    # A run of conversations is found from each shared beginning and each whole conversation in it; it is kept once.
    at, depth = np.concatenate((np.arange(1, n), np.arange(n))), np.concatenate((shared[1:n], size))
    first, last = np.unique(np.stack(extents(minima, at, depth, n)), axis=1)
    deepest, several = size[first], first < last
    deepest[several] = minima.over(first[several] + 1, last[several] + 1)
    above = np.maximum(shared[first], shared[last + 1])  # the same run has all depths from here to the deepest
    up_first, up_last = extents(minima, first, np.maximum(above, 0), n)

    # One node for each depth of a run.
    count = deepest - above
    run = np.repeat(np.arange(len(first)), count)
    depth = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count) + above[run] + 1
    l, r = first[run], last[run]
    top = depth == above[run] + 1
    parent_l, parent_r = np.where(top, up_first[run], l), np.where(top, up_last[run], r)
    open_ = ((l == 0) & (depth <= before)) | ((r == n - 1) & (depth <= after))
    parent_open = (depth > 0) & (((parent_l == 0) & (depth - 1 <= before)) | ((parent_r == n - 1) & (depth - 1 <= after)))

    # Sums of text sizes: `start` is where a conversation's own sizes begin, `upto` the size of its first turns.
    sums = lambda x: np.concatenate(([0], np.cumsum(x)))
    start = sums(size + 1)[:-1]
    upto = np.concatenate([sums(b) for b in rows["bytes"]]).astype(np.int64)
    held = rows["n"].to_numpy()
    whole, members = upto[start + size], sums(held)
    seen = np.maximum(shared[:n], 0)
    seen[0] = max(before, 0)
    all_bytes, new_bytes = sums(held * whole), sums(whole - upto[start + seen])
    n_convs = members[r + 1] - members[l]
    head = upto[start[l] + np.maximum(depth - 1, 0)]
    known = upto[start[l] + np.maximum(np.maximum(depth - 1, 0), np.where(l == 0, seen[0], 0))]
    saved = all_bytes[r + 1] - all_bytes[l] - n_convs * head - (new_bytes[r + 1] - new_bytes[l + 1]) - (whole[l] - known)

    # Children begin where exactly `depth` turns are shared, and at the first conversation unless counted before.
    places = np.sort(shared[1:n] * (n + 1) + np.arange(1, n))
    children = np.searchsorted(places, depth * (n + 1) + r, "right") - np.searchsorted(places, depth * (n + 1) + l, "right")
    children = children + ((size[l] > depth) & ~((l == 0) & (before > depth)))
    follows = np.concatenate((shared[1:n], [after]))
    leaves = sums(follows < size)
    smallest = Minima(rows["first"].to_numpy())
    key = lambda k, d: paths[k][d - 1] if d else b""
    ends = rows["ends"].to_numpy()
    return pd.DataFrame({
        "key": pd.Series([key(k, d) if o else None for k, d, o in zip(l, depth, open_)], dtype=object),
        "parent_key": pd.Series([key(k, d - 1) if o else None for k, d, o in zip(l, depth, parent_open)], dtype=object),
        "conv_id": smallest.over(l, r + 1), "depth": depth,
        "parent_conv_id": pd.Series(smallest.over(parent_l, parent_r + 1), dtype="Int64").mask(depth == 0),
        "n_convs": n_convs, "n_children": children, "n_leaves": leaves[r + 1] - leaves[l], "saved_tokens": saved,
        "ends_sha256": pd.Series([ends[k] if s == d else None for k, d, s in zip(l, depth, size[l])], dtype=object)})


def prefix_trie(conversations: DataFrame, slice_size: int = SLICE) -> DataFrame:
    """One row for each distinct beginning of the ``conversations`` (conv_id, turns), the empty one included.

    ``conv_id`` is the smallest id of its ``n_convs`` members, ``parent_conv_id`` that of the beginning one turn
    shorter. ``n_children`` and ``n_leaves`` count longer beginnings: by one turn, and those that no other one
    continues. ``saved_tokens`` is the text size that storing each turn of the subtree once would save, and
    ``ends_sha256`` the digest of the ids of the conversations that end here. Conversations without an id are left
    out, conversations without turns count for the root alone, and no conversation gives no rows.
    """
    found = staged(distinct_conversations(conversations), "distinct-conversations")
    slices = max(1, -(-(found.agg(F.sum(F.size("path") + 1)).first()[0] or 0) // slice_size))
    cut = staged(found.repartitionByRange(slices, "path").withColumn("slice", F.spark_partition_id()), "conversation-slices")
    ends = cut.groupBy("slice").agg(F.min("path").alias("low"), F.max("path").alias("high"))  # one row for each slice
    order = Window.orderBy("slice")
    ends = ends.select("slice", "low", "high", F.lag("high").over(order).alias("last"), F.lead("low").over(order).alias("next"))
    same = lambda a, b: F.coalesce(F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda x: x)), F.lit(-1))
    ends = ends.select("slice", same("last", "low").alias("before"), same("high", "next").alias("after"))
    nodes = staged(cut.join(ends, "slice").groupBy("slice").applyInPandas(slice_nodes, NODE), "trie-nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    split = staged(nodes.where("key IS NOT NULL").groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *sums,
        F.max("ends_sha256").alias("ends_sha256")), "split-nodes")  # at most the turns at the ends of the slices
    rest = nodes.where("key IS NULL")
    every = rest.drop("key").unionByName(split.drop("key").withColumn("parent_conv_id", F.lit(None).cast("long")))
    parents = split.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("known"))
    return every.join(parents, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("known", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NONE)).alias("ends_sha256"))
