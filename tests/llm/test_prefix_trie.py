"""The conversation trie against one built turn by turn in plain Python; all chat turns are made up for the tests."""

import hashlib
import random

import pytest

from tripkit.llm.prefix_trie import conversation_turns, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, path string"


def plain_trie(said):
    """Nodes from {conv_id: [(role, text), ...]}, as the columns of ``prefix_trie``."""
    members = {}
    for conv, turns in said.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    out = []
    for node, convs in members.items():
        below = [m for m in members if m[:len(node)] == node]
        leaf = lambda m: not any(len(o) == len(m) + 1 and o[:len(m)] == m for o in members)
        ends = ",".join(str(c) for c in sorted(convs) if len(said[c]) == len(node))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                    sum(len(m) == len(node) + 1 for m in below), sum(map(leaf, below)),
                    sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def trie(spark, said, slice_size):
    rows = [(c, k, r, t, "x") for c, turns in said.items() for k, (r, t) in enumerate(turns)]
    own = conversation_turns(spark.createDataFrame(random.Random(1).sample(rows, len(rows)), SCHEMA))
    empty = spark.createDataFrame([(c, []) for c, turns in said.items() if not turns], own.schema)
    return sorted((tuple(r) for r in prefix_trie(own.unionByName(empty), slice_size).collect()), key=str)


@pytest.mark.parametrize("slice_size", [4, 20, 10000])
def test_matches_plain_trie(spark, slice_size):
    draw = random.Random(slice_size)
    said = {c: [(draw.choice("ua"), draw.choice(["hi", "é", ""])) for _ in range(draw.randint(0, 5))] for c in range(60)}
    said |= {c: said[7] for c in range(1000, 3100, 7)}
    assert trie(spark, said, slice_size) == plain_trie(said)


def test_shared_start_and_nested_conversations(spark):
    start = [("user", f"turn {k}") for k in range(30)]
    said = {k: start[:k] for k in range(5, 31, 5)} | {100: start + [("user", "more")], 101: start[:12] + [("assistant", "x" * 5000)]}
    for slice_size in (10, 40, 1000):
        assert trie(spark, said, slice_size) == plain_trie(said)


def test_odd_rows(spark):
    rows = [(1, None, None, None, None), (1, 0, "user", "b", None), (1, 0, "user", "b", None), (None, 0, "user", "b", None), (2, 5, "", "", None)]
    found = {(r.conv_id, r.depth): r for r in prefix_trie(conversation_turns(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert sorted(found) == [(1, 0), (1, 1), (1, 2), (1, 3)]
    assert [found[1, d].n_convs for d in range(4)] == [2, 2, 1, 1]


def test_empty(spark):
    assert prefix_trie(conversation_turns(spark.createDataFrame([], SCHEMA))).collect() == []
