"""SimHash fingerprints, links and groups against plain loops."""

import random
import re

import numpy as np
import xxhash

from tripkit.llm.components import components
from tripkit.llm.simhash import keep_first_of_each_group, near_duplicates, near_links, tile_links


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(nodes, linked):
    lowest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and lowest[b] < lowest[a]:
                    lowest[a], changed = lowest[b], True
    return lowest


def test_equals_plain_version(spark):
    rnd = random.Random(3)
    long = " ".join(rnd.choice("alpha Beta GAMMA délta Ü x1 x2 x3".split()) for _ in range(900))
    rows = [(1, None), (2, ""), (3, "one two"), (4, "One TWO"), (5, long), (6, long + " end"), (7, "begin " + long), (8, long)]
    rows += [(20 + k, " ".join(rnd.choice("abcdef") for _ in range(rnd.randint(1, 9)))) for k in range(60)]
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, bits int")
    found = {r.doc_id: (r.bits % 2**64, r.component_id) for r in near_duplicates(df).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows}
    assert {i: b for i, (b, _) in found.items()} == prints
    groups = plain_groups(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {i: c for i, (_, c) in found.items()} == groups
    assert sorted(r.doc_id for r in keep_first_of_each_group(df).collect()) == sorted({*groups.values()})


def test_tiles_and_parts_lose_no_link(spark):
    rnd = np.random.default_rng(1)
    base = rnd.integers(0, 2**63, 30, dtype=np.uint64)
    near = (base[:, None] ^ (np.uint64(1) << rnd.integers(0, 63, (30, 8)).astype(np.uint64))).ravel()
    bits = np.unique(np.concatenate((base, near)))
    expected = plain_groups([int(b) for b in bits], lambda a, b: (a ^ b).bit_count() <= 2)
    u, v = tile_links(bits, None, 2, tile=7)
    pairs = {(int(a), int(b)) for a, b in zip(u, v)}
    assert plain_groups([int(b) for b in bits], lambda a, b: (a, b) in pairs or (b, a) in pairs) == expected
    links = near_links(spark.createDataFrame([(int(b),) for b in bits], "bits long"), 2, share=2)
    lowest = {r.node: r.component for r in components(links).collect()}
    assert {b: lowest.get(b, b) for b in expected} == expected


def test_long_chain_is_one_component(spark):
    chain = spark.createDataFrame([(k, k + 1) for k in range(200)] + [(500, 500), (301, 300)], "u long, v long")
    found = {r.node: r.component for r in components(chain).collect()}
    assert found == {**{k: 0 for k in range(1, 201)}, 301: 300}


def test_one_row_of_each_group_stays(spark):
    rows = [(None, "alone without an id"), (None, "two copies without ids"), (None, "two copies without ids"), (2**60 + 1, "named and unnamed copy"),
            (None, "named and unnamed copy"), (7, "a repeated row"), (7, "a repeated row"), (8, "a repeated row"), (7, "other text under that id")]
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, row string").repartition(3)
    kept = keep_first_of_each_group(df)
    assert kept.columns == df.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted({(i, t) for i, t in rows if (i, t) not in (
        (None, "named and unnamed copy"), (8, "a repeated row"))}, key=str)


def test_empty_table(spark):
    assert keep_first_of_each_group(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
