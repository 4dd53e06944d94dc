"""Targets, apportionment and the words taken against plain loops."""

import random
from collections import Counter, defaultdict

from tripkit.llm.mixing import apportion, mix, mixed_documents


def plain_targets(sizes, share=1.5, most=2):
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    target, free, left = {}, set(names), share * sum(sizes.values())
    while True:
        level = left / max(1e-9, sum(weight[s] for s in free)) if free else 0
        full = {s for s in free if level * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in free}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        free -= full


def documents(seed=1):
    rnd = random.Random(seed)
    rows = []
    for k in range(600):
        source = rnd.choice(["a", "a", "a", "b", "B", "ä", None, "z9", "𝒳"])
        rows.append((k, None if k % 50 == 0 else "w " * rnd.choice([0, 1, 30, 200, 700]), source, "extra"))
    return rows


def test_targets_and_taken_words(spark):
    rows = documents()
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    found = mix(df, shard_words=5000).collect()
    sizes = defaultdict(int)
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    target, taken = plain_targets(sizes), defaultdict(int)
    assert len(found) == len(rows)
    for r in found:
        assert 0 <= r.taken <= 2 * r.size and abs(r.target - target[r.source]) < 1e-6 * target[r.source] + 1e-6
        assert r.source_size == sizes[r.source]
        taken[r.source] += r.taken
    for source, words in target.items():
        assert abs(taken[source] - words) <= 16 * 4 + 0.01 * words
    assert {r.doc_id: r.taken for r in found} == {r.doc_id: r.taken for r in mix(df.repartition(7), shard_words=5000).collect()}


def test_apportionment_equals_highest_quotients(spark):
    rnd = random.Random(4)
    for seats in (1, 7, 100, 2311):
        shares = {k: rnd.choice([0, 1, 3, rnd.random() * 50, 5000]) for k in range(25)}
        order = sorted(((-s / (2 * k + 1), u) for u, s in shares.items() if s for k in range(seats)))[:seats]
        df = spark.createDataFrame([(0, u, float(s), seats) for u, s in shares.items()], "g int, u int, s double, n long")
        assert {r.u: r.quota for r in apportion(df, ["g"], ["u"], "s", "n").collect() if r.quota} == dict(Counter(u for _, u in order))


def test_mixed_documents_repeat_or_leave_out_rows(spark):
    df = spark.createDataFrame(documents(2), "doc_id long, text string, source string, size string")
    copies = {r.doc_id: r.copies for r in mix(df).collect() if r.copies}
    out = mixed_documents(df)
    assert out.columns == df.columns and dict(Counter(r.doc_id for r in out.collect())) == copies


def test_empty_tables(spark):
    assert mix(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
    blank = mix(spark.createDataFrame([(1, None, None), (2, " ", "a")], "doc_id long, text string, source string")).collect()
    assert {(r.taken, r.target) for r in blank} == {(0, 0.0)}


def test_rows_without_an_id_are_taken_as_planned(spark):
    rows = [(k if k % 2 else None, "ab"[k % 3 == 0], "w " * 20, k) for k in range(3000)] + [(1, "a", "w " * 20, 5)] * 50
    df = spark.createDataFrame(rows, "doc_id long, source string, text string, copies int")
    planned = mix(df).agg({"copies": "sum"}).first()[0]
    mixed = mixed_documents(df)
    assert mixed.columns == df.columns and abs(mixed.count() - planned) <= 0.02 * planned and abs(planned - 1.5 * len(rows)) <= 0.02 * planned
