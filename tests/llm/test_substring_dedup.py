"""Repeated passages against a brute-force search over every run of words."""

import hashlib
import random
import re

from tripkit.llm.substring_dedup import remove_repeated_passages

WORD = re.compile("[^\x20\x09-\x0D]+")


def brute(rows, window):
    words = {i: WORD.findall(t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k:k + window]), i)
    out = {}
    for i, own in words.items():
        gone = set()
        for k in range(len(own) - window + 1):
            if first[tuple(own[k:k + window])] < i:
                gone.update(range(k, k + window))
        kept = " ".join(w for k, w in enumerate(own) if k not in gone)
        out[i] = (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def result(df):
    return {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in df.collect()}


def test_equals_brute_force(spark):
    rnd = random.Random(5)
    vocabulary = ["a", "the", "né", "日本", "w1", "w2", "w3", "x y"]
    text = lambda n: " ".join(rnd.choice(vocabulary) for _ in range(n))
    shared = [text(n) for n in (7, 8, 9, 15, 40)]
    rows = [(9, None), (3, ""), (4, " \t\n"), (5, "short text")]
    for i in range(10, 90):
        parts = [text(rnd.randint(0, 30)), rnd.choice(shared), text(rnd.randint(0, 12)), rnd.choice(shared)]
        rows.append((i, rnd.choice([" ", "\n", " \t "]).join(parts)))
    rows += [(200, rows[10][1]), (1, rows[20][1]), (201, rows[20][1] + " tail"), (202, text(3000))]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, seed string, run int")
    for window in (8, 9):
        assert result(remove_repeated_passages(df.repartition(5), window)) == brute(rows, window)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
