"""Threshold sketches: equality, merging, and estimates against exact shares."""

import random

import pytest
from pyspark.sql import functions as F

from tripkit.llm.document_fingerprints import as_text, containment, merge, resemblance, sketch


def runs(text):
    own = text.split()
    return {tuple(own[i:i + 5]) for i in range(len(own) - 4)}


@pytest.mark.parametrize("size", [5, 6, 10, 50, 500, 5000])
def test_estimates_follow_exact_shares(spark, size):
    """Texts inside longer ones, overlapping ones and unrelated ones, against their exact sets of shingles."""
    rnd = random.Random(size)
    text = lambda n: " ".join(f"w{rnd.randrange(10**6)}" for _ in range(n))
    rows, gap = [], " " + text(5) + " "
    for _ in range(400 if size < 500 else 10):
        own, other = text(size), text(2000)
        rows += [(own, other + gap + own), (own, own[:len(own) // 2] + gap + other), (own, other)]
    x, y = sketch(F.col("a")), sketch(F.col("b"))
    df = spark.createDataFrame(rows, "a string, b string").select("a", "b", x.alias("x"), y.alias("y"))
    found = df.select("a", "b", containment(F.col("x"), F.col("y")).alias("c"), resemblance(F.col("x"), F.col("y")).alias("j")).collect()
    known = [(r, runs(r.a), runs(r.b)) for r in found if r.c is not None]
    assert len(known) > len(found) / 8
    assert abs(sum(r.c - len(a & b) / len(a) for r, a, b in known) / len(known)) < 0.04
    assert abs(sum(r.j - len(runs(r.a) & runs(r.b)) / len(runs(r.a) | runs(r.b)) for r in found) / len(found)) < 0.04
    inside = [r.c for r, a, b in known if a <= b]
    assert inside and min(inside) == 1.0


def test_merging_equals_sketching_both_texts(spark):
    rnd = random.Random(7)
    rows = [tuple(" ".join(f"w{rnd.randrange(200)}" for _ in range(rnd.choice([0, 1, 2, 3, 30]))) for _ in "ab") for _ in range(300)]
    df = spark.createDataFrame(rows, "a string, b string")
    one = lambda c: sketch(c, shingle=1)  # single words, so that joining two texts adds no shingle across the seam
    assert df.where(merge(one(F.col("a")), one(F.col("b"))) != one(F.concat_ws(" ", "a", "b"))).count() == 0


def test_odd_texts(spark):
    rows = [(1, None), (2, " \n"), (3, "one"), (4, "\tone "), (5, "one two three four five six"), (6, "one")]
    found = {r.i: r.f for r in spark.createDataFrame(rows, "i int, t string").select("i", as_text(sketch(F.col("t"))).alias("f")).collect()}
    assert found[1] == found[2] == "" and found[3] == found[4] == found[6] and len(found[3]) == 16 and len(found[5]) >= 16
    both = spark.createDataFrame([(None, None)], "a string, b string").select(resemblance(sketch(F.col("a")), sketch(F.col("b")))).first()
    assert both[0] == 1.0
