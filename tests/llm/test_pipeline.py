"""The corpus pipeline from end to end on small tables with odd rows; all texts are made up for the test."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row int, near string, copies int"


@pytest.fixture()
def run(spark, scratch):
    def run_on(rows):
        spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{scratch}/documents.parquet")
        return corpus_pipeline.run(spark, scratch)
    return run_on


def test_odd_rows_pass_all_stages(run, spark):
    rnd = random.Random(4)
    text = lambda n: " ".join("".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(2, 9))) for _ in range(n)) + "."
    clean = [(k, text(rnd.randint(30, 600)), "en", rnd.choice(["a", "b", None]), 9, 1, "x", 2) for k in range(120)]
    lost = [(None, text(200), None, "a", None, None, None, None) for _ in range(30)]
    copies = [clean[5]] * 20 + [(500 + k, clean[6][1], "en", "b", 9, 1, "x", 2) for k in range(20)]
    empty = [(900, None, None, None, None, None, None, None), (901, "", "en", "a", 0, 1, "x", 2), (902, " \n", "en", "a", 0, 1, "x", 2)]
    pieces = run(clean + lost + copies + empty).collect()
    assert sum(p.length for p in pieces if p.doc_id is None) > 0  # rows without an id are there
    ids = {p.doc_id for p in pieces}
    assert not ids & {900, 901, 902, *range(500, 520)} and ids <= {None, *range(120)} and len(ids) > 60
    by_sequence = {}
    for p in pieces:
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for own in by_sequence.values():
        assert sum(n for _, n in own) <= 1024 and sorted(own)[0][0] == 0


def test_empty_table(run):
    assert run([]).count() == 0
