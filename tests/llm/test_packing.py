"""Packed pieces put back together, padding, and neighbours by BM25."""

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from tripkit.llm import lexical_index
from tripkit.llm.packing import Index, fill_windows, pack_documents, seed_windows


def test_every_id_lies_in_one_piece_without_padding(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rnd = random.Random(8)
    rows = [(k, None if k % 40 == 0 else " ".join(rnd.choice("red green blue one two three".split()) for _ in range(rnd.choice([0, 3, 50, 400])))) for k in range(200)]
    rows += [(900, "same text"), (900, "same text")]
    df = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, near int, ids string").repartition(3)
    pieces, library = pack_documents(df, path, length=128).collect(), Tokenizer.from_file(path)
    expected = Counter((i, (*library.encode(t or "", add_special_tokens=False).ids, 0)) for i, t in rows)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4")
        assert len(ids) == p.length > 0
        by_doc[p.doc_id].append((p.start, tuple(ids.tolist())))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for (doc, ids), times in expected.items():
        got = sorted(by_doc[doc])
        assert sum(len(i) for _, i in got) == times * len(ids)
        assert all(ids[s:s + len(i)] == i for s, i in got)
    for own in by_sequence.values():
        at = 0
        for offset, n in sorted(own):
            assert offset == at
            at += n
        assert at <= 128 and at & (at - 1) == 0
    assert pack_documents(df.limit(0), path).count() == 0


def test_scores_equal_the_formula_and_neighbours_come_first():
    rnd = random.Random(9)
    texts = [np.array([rnd.randrange(30) + 40 * (k % 2) for _ in range(rnd.randint(5, 60))], np.uint32) for k in range(40)]
    mean, df = sum(map(len, texts)) / 40, Counter(t for x in texts for t in {*x.tolist()})
    scores = Index(texts).scores(texts[3])
    for k, text in enumerate(texts):
        tf, total = Counter(text.tolist()), 0.0
        for t in {*texts[3].tolist()}:
            idf = max(0.0, math.log((40 - df[t] + 0.5) / (df[t] + 0.5)))
            total += idf * tf[t] * 2.2 / (tf[t] + 1.2 * (0.25 + 0.75 * len(text) / mean))
        assert abs(scores[k] - total) < 1e-9
    windows = list(fill_windows(texts, 64, [], 64))
    assert sorted((d, i) for w in windows for d, a, b in w for i in range(a, b)) == [(d, i) for d, t in enumerate(texts) for i in range(len(t))]
    assert all(sum(b - a for _, a, b in w) == 64 for w in windows[:-1])
    mixed = sum(len({d % 2 for d, _, _ in w}) > 1 for w in windows)
    assert mixed <= 2


def remainders(spark, n, seed):
    rnd = np.random.default_rng(seed)
    words = np.minimum(rnd.zipf(1.3, (n, 60)), 3000) + (np.arange(n) % 7)[:, None] * 5  # seven kinds of texts, some words in all
    rows = [(k, k, int(size), own[:size].astype("<u4").tobytes()) for k, (own, size) in enumerate(zip(words, rnd.integers(1, 60, n)))]
    return spark.createDataFrame(rows, "row long, doc_id long, length long, ids binary").repartition(5), {r[0]: np.frombuffer(r[3], "<u4") for r in rows}


@pytest.mark.parametrize("n", [700, 3000])
def test_whole_corpus_search_finds_the_best_neighbours(spark, n):
    table, texts = remainders(spark, n, n)
    full, found = Index([texts[k] for k in range(n)]), {}
    for r in lexical_index.nearest(table, table.where("row % 100 = 0"), best=10).collect():
        found.setdefault(r.query, {})[r.row] = r.score
    assert sorted(found) == list(range(0, n, 100))
    recall = []
    for query, near in found.items():
        scores = full.scores(texts[query])
        assert all(abs(scores[row] - score) < 1e-6 for row, score in near.items())
        recall.append(sum(score >= np.sort(scores)[-10] - 1e-9 for score in near.values()) / 10)
    assert np.mean(recall) >= 0.999


def test_a_task_gives_each_query_its_best_texts_once_however_many_shards_it_reads(monkeypatch):
    monkeypatch.setattr(lexical_index, "TEXTS", 50)
    rnd = np.random.default_rng(5)
    texts = [np.minimum(rnd.zipf(1.3, rnd.integers(5, 60)), 900).astype("<u4") for _ in range(600)]
    texts[100:300] = [texts[100]] * 200  # copies score the same
    table = pd.DataFrame({"row": range(600), "ids": [t.tobytes() for t in texts]})
    shards, blocks = (pd.concat(make(iter([part]))) for make, part in ((lexical_index._shards, table), (lexical_index._blocks, table[::40])))
    full, held = Index(texts), np.bincount(np.concatenate([np.unique(t) for t in texts]))
    idf = np.maximum(0, np.log((600 - held + 0.5) / (held + 0.5)))
    search = lexical_index._search(idf, np.flatnonzero((idf > 0) & (held > 40)), np.mean([len(t) for t in texts]), 10)
    found = pd.concat(search(iter([shards.merge(blocks, how="cross")])))
    assert len(shards) == 12 and found.groupby("query").size().to_dict() == {k: 10 for k in range(0, 600, 40)}
    for query, own in found.groupby("query"):
        scores = full.scores(texts[query])
        assert np.allclose(scores[own["row"]], own["score"], atol=1e-6)
        assert np.allclose(np.sort(own["score"]), np.sort(scores)[-10:], atol=1e-6)


def test_seed_windows_are_full_and_use_each_text_once(spark):
    table, texts = remainders(spark, 2000, 4)
    rows = seed_windows(table, 128).collect()
    assert len({r.row for r in rows}) == len(rows)
    own = defaultdict(list)
    for r in rows:
        own[r.seed].append((r.offset_in, r.taken, r.row))
    assert len(own) > 10
    for seed, window in own.items():
        at = 0
        for offset, taken, row in sorted(window):
            assert offset == at and taken <= len(texts[row])
            at += taken
        assert at == 128 and min(window)[2] == seed
