"""Quality measurements against plain Python, and policies and ablations against the ledger's own rows."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tripkit.llm.quality_rules import POLICIES, RULES, ablations, decisive_rule, keep_good, ledger, mask, passes, run_quality_rules

WORD = re.compile("[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    own = WORD.findall(text)
    runs = Counter(tuple(own[k:k + 8]) for k in range(len(own) - 7))
    covered = {j for k in range(len(own) - 7) if runs[tuple(own[k:k + 8])] > 1 for j in range(k, k + 8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(own), sum(map(len, own)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measurements_equal_plain_version(spark):
    rnd = random.Random(2)
    pieces = ["a", "b", "né", "𝒳y", "\n", "\n\n", "\t", " ", "|", "c#", " ", "\x0b", "!!"]
    texts = [None, "", " \n\t", "one", "x " * 7, "x " * 8, "x " * 9, "l\nl\n \nl", "a b c d e f g h i a b c d e f g h"]
    texts += [rnd.choice([" ", "\n", ""]).join(rnd.choice(pieces[:rnd.randint(2, 13)]) for _ in range(rnd.randint(1, 80))) for _ in range(80)]
    texts += [" ".join(f"w{k}" for k in range(5000)) + " " + " ".join(f"w{k}" for k in range(20, 60))]
    df = spark.createDataFrame([(k, t, 7) for k, t in enumerate(texts)], "doc_id long, text string, m int")
    rows = ledger(df).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {r.doc_id: tuple(r.m[n] for n in names) for r in rows} == {k: plain(t) for k, t in enumerate(texts)}
    kept = {r.doc_id for r in rows if not r.failures & mask("standard")}
    good = keep_good(df)
    assert good.columns == df.columns and {r.doc_id for r in good.collect()} == kept


def test_policies_are_answered_from_the_stored_ledger(spark, sf0001):
    found = run_quality_rules(spark, sf0001)
    assert "text" not in found.columns and found.count() == spark.read.parquet(f"{sf0001}/documents.parquet").count()
    rows = found.collect()
    for r in rows:
        failed = [name for k, name in enumerate(RULES) if r.failures >> k & 1]
        assert r.kept == (not set(failed) & set(POLICIES["standard"])) and r.kept_strictly == (not failed)
    alone = {r.rule: r.failed_alone for r in ablations(found, "standard").collect()}
    assert alone == {name: sum(r.decisive_rule == name for r in rows) for name in POLICIES["standard"]}
    assert spark.range(1).select(decisive_rule(F.lit(3), "standard")).first()[0] is None


def test_further_rules(spark):
    texts = {"long_words": "x" * 40 + " " + "y" * 40, "short_words": "a b c", "numbers": "12345 a678", "cut_off_lines": "read on...\nmore \u2026 \nend", "list_lines": "- a\n * b\n\u2022 c", None: "plain words here"}
    rows = ledger(spark.createDataFrame(list(texts.items()), "doc_id string, text string")).collect()
    more = list(RULES)[5:]
    assert {r.doc_id: [n for k, n in enumerate(RULES) if r.failures >> k & 1 and n in more and n != "short_words" or n == r.doc_id] for r in rows} == {
        name: [name] if name else [] for name in texts}


def test_ablations_count_what_each_rule_adds(spark):
    rows = [(k, k % 32) for k in range(100)]
    found = {r.rule: (r.failed, r.failed_alone) for r in ablations(spark.createDataFrame(rows, "doc_id long, failures int"), "standard").collect()}
    for k, name in enumerate(RULES):
        if name in POLICIES["standard"]:
            assert found[name] == (sum(f >> k & 1 for _, f in rows), sum(f == 1 << k for _, f in rows))


def test_empty_table_and_policy(spark):
    empty = ledger(spark.createDataFrame([], "doc_id long, text string"))
    assert empty.where(passes(F.col("failures"), "basic")).count() == 0
