"""Quality rules kept as a ledger: every rule is evaluated once, and policies are bit masks over the outcome.

A document's ledger entry holds its measurements and one failure bit for each rule. Applying another policy
version, or asking what dropping a rule would change, needs no second look at any text.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.staging import staged
from tripkit.llm.text import let, run_hashes, words

REPEAT_WINDOW = 8

# Rule names in bit order, each with its failure test over the measurements.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m["n_words"] < 20,
    "repeated_words": lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"],
    "symbols": lambda m: 100 * m["n_symbols"] > 35 * m["n_words"],
    "repeated_lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
    "shouting": lambda m: 2 * m["n_exclamations"] > m["n_words"],
    "long_words": lambda m: m["word_chars"] > 15 * m["n_words"],
    "short_words": lambda m: m["word_chars"] < 2 * m["n_words"],
    "numbers": lambda m: 2 * m["n_digits"] > m["word_chars"],
    "cut_off_lines": lambda m: 10 * m["n_cut_lines"] > 3 * m["n_lines"],
    "list_lines": lambda m: 10 * m["n_list_lines"] > 9 * m["n_lines"],
}

# Policy versions: the rules whose failure rejects a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "basic": ("few_words", "repeated_words"),
    "standard": ("few_words", "repeated_words", "symbols", "repeated_lines", "shouting"),
    "strict": tuple(RULES),
}


def _covered(hashes: Column) -> Column:
    """How many words lie in a window whose hash occurs at least twice."""
    ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twice = let(ranked, lambda s: F.filter(s, lambda x, k: F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False))
                                           | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))))
    at = F.sort_array(F.transform(twice, lambda x: x["i"]))
    steps = let(at, lambda p: F.transform(p, lambda x, k: F.least(F.lit(REPEAT_WINDOW), F.coalesce(F.get(p, k + 1) - x, F.lit(REPEAT_WINDOW)))))
    return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)


def measurements(text: Column) -> Column:
    """What the rules look at, as one struct of counts; all are 0 for a null text."""
    text = F.coalesce(text.cast("string"), F.lit(""))

    def of_words(own: Column) -> Column:
        repeated = let(run_hashes(own, REPEAT_WINDOW), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), _covered(h)).otherwise(F.lit(0).cast("long")))
        return F.struct(F.size(own).cast("long").alias("n_words"), F.length(F.array_join(own, "")).cast("long").alias("word_chars"),
                        repeated.alias("n_repeat_words"))

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_lines = let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                                                F.size(F.filter(x, lambda line: line.rlike(r"(?:\.\.\.|\u2026)\s*\z"))).cast("long").alias("n_cut_lines"),
                                                F.size(F.filter(x, lambda line: line.rlike(r"\A\s*[-*\u2022]\s"))).cast("long").alias("n_list_lines")))
    return let(F.struct(let(words(text), of_words).alias("w"), of_lines.alias("l")), lambda m: F.struct(
        m["w"]["n_words"].alias("n_words"), m["w"]["word_chars"].alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        m["l"]["n_dup_lines"].alias("n_dup_lines"), m["w"]["n_repeat_words"].alias("n_repeat_words"),
        m["l"]["n_lines"].alias("n_lines"), F.regexp_count(text, F.lit("!")).cast("long").alias("n_exclamations"),
        F.regexp_count(text, F.lit("[0-9]")).cast("long").alias("n_digits"), m["l"]["n_cut_lines"].alias("n_cut_lines"), m["l"]["n_list_lines"].alias("n_list_lines")))


def _failures(m: Column) -> Column:
    bits = [F.when(failed(m), F.lit(1 << k)).otherwise(F.lit(0)) for k, failed in enumerate(RULES.values())]
    return reduce(Column.bitwiseOR, bits)


def mask(policy: str) -> int:
    """The failure bits that reject a document under a policy version."""
    names = list(RULES)
    return sum(1 << names.index(name) for name in POLICIES[policy])


def ledger(docs: DataFrame) -> DataFrame:
    """(doc_id, m, failures) for every row: the measurements and a bit for each failed rule.

    Null and empty texts measure 0 and fail only ``few_words``. Rows are judged one by one, so repeated rows and
    missing ids come back as they are, other columns are ignored and an empty table gives an empty ledger.
    """
    measured = docs.select("doc_id", measurements(F.col("text")).alias("m"))
    return measured.withColumn("failures", _failures(F.col("m")))


def passes(failures: Column, policy: str) -> Column:
    """Whether a document with these failure bits is kept under a policy version."""
    return failures.bitwiseAND(F.lit(mask(policy))) == 0


def decisive_rule(failures: Column, policy: str) -> Column:
    """The rule without which a policy would keep a document that it rejects; NULL if there is none or more than one."""
    failed, names = failures.bitwiseAND(F.lit(mask(policy))), list(RULES)
    return reduce(lambda found, name: found.when(failed == 1 << names.index(name), name), POLICIES[policy], F.when(F.lit(False), ""))


def ablations(entries: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that no other rule of the policy rejects.

    The ledger is first counted by failure pattern, so only one row for each pattern is left to expand.
    """
    patterns = entries.groupBy(F.col("failures").bitwiseAND(F.lit(mask(policy))).alias("failures")).agg(F.count("*").alias("n"))
    names = list(RULES)
    rules = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << names.index(name)).alias("bit")) for name in POLICIES[policy]]))
    each = patterns.select("failures", "n", rules.alias("r")).select("failures", "n", "r.*")
    hit = F.col("failures").bitwiseAND(F.col("bit")) != 0
    return each.groupBy("rule").agg(F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("failed"),
                                    F.sum(F.when(F.col("failures") == F.col("bit"), F.col("n")).otherwise(0)).alias("failed_alone"))


def keep_good(docs: DataFrame, policy: str = "standard") -> DataFrame:
    """The rows of ``docs``, unchanged, that a policy keeps."""
    return docs.where(let(measurements(F.col("text")), lambda m: passes(_failures(m), policy)))


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and verdicts of the landed documents.

    The ledger is stored once; the verdicts of every policy, and what each rule alone decides, are read from it.
    """
    entries = staged(ledger(spark.read.parquet(f"{folder}/documents.parquet")), "quality-ledger")
    failures = F.col("failures")
    return entries.select("doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
                          (~passes(failures, "basic")).alias("base_failed"), passes(failures, "standard").alias("kept"), "failures",
                          passes(failures, "strict").alias("kept_strictly"), decisive_rule(failures, "standard").alias("decisive_rule"))
