"""Column expressions over words: runs of characters other than the space and the controls from tab to return."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of ``text`` in order; none for a null or blank text."""
    bare = F.btrim(text, F.lit(SPACES))
    return F.when(F.coalesce(F.length(bare), F.lit(0)) == 0, F.array().cast("array<string>")).otherwise(
        F.split(bare, r"[\x20\x09-\x0D]+"))


def word_count(text: Column) -> Column:
    """The number of words of ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def run_hashes(own: Column, length: int) -> Column:
    """A 64-bit hash of every run of ``length`` consecutive words in the array ``own``."""
    return F.when(F.size(own) >= length, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(own) - length + 1, F.lit(1))), lambda i: F.xxhash64(F.slice(own, i, length)))
    ).otherwise(F.array().cast("array<long>"))
