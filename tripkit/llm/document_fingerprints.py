"""Threshold sketches of documents: every shingle hash below a fixed fraction of the hash range.

All documents keep the same part of the hash range, so the sketch of a union is the union of sketches, and the
share of one sketch found in another estimates containment however unequal the documents are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripkit.llm.text import let, run_hashes, words


FRACTION = 0.25  # of the hash range that every sketch keeps


def _kept(hashes: Column, fraction: float) -> Column:
    """The hashes in the lowest ``fraction`` of the range, or the smallest one alone where there is none."""
    limit = F.lit(-(1 << 63) + int(fraction * (1 << 64)))
    low = F.filter(hashes, lambda x: x < limit)
    return F.sort_array(F.array_distinct(F.when((F.size(low) == 0) & (F.size(hashes) > 0), F.array(F.array_min(hashes))).otherwise(low)))


def sketch(text: Column, shingle: int = 5, fraction: float = FRACTION) -> Column:
    """The sorted, distinct XXH64 hashes of ``text``'s word shingles in the lowest ``fraction`` of the range.

    A short text may have none there; its smallest hash then stands for it, so any text with a word has a sketch. A
    text with fewer words than a shingle is hashed whole; a null or blank text has an empty sketch. Equal word
    sequences have equal sketches.
    """
    own = let(words(text.cast("string")), lambda w: F.when(F.size(w) >= shingle, run_hashes(w, shingle)).when(
        F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(F.array().cast("array<long>")))
    return let(own, lambda h: _kept(h, fraction))


def merge(a: Column, b: Column, fraction: float = FRACTION) -> Column:
    """The sketch of all shingles of two texts, from their sketches."""
    return let(F.array_union(a, b), lambda h: _kept(h, fraction))


def resemblance(a: Column, b: Column, fraction: float = FRACTION) -> Column:
    """Estimated share of all shingles of two texts that both have, from 0 to 1; 1 for two blank texts."""
    return let(merge(a, b, fraction), lambda both: F.when(
        F.size(both) > 0, F.size(F.array_intersect(F.array_intersect(both, a), b)) / F.size(both)).otherwise(F.lit(1.0)))


def containment(a: Column, b: Column, fraction: float = FRACTION) -> Column:
    """Estimated share of the first text's shingles that the second has, from 0 to 1; 1 for a blank first text.

    Only hashes in the common range count. Where the first text has none there, nothing is known, and it is NULL.
    """
    limit = F.lit(-(1 << 63) + int(fraction * (1 << 64)))
    return let(F.filter(a, lambda x: x < limit), lambda own: F.when(F.size(a) == 0, F.lit(1.0)).when(
        F.size(own) > 0, F.size(F.array_intersect(own, b)) / F.size(own)))


def as_text(own: Column) -> Column:
    """A sketch as lowercase hex, 16 digits for each hash."""
    return F.array_join(F.transform(own, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")
