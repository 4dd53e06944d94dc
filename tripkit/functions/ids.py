"""Expressions on location ids, categories and the zone lookup key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A location id written as text: a whole number, optionally with a trailing ".0" (as CSV exports write it).
LOCATION_TEXT_PATTERN = r"^[+-]?[0-9]+(\.0)?\z"
# A lookup id: a base-10 integer once surrounding spaces are trimmed.
LOOKUP_ID_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_location_id(text: str | Column) -> Column:
    """Location id text ('132' or '132.0') as a bigint; any other text gives NULL."""
    t = _col(text)
    return F.when(t.rlike(LOCATION_TEXT_PATTERN),
                  F.regexp_replace(t, r"\.0$", "").try_cast("bigint"))


def lookup_id(text: str | Column) -> Column:
    """The zone lookup key: the trimmed LocationID text when it is a base-10 integer, else NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(LOOKUP_ID_PATTERN), t.try_cast("bigint"))


def category_text(value: str | Column) -> Column:
    """A numeric id as category text: 132 and 132.0 both give '132'; NULL stays NULL."""
    return _col(value).cast("bigint").cast("string")


def location_parity(value: str | Column) -> Column:
    """'even' for ids divisible by 2 (0 included), 'odd' for other ids (negatives too), NULL for NULL."""
    v = _col(value)
    return F.when(v % 2 == 0, F.lit("even")).when(v.isNotNull(), F.lit("odd"))
