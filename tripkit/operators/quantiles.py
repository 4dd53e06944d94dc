"""Exact order statistics over distributed columns, without sorting or collecting the rows.

``exact_lower_medians`` finds, per column, the smallest value with at least half of the non-NULL values at or
below it. Each round runs two aggregations over the rows for all columns at once: a quantile sketch narrows
a value range that must hold the wanted rank (its rank error is at most m / accuracy for m values, so a
margin of two error widths on each side is safe), then exact counts below and inside the new range keep the
rank exact. Once a range holds at most ``collect_limit`` distinct values, their (value, count) pairs, not
the rows, come back and the rank is read off. Each round shrinks a range about accuracy / 4 times, so a few
rounds suffice at any size; memory per round is one sketch per column. Only a range that cannot shrink, because
it holds few values for the sketch's accuracy, is read off earlier.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _inside(x: Column, lo, hi) -> Column:
    cond = x.isNotNull()
    if lo is not None:
        cond = cond & (x >= F.lit(lo))
    if hi is not None:
        cond = cond & (x <= F.lit(hi))
    return cond


def _pick(df: DataFrame, x: Column, lo, hi, rank: int):
    """The ``rank``-th smallest value inside [lo, hi], read from per-value counts."""
    seen = 0
    rows = df.where(_inside(x, lo, hi)).groupBy(x.alias("v")).agg(F.count(F.lit(1)).alias("n")).orderBy("v")
    for r in rows.toLocalIterator():
        seen += r["n"]
        if seen >= rank:
            return r["v"]
    return None


def exact_lower_medians(df: DataFrame, columns: Sequence[str], accuracy: int = 10_000,
                        collect_limit: int = 100_000) -> dict[str, float | None]:
    """The lower median of each column as a double (NULLs ignored; None for a column without values)."""
    eps = 1.0 / accuracy
    xs = {c: F.col(f"`{c}`").cast("double") for c in columns}
    counts = df.agg(*[F.count(xs[c]).alias(f"c{i}") for i, c in enumerate(columns)]).first()
    result: dict[str, float | None] = {}
    # column -> (rank of the target among the values in [lo, hi], lo, hi, number of values in [lo, hi])
    state = {}
    for i, c in enumerate(columns):
        n = counts[f"c{i}"]
        if n == 0:
            result[c] = None
        else:
            state[c] = (math.ceil(n / 2), None, None, n)
    while state:
        names = list(state)
        aggs = []
        for i, c in enumerate(names):
            rank, lo, hi, m = state[c]
            v = F.when(_inside(xs[c], lo, hi), xs[c])
            p = rank / m
            aggs += [F.approx_count_distinct(v).alias(f"d{i}"),
                     F.percentile_approx(v, [max(0.0, p - 2 * eps), min(1.0, p + 2 * eps)], accuracy).alias(f"q{i}")]
        sketch = df.agg(*aggs).first()
        narrowing = {}
        for i, c in enumerate(names):
            rank, lo, hi, _ = state[c]
            if sketch[f"d{i}"] <= collect_limit:
                result[c] = _pick(df, xs[c], lo, hi, rank)
                del state[c]
            else:
                narrowing[c] = (sketch[f"q{i}"][0], sketch[f"q{i}"][1])
        if not narrowing:
            continue
        aggs = []
        for i, (c, (new_lo, new_hi)) in enumerate(narrowing.items()):
            _, lo, hi, _ = state[c]
            aggs += [F.count_if(_inside(xs[c], lo, hi) & (xs[c] < F.lit(new_lo))).alias(f"b{i}"),
                     F.count_if(_inside(xs[c], new_lo, new_hi)).alias(f"w{i}")]
        exact = df.agg(*aggs).first()
        for i, (c, (new_lo, new_hi)) in enumerate(narrowing.items()):
            rank, _, _, held = state[c]
            state[c] = (rank - exact[f"b{i}"], new_lo, new_hi, exact[f"w{i}"])
            if exact[f"w{i}"] == held:
                result[c] = _pick(df, xs[c], new_lo, new_hi, rank - exact[f"b{i}"])
                del state[c]
    return result
