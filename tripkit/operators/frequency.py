"""The most frequent values of a column, from summaries of fixed size that can be stored and merged.

A summary counts up to ``tracked`` values and lets rare ones go when it is full. Its memory doesn't depend on how many
values there are. Counts are exact until it is full; after that they are too high by at most 3.5 / ``tracked`` of the
rows. Summaries of single months can be written once and merged into any longer time without reading the rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRACKED = 100_000


def summarized(df: DataFrame, value: str, *by: str, tracked: int = TRACKED) -> DataFrame:
    """One ``summary`` of column ``value`` (a number, date or string; NULL counts as a value) for each group of ``by``."""
    return df.groupBy(*by).agg(F.expr(f"approx_top_k_accumulate(`{value}`, {int(tracked)})").alias("summary"))


def merged(summaries: DataFrame, *by: str, tracked: int = TRACKED) -> DataFrame:
    """One ``summary`` for each group of ``by``, as if made from all rows behind the summaries of the group."""
    return summaries.groupBy(*by).agg(F.expr(f"approx_top_k_combine(summary, {int(tracked)})").alias("summary"))


def most_frequent(summaries: DataFrame, *by: str, k: int) -> DataFrame:
    """(``by``, value, n): the ``k`` most frequent values of each summary; of equal counts at the end, any."""
    found = summaries.select(*by, F.explode(F.expr(f"approx_top_k_estimate(summary, {int(k)})")).alias("top"))
    return found.select(*by, F.col("top.item").alias("value"), F.col("top.count").alias("n"))
