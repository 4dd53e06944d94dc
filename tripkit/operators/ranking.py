"""Sorting, limits and top-k with a total order.

Ties are broken explicitly so a top-k answer is the same on every run and layout. A global top-k is planned as
``TakeOrderedAndProject``: each task keeps only its k best rows, so nothing but k rows per task is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int = 1) -> DataFrame:
    """The first ``k`` rows under ``order`` (give a total order, e.g. ending in a unique column)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_column: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered from 1 in ``rank_column``.

    Run it on aggregated rows: the window shuffles by the group keys.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_column, F.row_number().over(w)).where(F.col(rank_column) <= k)
