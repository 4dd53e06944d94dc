"""Exact duplicate rows: counting copies and dropping repeats.

Rows are equal when every column is equal, NULL equal to NULL. Grouping by all columns does exactly that, and
the partial aggregation before the shuffle collapses copies inside each task, so even a row repeated a
billion times travels as a few partial counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _cols(df: DataFrame, columns: Sequence[str] | None) -> list:
    return [F.col(f"`{c}`") for c in (columns if columns is not None else df.columns)]


def count_copies(df: DataFrame, count_column: str = "n_copies") -> DataFrame:
    """One row per different input row, its columns unchanged, plus the number of copies."""
    return df.groupBy(*_cols(df, None)).agg(F.count(F.lit(1)).alias(count_column))


def row_digest(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """A 128-bit key of a row's values: two independently seeded 64-bit xxHash values over the columns and a
    mask of which columns are NULL (the hash alone skips NULLs, so the mask keeps NULL positions apart).
    -0.0 is folded into 0.0, as Spark's grouping compares them.

    Equal rows always get equal keys; different rows collide with probability about n^2 / 2^129 for n
    distinct rows (below 1e-18 at ten billion rows), so grouping by the key instead of the row moves
    16 bytes per row through the shuffle whatever the row's width. Runs in generated code.
    """
    names = list(columns if columns is not None else df.columns)
    values, mask = [], F.lit(0).cast("long")
    for i, name in enumerate(names):
        c = F.col(f"`{name}`")
        if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
            c = F.when(c == 0, F.lit(0.0)).otherwise(c)
        values.append(c)
        mask = mask + F.when(c.isNull(), F.lit(1 << (i % 63))).otherwise(F.lit(0)).cast("long")
    if len(names) > 63:
        mask = F.struct(mask, F.xxhash64(*[F.col(f"`{n}`").isNull() for n in names]))
    return F.struct(F.xxhash64(F.lit(1), mask, *values).alias("h1"),
                    F.xxhash64(F.lit(2), mask, *values).alias("h2"))


def repeat_stats(df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per group: ``n_rows``, ``n_distinct`` different rows and ``n_repeated = n_rows - n_distinct``.

    Only a 16-byte key of each row (``row_digest``) travels: copies are counted per (group, key),
    partially in each task, and then summed per group.
    """
    keyed = df.select(*[F.col(f"`{g}`") for g in group], row_digest(df).alias("__row"))
    copies = keyed.groupBy(*group, "__row").agg(F.count(F.lit(1)).alias("__copies"))
    return (copies.groupBy(*group)
                  .agg(F.sum("__copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
                  .withColumn("n_repeated", F.col("n_rows") - F.col("n_distinct")))


def expand_copies(df: DataFrame, count_column: str, block: int = 4096) -> DataFrame:
    """As many copies of each row as ``count_column`` says, without that column; the reverse of ``count_copies``.

    Copies are made in blocks, so that no row ever holds a list of all its copies.
    """
    n = F.col(count_column)
    blocks = df.where(n > 0).withColumn("__start", F.explode(F.sequence(F.lit(0).cast("bigint"), n - 1, F.lit(block).cast("bigint"))))
    size = F.least(F.lit(block).cast("bigint"), n - F.col("__start"))
    return blocks.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("bigint"), size))).drop(count_column, "__start", "__copy")
