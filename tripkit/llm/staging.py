"""Lineage cuts: write a table once into the session's shared folder and go on from the written copy."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from tripkit.session import run_folder


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under ``spark.checkpoint.dir`` and read back.

    The table is computed once, survives lost executors and serves any number of readers. The folder stays
    until whoever owns the shared folder clears it, because lazily evaluated results still read from it.
    """
    path = run_folder(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterator[pd.DataFrame], column: str = "text", limit: int = 1 << 20) -> Iterator[pd.DataFrame]:
    """Split Arrow batches so that each part holds about ``limit`` characters (one longer text stays whole)."""
    for batch in batches:
        sizes = batch[column].str.len().fillna(0).astype("int64").cumsum() // limit
        for _, part in batch.groupby(sizes.to_numpy(), sort=False):
            yield part
