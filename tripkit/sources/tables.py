"""Raw tables as landed in a folder: one Parquet dataset per table, ``{folder}/{name}.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a landed table; its schema comes from the Parquet footers."""
    return spark.read.parquet(table_path(folder, name))
