"""Catalog tables that are replaced without a gap.

Each version of a table is written to a folder of its own. The table's name is a view of the newest complete version,
and replacing a view is one step, so readers find the old rows or the new ones, never none or a part.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

KEPT = 2  # versions that stay in the catalog: the newest, and the one that running queries may still read


def _versions(spark: SparkSession, table: str) -> list[str]:
    database, _, name = table.rpartition(".")
    found = spark.catalog.listTables(database or None, f"{name}__v*")
    return sorted(f"{database}.{t.name}" if database else t.name for t in found if not t.isTemporary)


def publish_version(spark: SparkSession, writer: DataFrameWriter, table: str, path: str) -> DataFrame:
    """Write a new version of ``table`` below ``path``, then let the name point to it; return the table.

    A write that fails leaves the table as it was. Files of earlier versions stay where they are until whoever owns
    ``path`` removes them. A plain table of that name gives way to the view once the new version is complete.
    """
    version = f"v{time.time_ns():020d}"
    stored = f"{table}__{version}"
    writer.mode("errorifexists").format("parquet").option("path", f"{path}/{version}").saveAsTable(stored)
    if spark.catalog.tableExists(table) and spark.catalog.getTable(table).tableType != "VIEW":
        spark.sql(f"DROP TABLE {table}")
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM {stored}")
    for old in _versions(spark, table)[:-KEPT]:
        spark.sql(f"DROP TABLE IF EXISTS {old}")  # an external table, so its files stay
    return spark.table(table)
