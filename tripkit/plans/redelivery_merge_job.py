"""Take in a corrected second delivery of a table: report what it changes, and put it in place of the first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.sinks.versions import publish_version


def delivery_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of which ``new`` holds more or fewer copies than ``old``: change, n_copies, then the columns of ``old``.

    Rows are the same if all columns are equal, NULL equal to NULL. Copies are counted in each task before the
    shuffle, so a row with very many of them is no more work than another.
    """
    columns = [f"`{c}`" for c in old.columns]
    both = old.select(*columns, F.lit(-1).alias("__copies")).unionByName(new.select(*columns, F.lit(1).alias("__copies")))
    counted = both.groupBy(*columns).agg(F.sum("__copies").alias("__copies")).where("__copies <> 0")
    return counted.select(F.when(F.col("__copies") > 0, "added").otherwise("removed").alias("change"), F.abs("__copies").alias("n_copies"), *columns)


def merge_redelivery(spark: SparkSession, table: str, delivery: DataFrame, path: str, changes_path: str) -> DataFrame:
    """Replace the stored ``table`` by ``delivery``, and return what that changed.

    The changes are written to the new folder ``changes_path`` first. The old table is readable until the new one is
    complete, and stays if the run fails; running again finds no change and leaves the same rows.
    """
    delivery_changes(spark.table(table), delivery).write.parquet(changes_path)
    publish_version(spark, delivery.select(*[f"`{c}`" for c in spark.table(table).columns]).write, table, path)
    return spark.read.parquet(changes_path)
