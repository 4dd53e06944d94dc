"""Warehouse table layouts: external tables over landed files, and plain, day-partitioned and
day-partitioned plus clustered copies, with the checks that they hold the same rows while the partitioned
ones read less.

Partitioned writes are range-partitioned on (day, cluster key, row hash) before writing: each task gets a
contiguous run of days, so a day lands in few files, and the row hash lets the range bounds split a hot day
(or a hot key within it) over several tasks instead of one. Clustering sorts rows by the key inside each file,
so Parquet row-group statistics let a key predicate skip row groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.functions.timeparts import between_dates, calendar_date
from tripkit.plans.activity import typed_fhv
from tripkit.session import run_folder
from tripkit.sinks.versions import publish_version
from tripkit.sources.tables import read_table, table_path

LAYOUTS = ("plain", "partitioned", "clustered")


def _replace(spark: SparkSession, table: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def external_parquet_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Name Parquet files as a table; the schema is read from the files."""
    _replace(spark, table)
    spark.catalog.createTable(table, path=path, source="parquet")
    return spark.table(table)


def external_csv_table(spark: SparkSession, table: str, path: str, header: bool = True,
                       recursive: bool = False) -> DataFrame:
    """Name the CSV files under one root (plain or compressed) as a table with every column as text;
    ``recursive`` also reads files in sub-folders."""
    _replace(spark, table)
    spark.catalog.createTable(table, path=path, source="csv", header=str(header).lower(),
                              recursiveFileLookup=str(recursive).lower())
    return spark.table(table)


def _n_tasks(spark: SparkSession, n: int | None) -> int:
    return n or int(spark.conf.get("spark.sql.shuffle.partitions"))


def ctas(spark: SparkSession, df: DataFrame, table: str, path: str) -> DataFrame:
    """Materialise a query as a plain table, replacing it once the new version is complete."""
    return publish_version(spark, df.write, table, path)


def ctas_typed(spark: SparkSession, df: DataFrame, table: str, path: str, schema) -> DataFrame:
    """Materialise ``df`` under declared column names and types, matched by position, replacing the table."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"{len(df.columns)} columns for {len(schema.fields)} declared")
    typed = df.select(*[F.col(f"`{c}`").cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields)])
    return ctas(spark, typed, table, path)


def pruned_scan(t: DataFrame, day_column: str, lo: str, hi: str, ts_column: str | None = None) -> DataFrame:
    """Rows of days ``lo``..``hi`` of a table: on a table partitioned by ``day_column`` the range is stated
    on that column, so only those partitions are listed and read; otherwise it is a pushed range on
    ``ts_column``."""
    if day_column in t.columns:
        return t.where(F.col(day_column).between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
    return t.where(between_dates(ts_column, lo, hi))


def ctas_partitioned(spark: SparkSession, df: DataFrame, table: str, path: str, day_column: str,
                     n_tasks: int | None = None) -> DataFrame:
    """Materialise ``df`` partitioned by ``day_column`` (a date; NULL goes to the default partition), replacing the
    table once the new version is complete."""
    spread = df.repartitionByRange(_n_tasks(spark, n_tasks), F.col(day_column), F.xxhash64(*df.columns))
    return publish_version(spark, spread.write.partitionBy(day_column), table, path)


def ctas_clustered(spark: SparkSession, df: DataFrame, table: str, path: str, day_column: str,
                   cluster_by: Sequence[str], n_tasks: int | None = None,
                   row_group_bytes: int | None = None) -> DataFrame:
    """Materialise ``df`` partitioned by ``day_column`` with rows ordered by ``cluster_by`` inside each file.

    Row-group statistics then bound ``cluster_by`` tightly, so a predicate on it skips row groups; a smaller
    ``row_group_bytes`` (Parquet block size) gives finer skipping at the cost of more metadata.
    """
    keys = [F.col(c) for c in cluster_by]
    spread = (df.repartitionByRange(_n_tasks(spark, n_tasks), F.col(day_column), *keys, F.xxhash64(*df.columns))
                .sortWithinPartitions(day_column, *cluster_by))
    writer = spread.write.partitionBy(day_column)
    if row_group_bytes:
        writer = writer.option("parquet.block.size", str(row_group_bytes))
    return publish_version(spark, writer, table, path)


def build_yellow_layouts(spark: SparkSession, source_path: str, root: str, prefix: str = "yellow_trips",
                         n_tasks: int | None = None, row_group_bytes: int | None = None) -> dict[str, str]:
    """Register the landed yellow files as an external table and materialise the plain, day-partitioned
    and vendor-clustered copies under ``root``. Returns layout -> table name."""
    ext = f"{prefix}_external"
    source = external_parquet_table(spark, ext, source_path)
    with_day = source.withColumn("pickup_date", calendar_date("tpep_pickup_datetime"))
    names = {"external": ext, "plain": f"{prefix}_plain", "partitioned": f"{prefix}_partitioned",
             "clustered": f"{prefix}_clustered"}
    ctas(spark, source, names["plain"], f"{root}/plain")
    ctas_partitioned(spark, with_day, names["partitioned"], f"{root}/partitioned", "pickup_date", n_tasks)
    ctas_clustered(spark, with_day, names["clustered"], f"{root}/clustered", "pickup_date", ["VendorID"], n_tasks,
                   row_group_bytes)
    return names


def warehouse_layouts(spark: SparkSession, names: dict[str, str]) -> DataFrame:
    """Rows per pickup date in every layout; all layouts hold the same rows, so the counts agree."""
    parts = []
    for layout, table in names.items():
        t = spark.table(table)
        day = F.col("pickup_date") if "pickup_date" in t.columns else calendar_date("tpep_pickup_datetime")
        parts.append(t.groupBy(F.lit(layout).alias("layout"), day.alias("pickup_date"))
                      .agg(F.count(F.lit(1)).alias("n_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_warehouse_layouts(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "layouts")
    names = build_yellow_layouts(spark, table_path(folder, "yellow_trips"), root)
    return warehouse_layouts(spark, names)


WAREHOUSE_LAYOUTS_SQL = """
SELECT l.layout, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, COUNT(*) AS n_rows
FROM yellow_trips, (VALUES ('external'), ('plain'), ('partitioned'), ('clustered')) l(layout)
GROUP BY 1, 2
"""

# The range and vendor asked about by default in the layout comparison.
EQ_LO, EQ_HI, EQ_VENDOR = "2022-06-01", "2022-06-30", 1


def vendor_questions(t: DataFrame, lo: str, hi: str, vendor: int) -> DataFrame:
    """Distinct vendors (NULL counted as one value) and one vendor's trips with a pickup date in [lo, hi].

    On a layout partitioned by ``pickup_date`` the range is stated on the partition column, so only the
    partitions of those days are listed and read (``PartitionFilters``); elsewhere it is a pushed range on
    the pickup time.
    """
    rows = pruned_scan(t, "pickup_date", lo, hi, "tpep_pickup_datetime")
    return rows.agg(
        (F.count_distinct("VendorID") + F.coalesce(F.max(F.col("VendorID").isNull().cast("int")), F.lit(0)))
        .cast("bigint").alias("n_vendors"),
        F.count_if(F.col("VendorID") == vendor).alias("n_trips"))


def layout_equivalence(spark: SparkSession, names: dict[str, str], lo: str = EQ_LO, hi: str = EQ_HI,
                       vendor: int = EQ_VENDOR) -> DataFrame:
    """The same vendor questions against the plain, partitioned and clustered tables: one row per layout."""
    parts = [vendor_questions(spark.table(names[layout]), lo, hi, vendor)
             .select(F.lit(layout).alias("layout"), "n_vendors", "n_trips") for layout in LAYOUTS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def run_layout_equivalence(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "layouts")
    names = build_yellow_layouts(spark, table_path(folder, "yellow_trips"), root)
    return layout_equivalence(spark, names)


LAYOUT_EQUIVALENCE_SQL = f"""
WITH q AS (
    SELECT CAST(COUNT(DISTINCT VendorID) + MAX(CASE WHEN VendorID IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_vendors,
           CAST(COUNT(CASE WHEN VendorID = {EQ_VENDOR} THEN 1 END) AS BIGINT) AS n_trips
    FROM yellow_trips
    WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '{EQ_LO}' AND DATE '{EQ_HI}')
SELECT l.layout, coalesce(q.n_vendors, 0) AS n_vendors, q.n_trips
FROM q, (VALUES ('plain'), ('partitioned'), ('clustered')) l(layout)
"""


def partition_stats(spark: SparkSession, table: str, day_column: str = "pickup_date") -> DataFrame:
    """Partitions of a day-partitioned table with their row counts, largest first.

    ``partition_id`` is the day as YYYYMMDD (NULL for the default partition). Only partition values are
    read, no data column.
    """
    t = spark.table(table)
    return (t.groupBy(F.date_format(day_column, "yyyyMMdd").alias("partition_id"))
             .agg(F.count(F.lit(1)).alias("total_rows"))
             .select(F.lit(table).alias("table_name"), "partition_id", "total_rows")
             .orderBy(F.col("total_rows").desc(), F.col("partition_id").asc_nulls_last()))


def run_partition_stats(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "layouts")
    source = external_parquet_table(spark, "yellow_trips_external", table_path(folder, "yellow_trips"))
    ctas_partitioned(spark, source.withColumn("pickup_date", calendar_date("tpep_pickup_datetime")),
                     "yellow_trips_partitioned", f"{root}/partitioned", "pickup_date")
    return partition_stats(spark, "yellow_trips_partitioned")


PARTITION_STATS_SQL = """
SELECT 'yellow_trips_partitioned' AS table_name, strftime(CAST(tpep_pickup_datetime AS DATE), '%Y%m%d') AS partition_id,
       COUNT(*) AS total_rows
FROM yellow_trips GROUP BY 2 ORDER BY total_rows DESC, partition_id ASC NULLS LAST
"""


def build_fhv_layouts(spark: SparkSession, source_path: str, root: str, prefix: str = "fhv_trips",
                      n_tasks: int | None = None) -> dict[str, str]:
    """External table over the landed for-hire files, an unpartitioned typed copy, and a copy partitioned
    by drop-off date and clustered by dispatching base."""
    ext = f"{prefix}_external"
    typed = typed_fhv(external_parquet_table(spark, ext, source_path)).drop("source_file")
    names = {"plain": f"{prefix}_plain", "partitioned": f"{prefix}_partitioned"}
    ctas(spark, typed, names["plain"], f"{root}/plain")
    ctas_clustered(spark, typed.withColumn("dropoff_date", calendar_date("dropOff_datetime")),
                   names["partitioned"], f"{root}/partitioned", "dropoff_date", ["dispatching_base_num"], n_tasks)
    return names


def fhv_warehouse_layouts(spark: SparkSession, names: dict[str, str]) -> DataFrame:
    """Rows per drop-off date in the plain and partitioned for-hire tables."""
    plain = spark.table(names["plain"]).groupBy(
        F.lit("plain").alias("layout"), calendar_date("dropOff_datetime").alias("dropoff_date"))
    part = spark.table(names["partitioned"]).groupBy(F.lit("partitioned").alias("layout"), "dropoff_date")
    return (plain.agg(F.count(F.lit(1)).alias("n_rows"))
            .unionByName(part.agg(F.count(F.lit(1)).alias("n_rows"))))


def run_fhv_warehouse_layouts(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "layouts")
    return fhv_warehouse_layouts(spark, build_fhv_layouts(spark, table_path(folder, "fhv_trips"), root))


FHV_WAREHOUSE_LAYOUTS_SQL = """
SELECT l.layout,
       CAST(CASE WHEN regexp_full_match(dropOff_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(dropOff_datetime, '%Y-%m-%d %H:%M:%S') END AS DATE) AS dropoff_date,
       COUNT(*) AS n_rows
FROM fhv_trips, (VALUES ('plain'), ('partitioned')) l(layout)
GROUP BY 1, 2
"""


def file_stats(spark: SparkSession, df: DataFrame, out_path: str, n_files: int = 4) -> DataFrame:
    """Write ``df`` evenly over ``n_files`` Parquet files, then report each file's path, size and rows
    (from the file metadata column, one aggregation)."""
    df.repartition(n_files).write.mode("overwrite").parquet(out_path)
    written = spark.read.parquet(out_path)
    return (written.groupBy(F.col("_metadata.file_path").alias("file_path"),
                            F.col("_metadata.file_size").alias("file_size"))
                   .agg(F.count(F.lit(1)).alias("n_rows")))


def run_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    out = f"{run_folder(spark, 'file_stats')}/out"
    return file_stats(spark, read_table(spark, folder, "green_trips"), out)
