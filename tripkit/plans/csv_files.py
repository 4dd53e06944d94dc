"""Monthly CSV files whose columns, order and number forms differ, read as one typed table.

The files are held as text, one row per line (``source_file``, ``line_no`` from 1, ``line``). Each line is read by
its own file's header, so files of all years fit under one schema without a pass over each file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripkit.functions.batches import batch_month
from tripkit.functions.timeparts import strict_timestamp
from tripkit.plans.layouts import ctas
from tripkit.session import run_folder
from tripkit.sources.files import scan_csv_by_header
from tripkit.sources.tables import read_table

WHOLE = r"^-?[0-9]+\z"
WHOLE_OR_ZERO_POINT = r"^-?[0-9]+(\.0+)?\z"
DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"

# The combined table's columns in order, after service and batch_month, with their types.
COLUMNS = {
    "VendorID": "bigint", "pickup_datetime": "timestamp_ntz", "dropoff_datetime": "timestamp_ntz",
    "passenger_count": "bigint", "trip_distance": "double", "RatecodeID": "bigint", "store_and_fwd_flag": "string",
    "PULocationID": "bigint", "DOLocationID": "bigint", "payment_type": "bigint", "trip_type": "bigint",
    "fare_amount": "double", "extra": "double", "mta_tax": "double", "tip_amount": "double", "tolls_amount": "double",
    "ehail_fee": "double", "improvement_surcharge": "double", "total_amount": "double", "congestion_surcharge": "double",
}


def _fields(line: Column) -> Column:
    """A line's fields; double quotes around a field aren't part of it."""
    return F.transform(F.split(line, ","), lambda f: F.regexp_replace(f, r'^"(.*)"\z', "$1"))


def _split(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(headers: source_file, names), (trips: source_file, fields); blank lines are no trips."""
    headers = lines.where("line_no = 1").select("source_file", _fields(F.col("line")).alias("names"))
    trips = lines.where((F.col("line_no") > 1) & (F.trim("line") != "")).select("source_file", _fields(F.col("line")).alias("fields"))
    return headers, trips


def _typed(text: Column, kind: str) -> Column:
    """Text as a value of ``kind``; NULL for empty text and for text that isn't such a value."""
    if kind == "timestamp_ntz":
        return strict_timestamp(text)
    if kind == "bigint":
        return F.when(text.rlike(WHOLE_OR_ZERO_POINT), F.regexp_replace(text, r"\..*", "").try_cast("bigint"))
    return F.when(text.rlike(DECIMAL), text.try_cast("double")) if kind == "double" else F.nullif(text, F.lit(""))


def service_of(source_file: str = "source_file") -> Column:
    return F.substring_index(source_file, "_tripdata_", 1)


def typed_csv_trips(lines: DataFrame) -> DataFrame:
    """One typed row per trip line of every file; repeats are kept and nothing is cleaned."""
    headers, trips = _split(lines)
    joined = trips.join(headers.withColumn("names", F.transform("names", F.lower)), "source_file")

    def value(name: str) -> Column:
        return F.get("fields", (F.array_position("names", name.lower()) - 1).cast("int"))

    def text(name: str) -> Column:
        return F.coalesce(value(f"tpep_{name}"), value(f"lpep_{name}")) if name.endswith("_datetime") else value(name)

    return joined.select(service_of().alias("service"), batch_month().alias("batch_month"),
                         *[_typed(text(name), kind).alias(name) for name, kind in COLUMNS.items()])


def csv_files_to_table(spark: SparkSession, lines: DataFrame, table: str, path: str) -> DataFrame:
    """Store the typed rows of all files as ``table``, replacing it, and read it back."""
    return ctas(spark, typed_csv_trips(lines), table, path)


def csv_column_types(lines: DataFrame) -> DataFrame:
    """The narrowest type that fits each column of each file, and whether files of one service disagree on it."""
    headers, trips = _split(lines)
    columns = headers.select("source_file", F.posexplode("names").alias("at", "column_name"))
    cells = trips.join(headers, "source_file").select(
        "source_file", F.posexplode(F.transform("names", lambda _, k: F.nullif(F.get("fields", k), F.lit("")))).alias("at", "text"))
    text = F.col("text")
    fits = {"bigint": text.rlike(WHOLE), "double": text.rlike(DECIMAL), "timestamp": strict_timestamp("text").isNotNull()}
    found = cells.groupBy("source_file", "at").agg(
        F.count_if(text.isNull()).alias("n_missing"), F.count("text").alias("n"),
        *[F.count_if(text.isNotNull() & ~fit).alias(f"not_{kind}") for kind, fit in fits.items()])
    kind = F.when(F.coalesce("n", F.lit(0)) == 0, F.lit(None))
    for name in fits:
        kind = kind.when(F.col(f"not_{name}") == 0, F.lit(name))
    same = Window.partitionBy(service_of(), F.lower("column_name"))
    return (columns.join(found, ["source_file", "at"], "left").withColumn("inferred_type", kind.otherwise("string"))
            .withColumn("drifts", F.coalesce(F.col("inferred_type").isNotNull() & (F.min("inferred_type").over(same) != F.max("inferred_type").over(same)), F.lit(False)))
            .select("source_file", (F.col("at") + 1).cast("int").alias("position"), "column_name", "inferred_type",
                    F.coalesce("n_missing", F.lit(0)).cast("bigint").alias("n_missing"), "drifts"))


def csv_view(spark: SparkSession, view: str, patterns: list[str]) -> DataFrame:
    """Name all CSV files that match the globs as one view for SQL, though their headers differ; every column is text."""
    scan_csv_by_header(spark, patterns).createOrReplaceTempView(view)
    return spark.table(view)


CSV_VIEW_REPORT = r"""
SELECT regexp_extract(source_path, '([a-z]+)_tripdata_([0-9]{4}-[0-9]{2})', 1) AS service,
       regexp_extract(source_path, '([a-z]+)_tripdata_([0-9]{4}-[0-9]{2})', 2) AS batch_month,
       COUNT(*) AS n_trips, SUM(TRY_CAST(total_amount AS DOUBLE)) AS total_amount,
       SUM(TRY_CAST(congestion_surcharge AS DOUBLE)) AS congestion_surcharge
FROM IDENTIFIER(:view) WHERE TRY_CAST(passenger_count AS DOUBLE) IS DISTINCT FROM 0
GROUP BY 1, 2
"""


def csv_view_report(spark: SparkSession, patterns: list[str]) -> DataFrame:
    """Trips, revenue and surcharges per service and month straight from the landed CSV files, by one SQL query.

    Trips with zero passengers are left out, those with a missing count are kept."""
    view = f"csv_trips_{uuid.uuid4().hex[:8]}"
    csv_view(spark, view, patterns)
    return spark.sql(CSV_VIEW_REPORT, args={"view": view})


def run_csv_files_to_table(spark: SparkSession, folder: str) -> DataFrame:
    table = f"csv_trips_{uuid.uuid4().hex[:8]}"
    return csv_files_to_table(spark, read_table(spark, folder, "trip_file_lines"), table, f"{run_folder(spark, 'csv_trips')}/{table}")


def run_csv_column_types(spark: SparkSession, folder: str) -> DataFrame:
    return csv_column_types(read_table(spark, folder, "trip_file_lines"))
