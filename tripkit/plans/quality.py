"""Data-quality reports on the landed tables: audits, missing values, shapes, late and repeated rows,
lookup problems, unmatched ids and rule-based validation with a quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit.functions.batches import batch_month, batch_start
from tripkit.functions.ids import LOOKUP_ID_PATTERN, location_parity, parse_location_id
from tripkit.functions.timeparts import calendar_date, strict_timestamp
from tripkit.operators import cleaning, duplicates
from tripkit.operators.zones import typed_lookup
from tripkit.schemas import FHV_TEXT, GREEN_DECLARED, HVFHV_DECLARED, YELLOW_RAW, ZONES_TEXT
from tripkit.sources.tables import read_table

TRIP_TABLES = ("yellow_trips", "green_trips", "hvfhv_trips", "fhv_trips")
SERVICE_OF_TABLE = {"yellow_trips": "yellow", "green_trips": "green", "hvfhv_trips": "hvfhv", "fhv_trips": "fhv"}
PICKUP_OF_TABLE = {"yellow_trips": "tpep_pickup_datetime", "green_trips": "lpep_pickup_datetime",
                   "hvfhv_trips": "pickup_datetime", "fhv_trips": "pickup_datetime"}
BATCH_SQL = "NULLIF(regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1), '')"


def _pickup(table: str) -> Column:
    """The pickup time of a table's rows; for-hire text is parsed strictly."""
    c = PICKUP_OF_TABLE[table]
    return strict_timestamp(c) if table == "fhv_trips" else F.col(c)


# ---------------------------------------------------------------- cleaning audit

def cleaning_audit(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Rows before and after dropping zero-passenger trips, per service and batch month (one aggregation
    over both tables)."""
    def rows(df: DataFrame, service: str) -> DataFrame:
        return df.select(F.lit(service).alias("service"), batch_month().alias("batch_month"),
                         cleaning.keep_nonzero_passengers().alias("kept"))
    both = rows(yellow, "yellow").unionByName(rows(green, "green"))
    return both.groupBy("service", "batch_month").agg(F.count(F.lit(1)).alias("rows_before"),
                                                      F.count_if("kept").alias("rows_after"))


def run_cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning_audit(read_table(spark, folder, "yellow_trips"), read_table(spark, folder, "green_trips"))


CLEANING_AUDIT_SQL = f"""
SELECT 'yellow' AS service, {BATCH_SQL} AS batch_month, COUNT(*) AS rows_before,
       CAST(COUNT(CASE WHEN passenger_count IS DISTINCT FROM 0 THEN 1 END) AS BIGINT) AS rows_after
FROM yellow_trips GROUP BY 1, 2
UNION ALL
SELECT 'green', {BATCH_SQL}, COUNT(*), CAST(COUNT(CASE WHEN passenger_count IS DISTINCT FROM 0 THEN 1 END) AS BIGINT)
FROM green_trips GROUP BY 1, 2
"""

# ---------------------------------------------------------------- missing values and shapes


def missing_value_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing values (NULL, or NaN in floating columns) per column of each table, with its row count.

    Each table is read once: all of its columns are counted in a single aggregation.
    """
    parts = [cleaning.missing_counts(df).select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


RAW_TABLE_NAMES = ("yellow_trips", "green_trips", "hvfhv_trips", "fhv_trips", "zone_lookup")


def _read_all(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, folder, t) for t in RAW_TABLE_NAMES}


def run_missing_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return missing_value_counts(_read_all(spark, folder))


def _with_source(schema: T.StructType) -> list[tuple[str, T.DataType]]:
    return [(f.name, f.dataType) for f in schema.fields] + [("source_file", T.StringType())]


# Column lists of the landed tables, in table order, used to state the missing-value question in SQL.
LANDED_COLUMNS = {
    "yellow_trips": _with_source(YELLOW_RAW),
    "green_trips": _with_source(GREEN_DECLARED),
    "hvfhv_trips": _with_source(HVFHV_DECLARED),
    "fhv_trips": _with_source(FHV_TEXT),
    "zone_lookup": [(f.name, f.dataType) for f in ZONES_TEXT.fields],
}


def _missing_sql() -> str:
    parts = []
    for table, cols in LANDED_COLUMNS.items():
        for name, dtype in cols:
            test = f'"{name}" IS NULL' + (f' OR isnan("{name}")' if isinstance(dtype, T.DoubleType) else "")
            parts.append(f"SELECT '{table}' AS table_name, '{name}' AS column_name, "
                         f"CAST(COUNT(CASE WHEN {test} THEN 1 END) AS BIGINT) AS n_missing, "
                         f"COUNT(*) AS n_rows FROM {table}")
    return "\nUNION ALL\n".join(parts)


MISSING_VALUE_COUNTS_SQL = _missing_sql()


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """Each table's columns (1-based position, name, type as Spark reads it) with its row count.

    The column list is schema metadata; only the row count runs on the cluster, one aggregation per table,
    expanded into one row per column.
    """
    parts = []
    for name, df in tables.items():
        cols = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                                  F.lit(t).alias("data_type")) for i, (c, t) in enumerate(df.dtypes)])
        parts.append(df.agg(F.count(F.lit(1)).alias("n_rows"))
                       .select(F.lit(name).alias("table_name"), F.inline(cols), "n_rows")
                       .select("table_name", "position", "column_name", "data_type", "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_table_shape(spark: SparkSession, folder: str) -> DataFrame:
    return table_shape(_read_all(spark, folder))


TABLE_SHAPE_SQL = """
WITH n AS (
    SELECT 'yellow_trips' AS t, COUNT(*) AS n_rows FROM yellow_trips
    UNION ALL SELECT 'green_trips', COUNT(*) FROM green_trips
    UNION ALL SELECT 'hvfhv_trips', COUNT(*) FROM hvfhv_trips
    UNION ALL SELECT 'fhv_trips', COUNT(*) FROM fhv_trips
    UNION ALL SELECT 'zone_lookup', COUNT(*) FROM zone_lookup)
SELECT c.table_name, CAST(c.ordinal_position AS INTEGER) AS position, c.column_name,
       CASE c.data_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                        WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        WHEN 'DATE' THEN 'date' ELSE lower(c.data_type) END AS data_type,
       n.n_rows
FROM information_schema.columns c JOIN n ON n.t = c.table_name
"""

# ---------------------------------------------------------------- late and repeated rows


def late_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per service and batch month: rows, and rows picked up before, after, or without a time.

    Each table is projected to (service, batch month, pickup) and the projections are counted together in
    one aggregation.
    """
    parts = [df.select(F.lit(SERVICE_OF_TABLE[table]).alias("service"), batch_month().alias("batch_month"),
                       _pickup(table).alias("pickup")) for table, df in tables.items()]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    start = batch_start(F.col("batch_month"))
    nxt = F.add_months(start.cast("date"), 1).cast("timestamp_ntz")
    ts = F.col("pickup")
    return (rows.groupBy("service", "batch_month")
                .agg(F.count(F.lit(1)).alias("n_rows"),
                     F.count_if(ts < start).alias("n_before"),
                     F.count_if(ts >= nxt).alias("n_after"),
                     F.count_if(ts.isNull()).alias("n_null_pickup")))


def run_late_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    return late_rows_report({t: read_table(spark, folder, t) for t in TRIP_TABLES})


_STRICT_FHV = ("CASE WHEN regexp_full_match(pickup_datetime, "
               "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
               "THEN try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S') END")


def _late_sql(service: str, table: str, ts: str) -> str:
    start = f"CAST({BATCH_SQL} || '-01' AS TIMESTAMP)"
    return (f"SELECT '{service}' AS service, {BATCH_SQL} AS batch_month, COUNT(*) AS n_rows, "
            f"CAST(COUNT(CASE WHEN {ts} < {start} THEN 1 END) AS BIGINT) AS n_before, "
            f"CAST(COUNT(CASE WHEN {ts} >= {start} + INTERVAL 1 MONTH THEN 1 END) AS BIGINT) AS n_after, "
            f"CAST(COUNT(CASE WHEN {ts} IS NULL THEN 1 END) AS BIGINT) AS n_null_pickup FROM {table} GROUP BY 1, 2")


LATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join([
    _late_sql("yellow", "yellow_trips", "tpep_pickup_datetime"),
    _late_sql("green", "green_trips", "lpep_pickup_datetime"),
    _late_sql("hvfhv", "hvfhv_trips", "pickup_datetime"),
    _late_sql("fhv", "fhv_trips", _STRICT_FHV),
])


def duplicate_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and batch month: rows, different rows, and rows that repeat another (all columns equal,
    NULL equal to NULL).

    Every table is reduced to (table, batch month, 16-byte row key); the keys of all tables are counted
    together, so one shuffle of partial counts serves the four tables.
    """
    parts = [df.select(F.lit(t).alias("table_name"), batch_month().alias("batch_month"),
                       duplicates.row_digest(df).alias("row_key")) for t, df in tables.items()]
    keyed = parts[0]
    for p in parts[1:]:
        keyed = keyed.unionByName(p)
    copies = keyed.groupBy("table_name", "batch_month", "row_key").agg(F.count(F.lit(1)).alias("copies"))
    return (copies.groupBy("table_name", "batch_month")
                  .agg(F.sum("copies").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
                  .withColumn("n_repeated", F.col("n_rows") - F.col("n_distinct")))


def run_duplicate_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_rows_report({t: read_table(spark, folder, t) for t in TRIP_TABLES})


def _dup_sql(table: str) -> str:
    return (f"SELECT '{table}' AS table_name, b AS batch_month, CAST(SUM(c) AS BIGINT) AS n_rows, "
            f"COUNT(*) AS n_distinct, CAST(SUM(c) - COUNT(*) AS BIGINT) AS n_repeated FROM "
            f"(SELECT *, COUNT(*) AS c FROM (SELECT *, {BATCH_SQL} AS b FROM {table}) GROUP BY ALL) GROUP BY 1, 2")


DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(_dup_sql(t) for t in TRIP_TABLES)


def dedupe_trips(hvfhv: DataFrame) -> DataFrame:
    """One row per different high-volume row, columns unchanged, with its number of copies."""
    return duplicates.count_copies(hvfhv, "n_copies")


def run_dedupe_trips(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe_trips(read_table(spark, folder, "hvfhv_trips"))


DEDUPE_TRIPS_SQL = "SELECT *, COUNT(*) AS n_copies FROM hvfhv_trips GROUP BY ALL"

# ---------------------------------------------------------------- zone lookup checks


def zone_lookup_issues(zones: DataFrame) -> DataFrame:
    """Problems in the zone lookup, one row per finding (text compared exactly as stored).

    ``repeated_id``: a LocationID text on more than one row (``n_rows`` its rows); ``non_numeric_id``: a
    LocationID that, trimmed, is not a base-10 integer, so it can never match a trip; ``shared_name``: a
    non-NULL Zone carried by rows of more than one distinct LocationID (``n_rows`` those rows).
    """
    by_id = zones.groupBy(F.col("LocationID").alias("subject")).agg(F.count(F.lit(1)).alias("n_rows"))
    repeated = by_id.where(F.col("n_rows") > 1).select(F.lit("repeated_id").alias("issue"), "subject", "n_rows")
    numeric = F.coalesce(F.trim("LocationID").rlike(LOOKUP_ID_PATTERN), F.lit(False))
    non_numeric = (zones.where(~numeric).groupBy(F.col("LocationID").alias("subject"))
                        .agg(F.count(F.lit(1)).alias("n_rows"))
                        .select(F.lit("non_numeric_id").alias("issue"), "subject", "n_rows"))
    shared = (zones.where(F.col("Zone").isNotNull())
                   .groupBy(F.col("Zone").alias("subject"))
                   .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("LocationID").alias("__ids"))
                   .where(F.col("__ids") > 1)
                   .select(F.lit("shared_name").alias("issue"), "subject", "n_rows"))
    return repeated.unionByName(non_numeric).unionByName(shared)


def run_zone_lookup_issues(spark: SparkSession, folder: str) -> DataFrame:
    return zone_lookup_issues(read_table(spark, folder, "zone_lookup"))


ZONE_LOOKUP_ISSUES_SQL = """
SELECT 'repeated_id' AS issue, LocationID AS subject, COUNT(*) AS n_rows
FROM zone_lookup GROUP BY LocationID HAVING COUNT(*) > 1
UNION ALL
SELECT 'non_numeric_id', LocationID, COUNT(*)
FROM zone_lookup WHERE NOT coalesce(regexp_full_match(trim(LocationID), '[+-]?[0-9]+'), false)
GROUP BY LocationID
UNION ALL
SELECT 'shared_name', Zone, COUNT(*)
FROM zone_lookup WHERE Zone IS NOT NULL GROUP BY Zone HAVING COUNT(DISTINCT LocationID) > 1
"""


def unmatched_location_ids(tables: dict[str, DataFrame], zones: DataFrame) -> DataFrame:
    """Location ids of each trip table that match no lookup row, with pickup and drop-off counts.

    Both ends of every trip of every table are stacked and counted per (table, id) in one aggregation, so
    only distinct ids meet the lookup keys in one (size-checked, broadcast) anti-join. NULL ids are not
    ids and are left out.
    """
    keys = (typed_lookup(zones).where(F.col("zone_key").isNotNull())
            .select(F.col("zone_key").alias("location_id")).distinct())
    parts = []
    for table, df in tables.items():
        if table == "fhv_trips":
            pu, do = parse_location_id("PUlocationID"), parse_location_id("DOlocationID")
        else:
            pu, do = F.col("PULocationID").cast("bigint"), F.col("DOLocationID").cast("bigint")
        ends = F.array(F.struct(pu.alias("location_id"), F.lit(1).alias("pu"), F.lit(0).alias("do")),
                       F.struct(do.alias("location_id"), F.lit(0).alias("pu"), F.lit(1).alias("do")))
        parts.append(df.select(F.lit(table).alias("table_name"), F.inline(ends)))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    counts = (stacked.where(F.col("location_id").isNotNull())
                     .groupBy("table_name", "location_id")
                     .agg(F.sum("pu").cast("bigint").alias("n_pickups"), F.sum("do").cast("bigint").alias("n_dropoffs")))
    return counts.join(keys, "location_id", "left_anti").select("table_name", "location_id", "n_pickups",
                                                               "n_dropoffs")


# Tables whose location ids are integers (the for-hire text ids are checked in their typed form elsewhere).
ID_TABLES = ("yellow_trips", "green_trips", "hvfhv_trips")


def run_unmatched_location_ids(spark: SparkSession, folder: str) -> DataFrame:
    return unmatched_location_ids({t: read_table(spark, folder, t) for t in ID_TABLES},
                                  read_table(spark, folder, "zone_lookup"))


def _unmatched_sql(table: str, pu: str, do: str) -> str:
    return (f"SELECT '{table}' AS table_name, location_id, CAST(SUM(p) AS BIGINT) AS n_pickups, "
            f"CAST(SUM(d) AS BIGINT) AS n_dropoffs FROM ("
            f"SELECT CAST({pu} AS BIGINT) AS location_id, 1 AS p, 0 AS d FROM {table} "
            f"UNION ALL SELECT CAST({do} AS BIGINT), 0, 1 FROM {table}) s "
            f"WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT k FROM keys WHERE k IS NOT NULL) "
            f"GROUP BY 1, 2")


UNMATCHED_LOCATION_IDS_SQL = (
    "WITH keys AS (SELECT CASE WHEN regexp_full_match(trim(LocationID), '[+-]?[0-9]+') "
    "THEN TRY_CAST(trim(LocationID) AS BIGINT) END AS k FROM zone_lookup)\n"
    + "\nUNION ALL\n".join([
        _unmatched_sql("yellow_trips", "PULocationID", "DOLocationID"),
        _unmatched_sql("green_trips", "PULocationID", "DOLocationID"),
        _unmatched_sql("hvfhv_trips", "PULocationID", "DOLocationID"),
    ]))

# ---------------------------------------------------------------- rule-based validation

# Zone ids of the published zone map (264 and 265 mean unknown).
ZONE_ID_RANGE = (1, 265)


def validation_rules() -> list[tuple[str, Column]]:
    """The rules a yellow trip must pass, as (reason, broken-when) pairs. A NULL test counts as passed,
    so a missing passenger count or fare breaks no rule by itself."""
    pu, do = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    start = batch_start(batch_month())
    nxt = F.add_months(start.cast("date"), 1).cast("timestamp_ntz")
    lo, hi = ZONE_ID_RANGE

    def bad_id(c: str) -> Column:
        return F.col(c).isNull() | ~F.col(c).between(lo, hi)

    return [
        ("null_pickup", pu.isNull()),
        ("bad_dropoff", do.isNull() | (do < pu)),
        ("outside_batch", (pu < start) | (pu >= nxt)),
        ("negative_amount", (F.col("fare_amount") < 0) | (F.col("total_amount") < 0)),
        ("zero_passengers", F.col("passenger_count") == 0),
        ("bad_location", bad_id("PULocationID") | bad_id("DOLocationID")),
    ]


def validate_trips(yellow: DataFrame) -> DataFrame:
    """Every row with ``is_valid`` and ``reasons``, the ascending array of rules it breaks (empty when
    valid). One narrow pass: no shuffle, no row dropped."""
    flags = [F.when(F.coalesce(broken, F.lit(False)), F.lit(reason)) for reason, broken in validation_rules()]
    reasons = F.array_sort(F.array_compact(F.array(*flags)))
    return yellow.withColumn("reasons", reasons).select(
        *[F.col(c) for c in yellow.columns], (F.size("reasons") == 0).alias("is_valid"), "reasons")


def quarantine(spark: SparkSession, yellow: DataFrame, root: str, table_prefix: str = "yellow_trips"
               ) -> tuple[DataFrame, DataFrame]:
    """Validate the trips and store them in one write, split by validity: the valid rows form the clean
    table, the rest (with their reasons) the quarantine table. Returns every stored row and the count of
    rows breaking each rule, taken from the quarantine."""
    checked = validate_trips(yellow)
    (checked.withColumn("part", F.when(F.col("is_valid"), F.lit("clean")).otherwise(F.lit("quarantine")))
            .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("part").parquet(root))
    for part in ("clean", "quarantine"):
        name = f"{table_prefix}_{part}"
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=f"{root}/part={part}", source="parquet", schema=checked.schema)
    stored = spark.read.schema(checked.schema).parquet(root)
    per_reason = (spark.table(f"{table_prefix}_quarantine").select(F.explode("reasons").alias("reason"))
                  .groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows")))
    return stored.select(*checked.columns), per_reason


def trip_validation_quarantine(spark: SparkSession, yellow: DataFrame, root: str) -> DataFrame:
    stored, per_reason = quarantine(spark, yellow, root)
    import logging

    log = logging.getLogger("tripkit.quality")
    for r in per_reason.orderBy("reason").toLocalIterator():
        log.info("quarantine: %d rows break %s", r.n_rows, r.reason)
    return stored


def run_trip_validation_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    from tripkit.session import run_folder

    return trip_validation_quarantine(spark, read_table(spark, folder, "yellow_trips"),
                                      f"{run_folder(spark, 'quarantine')}/trips")


def _quarantine_sql() -> str:
    start = f"CAST({BATCH_SQL} || '-01' AS TIMESTAMP)"
    lo, hi = ZONE_ID_RANGE
    rules = [
        ("null_pickup", "tpep_pickup_datetime IS NULL"),
        ("bad_dropoff", "tpep_dropoff_datetime IS NULL OR tpep_dropoff_datetime < tpep_pickup_datetime"),
        ("outside_batch",
         f"tpep_pickup_datetime < {start} OR tpep_pickup_datetime >= {start} + INTERVAL 1 MONTH"),
        ("negative_amount", "fare_amount < 0 OR total_amount < 0"),
        ("zero_passengers", "passenger_count = 0"),
        ("bad_location", f"PULocationID IS NULL OR NOT PULocationID BETWEEN {lo} AND {hi} "
                         f"OR DOLocationID IS NULL OR NOT DOLocationID BETWEEN {lo} AND {hi}"),
    ]
    flags = ", ".join(f"CASE WHEN coalesce({p}, false) THEN '{r}' END" for r, p in rules)
    return (f"WITH r AS (SELECT *, list_sort(list_filter([{flags}], lambda x: x IS NOT NULL)) AS reasons "
            "FROM yellow_trips) "
            "SELECT * EXCLUDE (reasons), len(reasons) = 0 AS is_valid, reasons FROM r")


TRIP_VALIDATION_QUARANTINE_SQL = _quarantine_sql()

# ---------------------------------------------------------------- previews and labels


def preview_rows(zones: DataFrame, n: int = 100) -> DataFrame:
    """Any ``n`` lookup rows for a quick look."""
    return zones.limit(n)


def run_preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    return preview_rows(read_table(spark, folder, "zone_lookup"))


def location_parity_report(hvfhv: DataFrame) -> DataFrame:
    """Each trip's licence, pickup and drop-off dates, ids, and whether its pickup id is even or odd.

    The label is a native expression, so the whole projection stays in generated code.
    """
    return hvfhv.select("hvfhs_license_num",
                        calendar_date("pickup_datetime").alias("pickup_date"),
                        calendar_date("dropoff_datetime").alias("dropoff_date"),
                        "PULocationID", "DOLocationID",
                        location_parity("PULocationID").alias("PULocationID_Type"))


def run_location_parity(spark: SparkSession, folder: str) -> DataFrame:
    return location_parity_report(read_table(spark, folder, "hvfhv_trips"))


LOCATION_PARITY_SQL = """
SELECT hvfhs_license_num, CAST(pickup_datetime AS DATE) AS pickup_date, CAST(dropoff_datetime AS DATE) AS dropoff_date,
       PULocationID, DOLocationID,
       CASE WHEN PULocationID % 2 = 0 THEN 'even' WHEN PULocationID IS NOT NULL THEN 'odd' END AS PULocationID_Type
FROM hvfhv_trips
"""
