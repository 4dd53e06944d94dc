"""Structured Streaming jobs over landing folders of monthly trip files.

Every job keeps its progress (and state, where it aggregates) in a checkpoint folder on shared storage, so
it can be stopped at any point and restarted: files already committed are not read again, and sinks are
exactly-once (the Parquet file sink commits through its own log; table outputs are rewritten whole per
micro-batch). ``trigger`` defaults to ``availableNow``: process whatever has landed, then stop, which lets a
scheduler run the same query as a catch-up batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit.functions.batches import batch_month, batch_start
from tripkit.functions.timeparts import calendar_date
from tripkit.operators.cleaning import drop_zero_passengers
from tripkit.operators.duplicates import row_digest
from tripkit.schemas import GREEN_DECLARED, HVFHV_DECLARED, YELLOW_RAW, column_names
from tripkit.session import run_folder

SOURCE_FILE = T.StructField("source_file", T.StringType(), True)
YELLOW_LANDED = T.StructType(YELLOW_RAW.fields + [SOURCE_FILE])
GREEN_LANDED = T.StructType(GREEN_DECLARED.fields + [SOURCE_FILE])
HVFHV_LANDED = T.StructType(HVFHV_DECLARED.fields + [SOURCE_FILE])

STATE_ROWS = 500_000  # landed rows for each state partition
# State on local disk instead of the JVM heap, with one limit for the memory of all state partitions of an executor.
ROCKSDB = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
           "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true"}


def landing_stream(spark: SparkSession, folder: str, schema: T.StructType, pattern: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder`` (optionally only names matching ``pattern``), oldest first.

    A micro-batch takes everything that has landed, so results don't depend on how a month is cut into files;
    ``max_files_per_trigger`` limits it for streams without a watermark."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def start_query(writer, trigger: str, spark: SparkSession | None = None, state_partitions: int | None = None,
                settings: dict[str, str] | None = None) -> None:
    """Start the query; ``state_partitions`` sets how many partitions its state is split into. That number is
    fixed in the checkpoint when the query first starts; the session's own settings are restored afterwards
    (a query copies the session settings when it starts)."""
    if trigger == "availableNow":
        writer = writer.trigger(availableNow=True)
    elif trigger == "once":
        writer = writer.trigger(once=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    wanted = dict(settings or {})
    if state_partitions:
        wanted["spark.sql.shuffle.partitions"] = str(state_partitions)
    previous = {key: spark.conf.get(key, None) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        query = writer.start()
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    if trigger in ("availableNow", "once"):
        query.awaitTermination()


def state_partitions_for(spark: SparkSession, *landings: str) -> int:
    """State partitions for a stream that may keep every row of what has landed: a task's share doesn't grow with the data."""
    landed = sum(spark.read.parquet(folder).count() for folder in landings)
    return max(8, -(-landed // STATE_ROWS))


def _overwrite_table(path: str):
    """A foreachBatch function writing the whole (complete-mode) result of each micro-batch to ``path``.

    Rewriting the full result makes a replayed micro-batch harmless after a restart.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


# ---------------------------------------------------------------- continuous ingestion

def ingest_trips(stream: DataFrame) -> DataFrame:
    """The cleaning of ``clean_month_to_lake`` on a stream: drop zero-passenger trips (missing counts kept)
    and tag each row with its batch month."""
    cleaned = drop_zero_passengers(stream)
    return cleaned.select(batch_month("source_file").alias("batch_month"), *column_names(YELLOW_RAW))


def start_ingest_trips(spark: SparkSession, landing: str, lake_root: str, checkpoint: str,
                       pattern: str | None = None, trigger: str = "availableNow") -> None:
    """Clean yellow files as they land and append them to the lake, partitioned by batch month."""
    rows = ingest_trips(landing_stream(spark, landing, YELLOW_LANDED, pattern))
    start_query(rows.writeStream.format("parquet").option("checkpointLocation", checkpoint)
             .option("compression", "gzip").partitionBy("batch_month").outputMode("append")
             .option("path", lake_root), trigger)


def read_ingested(spark: SparkSession, lake_root: str) -> DataFrame:
    """The lake written by the ingestion stream (only committed files are read)."""
    lake = spark.read.parquet(lake_root)
    return lake.select(F.col("batch_month").cast("string").alias("batch_month"), *column_names(YELLOW_RAW))


def run_stream_ingest_trips(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "stream_ingest")
    start_ingest_trips(spark, folder, f"{run}/lake", f"{run}/checkpoint", pattern="yellow_trips.parquet")
    return read_ingested(spark, f"{run}/lake")


# ---------------------------------------------------------------- running daily revenue

def daily_revenue(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Trips and revenue per service and pickup date over both streams (state: one row per group)."""
    both = (yellow.select(F.lit("yellow").alias("service"), calendar_date("tpep_pickup_datetime").alias("pickup_date"),
                          "total_amount")
            .unionByName(green.select(F.lit("green").alias("service"),
                                      calendar_date("lpep_pickup_datetime").alias("pickup_date"), "total_amount")))
    return both.groupBy("service", "pickup_date").agg(F.count(F.lit(1)).alias("n_trips"),
                                                      F.sum("total_amount").alias("revenue"))


def start_daily_revenue(spark: SparkSession, yellow_landing: str, green_landing: str, out_path: str,
                        checkpoint: str, yellow_pattern: str | None = None, green_pattern: str | None = None,
                        trigger: str = "availableNow", state_partitions: int | None = None) -> None:
    agg = daily_revenue(landing_stream(spark, yellow_landing, YELLOW_LANDED, yellow_pattern),
                        landing_stream(spark, green_landing, GREEN_LANDED, green_pattern))
    start_query(agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
            .foreachBatch(_overwrite_table(out_path)), trigger, spark, state_partitions)


def run_stream_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "stream_revenue")
    out = f"{run}/daily_revenue"
    start_daily_revenue(spark, folder, folder, out, f"{run}/checkpoint", "yellow_trips.parquet", "green_trips.parquet")
    return spark.read.parquet(out).select("service", "pickup_date", "n_trips", "revenue")


# ---------------------------------------------------------------- hourly zone pickups

def hourly_zone_pickups(hvfhv: DataFrame) -> DataFrame:
    """Pickups per zone in one-hour event-time windows aligned to whole hours (NULL pickups left out)."""
    return (hvfhv.where(F.col("pickup_datetime").isNotNull())
                 .groupBy(F.window("pickup_datetime", "1 hour").alias("w"), "PULocationID")
                 .agg(F.count(F.lit(1)).alias("n_trips"))
                 .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "PULocationID", "n_trips"))


def start_hourly_zone_pickups(spark: SparkSession, landing: str, out_path: str, checkpoint: str,
                              pattern: str | None = None, trigger: str = "availableNow",
                              state_partitions: int | None = None) -> None:
    """Keep every hourly window up to date, late rows included (complete output, rewritten each batch)."""
    agg = hourly_zone_pickups(landing_stream(spark, landing, HVFHV_LANDED, pattern))
    start_query(agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
            .foreachBatch(_overwrite_table(out_path)), trigger, spark, state_partitions)


def run_stream_hourly_zone_pickups(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "stream_hourly")
    out = f"{run}/hourly"
    start_hourly_zone_pickups(spark, folder, out, f"{run}/checkpoint", "hvfhv_trips.parquet")
    return spark.read.parquet(out)


# ---------------------------------------------------------------- windows finalised under a watermark

# How far behind the latest pickup seen a window may still receive trips before it is final.
LATENESS = "2 hours"


def event_time(ts: str) -> F.Column:
    """A zoneless wall-clock time as the instant with the same reading in UTC: watermarks need an instant,
    and UTC hours line up with wall-clock hours whatever the session time zone."""
    c = F.col(ts)
    return F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.second(c), F.lit("UTC"))


def after_batch_month(ts: str, source_file: str = "source_file") -> F.Column:
    """True for a time after the end of the batch month its file belongs to (a clock error, not a trip
    that is yet to come)."""
    start = batch_start(batch_month(source_file))
    return F.coalesce(F.col(ts) >= F.add_months(start.cast("date"), 1).cast("timestamp_ntz"), F.lit(False))


def late_trip_windows(hvfhv: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Hourly zone counts emitted once, when the watermark passes the window's end; trips older than the
    watermark when they arrive are discarded, so state stays bounded.

    A pickup dated after the end of its file's batch month would drag the watermark into the future and
    make every later trip look late, so such rows are kept out of event time; ``misdated_trips`` has them.
    """
    c = F.col("pickup_datetime")
    hour_start = calendar_date(c).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(c), F.lit(0), F.lit(0))
    return (hvfhv.where(c.isNotNull() & ~after_batch_month("pickup_datetime"))
                 .withColumn("__event", event_time("pickup_datetime"))
                 .withWatermark("__event", lateness)
                 .groupBy(F.window("__event", "1 hour").alias("w"), "PULocationID")
                 .agg(F.min(hour_start).alias("window_start"), F.count(F.lit(1)).alias("n_trips"))
                 .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                         "PULocationID", "n_trips"))


def misdated_trips(hvfhv: DataFrame) -> DataFrame:
    """The trips that ``late_trip_windows`` leaves out because their pickup lies after their batch month."""
    return hvfhv.where(after_batch_month("pickup_datetime"))


def start_late_trip_windows(spark: SparkSession, landing: str, out_path: str, checkpoint: str,
                            pattern: str | None = None, lateness: str = LATENESS,
                            trigger: str = "availableNow", state_partitions: int | None = None) -> None:
    """Write final windows to ``out_path`` and trips dated after their batch month to ``{out_path}_misdated``."""
    stream = landing_stream(spark, landing, HVFHV_LANDED, pattern)
    start_query(misdated_trips(stream).writeStream.outputMode("append").format("parquet")
             .option("checkpointLocation", f"{checkpoint}_misdated").option("path", f"{out_path}_misdated"), trigger)
    agg = late_trip_windows(stream, lateness)
    start_query(agg.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
            .option("path", out_path), trigger, spark, state_partitions)


def run_stream_late_trip_windows(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "stream_late")
    out = f"{run}/windows"
    start_late_trip_windows(spark, folder, out, f"{run}/checkpoint", "hvfhv_trips.parquet")
    return spark.read.parquet(out)


# ---------------------------------------------------------------- stream dedupe

def dedupe_stream(hvfhv: DataFrame, pre_dedupe: bool = True) -> DataFrame:
    """Drop rows equal to any row seen before, in this or an earlier micro-batch.

    The state holds one 16-byte key per distinct row (``row_digest``) instead of the row itself. With
    ``pre_dedupe`` each input partition first forwards only the first copy of every key (a stateless
    step over Arrow batches), so a row repeated many times in a micro-batch does not flood the one task
    that owns its key.
    """
    def first_copies(batches):
        # Defined here so the function ships to the Python workers by value, with no package import. Arrow
        # batches pass through as they are, so no value changes its form.
        import pyarrow as pa

        seen = set()
        for batch in batches:
            keep = []
            for key in zip(batch.column("__h1").to_pylist(), batch.column("__h2").to_pylist()):
                keep.append(key not in seen)
                seen.add(key)
            yield batch.filter(pa.array(keep, pa.bool_()))

    key = row_digest(hvfhv, column_names(HVFHV_LANDED))
    keyed = hvfhv.withColumns({"__h1": key["h1"], "__h2": key["h2"]})
    if pre_dedupe:
        keyed = keyed.mapInArrow(first_copies, keyed.schema)
    return keyed.dropDuplicates(["__h1", "__h2"]).drop("__h1", "__h2")


def start_dedupe_trips(spark: SparkSession, landing: str, lake_root: str, checkpoint: str,
                       pattern: str | None = None, trigger: str = "availableNow",
                       state_partitions: int | None = None) -> None:
    rows = dedupe_stream(landing_stream(spark, landing, HVFHV_LANDED, pattern))
    start_query(rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
             .option("path", lake_root), trigger, spark, state_partitions)


def run_stream_dedupe_trips(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "stream_dedupe")
    out = f"{run}/lake"
    start_dedupe_trips(spark, folder, out, f"{run}/checkpoint", "hvfhv_trips.parquet")
    return spark.read.parquet(out).select(*column_names(HVFHV_LANDED))


# ---------------------------------------------------------------- the same answers stated in SQL

STREAM_INGEST_TRIPS_SQL = ("SELECT NULLIF(regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1), '') AS batch_month, "
                           + ", ".join(f'"{c}"' for c in column_names(YELLOW_RAW))
                           + " FROM yellow_trips WHERE passenger_count IS DISTINCT FROM 0")

STREAM_DAILY_REVENUE_SQL = """
WITH t AS (
    SELECT 'yellow' AS service, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, total_amount FROM yellow_trips
    UNION ALL SELECT 'green', CAST(lpep_pickup_datetime AS DATE), total_amount FROM green_trips)
SELECT service, pickup_date, COUNT(*) AS n_trips,
       SUM(total_amount) AS revenue
FROM t GROUP BY 1, 2
"""

STREAM_HOURLY_ZONE_PICKUPS_SQL = """
SELECT date_trunc('hour', pickup_datetime) AS window_start,
       date_trunc('hour', pickup_datetime) + INTERVAL 1 HOUR AS window_end, PULocationID, COUNT(*) AS n_trips
FROM hvfhv_trips WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2, 3
"""

STREAM_DEDUPE_TRIPS_SQL = "SELECT DISTINCT * FROM hvfhv_trips"
