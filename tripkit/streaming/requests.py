"""Match the stream of ride requests to the stream of pickups.

Both streams deliver one month after the other. A request and its pickups meet under the values they share, in one
keyed state that holds an earliest pickup however many there are. The month serves as event time, so nothing in it
is late, and a month's state is let go once both streams have moved on to a later one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.functions.batches import batch_month, batch_start
from tripkit.schemas import parse_schema
from tripkit.streaming.jobs import ROCKSDB, event_time, landing_stream, start_query, state_partitions_for

REQUEST = parse_schema("source_file string, hvfhs_license_num string, dispatching_base_num string, PULocationID bigint, "
                       "DOLocationID bigint, request_datetime timestamp_ntz")
PICKUP = parse_schema("source_file string, hvfhs_license_num string, dispatching_base_num string, PULocationID bigint, "
                      "DOLocationID bigint, request_datetime timestamp_ntz, pickup_datetime timestamp_ntz")
KEYS = REQUEST.fieldNames()
MINUTES = 15


def request_matches(requests: DataFrame, pickups: DataFrame, minutes: int = MINUTES) -> DataFrame:
    """Each different request with the earliest pickup that answers it, up to ``minutes`` after it; NULL without one.

    Works on two streams, in update mode, as on two tables. Equal requests are one, NULL equal to NULL.
    """
    in_time = F.col("pickup_datetime").between(F.col("request_datetime"), F.col("request_datetime") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes)))
    sides = [requests.select(*KEYS, F.lit(None).cast("timestamp_ntz").alias("pickup_datetime"), F.lit(True).alias("requested")),
             pickups.select(*KEYS, F.when(in_time, F.col("pickup_datetime")).alias("pickup_datetime"), F.lit(False).alias("requested"))]
    month = batch_start(batch_month())
    dated = [side.withColumn("month_start", month).withColumn("month", event_time("month_start")).drop("month_start").withWatermark("month", "1 day") for side in sides]
    met = dated[0].unionByName(dated[1]).groupBy("month", *KEYS).agg(F.min("pickup_datetime").alias("pickup_datetime"), F.max("requested").alias("requested"))
    return met.where("requested").select(*KEYS, "pickup_datetime")


def start_request_matches(spark: SparkSession, requests: str, pickups: str, out_path: str, checkpoint: str, minutes: int = MINUTES,
                          trigger: str = "availableNow", state_partitions: int | None = None) -> None:
    """Match what lands in the folders ``requests`` and ``pickups``; each micro-batch writes the requests it changed.

    A micro-batch that is repeated after a stop replaces its own output. ``state_partitions`` is fixed at the first start;
    by default it follows from the rows that have landed by then."""
    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch={number}")

    found = request_matches(landing_stream(spark, requests, REQUEST), landing_stream(spark, pickups, PICKUP), minutes)
    start_query(found.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write), trigger, spark,
                state_partitions or state_partitions_for(spark, requests, pickups), ROCKSDB)


def read_request_matches(spark: SparkSession, out_path: str) -> DataFrame:
    """One row for each request seen so far. An answer only ever gets earlier, so the earliest one is the latest state."""
    return spark.read.schema(PICKUP).parquet(out_path).groupBy(*KEYS).agg(F.min("pickup_datetime").alias("pickup_datetime"))


STREAM_REQUEST_MATCHES_SQL = f"""
SELECT {', '.join(KEYS)},
       MIN(CASE WHEN pickup_datetime BETWEEN request_datetime AND request_datetime + INTERVAL {MINUTES} MINUTE THEN pickup_datetime END) AS pickup_datetime
FROM hvfhv_trips WHERE request_datetime IS NOT NULL GROUP BY ALL
"""
