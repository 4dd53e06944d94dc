"""One canonical trip schema for the four services, so they can be queried as one table.

Each service is mapped by name (prefixed time columns, drifting id spellings and types) and the four
projections are unioned by name. No shuffle is involved: the union only concatenates the scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.functions.batches import batch_month
from tripkit.functions.ids import parse_location_id
from tripkit.functions.timeparts import month_start_date, strict_timestamp
from tripkit.schemas import CANONICAL
from tripkit.sources.tables import read_table


def _null(type_name: str) -> Column:
    return F.lit(None).cast(type_name)


def _project(service: str, df: DataFrame, mapping: dict[str, Column]) -> DataFrame:
    cols = []
    for field in CANONICAL.fields:
        if field.name == "service":
            expr = F.lit(service)
        elif field.name == "batch_month":
            expr = batch_month("source_file")
        else:
            expr = mapping.get(field.name, _null(field.dataType.simpleString()))
        cols.append(expr.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def canonical_yellow(yellow: DataFrame) -> DataFrame:
    return _project("yellow", yellow, {
        "pickup_datetime": F.col("tpep_pickup_datetime"), "dropoff_datetime": F.col("tpep_dropoff_datetime"),
        "VendorID": F.col("VendorID"), "PULocationID": F.col("PULocationID"), "DOLocationID": F.col("DOLocationID"),
        "passenger_count": F.col("passenger_count"), "trip_distance": F.col("trip_distance"),
        "fare_amount": F.col("fare_amount"), "tip_amount": F.col("tip_amount"),
        "total_amount": F.col("total_amount"), "payment_type": F.col("payment_type")})


def canonical_green(green: DataFrame) -> DataFrame:
    return _project("green", green, {
        "pickup_datetime": F.col("lpep_pickup_datetime"), "dropoff_datetime": F.col("lpep_dropoff_datetime"),
        "VendorID": F.col("VendorID"), "PULocationID": F.col("PULocationID"), "DOLocationID": F.col("DOLocationID"),
        "passenger_count": F.col("passenger_count"), "trip_distance": F.col("trip_distance"),
        "fare_amount": F.col("fare_amount"), "tip_amount": F.col("tip_amount"),
        "total_amount": F.col("total_amount"), "payment_type": F.col("payment_type")})


def canonical_hvfhv(hvfhv: DataFrame) -> DataFrame:
    return _project("hvfhv", hvfhv, {
        "pickup_datetime": F.col("pickup_datetime"), "dropoff_datetime": F.col("dropoff_datetime"),
        "PULocationID": F.col("PULocationID"), "DOLocationID": F.col("DOLocationID"),
        "trip_distance": F.col("trip_miles"), "fare_amount": F.col("base_passenger_fare"),
        "tip_amount": F.col("tips"), "dispatching_base_num": F.col("dispatching_base_num")})


def canonical_fhv(fhv: DataFrame) -> DataFrame:
    return _project("fhv", fhv, {
        "pickup_datetime": strict_timestamp("pickup_datetime"), "dropoff_datetime": strict_timestamp("dropOff_datetime"),
        "PULocationID": parse_location_id("PUlocationID"), "DOLocationID": parse_location_id("DOlocationID"),
        "dispatching_base_num": F.col("dispatching_base_num")})


def canonical_trips(yellow: DataFrame, green: DataFrame, hvfhv: DataFrame, fhv: DataFrame) -> DataFrame:
    """Every row of the four services under one schema; a column a service lacks is a typed NULL."""
    return (canonical_yellow(yellow).unionByName(canonical_green(green))
            .unionByName(canonical_hvfhv(hvfhv)).unionByName(canonical_fhv(fhv)))


def _tables(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [read_table(spark, folder, t) for t in ("yellow_trips", "green_trips", "hvfhv_trips", "fhv_trips")]


def run_canonical_trips(spark: SparkSession, folder: str) -> DataFrame:
    return canonical_trips(*_tables(spark, folder))


_BATCH_SQL = "NULLIF(regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1), '')"
_STRICT = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
           "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END")
_LOC = "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+(\\.0)?') THEN TRY_CAST(regexp_replace({c}, '\\.0$', '') AS BIGINT) END"

CANONICAL_TRIPS_SQL = f"""
SELECT 'yellow' AS service, {_BATCH_SQL} AS batch_month, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, CAST(VendorID AS BIGINT) AS VendorID,
       CAST(PULocationID AS BIGINT) AS PULocationID, CAST(DOLocationID AS BIGINT) AS DOLocationID,
       CAST(trunc(passenger_count) AS BIGINT) AS passenger_count, trip_distance, fare_amount, tip_amount, total_amount,
       CAST(payment_type AS BIGINT) AS payment_type, CAST(NULL AS VARCHAR) AS dispatching_base_num
FROM yellow_trips
UNION ALL
SELECT 'green', {_BATCH_SQL}, lpep_pickup_datetime, lpep_dropoff_datetime, CAST(VendorID AS BIGINT),
       CAST(PULocationID AS BIGINT), CAST(DOLocationID AS BIGINT), CAST(passenger_count AS BIGINT), trip_distance,
       fare_amount, tip_amount, total_amount, CAST(payment_type AS BIGINT), CAST(NULL AS VARCHAR)
FROM green_trips
UNION ALL
SELECT 'hvfhv', {_BATCH_SQL}, pickup_datetime, dropoff_datetime, CAST(NULL AS BIGINT), PULocationID, DOLocationID,
       CAST(NULL AS BIGINT), trip_miles, base_passenger_fare, tips, CAST(NULL AS DOUBLE), CAST(NULL AS BIGINT),
       dispatching_base_num
FROM hvfhv_trips
UNION ALL
SELECT 'fhv', {_BATCH_SQL}, {_STRICT.format(c='pickup_datetime')}, {_STRICT.format(c='dropOff_datetime')},
       CAST(NULL AS BIGINT), {_LOC.format(c='PUlocationID')}, {_LOC.format(c='DOlocationID')}, CAST(NULL AS BIGINT),
       CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS BIGINT),
       dispatching_base_num
FROM fhv_trips
"""


def service_monthly_summary(canonical: DataFrame) -> DataFrame:
    """Trips, fares and mean distance per service and pickup month over the canonical table."""
    return (canonical.groupBy("service", month_start_date("pickup_datetime").alias("pickup_month"))
                     .agg(F.count(F.lit(1)).alias("n_trips"), F.sum("fare_amount").alias("fare_total"),
                          F.avg("trip_distance").alias("avg_distance")))


def run_service_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return service_monthly_summary(run_canonical_trips(spark, folder))


SERVICE_MONTHLY_SUMMARY_SQL = f"""
WITH c AS ({CANONICAL_TRIPS_SQL})
SELECT service, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month, COUNT(*) AS n_trips,
       SUM(fare_amount) AS fare_total,
       AVG(trip_distance) AS avg_distance
FROM c GROUP BY 1, 2
"""
