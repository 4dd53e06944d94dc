"""Activity reports: trip counts by day, hour, zone, base, licence and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripkit.functions.batches import batch_month
from tripkit.functions.ids import parse_location_id
from tripkit.functions.timeparts import (
    calendar_date, day_of_week_monday, day_start, duration_seconds, month_start_date, strict_timestamp,
)
from tripkit.operators.ranking import top_k_per_group
from tripkit.operators.zones import enrich_zones
from tripkit.sources.tables import read_table

# SQL for the strict for-hire time parse (exactly YYYY-MM-DD HH:MM:SS, else NULL).
STRICT_PICKUP_SQL = ("CASE WHEN regexp_full_match(pickup_datetime, "
                     "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
                     "THEN try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S') END")


def daily_trip_counts(green: DataFrame, pickup: str = "lpep_pickup_datetime") -> DataFrame:
    """Trips per pickup day (midnight of the day), ascending, NULL pickups last; empty days are absent."""
    return (green.groupBy(day_start(pickup).alias("pickup_day"))
                 .agg(F.count(F.lit(1)).alias("n_trips"))
                 .orderBy(F.col("pickup_day").asc_nulls_last()))


def run_daily_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    return daily_trip_counts(read_table(spark, folder, "green_trips"))


DAILY_TRIP_COUNTS_SQL = """
SELECT CAST(CAST(lpep_pickup_datetime AS DATE) AS TIMESTAMP) AS pickup_day, COUNT(*) AS n_trips
FROM green_trips GROUP BY 1 ORDER BY 1 ASC NULLS LAST
"""

# The day asked about by default in the single-day questions.
DEFAULT_DAY = "2022-01-15"


def trips_on_day(green: DataFrame, day: str = DEFAULT_DAY, pickup: str = "lpep_pickup_datetime") -> DataFrame:
    """Number of trips that start on ``day`` (one row, 0 when none).

    ``to_date(ts) = day`` is rewritten by the optimizer into a range on ``ts`` that reaches the Parquet reader.
    """
    return (green.where(calendar_date(pickup) == F.lit(day).cast("date"))
                 .agg(F.count(F.lit(1)).alias("n_trips")))


def run_trips_on_day(spark: SparkSession, folder: str) -> DataFrame:
    return trips_on_day(read_table(spark, folder, "green_trips"))


TRIPS_ON_DAY_SQL = f"""
SELECT COUNT(*) AS n_trips FROM green_trips WHERE CAST(lpep_pickup_datetime AS DATE) = DATE '{DEFAULT_DAY}'
"""

# The first pickup day of the batch year, asked about by default in the party-size question.
PARTY_DAY = "2022-01-01"


def trips_by_party_size(green: DataFrame, day: str = PARTY_DAY, sizes: tuple[int, ...] = (2, 3),
                        pickup: str = "lpep_pickup_datetime") -> DataFrame:
    """Trips with exactly each of ``sizes`` passengers on ``day``: one row, a ``trip_<n>`` column per size."""
    on_day = green.where((calendar_date(pickup) == F.lit(day).cast("date")) & F.col("passenger_count").isin(*sizes))
    return on_day.agg(*[F.count_if(F.col("passenger_count") == n).alias(f"trip_{n}") for n in sizes])


def run_trips_by_party_size(spark: SparkSession, folder: str) -> DataFrame:
    return trips_by_party_size(read_table(spark, folder, "green_trips"))


TRIPS_BY_PARTY_SIZE_SQL = f"""
SELECT CAST(COUNT(CASE WHEN passenger_count = 2 THEN 1 END) AS BIGINT) AS trip_2,
       CAST(COUNT(CASE WHEN passenger_count = 3 THEN 1 END) AS BIGINT) AS trip_3
FROM green_trips
WHERE CAST(lpep_pickup_datetime AS DATE) = DATE '{PARTY_DAY}' AND passenger_count IN (2, 3)
"""


def hourly_pickup_profile(yellow: DataFrame, green: DataFrame, hvfhv: DataFrame) -> DataFrame:
    """Trips per service, weekday (1 Monday to 7 Sunday) and pickup hour; NULL pickups left out."""
    pickups = (yellow.select(F.lit("yellow").alias("service"), F.col("tpep_pickup_datetime").alias("ts"))
               .unionByName(green.select(F.lit("green").alias("service"), F.col("lpep_pickup_datetime").alias("ts")))
               .unionByName(hvfhv.select(F.lit("hvfhv").alias("service"), F.col("pickup_datetime").alias("ts"))))
    return (pickups.where(F.col("ts").isNotNull())
                   .groupBy("service", day_of_week_monday("ts").alias("day_of_week"),
                            F.hour("ts").cast("int").alias("hour"))
                   .agg(F.count(F.lit(1)).alias("n_trips")))


def run_hourly_pickup_profile(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_pickup_profile(read_table(spark, folder, "yellow_trips"), read_table(spark, folder, "green_trips"),
                                 read_table(spark, folder, "hvfhv_trips"))


HOURLY_PICKUP_PROFILE_SQL = """
WITH p AS (
    SELECT 'yellow' AS service, tpep_pickup_datetime AS ts FROM yellow_trips
    UNION ALL SELECT 'green', lpep_pickup_datetime FROM green_trips
    UNION ALL SELECT 'hvfhv', pickup_datetime FROM hvfhv_trips)
SELECT service, CAST(isodow(ts) AS INTEGER) AS day_of_week, CAST(hour(ts) AS INTEGER) AS hour, COUNT(*) AS n_trips
FROM p WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""


def average_speed_by_zone(yellow: DataFrame) -> DataFrame:
    """Average speed (miles per hour) per pickup id over trips with both times, a positive duration and a
    distance: total miles over total hours."""
    secs = duration_seconds("tpep_pickup_datetime", "tpep_dropoff_datetime")
    valid = yellow.where(F.col("tpep_pickup_datetime").isNotNull() & F.col("tpep_dropoff_datetime").isNotNull()
                         & (F.col("tpep_dropoff_datetime") > F.col("tpep_pickup_datetime"))
                         & F.col("trip_distance").isNotNull())
    agg = (valid.groupBy("PULocationID")
                .agg(F.count(F.lit(1)).alias("n_trips"),
                     F.sum("trip_distance").alias("total_miles"),
                     (F.sum(secs).cast("double") / 3600.0).alias("total_hours")))
    return agg.withColumn("avg_mph", F.col("total_miles") / F.col("total_hours"))


def run_average_speed_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    return average_speed_by_zone(read_table(spark, folder, "yellow_trips"))


AVERAGE_SPEED_BY_ZONE_SQL = """
WITH a AS (
    SELECT PULocationID, COUNT(*) AS n_trips,
           SUM(trip_distance) AS total_miles,
           CAST(SUM(epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime)) AS DOUBLE) / 3600.0 AS total_hours
    FROM yellow_trips
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
      AND tpep_dropoff_datetime > tpep_pickup_datetime AND trip_distance IS NOT NULL
    GROUP BY 1)
SELECT PULocationID, n_trips, total_miles, total_hours, total_miles / total_hours AS avg_mph FROM a
"""


def wait_time_by_zone(hvfhv: DataFrame) -> DataFrame:
    """Mean and longest passenger wait in seconds, request to pickup, per pickup zone, over rows with both
    times (a pickup recorded before its request counts as a negative wait)."""
    wait = duration_seconds("request_datetime", "pickup_datetime")
    valid = hvfhv.where(F.col("request_datetime").isNotNull() & F.col("pickup_datetime").isNotNull())
    return (valid.select("PULocationID", wait.alias("wait"))
                 .groupBy("PULocationID")
                 .agg(F.count(F.lit(1)).alias("n_trips"),
                      (F.sum("wait").cast("double") / F.count(F.lit(1))).alias("avg_wait_seconds"),
                      F.max("wait").cast("bigint").alias("max_wait_seconds")))


def run_wait_time_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    return wait_time_by_zone(read_table(spark, folder, "hvfhv_trips"))


WAIT_TIME_BY_ZONE_SQL = """
SELECT PULocationID, COUNT(*) AS n_trips,
       CAST(SUM(epoch(pickup_datetime) - epoch(request_datetime)) AS DOUBLE) / COUNT(*) AS avg_wait_seconds,
       CAST(MAX(epoch(pickup_datetime) - epoch(request_datetime)) AS BIGINT) AS max_wait_seconds
FROM hvfhv_trips WHERE request_datetime IS NOT NULL AND pickup_datetime IS NOT NULL
GROUP BY 1
"""


def shared_ride_match_rate(hvfhv: DataFrame) -> DataFrame:
    """Shared-ride requests and matches per licence and pickup month (flags compared exactly with 'Y')."""
    req = F.col("shared_request_flag") == "Y"
    both = req & (F.col("shared_match_flag") == "Y")
    agg = (hvfhv.groupBy("hvfhs_license_num", month_start_date("pickup_datetime").alias("pickup_month"))
                .agg(F.count_if(req).alias("n_requests"), F.count_if(both).alias("n_matched")))
    return agg.withColumn("match_rate", F.when(F.col("n_requests") > 0,
                                               F.col("n_matched") / F.col("n_requests")))


def run_shared_ride_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    return shared_ride_match_rate(read_table(spark, folder, "hvfhv_trips"))


SHARED_RIDE_MATCH_RATE_SQL = """
WITH a AS (
    SELECT hvfhs_license_num, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
           CAST(COUNT(CASE WHEN shared_request_flag = 'Y' THEN 1 END) AS BIGINT) AS n_requests,
           CAST(COUNT(CASE WHEN shared_request_flag = 'Y' AND shared_match_flag = 'Y' THEN 1 END) AS BIGINT)
               AS n_matched
    FROM hvfhv_trips GROUP BY 1, 2)
SELECT *, CASE WHEN n_requests > 0 THEN n_matched / n_requests END AS match_rate FROM a
"""


def wav_fulfilment(hvfhv: DataFrame) -> DataFrame:
    """Wheelchair-accessible vehicle requests per licence, how many were met (both flags 'Y'), and matches
    made without a request; flags are compared exactly."""
    req = F.coalesce(F.col("wav_request_flag") == "Y", F.lit(False))
    matched = F.coalesce(F.col("wav_match_flag") == "Y", F.lit(False))
    agg = hvfhv.groupBy("hvfhs_license_num").agg(F.count(F.lit(1)).alias("n_trips"),
                                                 F.count_if(req).alias("n_wav_requests"),
                                                 F.count_if(req & matched).alias("n_wav_met"),
                                                 F.count_if(~req & matched).alias("n_wav_unrequested"))
    return agg.withColumn("fulfilment_rate", F.when(F.col("n_wav_requests") > 0,
                                                    F.col("n_wav_met") / F.col("n_wav_requests")))


def run_wav_fulfilment(spark: SparkSession, folder: str) -> DataFrame:
    return wav_fulfilment(read_table(spark, folder, "hvfhv_trips"))


WAV_FULFILMENT_SQL = """
WITH a AS (
    SELECT hvfhs_license_num, COUNT(*) AS n_trips,
           CAST(COUNT(CASE WHEN wav_request_flag = 'Y' THEN 1 END) AS BIGINT) AS n_wav_requests,
           CAST(COUNT(CASE WHEN wav_request_flag = 'Y' AND wav_match_flag = 'Y' THEN 1 END) AS BIGINT) AS n_wav_met,
           CAST(COUNT(CASE WHEN wav_request_flag IS DISTINCT FROM 'Y' AND wav_match_flag = 'Y' THEN 1 END) AS BIGINT)
               AS n_wav_unrequested
    FROM hvfhv_trips GROUP BY 1)
SELECT *, CASE WHEN n_wav_requests > 0 THEN n_wav_met / n_wav_requests END AS fulfilment_rate FROM a
"""


def typed_fhv(fhv: DataFrame) -> DataFrame:
    """For-hire text typed: strict times, integer location ids; base numbers and flags unchanged."""
    return fhv.select("dispatching_base_num",
                      strict_timestamp("pickup_datetime").alias("pickup_datetime"),
                      strict_timestamp("dropOff_datetime").alias("dropOff_datetime"),
                      parse_location_id("PUlocationID").alias("PUlocationID"),
                      parse_location_id("DOlocationID").alias("DOlocationID"),
                      "SR_Flag", "Affiliated_base_number", *[c for c in fhv.columns if c == "source_file"])


def fhv_base_monthly_trips(fhv: DataFrame) -> DataFrame:
    """For-hire trips per dispatching base (as stored) and pickup month, with shared-ride and
    missing-location counts."""
    month = month_start_date(strict_timestamp("pickup_datetime"))
    no_loc = F.col("PUlocationID").isNull() & F.col("DOlocationID").isNull()
    return (fhv.groupBy("dispatching_base_num", month.alias("pickup_month"))
               .agg(F.count(F.lit(1)).alias("n_trips"),
                    F.count_if(F.col("SR_Flag") == "1").alias("n_shared"),
                    F.count_if(no_loc).alias("n_no_location")))


def run_fhv_base_monthly_trips(spark: SparkSession, folder: str) -> DataFrame:
    return fhv_base_monthly_trips(read_table(spark, folder, "fhv_trips"))


FHV_BASE_MONTHLY_TRIPS_SQL = f"""
SELECT dispatching_base_num, CAST(date_trunc('month', {STRICT_PICKUP_SQL}) AS DATE) AS pickup_month,
       COUNT(*) AS n_trips,
       CAST(COUNT(CASE WHEN SR_Flag = '1' THEN 1 END) AS BIGINT) AS n_shared,
       CAST(COUNT(CASE WHEN PUlocationID IS NULL AND DOlocationID IS NULL THEN 1 END) AS BIGINT) AS n_no_location
FROM fhv_trips GROUP BY 1, 2
"""


def month_over_month_trips(yellow: DataFrame, green: DataFrame, hvfhv: DataFrame, fhv: DataFrame) -> DataFrame:
    """Trips per service and batch month, with the previous calendar month's count and the change ratio.

    The four tables are projected to (service, batch month), unioned and counted in one aggregation; the
    previous month comes from a window over the (few) monthly counts of each service, and counts only when
    it is the calendar month just before.
    """
    batches = (yellow.select(F.lit("yellow").alias("service"), batch_month().alias("batch_month"))
               .unionByName(green.select(F.lit("green").alias("service"), batch_month().alias("batch_month")))
               .unionByName(hvfhv.select(F.lit("hvfhv").alias("service"), batch_month().alias("batch_month")))
               .unionByName(fhv.select(F.lit("fhv").alias("service"), batch_month().alias("batch_month"))))
    monthly = batches.groupBy("service", "batch_month").agg(F.count(F.lit(1)).alias("n_trips"))
    w = Window.partitionBy("service").orderBy("batch_month")
    month_start_of = F.concat(F.col("batch_month"), F.lit("-01")).cast("date")
    previous = F.date_format(F.add_months(month_start_of, -1), "yyyy-MM")
    prev_n = F.when(F.lag("batch_month").over(w) == previous, F.lag("n_trips").over(w))
    return (monthly.withColumn("prev_n_trips", prev_n)
                   .select("service", "batch_month", "n_trips", "prev_n_trips",
                           (F.col("n_trips") / F.col("prev_n_trips") - 1).alias("change_ratio")))


def run_month_over_month_trips(spark: SparkSession, folder: str) -> DataFrame:
    return month_over_month_trips(*[read_table(spark, folder, t) for t in
                                    ("yellow_trips", "green_trips", "hvfhv_trips", "fhv_trips")])


MONTH_OVER_MONTH_TRIPS_SQL = """
WITH m AS (
    SELECT 'yellow' AS service, NULLIF(regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1), '') AS batch_month,
           COUNT(*) AS n_trips FROM yellow_trips GROUP BY 1, 2
    UNION ALL SELECT 'green', NULLIF(regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1), ''), COUNT(*)
           FROM green_trips GROUP BY 1, 2
    UNION ALL SELECT 'hvfhv', NULLIF(regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1), ''), COUNT(*)
           FROM hvfhv_trips GROUP BY 1, 2
    UNION ALL SELECT 'fhv', NULLIF(regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1), ''), COUNT(*)
           FROM fhv_trips GROUP BY 1, 2)
SELECT m.service, m.batch_month, m.n_trips, p.n_trips AS prev_n_trips,
       m.n_trips / p.n_trips - 1 AS change_ratio
FROM m LEFT JOIN m p
  ON p.service = m.service
 AND strftime(CAST(m.batch_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m') = p.batch_month
"""


def top_zones_per_month(hvfhv: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest pickup locations of each pickup month, ranked 1..k by trips (ties: lower id first).

    Trips are counted per (month, zone) first, so the ranking window only sees aggregated rows. Rows without
    a pickup time or a location id are not ranked.
    """
    counts = (hvfhv.where(F.col("pickup_datetime").isNotNull() & F.col("PULocationID").isNotNull())
                   .groupBy(month_start_date("pickup_datetime").alias("pickup_month"), "PULocationID")
                   .agg(F.count(F.lit(1)).alias("n_trips")))
    ranked = top_k_per_group(counts, ["pickup_month"], [F.col("n_trips").desc(), F.col("PULocationID").asc()], k)
    return ranked.select("pickup_month", F.col("rank").cast("int").alias("rank"), "PULocationID", "n_trips")


def run_top_zones_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return top_zones_per_month(read_table(spark, folder, "hvfhv_trips"))


TOP_ZONES_PER_MONTH_SQL = """
WITH c AS (
    SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month, PULocationID, COUNT(*) AS n_trips
    FROM hvfhv_trips WHERE pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL GROUP BY 1, 2),
r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY pickup_month ORDER BY n_trips DESC, PULocationID ASC) AS INTEGER)
              AS rank FROM c)
SELECT pickup_month, rank, PULocationID, n_trips FROM r WHERE rank <= 5
"""


def zone_pair_trip_counts(yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and mean distance per (pickup zone, drop-off zone) name pair.

    Both ends are left-joined to the lookup: an id listed twice counts its trips twice, an unmatched id
    gives a NULL name.
    """
    joined = enrich_zones(yellow, zones)
    return (joined.groupBy("PUZone", "DOZone")
                  .agg(F.count(F.lit(1)).alias("n_trips"),
                       F.avg("trip_distance").alias("avg_distance")))


def run_zone_pair_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    return zone_pair_trip_counts(read_table(spark, folder, "yellow_trips"), read_table(spark, folder, "zone_lookup"))


ZONE_PAIR_TRIP_COUNTS_SQL = """
WITH z AS (SELECT CASE WHEN regexp_full_match(trim(LocationID), '[+-]?[0-9]+')
                       THEN TRY_CAST(trim(LocationID) AS BIGINT) END AS k, Zone FROM zone_lookup)
SELECT a.Zone AS PUZone, b.Zone AS DOZone, COUNT(*) AS n_trips,
       AVG(y.trip_distance)
           AS avg_distance
FROM yellow_trips y
LEFT JOIN z a ON a.k IS NOT NULL AND a.k = y.PULocationID
LEFT JOIN z b ON b.k IS NOT NULL AND b.k = y.DOLocationID
GROUP BY 1, 2
"""
