"""Single-answer questions: the longest trip, the largest tip, the busiest zone, vendor and base counts.

A "largest" answer is a top-1 under a total order (explicit tie-breaks), planned as a per-task top-k, so
only one row per task crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.functions.timeparts import between_dates, between_instants, calendar_date, duration_seconds, strict_timestamp
from tripkit.operators.ranking import top_k
from tripkit.operators.zones import join_pickup_zone, join_zones_inner
from tripkit.sources.tables import read_table

LOOKUP_KEY_SQL = ("CASE WHEN regexp_full_match(trim(LocationID), '[+-]?[0-9]+') "
                  "THEN TRY_CAST(trim(LocationID) AS BIGINT) END")


def longest_distance_day(green: DataFrame, pickup: str = "lpep_pickup_datetime") -> DataFrame:
    """Pickup date and distance of the single longest trip; ties go to the earliest date, NULL dates last."""
    rows = green.where(F.col("trip_distance").isNotNull()).select(
        calendar_date(pickup).alias("pickup_date"), "trip_distance")
    return top_k(rows, [F.col("trip_distance").desc(), F.col("pickup_date").asc_nulls_last()], 1)


def run_longest_distance_day(spark: SparkSession, folder: str) -> DataFrame:
    return longest_distance_day(read_table(spark, folder, "green_trips"))


LONGEST_DISTANCE_DAY_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, trip_distance
FROM green_trips WHERE trip_distance IS NOT NULL
ORDER BY trip_distance DESC, pickup_date ASC NULLS LAST LIMIT 1
"""

# The pickup zone asked about by default.
DEFAULT_PICKUP_ZONE = "Dunyar East"


def largest_tip_from_zone(green: DataFrame, zones: DataFrame, zone: str = DEFAULT_PICKUP_ZONE) -> DataFrame:
    """Drop-off zone and tip of the largest tip among trips picked up in ``zone`` (names compared exactly).

    Both ends must exist in the lookup; NULL tips never win; ties go to the smallest drop-off name, NULL last.
    """
    joined = join_zones_inner(green.where(F.col("tip_amount").isNotNull()), zones)
    from_zone = joined.where(F.col("PUZone") == zone).select(F.col("DOZone").alias("Zone"),
                                                            F.col("tip_amount").alias("largest_tip"))
    return top_k(from_zone, [F.col("largest_tip").desc(), F.col("Zone").asc_nulls_last()], 1)


def run_largest_tip_from_zone(spark: SparkSession, folder: str) -> DataFrame:
    return largest_tip_from_zone(read_table(spark, folder, "green_trips"), read_table(spark, folder, "zone_lookup"))


LARGEST_TIP_FROM_ZONE_SQL = f"""
WITH z AS (SELECT {LOOKUP_KEY_SQL} AS k, Zone FROM zone_lookup)
SELECT b.Zone AS Zone, g.tip_amount AS largest_tip
FROM green_trips g
JOIN z a ON a.k = g.PULocationID
JOIN z b ON b.k = g.DOLocationID
WHERE a.Zone = '{DEFAULT_PICKUP_ZONE}' AND g.tip_amount IS NOT NULL
ORDER BY largest_tip DESC, Zone ASC NULLS LAST LIMIT 1
"""


def longest_duration(hvfhv: DataFrame) -> DataFrame:
    """The longest trip duration in hours (whole seconds of drop-off minus pickup); no row if none."""
    secs = duration_seconds("pickup_datetime", "dropoff_datetime")
    return (hvfhv.agg(F.max(secs).alias("secs"))
                 .where(F.col("secs").isNotNull())
                 .select((F.col("secs") / F.lit(3600.0)).alias("DiffInHours")))


def run_longest_duration(spark: SparkSession, folder: str) -> DataFrame:
    return longest_duration(read_table(spark, folder, "hvfhv_trips"))


LONGEST_DURATION_SQL = """
SELECT m / 3600.0 AS DiffInHours
FROM (SELECT MAX(epoch(dropoff_datetime) - epoch(pickup_datetime)) AS m FROM hvfhv_trips) t
WHERE m IS NOT NULL
"""


def busiest_pickup_zone(hvfhv: DataFrame, zones: DataFrame) -> DataFrame:
    """The pickup zone name with the most trips; unmatched ids form a NULL zone that can win.

    Ids sharing a name merge; ties go to the smallest name, NULL last.
    """
    joined = join_pickup_zone(hvfhv.select("PULocationID"), zones)
    counts = joined.groupBy("Zone").agg(F.count("PULocationID").alias("n_trips"))
    return top_k(counts, [F.col("n_trips").desc(), F.col("Zone").asc_nulls_last()], 1)


def run_busiest_pickup_zone(spark: SparkSession, folder: str) -> DataFrame:
    return busiest_pickup_zone(read_table(spark, folder, "hvfhv_trips"), read_table(spark, folder, "zone_lookup"))


BUSIEST_PICKUP_ZONE_SQL = f"""
SELECT z.Zone AS Zone, COUNT(h.PULocationID) AS n_trips
FROM hvfhv_trips h LEFT JOIN (SELECT {LOOKUP_KEY_SQL} AS k, Zone FROM zone_lookup) z
  ON z.k IS NOT NULL AND z.k = h.PULocationID
GROUP BY 1 ORDER BY n_trips DESC, Zone ASC NULLS LAST LIMIT 1
"""

# The date range asked about by default: the June batch.
DEFAULT_LO, DEFAULT_HI = "2022-06-01", "2022-06-30"


def active_vendors(yellow: DataFrame, lo: str = DEFAULT_LO, hi: str = DEFAULT_HI) -> DataFrame:
    """Distinct vendors seen in the inclusive range of pickup dates (NULL forms one row)."""
    return yellow.where(between_dates("tpep_pickup_datetime", lo, hi)).select("VendorID").distinct()


def run_active_vendors(spark: SparkSession, folder: str) -> DataFrame:
    return active_vendors(read_table(spark, folder, "yellow_trips"))


ACTIVE_VENDORS_SQL = f"""
SELECT DISTINCT VendorID FROM yellow_trips
WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '{DEFAULT_LO}' AND DATE '{DEFAULT_HI}'
"""

# The vendor and range asked about by default: vendor 1 over the second half of the year.
DEFAULT_VENDOR, VENDOR_LO, VENDOR_HI = 1, "2022-06-01", "2022-12-31"


def vendor_trip_count(yellow: DataFrame, lo: str = VENDOR_LO, hi: str = VENDOR_HI,
                      vendor: int = DEFAULT_VENDOR) -> DataFrame:
    """Trips of one vendor with a pickup date in ``[lo, hi]``: one row."""
    return (yellow.where(between_dates("tpep_pickup_datetime", lo, hi) & (F.col("VendorID") == vendor))
                  .agg(F.count(F.lit(1)).alias("trips")))


def run_vendor_trip_count(spark: SparkSession, folder: str) -> DataFrame:
    return vendor_trip_count(read_table(spark, folder, "yellow_trips"))


VENDOR_TRIP_COUNT_SQL = f"""
SELECT COUNT(*) AS trips FROM yellow_trips
WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '{VENDOR_LO}' AND DATE '{VENDOR_HI}'
  AND VendorID = {DEFAULT_VENDOR}
"""


def fleet_profile(fhv: DataFrame) -> DataFrame:
    """Total trips, distinct dispatching bases (as stored) and trips missing both location ids."""
    no_loc = F.col("PUlocationID").isNull() & F.col("DOlocationID").isNull()
    return fhv.agg(F.count(F.lit(1)).alias("n_trips"),
                   F.count_distinct("dispatching_base_num").alias("n_bases"),
                   F.count_if(no_loc).alias("n_no_location"))


def run_fleet_profile(spark: SparkSession, folder: str) -> DataFrame:
    return fleet_profile(read_table(spark, folder, "fhv_trips"))


FLEET_PROFILE_SQL = """
SELECT COUNT(*) AS n_trips, COUNT(DISTINCT dispatching_base_num) AS n_bases,
       CAST(COUNT(CASE WHEN PUlocationID IS NULL AND DOlocationID IS NULL THEN 1 END) AS BIGINT) AS n_no_location
FROM fhv_trips
"""

# The bases and drop-off instants asked about by default; a bare date bound means its midnight.
DEFAULT_BASES = ("B81207", "B89114", "B84244")
BASE_LO, BASE_HI = "2022-03-01", "2022-03-31"


def base_trip_count(fhv: DataFrame, lo: str = BASE_LO, hi: str = BASE_HI,
                    bases: Sequence[str] = DEFAULT_BASES) -> DataFrame:
    """Trips of the listed bases (compared as stored) whose drop-off lies in ``[lo, hi]``: one row."""
    dropoff = strict_timestamp("dropOff_datetime")
    return (fhv.where(F.col("dispatching_base_num").isin(*bases) & between_instants(dropoff, lo, hi))
               .agg(F.count(F.lit(1)).alias("n_trips")))


def run_base_trip_count(spark: SparkSession, folder: str) -> DataFrame:
    return base_trip_count(read_table(spark, folder, "fhv_trips"))


BASE_TRIP_COUNT_SQL = f"""
SELECT COUNT(*) AS n_trips FROM fhv_trips
WHERE dispatching_base_num IN {tuple(DEFAULT_BASES)}
  AND CASE WHEN regexp_full_match(dropOff_datetime, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
           THEN try_strptime(dropOff_datetime, '%Y-%m-%d %H:%M:%S') END
      BETWEEN TIMESTAMP '{BASE_LO} 00:00:00' AND TIMESTAMP '{BASE_HI} 00:00:00'
"""
