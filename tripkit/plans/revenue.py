"""Revenue reports: money per zone, borough, payment type, licence and month.

Money is summed as stored. Every report is one
scan and one aggregation: a partial aggregate in each task, then one shuffle of the partial rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripkit.functions.batches import batch_month
from tripkit.functions.ids import lookup_id
from tripkit.functions.timeparts import month_start, month_start_date
from tripkit.operators.zones import join_pickup_zone
from tripkit.sources.tables import read_table

REVENUE_COLUMNS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
                   "total_amount", "congestion_surcharge")


def monthly_zone_revenue(green: DataFrame, pickup: str = "lpep_pickup_datetime") -> DataFrame:
    """Revenue per pickup location and pickup month: eight money sums and two means.

    Every row counts (repeats, refunds and late rows); a NULL location or pickup forms its own group.
    The average columns keep their published spelling (``montly``).
    """
    sums = [F.sum(c).alias("revenue_monthly_fare" if c == "fare_amount" else f"revenue_monthly_{c}")
            for c in REVENUE_COLUMNS]
    return (green.groupBy(F.col("PULocationID").alias("revenue_zone"), month_start(pickup).alias("revenue_month"))
                 .agg(*sums,
                      F.avg("passenger_count").alias("avg_montly_passenger_count"),
                      F.avg("trip_distance").alias("avg_montly_trip_distance")))


def run_monthly_zone_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_zone_revenue(read_table(spark, folder, "green_trips"))


MONTHLY_ZONE_REVENUE_SQL = """
SELECT PULocationID AS revenue_zone,
       CAST(date_trunc('month', lpep_pickup_datetime) AS TIMESTAMP) AS revenue_month,
       SUM(fare_amount) AS revenue_monthly_fare,
       SUM(extra) AS revenue_monthly_extra,
       SUM(mta_tax) AS revenue_monthly_mta_tax,
       SUM(tip_amount) AS revenue_monthly_tip_amount,
       SUM(tolls_amount) AS revenue_monthly_tolls_amount,
       SUM(improvement_surcharge)
           AS revenue_monthly_improvement_surcharge,
       SUM(total_amount) AS revenue_monthly_total_amount,
       SUM(congestion_surcharge)
           AS revenue_monthly_congestion_surcharge,
       AVG(passenger_count) AS avg_montly_passenger_count,
       AVG(trip_distance)
           AS avg_montly_trip_distance
FROM green_trips
GROUP BY 1, 2
"""


def borough_monthly_revenue(yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, revenue and tips per pickup borough and pickup month (an unmatched id gives a NULL borough)."""
    joined = join_pickup_zone(yellow, zones, columns=("Borough",))
    return (joined.groupBy("Borough", month_start_date("tpep_pickup_datetime").alias("pickup_month"))
                  .agg(F.count(F.lit(1)).alias("n_trips"),
                       F.sum("total_amount").alias("total_amount"),
                       F.sum("tip_amount").alias("tip_amount")))


def run_borough_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return borough_monthly_revenue(read_table(spark, folder, "yellow_trips"), read_table(spark, folder, "zone_lookup"))


# The lookup key as the jobs read it: the trimmed LocationID text when it is a base-10 integer.
LOOKUP_KEY_SQL = ("CASE WHEN regexp_full_match(trim(LocationID), '[+-]?[0-9]+') "
                  "THEN TRY_CAST(trim(LocationID) AS BIGINT) END")

BOROUGH_MONTHLY_REVENUE_SQL = f"""
SELECT z.Borough AS Borough,
       CAST(date_trunc('month', y.tpep_pickup_datetime) AS DATE) AS pickup_month,
       COUNT(*) AS n_trips,
       SUM(y.total_amount) AS total_amount,
       SUM(y.tip_amount) AS tip_amount
FROM yellow_trips y
LEFT JOIN (SELECT {LOOKUP_KEY_SQL} AS k, Borough FROM zone_lookup) z
       ON z.k IS NOT NULL AND z.k = y.PULocationID
GROUP BY 1, 2
"""


def payment_type_mix(yellow: DataFrame) -> DataFrame:
    """Per pickup month and payment type: trips, their share of the month's trips, and the mean tip.

    The month totals come from a window over the aggregated rows (a few rows per month), not over trips.
    """
    per_type = (yellow.groupBy(month_start_date("tpep_pickup_datetime").alias("pickup_month"), "payment_type")
                      .agg(F.count(F.lit(1)).alias("n_trips"), F.avg("tip_amount").alias("avg_tip")))
    month_total = F.sum("n_trips").over(Window.partitionBy("pickup_month"))
    return per_type.select("pickup_month", "payment_type", "n_trips",
                           (F.col("n_trips") / month_total).alias("share"), "avg_tip")


def run_payment_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    return payment_type_mix(read_table(spark, folder, "yellow_trips"))


PAYMENT_TYPE_MIX_SQL = """
WITH per_type AS (
    SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month, payment_type,
           COUNT(*) AS n_trips,
           AVG(tip_amount) AS avg_tip
    FROM yellow_trips GROUP BY 1, 2)
SELECT pickup_month, payment_type, n_trips,
       n_trips / CAST(SUM(n_trips) OVER (PARTITION BY pickup_month) AS DOUBLE) AS share, avg_tip
FROM per_type
"""


def tip_rate_by_zone(yellow: DataFrame) -> DataFrame:
    """Mean tip as a fraction of fare for card trips with a positive fare and a known tip, per pickup id."""
    card = yellow.where((F.col("payment_type") == 1) & (F.col("fare_amount") > 0) & F.col("tip_amount").isNotNull())
    return (card.groupBy("PULocationID")
                .agg(F.count(F.lit(1)).alias("n_trips"),
                     F.avg(F.col("tip_amount") / F.col("fare_amount")).alias("avg_tip_rate")))


def run_tip_rate_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    return tip_rate_by_zone(read_table(spark, folder, "yellow_trips"))


TIP_RATE_BY_ZONE_SQL = """
SELECT PULocationID, COUNT(*) AS n_trips, AVG(tip_amount / fare_amount) AS avg_tip_rate
FROM yellow_trips
WHERE payment_type = 1 AND fare_amount > 0 AND tip_amount IS NOT NULL
GROUP BY 1
"""


def refund_summary(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Refund and void rows (negative totals) per service, batch month and vendor."""
    def refunds(df: DataFrame, service: str) -> DataFrame:
        return df.where(F.col("total_amount") < 0).select(
            F.lit(service).alias("service"), batch_month().alias("batch_month"), "VendorID", "total_amount")
    both = refunds(yellow, "yellow").unionByName(refunds(green, "green"))
    return (both.groupBy("service", "batch_month", "VendorID")
                .agg(F.count(F.lit(1)).alias("n_refunds"), F.sum("total_amount").alias("refund_total")))


def run_refund_summary(spark: SparkSession, folder: str) -> DataFrame:
    return refund_summary(read_table(spark, folder, "yellow_trips"), read_table(spark, folder, "green_trips"))


REFUND_SUMMARY_SQL = """
WITH refunds AS (
    SELECT 'yellow' AS service, NULLIF(regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1), '') AS batch_month,
           VendorID, total_amount FROM yellow_trips WHERE total_amount < 0
    UNION ALL
    SELECT 'green', NULLIF(regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1), ''),
           VendorID, total_amount FROM green_trips WHERE total_amount < 0)
SELECT service, batch_month, VendorID, COUNT(*) AS n_refunds,
       SUM(total_amount) AS refund_total
FROM refunds GROUP BY 1, 2, 3
"""


def airport_fee_totals(hvfhv: DataFrame) -> DataFrame:
    """Airport fees per pickup zone and pickup month, over rows that carry a fee (NULL fees count as none)."""
    with_fee = hvfhv.where(F.col("airport_fee") > 0)
    return (with_fee.groupBy("PULocationID", month_start_date("pickup_datetime").alias("pickup_month"))
                    .agg(F.count(F.lit(1)).alias("n_with_fee"), F.sum("airport_fee").alias("fee_total")))


def run_airport_fee_totals(spark: SparkSession, folder: str) -> DataFrame:
    return airport_fee_totals(read_table(spark, folder, "hvfhv_trips"))


AIRPORT_FEE_TOTALS_SQL = """
SELECT PULocationID, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
       COUNT(*) AS n_with_fee,
       SUM(airport_fee) AS fee_total
FROM hvfhv_trips WHERE airport_fee > 0
GROUP BY 1, 2
"""


def driver_pay_share(hvfhv: DataFrame) -> DataFrame:
    """Driver pay as a share of passenger fares per licence and pickup month (NULL when fares total 0)."""
    agg = (hvfhv.groupBy("hvfhs_license_num", month_start_date("pickup_datetime").alias("pickup_month"))
                .agg(F.sum("driver_pay").alias("pay_total"), F.sum("base_passenger_fare").alias("fare_total")))
    return agg.withColumn("pay_share", F.when(F.col("fare_total") != 0, F.col("pay_total") / F.col("fare_total")))


def run_driver_pay_share(spark: SparkSession, folder: str) -> DataFrame:
    return driver_pay_share(read_table(spark, folder, "hvfhv_trips"))


DRIVER_PAY_SHARE_SQL = """
WITH a AS (
    SELECT hvfhs_license_num, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
           SUM(driver_pay) AS pay_total,
           SUM(base_passenger_fare) AS fare_total
    FROM hvfhv_trips GROUP BY 1, 2)
SELECT hvfhs_license_num, pickup_month, pay_total, fare_total,
       CASE WHEN fare_total <> 0 THEN pay_total / fare_total END AS pay_share
FROM a
"""


def hvfhv_license_monthly(hvfhv: DataFrame) -> DataFrame:
    """Per licence and pickup month: trips, passenger fares, driver pay, tips and mean trip miles."""
    return (hvfhv.groupBy("hvfhs_license_num", month_start_date("pickup_datetime").alias("pickup_month"))
                 .agg(F.count(F.lit(1)).alias("n_trips"),
                      F.sum("base_passenger_fare").alias("fare_total"),
                      F.sum("driver_pay").alias("driver_pay_total"),
                      F.sum("tips").alias("tips_total"),
                      F.avg("trip_miles").alias("avg_trip_miles")))


def run_hvfhv_license_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return hvfhv_license_monthly(read_table(spark, folder, "hvfhv_trips"))


HVFHV_LICENSE_MONTHLY_SQL = """
SELECT hvfhs_license_num, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
       COUNT(*) AS n_trips,
       SUM(base_passenger_fare) AS fare_total,
       SUM(driver_pay) AS driver_pay_total,
       SUM(tips) AS tips_total,
       AVG(trip_miles) AS avg_trip_miles
FROM hvfhv_trips GROUP BY 1, 2
"""


# The columns of each level of the report, from the finest to the total.
REVENUE_LEVELS = {
    "zone_month": ("Borough", "PULocationID", "pickup_month"), "zone": ("Borough", "PULocationID"),
    "borough_month": ("Borough", "pickup_month"), "borough": ("Borough",), "month": ("pickup_month",), "total": (),
}


def revenue_levels(yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Yellow trips and revenue per zone and month with all subtotals, which add up: one row per level and group.

    Trips are counted per location and month first, so the lookup is joined to few rows and the subtotals cost no
    second scan. ``level`` tells a column that a level leaves out from a real NULL. An id listed several times takes its
    smallest borough. The total is there without trips too.
    """
    keys = REVENUE_LEVELS["zone_month"]
    found = yellow.groupBy("PULocationID", month_start_date("tpep_pickup_datetime").alias("pickup_month")).agg(
        F.count("*").alias("n_trips"), F.sum("total_amount").alias("total_amount"))
    boroughs = zones.groupBy(lookup_id("LocationID").alias("zone_key")).agg(F.min("Borough").alias("Borough")).where("zone_key IS NOT NULL")
    named = found.join(boroughs, found.PULocationID.cast("bigint") == boroughs.zone_key, "left").select(*keys, "n_trips", "total_amount")
    no_trips = named.sparkSession.createDataFrame([(None, None, None, 0, None)], named.schema)
    level = F.element_at(F.create_map(*[F.lit(x) for name, kept in REVENUE_LEVELS.items() for x in (
        sum(1 << (len(keys) - 1 - k) for k, c in enumerate(keys) if c not in kept), name)]), F.grouping_id().cast("int"))
    return (named.unionByName(no_trips).groupingSets([[F.col(c) for c in kept] for kept in REVENUE_LEVELS.values()], *keys)
            .agg(level.alias("level"), F.sum("n_trips").alias("n_trips"), F.sum("total_amount").alias("total_amount"))
            .where("n_trips > 0 OR level = 'total'").select("level", *keys, "n_trips", "total_amount"))


def run_revenue_levels_report(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_levels(read_table(spark, folder, "yellow_trips"), read_table(spark, folder, "zone_lookup"))


REVENUE_LEVELS_REPORT_SQL = """
WITH z AS (SELECT TRY_CAST(trim(LocationID) AS BIGINT) AS k, MIN(Borough) AS Borough FROM zone_lookup
           WHERE regexp_full_match(trim(LocationID), '[+-]?[0-9]+') GROUP BY 1),
t AS (SELECT z.Borough, y.PULocationID, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month, total_amount
      FROM yellow_trips y LEFT JOIN z ON z.k = y.PULocationID)
SELECT 'zone_month' AS level, Borough, PULocationID, pickup_month, COUNT(*) AS n_trips, SUM(total_amount) AS total_amount FROM t GROUP BY ALL
UNION ALL SELECT 'zone', Borough, PULocationID, NULL, COUNT(*), SUM(total_amount) FROM t GROUP BY Borough, PULocationID
UNION ALL SELECT 'borough_month', Borough, NULL, pickup_month, COUNT(*), SUM(total_amount) FROM t GROUP BY Borough, pickup_month
UNION ALL SELECT 'borough', Borough, NULL, NULL, COUNT(*), SUM(total_amount) FROM t GROUP BY Borough
UNION ALL SELECT 'month', NULL, NULL, pickup_month, COUNT(*), SUM(total_amount) FROM t GROUP BY pickup_month
UNION ALL SELECT 'total', NULL, NULL, NULL, COUNT(*), SUM(total_amount) FROM t
"""
