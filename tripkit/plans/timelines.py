"""Questions about what came before or was under way at a time, answered in order of time.

Events are first reduced to one row for each key and instant. Their order is then followed within an hour or a day of
each key at a time, and what carries over from earlier ones enters each range as one more event at its start. So no
range is larger than its number of instants, and a busy key spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripkit.functions.timeparts import calendar_date, duration_seconds, hour_start
from tripkit.operators.duplicates import expand_copies
from tripkit.sources.tables import read_table


def latest_before(points: DataFrame, events: DataFrame, key: str, ts: str) -> DataFrame:
    """(key, ts, copies, latest) for each different key and time in ``points``: the latest event at or before it.

    Both tables hold the columns ``key`` and ``ts``. ``copies`` is how many points there are; ``latest`` is NULL without
    an event, or where the point's key or time is NULL, since a NULL matches nothing.
    """
    known = F.col(key).isNotNull() & F.col(ts).isNotNull()
    asked = points.groupBy(key, ts).agg(F.count("*").alias("copies"))
    both = asked.where(known).select(key, ts, "copies", F.lit(None).cast("timestamp_ntz").alias("event")).unionByName(
        events.where(known).select(F.col(key).cast(points.schema[key].dataType).alias(key), ts).distinct()
        .select(key, ts, F.lit(None).cast("bigint").alias("copies"), F.col(ts).alias("event")))
    both = both.withColumn("hour", hour_start(ts))
    earlier = Window.partitionBy(key).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)  # one row for each hour
    carried = both.groupBy(key, "hour").agg(F.max("event").alias("event")).select(
        key, F.col("hour").alias(ts), F.lit(None).cast("bigint").alias("copies"), F.max("event").over(earlier).alias("event"), "hour")
    so_far = Window.partitionBy(key, "hour").orderBy(ts)  # events at the same instant count
    found = both.unionByName(carried.where("event IS NOT NULL")).withColumn("latest", F.max("event").over(so_far))
    return found.where("copies IS NOT NULL").select(key, ts, "copies", "latest").unionByName(
        asked.where(~known).withColumn("latest", F.lit(None).cast("timestamp_ntz")))


def green_pickup_competition(green: DataFrame, hvfhv: DataFrame) -> DataFrame:
    """Each green trip with the latest high-volume pickup in its zone up to its own, and the seconds in between."""
    time = "lpep_pickup_datetime"
    cars = hvfhv.select("PULocationID", F.col("pickup_datetime").alias(time))
    found = latest_before(green.select("PULocationID", time), cars, "PULocationID", time)
    return expand_copies(found, "copies").select("PULocationID", time, F.col("latest").alias("last_hvfhv_pickup"),
                                                 duration_seconds("latest", time).alias("gap_seconds"))


def run_green_pickup_competition(spark: SparkSession, folder: str) -> DataFrame:
    return green_pickup_competition(read_table(spark, folder, "green_trips"), read_table(spark, folder, "hvfhv_trips"))


GREEN_PICKUP_COMPETITION_SQL = """
WITH cars AS (SELECT DISTINCT PULocationID, pickup_datetime FROM hvfhv_trips WHERE PULocationID IS NOT NULL AND pickup_datetime IS NOT NULL)
SELECT g.PULocationID, g.lpep_pickup_datetime, c.pickup_datetime AS last_hvfhv_pickup,
       date_diff('second', c.pickup_datetime, g.lpep_pickup_datetime) AS gap_seconds
FROM green_trips g ASOF LEFT JOIN cars c ON g.PULocationID = c.PULocationID AND g.lpep_pickup_datetime >= c.pickup_datetime
"""


def peak_under_way(trips: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """(key, day, peak, since): the most trips under way at once on each day of each key, and the first such instant.

    A trip counts from ``start`` up to, but not including, ``end``; one that ends before it begins, or lacks a time,
    never counts. Days on which nothing is under way are left out. NULL is a key of its own.
    """
    real = trips.where(F.col(start) < F.col(end))
    changes = real.select(key, F.col(start).alias("ts"), F.lit(1).cast("bigint").alias("change")).unionByName(
        real.select(key, F.col(end).alias("ts"), F.lit(-1).cast("bigint").alias("change")))
    changes = changes.groupBy(key, "ts").agg(F.sum("change").alias("change"))
    # Trips still under way at the end of a day enter each day up to the next change at midnight.
    by_day = Window.partitionBy(key).orderBy("day")  # one row for each day
    days = changes.groupBy(key, calendar_date("ts").alias("day")).agg(F.sum("change").alias("change")).select(
        key, "day", F.sum("change").over(by_day).alias("change"), F.lead("day").over(by_day).alias("next")).where("change > 0")
    carried = days.select(key, F.explode(F.sequence(F.date_add("day", 1), "next")).alias("ts"), "change").withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    instants = changes.unionByName(carried).groupBy(key, "ts").agg(F.sum("change").alias("change")).withColumn("day", calendar_date("ts"))
    running = instants.withColumn("running", F.sum("change").over(Window.partitionBy(key, "day").orderBy("ts")))
    return running.groupBy(key, "day").agg(F.max("running").alias("peak"), F.min_by("ts", F.struct(-F.col("running"), "ts")).alias("since")).where("peak > 0")


def peak_trips_under_way(hvfhv: DataFrame) -> DataFrame:
    """The largest number of high-volume trips under way at once, per licence and day."""
    return peak_under_way(hvfhv, "hvfhs_license_num", "pickup_datetime", "dropoff_datetime").select(
        "hvfhs_license_num", "day", F.col("peak").alias("peak_trips"), F.col("since").alias("peak_start"))


def run_peak_trips_under_way(spark: SparkSession, folder: str) -> DataFrame:
    return peak_trips_under_way(read_table(spark, folder, "hvfhv_trips"))


PEAK_TRIPS_UNDER_WAY_SQL = """
WITH t AS (SELECT hvfhs_license_num AS lic, pickup_datetime AS a, dropoff_datetime AS b FROM hvfhv_trips WHERE pickup_datetime < dropoff_datetime),
e AS (SELECT lic, a AS ts, 1 AS d FROM t UNION ALL SELECT lic, b, -1 FROM t
      UNION ALL SELECT DISTINCT lic, unnest(generate_series(date_trunc('day', a) + INTERVAL 1 DAY, b, INTERVAL 1 DAY)), 0 FROM t),
r AS (SELECT lic, ts, SUM(SUM(d)) OVER (PARTITION BY lic ORDER BY ts) AS n FROM e GROUP BY lic, ts)
SELECT lic AS hvfhs_license_num, CAST(ts AS DATE) AS day, CAST(MAX(n) AS BIGINT) AS peak_trips, arg_min(ts, (-n, ts)) AS peak_start
FROM r GROUP BY 1, 2 HAVING MAX(n) > 0
"""
