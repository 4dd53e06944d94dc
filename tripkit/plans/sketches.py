"""Approximate reports built on mergeable sketches.

Sketch aggregates are partial-aggregated in every task and merged after the shuffle, so their memory is
bounded per group whatever the row count: an HLL sketch for distinct counts, a quantile summary for
percentiles and a frequency summary for the busiest (pickup, drop-off) pairs. The frequency summary has room for
every pair of the published zones, so their counts are exact, and damaged ids beyond them can't make it grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripkit.functions.timeparts import month_start_date, strict_timestamp
from tripkit.operators.frequency import TRACKED, merged, most_frequent, summarized
from tripkit.session import run_folder
from tripkit.sources.tables import read_table

# HLL sketch size: 2^14 buckets, about 0.8% relative standard error; small sets are counted exactly.
HLL_LG_K = 14
# Quantile summary accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_bases(fhv: DataFrame) -> DataFrame:
    """Estimated distinct dispatching bases (compared as stored) per pickup month."""
    # The sketch skips empty text, so each number is counted with a character before it.
    month = month_start_date(strict_timestamp("pickup_datetime"))
    return (fhv.groupBy(month.alias("pickup_month"))
               .agg(F.hll_sketch_agg(F.concat(F.lit("="), "dispatching_base_num"), HLL_LG_K).alias("sketch"))
               .select("pickup_month", F.hll_sketch_estimate("sketch").cast("bigint").alias("approx_bases")))


def run_approx_distinct_bases(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_bases(read_table(spark, folder, "fhv_trips"))


def approx_trip_quantiles(hvfhv: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of trip miles per pickup zone (rows with miles only)."""
    q = F.percentile_approx("trip_miles", [0.5, 0.9], QUANTILE_ACCURACY)
    return (hvfhv.where(F.col("trip_miles").isNotNull())
                 .groupBy("PULocationID")
                 .agg(F.count(F.lit(1)).alias("n_trips"), q.alias("q"))
                 .select("PULocationID", "n_trips", F.col("q")[0].alias("median_miles"),
                         F.col("q")[1].alias("p90_miles")))


def run_approx_trip_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_trip_quantiles(read_table(spark, folder, "hvfhv_trips"))


def _with_pair(hvfhv: DataFrame) -> DataFrame:
    """Add ``pair``, the two location ids as one value: ``pickup/drop-off``, with nothing in place of a NULL."""
    ids = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("PULocationID", "DOLocationID")]
    return hvfhv.withColumn("pair", F.concat_ws("/", *ids))


def _ranked_pairs(summaries: DataFrame, *by: str, k: int) -> DataFrame:
    """The ``k`` busiest pairs of each summary, ties by ids ascending with NULL last.

    A summary gives all pairs it holds, which are of a fixed number, so equal counts are ranked the same on every run.
    """
    found = most_frequent(summaries, *by, k=TRACKED).select(
        *by, F.expr("try_cast(nullif(split(value, '/')[0], '') AS bigint)").alias("PULocationID"),
        F.expr("try_cast(nullif(split(value, '/')[1], '') AS bigint)").alias("DOLocationID"), F.col("n").alias("est_trips"))
    order = Window.partitionBy(*by).orderBy(F.col("est_trips").desc(), F.col("PULocationID").asc_nulls_last(),
                                            F.col("DOLocationID").asc_nulls_last())
    ranked = found.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return ranked.select(*by, "rank", "PULocationID", "DOLocationID", "est_trips")


def approx_top_zone_pairs(hvfhv: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent (pickup, drop-off) id pairs (NULL a value of its own), ranked by count,
    ties by ids ascending with NULL last."""
    return _ranked_pairs(summarized(_with_pair(hvfhv), "pair"), k=k)


def run_approx_top_zone_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_zone_pairs(read_table(spark, folder, "hvfhv_trips"))


APPROX_TOP_ZONE_PAIRS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, PULocationID ASC NULLS LAST, DOLocationID ASC NULLS LAST) AS INTEGER)
           AS rank, PULocationID, DOLocationID, n AS est_trips
FROM (SELECT PULocationID, DOLocationID, COUNT(*) AS n FROM hvfhv_trips GROUP BY 1, 2)
ORDER BY n DESC, PULocationID ASC NULLS LAST, DOLocationID ASC NULLS LAST LIMIT 20
"""


def store_monthly_pairs(spark: SparkSession, hvfhv: DataFrame, path: str) -> DataFrame:
    """Write one frequency summary of zone pairs for each pickup month (NULL a month of its own) and read them back."""
    monthly = summarized(_with_pair(hvfhv).withColumn("month", month_start_date("pickup_datetime")), "pair", "month")
    monthly.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def quarterly_top_zone_pairs(monthly: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest (pickup, drop-off) pairs of each quarter, merged from stored monthly summaries.

    No trip is read again, so a new month costs one summary, and any other period can be asked for in the same way.
    """
    quarters = monthly.withColumn("quarter", F.trunc("month", "quarter"))
    return _ranked_pairs(merged(quarters, "quarter"), "quarter", k=k)


def run_quarterly_top_zone_pairs(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{run_folder(spark, 'monthly_pairs')}/summaries"
    return quarterly_top_zone_pairs(store_monthly_pairs(spark, read_table(spark, folder, "hvfhv_trips"), path))


QUARTERLY_TOP_ZONE_PAIRS_SQL = """
SELECT quarter, CAST(place AS INTEGER) AS rank, PULocationID, DOLocationID, n AS est_trips
FROM (SELECT *, row_number() OVER (PARTITION BY quarter ORDER BY n DESC, PULocationID ASC NULLS LAST,
                                   DOLocationID ASC NULLS LAST) AS place
      FROM (SELECT CAST(date_trunc('quarter', pickup_datetime) AS DATE) AS quarter, PULocationID, DOLocationID, COUNT(*) AS n
            FROM hvfhv_trips GROUP BY 1, 2, 3))
WHERE place <= 10
"""
