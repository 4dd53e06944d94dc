"""Submitted job: one revenue report over yellow and green trips, asked in SQL of a view that holds both.

    spark-submit tripkit/plans/revenue_report_job.py --yellow yellow/ --green green/ --output report/
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.plans.revenue import REVENUE_COLUMNS
from tripkit.session import run_folder
from tripkit.sources.tables import table_path

PICKUP = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime"}


def street_trips(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Both services' trips in the columns that they share, with ``service`` and ``pickup_datetime``."""
    shared = ["PULocationID", "DOLocationID", "VendorID", "payment_type", "trip_distance", *REVENUE_COLUMNS]
    sides = [trips.select(F.lit(service).alias("service"), F.col(PICKUP[service]).alias("pickup_datetime"),
                          F.col("passenger_count").cast("double").alias("passenger_count"), *shared)
             for service, trips in (("yellow", yellow), ("green", green))]
    return sides[0].unionByName(sides[1])


def report_statement(view: str) -> str:
    """The report as Spark SQL over a view of ``street_trips``."""
    sums = ",\n  ".join(f"sum({c}) AS revenue_monthly_{'fare' if c == 'fare_amount' else c}" for c in REVENUE_COLUMNS)
    return f"""
WITH placed AS (
  SELECT *, CAST(trunc(pickup_datetime, 'month') AS timestamp_ntz) AS revenue_month FROM {view}
)
SELECT service, PULocationID AS revenue_zone, revenue_month,
  {sums},
  avg(passenger_count) AS avg_montly_passenger_count,
  avg(trip_distance) AS avg_montly_trip_distance
FROM placed
GROUP BY service, PULocationID, revenue_month"""


def revenue_report(spark: SparkSession, yellow_path: str, green_path: str, output: str,
                   view: str = "street_trips") -> DataFrame:
    """Register both services as ``view``, write the report to ``output`` (replacing it) and read it back."""
    street_trips(spark.read.parquet(yellow_path), spark.read.parquet(green_path)).createOrReplaceTempView(view)
    report = spark.sql(report_statement(view))
    report.write.mode("overwrite").parquet(output)
    return spark.read.schema(report.schema).parquet(output)


def run_revenue_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_report(spark, table_path(folder, "yellow_trips"), table_path(folder, "green_trips"),
                          f"{run_folder(spark, 'revenue_report')}/report")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Write monthly revenue per service and pickup location as Parquet.")
    for name in ("yellow", "green", "output"):
        parser.add_argument(f"--{name}", required=True)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("revenue-report").getOrCreate()
    print(f"wrote {revenue_report(spark, args.yellow, args.green, args.output).count()} rows to {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
