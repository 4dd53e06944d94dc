"""Submittable job: attach pickup and drop-off zone names to trips and write ``PUZone, DOZone,
trip_distance`` as Parquet in a fixed number of files.

    spark-submit tripkit/plans/zone_distance_job.py --trips TRIPS --zones ZONES.csv --output OUT [--files 4]

``--trips`` is Parquet (a file, folder or glob); ``--zones`` is the lookup, read as header CSV text when it
is a CSV file. The lookup is broadcast after its size check, so the only shuffle is the final repartition.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from tripkit.sinks.files import CSV_NULL
from tripkit.sources import files as sources


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup: header CSV read as text, or Parquet as stored."""
    if sources.format_of(path) == "csv":
        return sources.scan_csv_header(spark, path, null_value=CSV_NULL, multi_line=True)
    return spark.read.parquet(path)


def submit(spark: SparkSession, trips_path: str, zones_path: str, out_path: str, n_files: int = 4) -> DataFrame:
    from tripkit.plans.jobs import zone_distance_job

    return zone_distance_job(spark, spark.read.parquet(trips_path), read_zone_lookup(spark, zones_path), out_path,
                             n_files)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Write zone names and distance of every trip as Parquet.")
    parser.add_argument("--trips", required=True)
    parser.add_argument("--zones", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--files", type=int, default=4)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("zone-distance").getOrCreate()
    written = submit(spark, args.trips, args.zones, args.output, args.files)
    print(f"wrote {written.count()} rows to {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
