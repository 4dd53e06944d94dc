"""Round trips of the batch jobs: what is written reads back whole, reruns replace, appends add."""

from __future__ import annotations

from pyspark.sql import functions as F
from tripkit.plans import layouts
from tripkit.session import run_folder
from tripkit.sources.tables import read_table


def test_file_stats_spread_rows_evenly(spark, sf0001):
    green = read_table(spark, sf0001, "green_trips")
    out = f"{run_folder(spark, 'stats-test')}/out"
    stats = layouts.file_stats(spark, green, out, 4).collect()
    counts = [r.n_rows for r in stats]
    total = green.count()
    assert len(stats) == 4 and sum(counts) == total
    assert max(counts) - min(counts) <= 0.01 * total + 1


def test_quarantine_splits_valid_and_invalid_rows(spark, sf0001):
    from tripkit.plans import quality

    root = f"{run_folder(spark, 'quarantine-test')}/q"
    yellow = read_table(spark, sf0001, "yellow_trips")
    stored, per_reason = quality.quarantine(spark, yellow, root, "qt")
    clean, held = spark.table("qt_clean"), spark.table("qt_quarantine")
    assert clean.count() + held.count() == yellow.count() == stored.count()
    assert clean.where(F.size("reasons") > 0).count() == 0 and held.where(F.size("reasons") == 0).count() == 0
    counts = {r.reason: r.n_rows for r in per_reason.collect()}
    assert counts.get("zero_passengers") == yellow.where(F.col("passenger_count") == 0).count()


def test_tables_are_replaced_whole(spark, sf0001):
    from tripkit.plans import layouts, quality

    root = run_folder(spark, "rerun-test")
    yellow = read_table(spark, sf0001, "yellow_trips").where("tpep_pickup_datetime is not null")
    for rows in (yellow, yellow.limit(40)):
        dated = rows.withColumn("day", rows.tpep_pickup_datetime.cast("date"))
        assert layouts.ctas_partitioned(spark, dated, "rerun_days", f"{root}/days", "day").count() == rows.count()
        assert layouts.ctas_clustered(spark, dated, "rerun_vendors", f"{root}/vendors", "day", ["VendorID"]).count() == rows.count()
    for rows in (yellow, quality.validate_trips(yellow).where("is_valid").drop("is_valid", "reasons")):
        assert quality.trip_validation_quarantine(spark, rows, f"{root}/checked").count() == rows.count()
