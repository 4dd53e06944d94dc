"""The physical plans have the shape the reports are designed for: broadcast lookups, filters reaching the
Parquet reader, partition pruning, and no Python evaluation inside built-in operators."""

from __future__ import annotations

import os

from tripkit.plans import activity, layouts, questions, revenue
from tripkit.session import run_folder
from tripkit.sources.tables import read_table, table_path


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_zone_joins_broadcast_the_lookup(spark, sf0001):
    df = activity.run_zone_pair_trip_counts(spark, sf0001)
    text = plan(df)
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    assert "SortMergeJoin" not in text


def test_day_filter_reaches_the_parquet_reader(spark, sf0001):
    df = activity.run_trips_on_day(spark, sf0001)
    text = plan(df)
    assert "PushedFilters: [IsNotNull(lpep_pickup_datetime)" in text
    assert "ReadSchema: struct<lpep_pickup_datetime:timestamp_ntz>" in text


def test_reports_stay_in_generated_code(spark, sf0001):
    for df in (revenue.run_monthly_zone_revenue(spark, sf0001), questions.run_busiest_pickup_zone(spark, sf0001),
               activity.run_hourly_pickup_profile(spark, sf0001)):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_partitioned_layout_reads_only_the_requested_days(spark, sf0001):
    root = run_folder(spark, "layouts-test")
    names = layouts.build_yellow_layouts(spark, table_path(sf0001, "yellow_trips"), root, prefix="yl_test")
    part = layouts.vendor_questions(spark.table(names["partitioned"]), "2022-06-01", "2022-06-30", 1)
    text = part._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_date" in text
    version, = os.listdir(f"{root}/partitioned")
    days = {d for d in os.listdir(f"{root}/partitioned/{version}") if d.startswith("pickup_date=")}
    assert len(days) > 30
    rows = {r.layout: (r.n_vendors, r.n_trips) for r in layouts.layout_equivalence(spark, names).collect()}
    assert len(set(rows.values())) == 1


def test_lookup_join_gives_the_same_rows_with_and_without_a_broadcast(spark, sf0001):
    from pyspark.sql import functions as F

    from tripkit.operators.zones import enrich_zones, join_pickup_zone

    trips = read_table(spark, sf0001, "yellow_trips").select("PULocationID", "DOLocationID", "trip_distance")
    zones = read_table(spark, sf0001, "zone_lookup")
    small, one = enrich_zones(trips, zones), join_pickup_zone(trips, zones, columns=("Borough",))
    assert "BroadcastHashJoin" in plan(small)
    rows, unmatched = small.collect(), one.where(F.col("Borough").isNull()).count()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = enrich_zones(trips, zones)
        assert "BroadcastHashJoin" not in plan(shuffled)
        assert sorted(map(repr, shuffled.collect())) == sorted(map(repr, rows))
        assert join_pickup_zone(trips, zones, columns=("Borough",)).where(F.col("Borough").isNull()).count() == unmatched > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
