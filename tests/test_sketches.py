"""Approximate reports stay within their error bounds against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tripkit.functions.timeparts import month_start_date, strict_timestamp
from tripkit.operators.frequency import merged, most_frequent, summarized
from tripkit.plans import sketches
from tripkit.sources.tables import read_table


def test_distinct_bases_within_five_percent(spark, sf001):
    fhv = read_table(spark, sf001, "fhv_trips")
    approx = {r.pickup_month: r.approx_bases for r in sketches.approx_distinct_bases(fhv).collect()}
    exact = {r.m: r.n for r in fhv.groupBy(month_start_date(strict_timestamp("pickup_datetime")).alias("m"))
             .agg(F.count_distinct("dispatching_base_num").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert (approx[k] == n) if n < 20 else abs(approx[k] - n) <= 0.05 * n


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    hv = read_table(spark, sf001, "hvfhv_trips")
    got = {r.PULocationID: r for r in sketches.approx_trip_quantiles(hv).collect()}
    values = {}
    for r in hv.where(F.col("trip_miles").isNotNull()).select("PULocationID", "trip_miles").collect():
        values.setdefault(r.PULocationID, []).append(r.trip_miles)
    assert got.keys() == values.keys()
    for k, vs in values.items():
        vs.sort()
        n = len(vs)
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, got[k].median_miles), (0.9, got[k].p90_miles)):
            target = math.ceil(q * n)
            lo = sum(1 for x in vs if x < v) + 1
            hi = sum(1 for x in vs if x <= v)
            assert lo - tol <= target <= hi + tol


def test_small_summaries_merge_within_their_error(spark):
    # 20 frequent values among 30,000 that occur once, in three parts, with room for 1,000 values.
    rare = spark.range(30_000).select((F.col("id") + 1_000).alias("v"), (F.col("id") % 3).alias("part"))
    often = spark.range(20).select(F.col("id").alias("v"), F.explode(F.expr("sequence(1, 500 + 100 * id)")).alias("part")).withColumn("part", F.col("part") % 3)
    rows = rare.unionByName(often).unionByName(spark.range(5_000).select(F.lit(None).cast("long").alias("v"), (F.col("id") % 3).alias("part")))
    parts = summarized(rows, "v", "part", tracked=1_000)
    found = {r.value: r.n for r in most_frequent(merged(parts, tracked=1_000), k=21).collect()}
    exact = {k: 500 + 100 * k for k in range(20)} | {None: 5_000}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= 3.5 / 1_000 * rows.count() for k, n in exact.items())
    assert max(len(r.summary.sketch) for r in parts.collect()) < 32_000


def test_summary_of_no_rows(spark):
    none = spark.createDataFrame([], "v long, part long")
    assert most_frequent(summarized(none, "v"), k=3).count() == 0
    assert most_frequent(merged(summarized(none, "v", "part"), "part"), "part", k=3).count() == 0
