"""Typed tables and pruned scans on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tripkit.functions.timeparts import on_date
from tripkit.plans import layouts
from tripkit.schemas import parse_schema
from tripkit.session import run_folder


@pytest.fixture()
def trips(spark):
    # Made-up trips: vendor, pickup day, passengers, fare.
    return spark.createDataFrame(
        [(1, dt.datetime(2022, 1, 1, 8), 2, 10.25), (1, dt.datetime(2022, 1, 1, 23, 59, 59), None, 5.5),
         (2, dt.datetime(2022, 1, 2, 0, 0), 3, None), (None, None, 0, 0.0), (2, dt.datetime(2022, 1, 2, 1), 2, -4.0)],
        "VendorID int, t timestamp_ntz, passenger_count int, fare_amount double")


def test_day_filter(trips):
    assert trips.where(on_date("t", "2022-01-01")).count() == 2


def test_typed_table_and_pruned_scan(spark, trips):
    root = run_folder(spark, "ops-test")
    typed = layouts.ctas_typed(spark, trips, "ops_typed", f"{root}/typed",
                               parse_schema("vendor bigint, pickup timestamp_ntz, n bigint, fare double"))
    assert typed.columns == ["vendor", "pickup", "n", "fare"] and dict(typed.dtypes)["n"] == "bigint"
    part = layouts.ctas_partitioned(spark, trips.withColumn("d", F.to_date("t")), "ops_part", f"{root}/part", "d")
    got = layouts.pruned_scan(part, "d", "2022-01-02", "2022-01-02")
    assert got.count() == 2
    assert "PartitionFilters: [isnotnull(d" in got._jdf.queryExecution().executedPlan().toString()
    assert layouts.pruned_scan(trips, "d", "2022-01-02", "2022-01-02", "t").count() == 2


@pytest.mark.parametrize("limit", [100_000, 3])
def test_exact_lower_median_matches_a_sort(spark, limit):
    import random

    from tripkit.operators.quantiles import exact_lower_medians

    rng = random.Random(7)
    # Made-up values: a skewed spread with many ties, some NULLs, and an all-NULL column.
    vals = [float(rng.choice([1, 1, 1, 2, 3])) if i % 3 else round(rng.expovariate(0.1), 2) for i in range(5000)]
    rows = [(v, None if i % 11 == 0 else v * 7 - 3, None) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "a double, b double, z double").repartition(5)
    got = exact_lower_medians(df, ["a", "b", "z"], accuracy=50, collect_limit=limit)
    for c, col in (("a", [r[0] for r in rows]), ("b", [r[1] for r in rows])):
        xs = sorted(x for x in col if x is not None)
        assert got[c] == xs[math.ceil(len(xs) / 2) - 1]
    assert got["z"] is None
