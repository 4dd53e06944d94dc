"""Hand-built rows for the NULL, tie, time and lookup cases the reports must get right.

All trip and lookup rows in this file are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripkit.functions.ids import location_parity, parse_location_id
from tripkit.functions.timeparts import between_dates, between_instants, duration_seconds, strict_timestamp
from tripkit.operators import duplicates
from tripkit.operators.zones import enrich_zones
from tripkit.plans import activity, questions, revenue

T = dt.datetime


def test_instant_bounds_stop_at_midnight_but_date_bounds_cover_the_day(spark):
    df = spark.createDataFrame([(T(2022, 3, 31, 0, 0),), (T(2022, 3, 31, 10, 0),)], "t timestamp_ntz")
    assert df.where(between_instants("t", "2022-03-01", "2022-03-31")).count() == 1
    assert df.where(between_dates("t", "2022-03-01", "2022-03-31")).count() == 2


def test_strict_timestamps_and_location_text(spark):
    df = spark.createDataFrame([("2022-01-06 10:32:42", "132"), ("2022-02-30 10:00:00", "132.0"),
                                ("2022-13-01 00:00:00", "abc"), ("06-01-2022 10:00:00", ""), ("N/A", None),
                                ("", "1.5")], "s string, loc string")
    got = df.select(strict_timestamp("s").alias("t"), parse_location_id("loc").alias("l")).collect()
    assert [r.t for r in got] == [T(2022, 1, 6, 10, 32, 42), None, None, None, None, None]
    assert [r.l for r in got] == [132, 132, None, None, None, None]


def test_durations_are_whole_seconds_and_may_be_negative(spark):
    df = spark.createDataFrame([(T(2022, 1, 1, 0, 0, 0, 900000), T(2022, 1, 1, 0, 0, 2, 100000)),
                                (T(2022, 1, 1, 1, 0, 0), T(2022, 1, 1, 0, 59, 0)),
                                (None, T(2022, 1, 1))], "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(duration_seconds("a", "b")).collect()] == [2, -60, None]


def test_location_parity_labels(spark):
    df = spark.createDataFrame([(None,), (-3,), (0,), (7,)], "id bigint")
    assert [r[0] for r in df.select(location_parity("id")).collect()] == [None, "odd", "even", "odd"]


def _zones(spark):
    # Lookup with a non-numeric id, a repeated id, two ids sharing a name and a padded id.
    return spark.createDataFrame([("1", "B", "Alpha", "Z"), ("2", "B", "Beta", "Z"), ("2", "B", "Beta2", "Z"),
                                  ("NA", "B", "Nowhere", None), ("3", "B", "Alpha", "Z"), (" 4 ", "B", "Delta", "Z")],
                                 "LocationID string, Borough string, Zone string, service_zone string")


def test_lookup_quirks_never_fail_and_repeated_ids_multiply(spark):
    trips = spark.createDataFrame([(1, 2), (2, 1), (4, 9), (None, 1)], "PULocationID int, DOLocationID int")
    out = enrich_zones(trips, _zones(spark)).collect()
    assert sorted((r.PUZone or "-", r.DOZone or "-") for r in out) == [
        ("-", "Alpha"), ("Alpha", "Beta"), ("Alpha", "Beta2"), ("Beta", "Alpha"), ("Beta2", "Alpha"), ("Delta", "-")]


def test_busiest_zone_merges_shared_names_and_null_group_can_win(spark):
    hv = spark.createDataFrame([(1,), (3,), (99,), (98,), (97,), (None,)], "PULocationID bigint")
    row = questions.busiest_pickup_zone(hv, _zones(spark)).collect()
    assert [(r.Zone, r.n_trips) for r in row] == [(None, 3)]
    hv2 = spark.createDataFrame([(1,), (3,), (99,)], "PULocationID bigint")
    assert [(r.Zone, r.n_trips) for r in questions.busiest_pickup_zone(hv2, _zones(spark)).collect()] == [("Alpha", 2)]


def test_largest_tip_skips_null_tips_and_breaks_ties_by_name(spark):
    green = spark.createDataFrame([(1, 2, None), (1, 2, 5.0), (1, 1, 5.0), (1, 9, 50.0)],
                                  "PULocationID int, DOLocationID int, tip_amount double")
    row = questions.largest_tip_from_zone(green, _zones(spark), "Alpha").collect()
    assert [(r.Zone, r.largest_tip) for r in row] == [("Alpha", 5.0)]


def test_empty_input_gives_zero_counts_and_empty_groups(spark):
    green = spark.createDataFrame([], "lpep_pickup_datetime timestamp_ntz, passenger_count int, PULocationID int, "
                                      "fare_amount double, extra double, mta_tax double, tip_amount double, "
                                      "tolls_amount double, improvement_surcharge double, total_amount double, "
                                      "congestion_surcharge double, trip_distance double")
    assert activity.trips_on_day(green).collect()[0].n_trips == 0
    assert revenue.monthly_zone_revenue(green).count() == 0
    assert questions.longest_distance_day(green).count() == 0


def test_all_null_groups_sum_to_null_and_money_sums_are_exact(spark):
    green = spark.createDataFrame(
        [(T(2022, 1, 3), 1, 0.1, None), (T(2022, 1, 4), 1, 0.2, None), (T(2022, 1, 5), 1, 0.7, None)],
        "lpep_pickup_datetime timestamp_ntz, PULocationID int, fare_amount double, congestion_surcharge double")
    for c in ("extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
              "passenger_count", "trip_distance"):
        green = green.withColumn(c, F.lit(None).cast("double"))
    row = revenue.monthly_zone_revenue(green).collect()[0]
    assert row.revenue_monthly_fare == 1.0
    assert row.revenue_monthly_congestion_surcharge is None
    assert row.avg_montly_passenger_count is None


def test_copies_are_counted_with_null_equal_to_null(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "a"), (None, None)], "a int, b string")
    got = duplicates.count_copies(df).collect()
    assert sorted((r.a or 0, r.b or "", r.n_copies) for r in got) == [(0, "", 1), (1, "", 2), (1, "a", 1)]
    stats = duplicates.repeat_stats(df.withColumn("g", F.lit("x")), ["g"]).collect()[0]
    assert (stats.n_rows, stats.n_distinct, stats.n_repeated) == (4, 3, 1)


def test_validation_rules_and_reason_order(spark):
    from tripkit.plans.quality import validate_trips

    # Made-up yellow rows: one clean, one breaking several rules, one with only NULL count and fare.
    cols = ("tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count double, "
            "fare_amount double, total_amount double, PULocationID int, DOLocationID int, source_file string")
    f = "yellow_tripdata_2022-03.csv.gz"
    rows = [(T(2022, 3, 2, 8), T(2022, 3, 2, 8, 20), 1.0, 10.0, 12.0, 10, 20, f),
            (T(2022, 2, 27, 8), T(2022, 2, 27, 7), 0.0, -5.0, -6.0, 0, None, f),
            (T(2022, 3, 2, 8), T(2022, 3, 2, 8, 20), None, None, 3.0, 265, 1, f),
            (None, None, 1.0, 1.0, 1.0, 5, 5, f)]
    got = validate_trips(spark.createDataFrame(rows, cols)).collect()
    assert [(r.is_valid, list(r.reasons)) for r in got] == [
        (True, []),
        (False, ["bad_dropoff", "bad_location", "negative_amount", "outside_batch", "zero_passengers"]),
        (True, []),
        (False, ["bad_dropoff", "null_pickup"])]


def test_row_digest_tells_rows_apart_exactly(spark):
    from tripkit.operators.duplicates import row_digest

    # Made-up rows differing only in a microsecond, a sign of zero, NULL against text, or text quoting.
    rows = [(T(2022, 1, 1, 0, 0, 0, 1), 0.0, "a"), (T(2022, 1, 1, 0, 0, 0, 2), 0.0, "a"),
            (T(2022, 1, 1, 0, 0, 0, 1), -0.0, "a"), (T(2022, 1, 1, 0, 0, 0, 1), 0.0, None),
            (T(2022, 1, 1, 0, 0, 0, 1), 0.0, 'a","b'), (T(2022, 1, 1, 0, 0, 0, 1), 0.0, "a")]
    df = spark.createDataFrame(rows, "t timestamp_ntz, x double, s string")
    digests = [r[0] for r in df.select(row_digest(df)).collect()]
    assert digests[0] == digests[2] == digests[5]
    assert len({digests[0], digests[1], digests[3], digests[4]}) == 4
    assert df.distinct().count() == len(set(digests))
    swapped = spark.createDataFrame([("a", None), (None, "a")], "p string, q string")
    keys = [r[0] for r in swapped.select(row_digest(swapped)).collect()]
    assert keys[0] != keys[1]


def test_vectorized_label_matches_the_native_expression(spark):
    from tripkit.functions.udfs import even_odd, vectorized_label

    df = spark.createDataFrame([(None,), (-3,), (0,), (7,), (132,)], "id bigint")
    got = df.select(location_parity("id").alias("a"), vectorized_label(even_odd, "id").alias("b")).collect()
    assert all(r.a == r.b for r in got)
