"""Latest earlier events and trips under way against direct searches over small made-up trips."""

import datetime as dt
import random

import pytest

from tripkit.operators.duplicates import expand_copies
from tripkit.plans.revenue import revenue_levels
from tripkit.plans.timelines import latest_before, peak_under_way

START = dt.datetime(2022, 3, 1)


def moments(draw, n):
    return [None if draw.random() < 0.05 else START + dt.timedelta(minutes=10 * draw.randrange(600)) for _ in range(n)]


@pytest.mark.parametrize("seed", [1, 2])
def test_latest_before_matches_search(spark, seed):
    draw = random.Random(seed)
    points, events = ([(draw.choice([1, 2, 3, None]), t) for t in moments(draw, n)] for n in (150, 60))
    schema = "zone int, ts timestamp_ntz"
    found = expand_copies(latest_before(spark.createDataFrame(points, schema), spark.createDataFrame(events, "zone long, ts timestamp_ntz"), "zone", "ts"), "copies", 2)
    want = [(z, t, max((e for y, e in events if None not in (y, e, z, t) and y == z and e <= t), default=None)) for z, t in points]
    assert sorted(map(tuple, found.select("zone", "ts", "latest").collect()), key=str) == sorted(want, key=str)


def test_peak_matches_search(spark):
    draw = random.Random(3)
    trips = [(draw.choice(["a", None]), a, b) for a, b in zip(moments(draw, 80), moments(draw, 80))]
    trips += [("long", START, START + dt.timedelta(days=4)), ("midnight", START, START + dt.timedelta(days=1))] + [("twice", START, START + dt.timedelta(hours=1))] * 2
    real = [t for t in trips if None not in t[1:] and t[1] < t[2]]
    want = {}
    for key in {t[0] for t in real}:
        own = [t for t in real if t[0] == key]
        for day in range(6):
            first = START + dt.timedelta(days=day)
            counts = [(-sum(a <= at < b for _, a, b in own), at) for at in (first + dt.timedelta(minutes=10 * k) for k in range(144))]
            if min(counts)[0]:
                want[key, first.date()] = (-min(counts)[0], min(counts)[1])
    found = peak_under_way(spark.createDataFrame(trips, "key string, a timestamp_ntz, b timestamp_ntz"), "key", "a", "b").collect()
    assert {(r.key, r.day): (r.peak, r.since) for r in found} == want and len(found) == len(want)


def test_levels_without_trips_have_a_total(spark):
    trips = spark.createDataFrame([], "PULocationID int, tpep_pickup_datetime timestamp_ntz, total_amount double")
    zones = spark.createDataFrame([("1", "A")], "LocationID string, Borough string")
    assert [tuple(r) for r in revenue_levels(trips, zones).collect()] == [("total", None, None, None, 0, None)]
