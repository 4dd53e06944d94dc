"""Property tests: the column functions agree with plain-Python statements of the same rules on generated
values (one Spark job per generated batch)."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripkit.functions.ids import parse_location_id
from tripkit.functions.timeparts import strict_timestamp

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

time_text = st.builds(
    lambda y, mo, d, h, mi, s, sep: f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}",
    st.integers(1990, 2040), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25), st.integers(0, 61),
    st.integers(0, 61), st.sampled_from([" ", " ", " ", "T", "  "]))


def python_strict(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


@SETTINGS
@given(st.lists(st.one_of(time_text, st.text(max_size=20), st.none()), min_size=1, max_size=40))
def test_strict_timestamp_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(strict_timestamp("s")).collect()]
    assert got == [python_strict(t) for t in texts]


location_text = st.one_of(
    st.integers(-500, 500).map(str), st.integers(0, 500).map(lambda i: f"{i}.0"),
    st.integers(0, 500).map(lambda i: f"{i}.5"), st.sampled_from(["", " 7", "7 ", "N/A", "1e3", "+5", "-0"]))


def python_location(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+(\.0)?", text):
        return None
    return int(re.sub(r"\.0$", "", text))


@SETTINGS
@given(st.lists(st.one_of(location_text, st.none()), min_size=1, max_size=40))
def test_location_text_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    assert [r[0] for r in df.select(parse_location_id("s")).collect()] == [python_location(t) for t in texts]


cents = st.integers(-10_000_000, 10_000_000).map(lambda c: c / 100)


values = st.lists(st.one_of(st.integers(-50, 50).map(float), st.floats(-1e6, 1e6, allow_nan=False),
                            st.none()), min_size=1, max_size=300)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values, st.integers(1, 4))
def test_exact_median_matches_a_sort_under_forced_narrowing(spark, xs, parts):
    import math

    from tripkit.operators.quantiles import exact_lower_medians

    df = spark.createDataFrame([(x,) for x in xs], "x double").repartition(parts)
    got = exact_lower_medians(df, ["x"], accuracy=20, collect_limit=2)["x"]
    present = sorted(x for x in xs if x is not None)
    assert got == (present[math.ceil(len(present) / 2) - 1] if present else None)


row = st.tuples(st.one_of(st.none(), st.sampled_from(["a", "b", "", "a,b", '"', "ä"])),
                st.one_of(st.none(), st.sampled_from([0.0, -0.0, 1.5, 2.0])),
                st.one_of(st.none(), st.integers(-2, 2)))


@SETTINGS
@given(st.lists(row, min_size=2, max_size=40))
def test_row_keys_are_equal_exactly_for_equal_rows(spark, rows):
    from tripkit.operators.duplicates import row_digest

    df = spark.createDataFrame(rows, "s string, x double, n bigint")
    keys = [tuple(r[0]) for r in df.select(row_digest(df)).collect()]

    def norm(r):
        return (r[0], None if r[1] is None else r[1] + 0.0, r[2])

    for i in range(len(rows)):
        for j in range(len(rows)):
            assert (keys[i] == keys[j]) == (norm(rows[i]) == norm(rows[j]))
