"""Every plan that has a SQL statement of its answer returns exactly that answer (DuckDB over the same files)."""

from __future__ import annotations

import importlib

import pytest

from tests.oracle import assert_same

REPORTS = [
    ("plans.revenue", n) for n in ("monthly_zone_revenue", "borough_monthly_revenue", "payment_type_mix",
                                   "tip_rate_by_zone", "refund_summary", "airport_fee_totals", "driver_pay_share",
                                   "hvfhv_license_monthly", "revenue_levels_report")
] + [("plans.timelines", "green_pickup_competition"), ("plans.timelines", "peak_trips_under_way")] + [
    ("plans.activity", n) for n in ("daily_trip_counts", "trips_on_day", "trips_by_party_size",
                                    "hourly_pickup_profile", "average_speed_by_zone", "wait_time_by_zone",
                                    "shared_ride_match_rate", "wav_fulfilment", "fhv_base_monthly_trips",
                                    "month_over_month_trips", "top_zones_per_month", "zone_pair_trip_counts")
] + [
    ("plans.questions", n) for n in ("longest_distance_day", "largest_tip_from_zone", "longest_duration",
                                     "busiest_pickup_zone", "active_vendors", "vendor_trip_count", "fleet_profile",
                                     "base_trip_count")
] + [
    ("plans.canonical", "canonical_trips"), ("plans.canonical", "service_monthly_summary"),
] + [
    ("plans.quality", n) for n in ("cleaning_audit", "missing_value_counts", "table_shape", "late_rows_report",
                                   "duplicate_rows_report", "dedupe_trips", "zone_lookup_issues",
                                   "unmatched_location_ids", "trip_validation_quarantine", "location_parity")
] + [("plans.sketches", "approx_top_zone_pairs"), ("plans.sketches", "quarterly_top_zone_pairs")]


def _check(spark, folder, module, name):
    mod = importlib.import_module(f"tripkit.{module}")
    df = getattr(mod, f"run_{name}")(spark, folder)
    assert_same(df, folder, getattr(mod, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("module,name", REPORTS, ids=[n for _, n in REPORTS])
def test_report_matches_sql(spark, sf001, module, name):
    _check(spark, sf001, module, name)


@pytest.mark.parametrize("module,name", REPORTS, ids=[n for _, n in REPORTS])
def test_report_matches_sql_on_odd_rows(spark, odd, module, name):
    _check(spark, odd, module, name)
