"""Request matches and silence alerts agree with plain SQL over the same trips, also when stopped after any month."""

import json

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tripkit.session import run_folder
from tripkit.sources.tables import read_table
from tripkit.streaming import jobs
from tripkit.streaming.requests import PICKUP, REQUEST, STREAM_REQUEST_MATCHES_SQL, read_request_matches, start_request_matches
from tripkit.streaming.silence import STREAM_SILENT_BASES_SQL, start_silent_bases

# Months that land before each restart; the second start finds nothing new in between.
RUNS = [["2022-01", "2022-02", "2022-03"], [], ["2022-04"], [f"2022-{m:02d}" for m in range(5, 13)]]


def land(trips, months, *targets):
    for month in months:
        own = trips.where(F.col("source_file").contains(month)).coalesce(1)
        for columns, needed, path in targets:
            own.where(needed).select(*columns).write.mode("append").parquet(path)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_matches_survive_restarts(spark, request, folder):
    folder, run = request.getfixturevalue(folder), run_folder(spark, "requests-test")
    trips = read_table(spark, folder, "hvfhv_trips")
    for months in RUNS:
        land(trips, months, (REQUEST.fieldNames(), "request_datetime IS NOT NULL", f"{run}/requests"),
             (PICKUP.fieldNames(), "request_datetime IS NOT NULL AND pickup_datetime IS NOT NULL", f"{run}/pickups"))
        start_request_matches(spark, f"{run}/requests", f"{run}/pickups", f"{run}/out", f"{run}/checkpoint", state_partitions=2)
    assert_same(read_request_matches(spark, f"{run}/out"), folder, STREAM_REQUEST_MATCHES_SQL)
    held = spark.read.format("statestore").load(f"{run}/checkpoint")
    assert held.select(F.min("key.month")).first()[0].month == 12  # earlier months were let go


def test_request_state_is_on_disk_and_split_by_landed_rows(spark, sf0001, monkeypatch):
    monkeypatch.setattr(jobs, "STATE_ROWS", 100)
    run, trips = run_folder(spark, "requests-size-test"), read_table(spark, sf0001, "hvfhv_trips").where("request_datetime IS NOT NULL").limit(1000)
    land(trips, ["2022"], (REQUEST.fieldNames(), "true", f"{run}/requests"), (PICKUP.fieldNames(), "true", f"{run}/pickups"))
    rows = spark.read.parquet(f"{run}/requests").count()
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")
    try:
        start_request_matches(spark, f"{run}/requests", f"{run}/pickups", f"{run}/out", f"{run}/checkpoint")
    finally:
        spark.conf.set(provider, before)
    with open(f"{run}/checkpoint/offsets/0") as log:
        settings = json.loads(log.read().splitlines()[1])["conf"]
    assert settings[provider].endswith(".RocksDBStateStoreProvider")
    assert int(settings["spark.sql.shuffle.partitions"]) == -(-2 * rows // 100) > 8


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_alerts_survive_restarts(spark, request, folder):
    folder, run = request.getfixturevalue(folder), run_folder(spark, "silence-test")
    trips = read_table(spark, folder, "hvfhv_trips")
    for months in RUNS:
        land(trips, months, (trips.columns, "true", f"{run}/landing"))
        start_silent_bases(spark, f"{run}/landing", f"{run}/out", f"{run}/checkpoint", state_partitions=2)
    assert_same(spark.read.parquet(f"{run}/out"), folder, STREAM_SILENT_BASES_SQL)
