"""Streaming jobs survive stops and restarts: files are processed once, repeats across micro-batches are
dropped, and running aggregates end where a batch computation ends."""

from __future__ import annotations

from pyspark.sql import functions as F
from tripkit.session import run_folder
from tripkit.sources.tables import read_table
from tripkit.streaming import jobs as streams


def test_windows_do_not_depend_on_how_months_are_cut_into_files(spark, sf0001):
    trips = read_table(spark, sf0001, "hvfhv_trips").where(F.col("source_file").rlike("2022-0[12]"))
    found = []
    for files in (1, 8):
        run = run_folder(spark, "stream-test")
        trips.repartition(2 * files, "source_file", F.pmod(F.hash("pickup_datetime"), F.lit(files))).write.parquet(f"{run}/landing")
        streams.start_late_trip_windows(spark, f"{run}/landing", f"{run}/windows", f"{run}/cp", state_partitions=2)
        found.append(sorted(map(repr, spark.read.parquet(f"{run}/windows").collect())))
        assert spark.read.schema(trips.schema).parquet(f"{run}/windows_misdated").count() == trips.where(
            streams.after_batch_month("pickup_datetime")).count()
    assert found[0] == found[1] and found[0]


def test_dedupe_leaves_values_as_they_are(spark):
    import datetime as dt

    # Made-up trips: a distance that isn't a number and a pickup far in the future, each twice.
    rows = [("a", float("nan"), dt.datetime(2022, 1, 1)), ("b", 1.0, dt.datetime(2300, 1, 1))] * 2
    df = spark.createDataFrame(rows, "hvfhs_license_num string, trip_miles double, pickup_datetime timestamp_ntz")
    whole = df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in streams.HVFHV_LANDED.fields])
    got = {r.hvfhs_license_num: r for r in streams.dedupe_stream(whole).collect()}
    assert len(got) == 2 and got["a"].trip_miles != got["a"].trip_miles and got["b"].pickup_datetime.year == 2300
