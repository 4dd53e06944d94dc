"""Differing CSV files as one table, and the types found in them; all lines are made up for the test."""

import datetime as dt
import gzip
import os

from tripkit.plans import csv_files, revenue
from tripkit.plans.csv_files import csv_column_types, typed_csv_trips
from tripkit.plans.revenue_report_job import run_revenue_report_job
from tripkit.sources.tables import read_table

FILES = {
    "yellow_tripdata_2019-07_00.csv": ["VendorID,tpep_pickup_datetime,passenger_count,trip_distance", "", "1,2019-07-01 00:00:01,2,1.5", "2,2019-13-01 00:00:01,,N/A", "1"],
    "green_tripdata_2020-01_00.csv": ['"trip_distance","lpep_pickup_datetime","PUlocationID","store_and_fwd_flag"', '2,2020-01-05 10:00:00,7.0,"N"', '.5,2020-01-05 10:00:00\n,7.0,'],
    "green_tripdata_2020-02_00.csv": ["PULocationID,ehail_fee", "7,"],
}


def lines(spark):
    return spark.createDataFrame([(f, k, line) for f, own in FILES.items() for k, line in enumerate(own, 1)], "source_file string, line_no long, line string")


def test_typed_rows(spark):
    rows = {(r.batch_month, r.VendorID, r.trip_distance, r.PULocationID, r.pickup_datetime, r.passenger_count, r.store_and_fwd_flag, r.service) for r in typed_csv_trips(lines(spark)).collect()}
    assert rows == {("2019-07", 1, 1.5, None, dt.datetime(2019, 7, 1, 0, 0, 1), 2, None, "yellow"), ("2019-07", 2, None, None, None, None, None, "yellow"),
                    ("2019-07", 1, None, None, None, None, None, "yellow"), ("2020-01", None, 2.0, 7, dt.datetime(2020, 1, 5, 10), None, "N", "green"),
                    ("2020-01", None, None, 7, None, None, None, "green"), ("2020-02", None, None, 7, None, None, None, "green")}


def test_column_types(spark):
    found = {(r.source_file[:15] + r.source_file[15:22], r.position): (r.column_name, r.inferred_type, r.n_missing, r.drifts) for r in csv_column_types(lines(spark)).collect()}
    assert found[("yellow_tripdata_2019-07"[:22], 1)] == ("VendorID", "bigint", 0, False)
    assert found[("yellow_tripdata_2019-07"[:22], 3)] == ("passenger_count", "bigint", 2, False)
    assert found[("yellow_tripdata_2019-07"[:22], 4)] == ("trip_distance", "string", 1, False)
    assert found[("green_tripdata_2020-01"[:22], 3)] == ("PUlocationID", "double", 0, True)
    assert found[("green_tripdata_2020-02"[:22], 1)] == ("PULocationID", "bigint", 0, True)
    assert found[("green_tripdata_2020-02"[:22], 2)] == ("ehail_fee", None, 1, False)


def test_revenue_report_holds_the_green_report(spark, sf0001):
    report = run_revenue_report_job(spark, sf0001)
    green = revenue.monthly_zone_revenue(read_table(spark, sf0001, "green_trips"))
    assert report.columns == ["service", *green.columns]
    amounts = lambda rows: {(r.revenue_zone, r.revenue_month): round(r.revenue_monthly_total_amount or 0, 6) for r in rows.collect()}
    assert amounts(report.where("service = 'green'")) == amounts(green)


def test_one_view_over_files_with_differing_headers(spark, scratch):
    # Made-up files: two roots, other columns, another order and other spellings; one is compressed.
    files = {"a/yellow_tripdata_2020-01.csv": "VendorID,passenger_count,total_amount\n\n1,0,5\n1,1,2.5\n2,,1\n",
             "a/yellow_tripdata_2020-02.csv": "total_amount,Passenger_Count,congestion_surcharge\n7,1.0,2\nN/A,2\n",
             "b/green_tripdata_2020-01.csv.gz": '"passenger_count","total_amount"\n3,4\n'}
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/{name}"), exist_ok=True)
        with open(f"{scratch}/{name}", "wb") as file:
            file.write(gzip.compress(text.encode()) if name.endswith("gz") else text.encode())
    found = csv_files.csv_view_report(spark, [f"{scratch}/a/yellow_*.csv", f"{scratch}/b/*.csv.gz"]).collect()
    assert {tuple(r) for r in found} == {("yellow", "2020-01", 2, 3.5, None), ("yellow", "2020-02", 2, 7.0, 2.0), ("green", "2020-01", 1, 4.0, None)}
