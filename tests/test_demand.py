"""The demand forecast covers every hour, learns only from the past and beats repeating the last week."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripkit.ml.demand import demand_forecast
from tripkit.session import run_folder
from tripkit.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf001", "sf0001", "odd"])
def test_forecast_beats_last_week(spark, request, folder):
    trips = read_table(spark, request.getfixturevalue(folder), "hvfhv_trips")
    found, errors = demand_forecast(trips, f"{run_folder(spark, 'demand-test')}/d")
    error = {r.forecast: r.mean_squared_error for r in errors.collect()}
    assert error["model"] <= error["last week"]
    zones = trips.where("pickup_datetime < '2022-12-01' AND PULocationID IS NOT NULL").select("PULocationID").distinct().count()
    rows = found.agg(F.count("*"), F.min("predicted_trips"), F.count_if(F.isnan("predicted_trips") | F.col("predicted_trips").isNull()), F.sum("n_trips"),
                     F.count_distinct("PULocationID", "hour_start")).first()
    assert (rows[0], rows[4]) == (zones * 31 * 24,) * 2 and rows[1] >= 0 and rows[2] == 0
    plain = trips.where("pickup_datetime >= '2022-12-01' AND pickup_datetime < '2023-01-01'").join(found.select("PULocationID").distinct(), "PULocationID").count()
    assert rows[3] == plain


def test_future_trips_change_nothing(spark, sf0001):
    trips = read_table(spark, sf0001, "hvfhv_trips")
    forecasts = [demand_forecast(t, f"{run_folder(spark, 'demand-test')}/d")[0].select("PULocationID", "hour_start", F.round("predicted_trips", 9))
                 for t in (trips, trips.where("pickup_datetime < '2022-12-01' OR PULocationID = 161"))]
    assert forecasts[0].exceptAll(forecasts[1]).count() == 0


def test_short_history(spark):
    # Made-up trips: no history at all, then one earlier trip.
    schema = "source_file string, PULocationID bigint, pickup_datetime timestamp_ntz"
    row = ("hvfhv_tripdata_2022-02.parquet", 7, dt.datetime(2022, 2, 3, 4, 5))
    for rows, n in (([], 0), ([row], 0), ([row, (row[0], 7, dt.datetime(2022, 1, 31, 23))], 28 * 24)):
        found, _ = demand_forecast(spark.createDataFrame(rows, schema), f"{run_folder(spark, 'demand-test')}/d")
        assert found.count() == n and found.where("predicted_trips < 0 OR isnan(predicted_trips)").count() == 0
