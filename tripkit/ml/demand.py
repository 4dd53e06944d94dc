"""Forecast hourly pickups per zone for a month from all trips before it.

The model is one rate for each zone and hour of the week. It mixes three views of the weeks before the month: the last
week alone, the mean of eight weeks, and the zone's mean spread by the city's weekly rhythm, which steadies zones with
few trips. The shares of the mix are fitted on the month before, forecast in the same way.
"""

from __future__ import annotations

import logging
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripkit.functions.batches import batch_month
from tripkit.functions.timeparts import hour_start
from tripkit.session import run_folder
from tripkit.sources.tables import read_table

log = logging.getLogger("tripkit.demand")

WEEKS = 8
VIEWS = ("last_week", "mean_week", "usual")


def _at(day: date) -> Column:
    return F.lit(day).cast("timestamp_ntz")


def _hour_of_week(ts: str) -> Column:
    return (F.weekday(ts) * 24 + F.hour(ts)).cast("int")


def next_month(day: date) -> date:
    return (day.replace(day=1) + timedelta(days=31)).replace(day=1)


def hourly_pickups(trips: DataFrame) -> DataFrame:
    """(PULocationID, hour_start, n) for every zone and hour with a pickup."""
    known = trips.where("PULocationID IS NOT NULL AND pickup_datetime IS NOT NULL")
    return known.groupBy("PULocationID", hour_start("pickup_datetime").alias("hour_start")).agg(F.count("*").alias("n"))


def hours_of(start: date) -> Column:
    """Every hour of the month that begins with ``start``, as rows."""
    return F.explode(F.sequence(_at(start), _at(next_month(start)) - F.make_dt_interval(F.lit(0), F.lit(1)), F.make_dt_interval(F.lit(0), F.lit(1))))


def weekly_views(counts: DataFrame, start: date) -> DataFrame:
    """(PULocationID, hour_of_week, and one column for each of VIEWS) for each zone with a trip before ``start``."""
    earlier = counts.where(F.col("hour_start") < _at(start))
    recent = earlier.where(F.col("hour_start") >= _at(start - timedelta(weeks=WEEKS))).groupBy("PULocationID", _hour_of_week("hour_start").alias("hour_of_week")).agg(
        F.sum(F.when(F.col("hour_start") >= _at(start - timedelta(weeks=1)), F.col("n")).otherwise(0)).alias("last_week"), (F.sum("n") / WEEKS).alias("mean_week"))
    cells = earlier.select("PULocationID").distinct().select("PULocationID", F.explode(F.sequence(F.lit(0), F.lit(167))).alias("hour_of_week"))
    filled = cells.join(recent, ["PULocationID", "hour_of_week"], "left").fillna(0, ["last_week", "mean_week"])
    mean = lambda *keys: F.avg("mean_week").over(Window.partitionBy(*keys))  # 168 rows for each zone in all
    return filled.withColumn("usual", F.coalesce(F.try_divide(mean("PULocationID") * mean("hour_of_week"), mean()), F.lit(0.0)))


def fit_shares(counts: DataFrame, start: date) -> list[float]:
    """The shares of VIEWS that would have forecast the month from ``start`` best, by least squares.

    Without any trip in the weeks before it, or in the month, the steadiest view counts alone.
    """
    hours = counts.sparkSession.range(1).select(hours_of(start).alias("hour_start")).groupBy(_hour_of_week("hour_start").alias("hour_of_week")).agg(F.count("*").alias("times"))
    month = counts.where((F.col("hour_start") >= _at(start)) & (F.col("hour_start") < _at(next_month(start))))
    came = month.groupBy("PULocationID", _hour_of_week("hour_start").alias("hour_of_week")).agg(F.sum("n").alias("came"))
    rows = weekly_views(counts, start).join(hours, "hour_of_week").join(came, ["PULocationID", "hour_of_week"], "left").fillna(0, ["came"])
    products = [F.sum(F.col(a) * F.col(b) * F.col("times")) for a in VIEWS for b in VIEWS] + [F.sum(F.col(a) * F.col("came")) for a in VIEWS]
    found = np.array([x or 0.0 for x in rows.agg(*products).first()], float)
    size = len(VIEWS)
    if not found[:size * size].any() or not found[size * size:].any():
        return [0.0] * (size - 1) + [1.0]
    return np.linalg.lstsq(found[:size * size].reshape(size, size), found[size * size:], rcond=1e-9)[0].tolist()


def fit_demand(counts: DataFrame, start: date, path: str) -> DataFrame:
    """Fit the model for the month from ``start``, store it as Parquet in the new folder ``path`` and return it.

    Only trips before ``start`` are looked at. Beside each ``rate`` stands what the last week alone would forecast.
    """
    shares = fit_shares(counts.where(F.col("hour_start") < _at(start)), (start - timedelta(days=1)).replace(day=1))
    mixed = sum((F.col(view) * share for view, share in zip(VIEWS, shares)), F.lit(0.0))
    weekly_views(counts, start).select("PULocationID", "hour_of_week", F.greatest(mixed, F.lit(0.0)).alias("rate"), "last_week").write.parquet(path)
    return counts.sparkSession.read.parquet(path)


def forecast(counts: DataFrame, model: DataFrame, start: date) -> DataFrame:
    """Each zone of the model and hour of the month: the trips that came, the forecast, and the last week's count."""
    grid = model.select("PULocationID").distinct().select("PULocationID", hours_of(start).alias("hour_start"))
    rates = grid.withColumn("hour_of_week", _hour_of_week("hour_start")).join(model, ["PULocationID", "hour_of_week"])
    return rates.join(counts, ["PULocationID", "hour_start"], "left").select(
        "PULocationID", "hour_start", F.coalesce("n", F.lit(0)).alias("n_trips"), F.col("rate").alias("predicted_trips"), "last_week")


def forecast_errors(found: DataFrame) -> DataFrame:
    """(forecast, mean_squared_error) of the model and of repeating the last week."""
    error = lambda c: F.avg(F.pow(F.col(c) - F.col("n_trips"), 2))
    both = found.agg(F.array(F.struct(F.lit("model").alias("forecast"), error("predicted_trips").alias("mean_squared_error")),
                             F.struct(F.lit("last week").alias("forecast"), error("last_week").alias("mean_squared_error"))).alias("errors"))
    return both.select(F.inline("errors"))


def demand_forecast(hvfhv: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """(forecast, errors) for the latest month that ``hvfhv`` has a file of; the fitted model is stored below ``path``."""
    latest = hvfhv.agg(F.max(batch_month())).first()[0]
    start = date.fromisoformat(f"{latest or '1970-01'}-01")
    hourly_pickups(hvfhv).write.parquet(f"{path}/hourly")
    counts = hvfhv.sparkSession.read.parquet(f"{path}/hourly")
    found = forecast(counts, fit_demand(counts, start, f"{path}/model"), start)
    return found.drop("last_week"), forecast_errors(found)


def run_demand_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    found, errors = demand_forecast(read_table(spark, folder, "hvfhv_trips"), run_folder(spark, "demand"))
    for row in errors.collect():
        log.info("mean squared error of the %s forecast: %s", row.forecast, row.mean_squared_error)
    return found
