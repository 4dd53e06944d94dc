"""Alert when a dispatching base has had no pickup for a set time.

Each base keeps its last pickup and a timer. The timer goes off when the other bases show that the time has passed, so
an alert doesn't wait for the silent base to come back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tripkit.functions.batches import batch_month
from tripkit.streaming.jobs import HVFHV_LANDED, ROCKSDB, event_time, landing_stream, start_query

HOURS = 24


class Silences(StatefulProcessor):
    """Yields (base, last) for each pickup, in microseconds, that no other follows within ``micros``."""

    def __init__(self, micros: int):
        self.micros = micros

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", "at long")

    def _due(self, at: int) -> int:
        return (at + self.micros) // 1000 + 1  # a pickup right at the end of the time still counts

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        times = np.zeros(0, np.int64)
        for part in rows:  # only different instants are held, so copies and busy bases need no more room
            times = np.union1d(times, part["at"].to_numpy(np.int64))
        before = self.last.get()
        if before is not None:
            times = np.union1d(times, [before[0]])
            self.handle.deleteTimer(self._due(before[0]))
        self.last.update((int(times[-1]),))
        self.handle.registerTimer(self._due(int(times[-1])))
        yield self._alerts(key, times[:-1][np.diff(times) > self.micros])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        before = self.last.get()
        self.last.clear()
        yield self._alerts(key, np.array([before[0]], np.int64))

    def _alerts(self, key, times: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"dispatching_base_num": pd.Series([key[0]] * len(times), dtype=object), "at": times})

    def close(self) -> None:
        pass


def silent_bases(hvfhv: DataFrame, hours: int = HOURS) -> DataFrame:
    """(dispatching_base_num, last_pickup, alert_time) for each silence of over ``hours`` in a stream of trips.

    Months arrive in order and each whole, their rows in any order. Only trips picked up in their file's month count,
    those without a base or a pickup time don't.
    """
    counted = hvfhv.where(F.col("dispatching_base_num").isNotNull() & (F.date_format("pickup_datetime", "yyyy-MM") == batch_month()))
    timed = counted.select("dispatching_base_num", event_time("pickup_datetime").alias("event")).withWatermark("event", "0 seconds")
    alerts = timed.withColumn("at", F.unix_micros("event")).groupBy("dispatching_base_num").transformWithStateInPandas(
        Silences(hours * 3_600_000_000), "dispatching_base_num string, at long", "Append", "EventTime")
    seconds = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (F.col("at") / 1_000_000).cast("decimal(18,6)"))
    last = F.lit("1970-01-01").cast("timestamp_ntz") + seconds
    return alerts.select("dispatching_base_num", last.alias("last_pickup"), (last + F.make_dt_interval(F.lit(0), F.lit(hours))).alias("alert_time"))


def start_silent_bases(spark: SparkSession, landing: str, out_path: str, checkpoint: str, hours: int = HOURS,
                       trigger: str = "availableNow", state_partitions: int | None = None) -> None:
    """Append alerts to ``out_path`` as monthly files land."""
    alerts = silent_bases(landing_stream(spark, landing, HVFHV_LANDED), hours)
    start_query(alerts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).option("path", out_path),
                trigger, spark, state_partitions, ROCKSDB)  # timers need this state store


STREAM_SILENT_BASES_SQL = f"""
WITH p AS (SELECT DISTINCT dispatching_base_num AS base, pickup_datetime AS ts FROM hvfhv_trips
           WHERE dispatching_base_num IS NOT NULL AND strftime(pickup_datetime, '%Y-%m') = regexp_extract(source_file, '[0-9]{{4}}-[0-9]{{2}}')),
n AS (SELECT base, ts, lead(ts) OVER (PARTITION BY base ORDER BY ts) AS following FROM p)
SELECT base AS dispatching_base_num, ts AS last_pickup, ts + INTERVAL {HOURS} HOUR AS alert_time FROM n
WHERE ts + INTERVAL {HOURS} HOUR < coalesce(following, (SELECT MAX(ts) FROM p))
"""
