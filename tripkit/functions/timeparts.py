"""Time expressions on zoneless (wall-clock) trip timestamps.

Trip times carry no time zone. Every helper here works on ``timestamp_ntz`` values and date arithmetic, so
results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as a trip time: exactly YYYY-MM-DD HH:MM:SS.
STRICT_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_timestamp(text: str | Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` text as a zoneless timestamp; any other text, or an impossible
    date or time (month 13, 30 February, hour 24), gives NULL instead of failing the job."""
    t = _col(text)
    return F.when(t.rlike(STRICT_TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def calendar_date(ts: str | Column) -> Column:
    """The calendar date of a wall-clock time (``to_date``); NULL stays NULL."""
    return F.to_date(_col(ts))


def day_start(ts: str | Column) -> Column:
    """Midnight of the day of ``ts`` as ``timestamp_ntz`` (``date_trunc('day', ..)`` without a zone)."""
    return F.to_date(_col(ts)).cast("timestamp_ntz")


def hour_start(ts: str | Column) -> Column:
    """The full hour of ``ts`` as ``timestamp_ntz``."""
    return day_start(ts) + F.make_dt_interval(F.lit(0), F.hour(_col(ts)), F.lit(0), F.lit(0))


def month_start_date(ts: str | Column) -> Column:
    """First day of the month of ``ts``, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def month_start(ts: str | Column) -> Column:
    """First instant of the month of ``ts`` as ``timestamp_ntz`` (``date_trunc('month', ..)`` without a zone)."""
    return month_start_date(ts).cast("timestamp_ntz")


def duration_seconds(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when ``end`` is earlier); NULL if either is NULL.

    Both times are truncated to the second first, so the result is the difference of epoch seconds.
    """
    s = F.date_trunc("second", _col(start)).cast("timestamp_ntz")
    e = F.date_trunc("second", _col(end)).cast("timestamp_ntz")
    return F.timestamp_diff("SECOND", s, e)


def between_dates(ts: str | Column, lo, hi) -> Column:
    """Rows whose calendar date lies in ``[lo, hi]``, whole days included.

    Written as a half-open range on the timestamp itself so the predicate reaches the Parquet reader.
    """
    t = _col(ts)
    lo_ts = F.lit(str(lo)).cast("date").cast("timestamp_ntz")
    hi_ts = F.date_add(F.lit(str(hi)).cast("date"), 1).cast("timestamp_ntz")
    return (t >= lo_ts) & (t < hi_ts)


def between_instants(ts: str | Column, lo, hi) -> Column:
    """Rows with ``lo <= ts <= hi``; a bare date as a bound means its midnight."""
    t = _col(ts)
    return t.between(F.lit(str(lo)).cast("timestamp_ntz"), F.lit(str(hi)).cast("timestamp_ntz"))


def day_of_week_monday(ts: str | Column) -> Column:
    """Day of the week from 1 (Monday) to 7 (Sunday)."""
    return (F.weekday(_col(ts)) + 1).cast("int")


def parse_timestamp(text: str | Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse text as a zoneless timestamp and fail the job on text that does not parse (ANSI mode).

    For cleaned loads, where a malformed time means a broken file; raw landings use ``strict_timestamp``.
    """
    return F.to_timestamp_ntz(_col(text), F.lit(fmt))


def on_date(ts: str | Column, day) -> Column:
    """Rows whose calendar date is ``day``: a half-open range on the time, so it reaches the Parquet reader."""
    return between_dates(ts, day, day)
