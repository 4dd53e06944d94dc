"""Batch identity of a trip row, taken from the name of the monthly file it arrived in.

Files are named ``{service}_tripdata_{YYYY-MM}.{ext}``; the batch is the file's month, never the pickup time,
so late rows stay in the batch that delivered them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_MONTH_PATTERN = r"([0-9]{4}-[0-9]{2})"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def batch_month(source_file: str | Column = "source_file") -> Column:
    """The ``YYYY-MM`` of a monthly file name (NULL when the name has none)."""
    m = F.regexp_extract(_col(source_file), BATCH_MONTH_PATTERN, 1)
    return F.when(m != "", m)


def batch_year(source_file: str | Column = "source_file") -> Column:
    return batch_month(source_file).substr(1, 4).cast("int")


def batch_month_number(source_file: str | Column = "source_file") -> Column:
    return batch_month(source_file).substr(6, 2).cast("int")


def batch_start(month_text: str | Column) -> Column:
    """First instant of a ``YYYY-MM`` batch month as ``timestamp_ntz``."""
    return F.concat(_col(month_text), F.lit("-01")).cast("date").cast("timestamp_ntz")


def month_file_name(prefix: str, year: int, month: int, ext: str) -> str:
    """``{prefix}_tripdata_{YYYY-MM}.{ext}``, the published name of a monthly file."""
    return f"{prefix}_tripdata_{year:04d}-{month:02d}.{ext}"
