"""User-written labelling functions, run as vectorised pandas UDFs.

Built-in expressions (like ``ids.location_parity``) stay in generated code and should be preferred. When a
label needs Python, ``vectorized_label`` runs it on Arrow batches (thousands of values per call) instead of
one row at a time; NULL inputs give NULL without calling the function.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def vectorized_label(fn: Callable[[object], str], column: str | Column) -> Column:
    """Apply a Python function value -> label to a column, batch by batch."""

    @F.pandas_udf(T.StringType())
    def label(values: pd.Series) -> pd.Series:
        out = values.map(lambda v: None if pd.isna(v) else fn(v))
        return out.astype("object")

    return label(F.col(column) if isinstance(column, str) else column)


def even_odd(location_id) -> str:
    """The parity label of a location id, as a plain Python function.

    Python workers import a module-level function by name, so the package must be installed where the
    executors run (as for any user function); ``ids.location_parity`` needs nothing of the kind.
    """
    return "even" if int(location_id) % 2 == 0 else "odd"
