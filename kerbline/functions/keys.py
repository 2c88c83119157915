"""Row key definitions and helpers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Composite keys for a car within a session and for a lap, using the staging models' column names.
CAR_KEY = ("session_id", "driver_number")
LAP_KEY = (*CAR_KEY, "lap_number")


def surrogate_key(*columns: str) -> Column:
    """Return a deterministic hash of numeric and time columns. Nulls hash equally, and the key is never null."""
    parts = ", ".join(f"coalesce(CAST({name} AS string), 'null')" for name in columns)
    return F.expr(f"md5(concat_ws('|', {parts}))")


def all_not_null(columns: Sequence[str]) -> Column:
    """Return whether all columns are non-null. Unlike `dropna`, this predicate is pushed down to the Parquet scan."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def ascending(*columns: str) -> list[Column]:
    """Return an ascending sort order with nulls last, so that a missing time never ranks as the fastest."""
    return [F.asc_nulls_last(name) for name in columns]
