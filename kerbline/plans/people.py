"""SCD Type 2 driver dimension. Inputs are staging models with one row per key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.operators.joins import lookup_join

_TRACKED_COLUMNS = ("team", "driver_number")


def build_driver_history(drivers: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return one row per person and continuous period with the same team and car number, with its validity range.

    Periods are merged within each day first to reduce the number of rows in the per-person window.
    """
    trimmed = drivers.selectExpr(
        "session_id",
        "driver_number",
        "trim(full_name) AS person",
        "trim(team_name) AS team",
    )
    session_starts = sessions.filter("date_start IS NOT NULL").select(
        "session_id", "date_start"
    )
    entries = lookup_join(
        trimmed.filter("person != '' AND team != ''"),
        session_starts,
        ["session_id"],
        salt_by=["driver_number"],
    )
    entry_periods = entries.selectExpr(
        "person",
        *_TRACKED_COLUMNS,
        "struct(date_start, session_id, driver_number) AS first",
        "1L AS entry_count",
    )
    periods = _merge_consecutive_periods(
        _merge_consecutive_periods(
            entry_periods.withColumn("day", F.to_date("first.date_start")),
            "person",
            "day",
        ),
        "person",
    )
    window = Window.partitionBy("person").orderBy("first")
    valid_to = F.lead("first.date_start").over(window)
    return periods.select(
        "person",
        F.row_number().over(window).cast("bigint").alias("version"),
        *_TRACKED_COLUMNS,
        F.col("first.date_start").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        "entry_count",
    )


def _merge_consecutive_periods(periods: DataFrame, *keys: str) -> DataFrame:
    """Merge each key's consecutive periods that have the same team and car number."""
    window = Window.partitionBy(*keys).orderBy("first")
    tracked_values = F.struct(*_TRACKED_COLUMNS)
    return (
        periods.withColumn(
            "moved", ~tracked_values.eqNullSafe(F.lag(tracked_values).over(window))
        )
        .withColumn("run", F.count_if("moved").over(window))
        .groupBy(*keys, "run", *_TRACKED_COLUMNS)
        .agg(F.min("first").alias("first"), F.sum("entry_count").alias("entry_count"))
    )
