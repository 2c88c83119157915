"""Staging models that standardize raw column names. Rows are not filtered, corrected or deduplicated."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from kerbline.functions.keys import surrogate_key

_ID_COLUMNS = (
    "session_key AS session_id",
    "meeting_key AS meeting_id",
    "driver_number",
)
_RESULT_FLAGS = ("dnf AS is_dnf", "dns AS is_dns", "dsq AS is_dsq")

SECTOR_TIMES = ("duration_sector_1", "duration_sector_2", "duration_sector_3")
QUALIFYING_TIMES = ("duration_q1", "duration_q2", "duration_q3")

# Fastest time across Q1, Q2 and Q3. Non-positive times are treated as null.
BEST_QUALIFYING_TIME = (
    "least("
    + ", ".join(f"if({column} > 0, {column}, NULL)" for column in QUALIFYING_TIMES)
    + ")"
)


def sessions(raw: DataFrame) -> DataFrame:
    """Stage sessions with upper-case descriptions and a surrogate key per session and load."""
    return raw.withColumn(
        "session_sk", surrogate_key("session_key", "time_loaded")
    ).selectExpr(
        "session_sk",
        "session_key AS session_id",
        "upper(session_type) AS session_type",
        "upper(session_name) AS session_name",
        "date_start",
        "date_end",
        "meeting_key AS meeting_id",
        "circuit_key AS circuit_id",
        "upper(circuit_short_name) AS circuit_name",
        "country_key AS country_id",
        "country_code",
        "upper(location) AS city",
        "year",
        "time_loaded",
    )


def drivers(raw: DataFrame) -> DataFrame:
    """Stage driver entries with upper-case names and a surrogate key per session, driver and load."""
    return raw.withColumn(
        "driver_sk", surrogate_key("session_key", "driver_number", "time_loaded")
    ).selectExpr(
        "driver_sk",
        "session_key AS session_id",
        "meeting_key AS meeting_id",
        "upper(full_name) AS full_name",
        "upper(first_name) AS first_name",
        "upper(last_name) AS last_name",
        "driver_number",
        "name_acronym",
        "upper(broadcast_name) AS broadcast_name",
        "upper(team_name) AS team_name",
        "time_loaded",
    )


def laps(raw: DataFrame) -> DataFrame:
    """Stage lap times, sector times and speed-trap readings."""
    timing_columns = (
        "date_start AS time_start",
        "lap_number",
        "lap_duration",
        *SECTOR_TIMES,
    )
    return raw.selectExpr(
        *_ID_COLUMNS,
        *timing_columns,
        "i1_speed",
        "i2_speed",
        "st_speed",
        "is_pit_out_lap",
        "time_loaded",
    )


def stints(raw: DataFrame) -> DataFrame:
    """Stage tyre stints with their first and last lap."""
    tyre_columns = ("compound", "tyre_age_at_start")
    return raw.selectExpr(
        *_ID_COLUMNS,
        "stint_number",
        "lap_start",
        "lap_end",
        *tyre_columns,
        "time_loaded",
    )


def session_result(raw: DataFrame) -> DataFrame:
    """Stage official results, including Q1, Q2 and Q3 times."""
    return raw.selectExpr(
        *_ID_COLUMNS,
        "position",
        "number_of_laps",
        *QUALIFYING_TIMES,
        *_RESULT_FLAGS,
        "time_loaded",
    )


def fp3_result(raw: DataFrame) -> DataFrame:
    """Stage official FP3 results, which have a single duration column."""
    return raw.selectExpr(
        *_ID_COLUMNS, "position", "duration", "number_of_laps", *_RESULT_FLAGS
    )


def car_telemetry(raw: DataFrame) -> DataFrame:
    """Stage the car telemetry feed."""
    return raw.selectExpr(
        *_ID_COLUMNS,
        "date AS time",
        "speed",
        "rpm",
        "n_gear",
        "throttle",
        "brake",
        "drs",
        "time_loaded",
    )


def car_location(raw: DataFrame) -> DataFrame:
    """Stage the car position feed."""
    return raw.selectExpr("date AS time", *_ID_COLUMNS, "x", "y", "z", "time_loaded")


class StagingModel(NamedTuple):
    """A staging model's view name and transformation function."""

    view: str
    shape: Callable[[DataFrame], DataFrame]


STAGING_MODELS = {
    "sessions": StagingModel("stg_sessions", sessions),
    "drivers": StagingModel("stg_drivers", drivers),
    "laps": StagingModel("stg_laps", laps),
    "stint": StagingModel("stg_stints", stints),
    "session_result": StagingModel("stg_session_result", session_result),
    "fp3_result": StagingModel("stg_fp3_result", fp3_result),
    "car_telemetry": StagingModel("stg_car_telemetry", car_telemetry),
    "car_location": StagingModel("stg_car_location", car_location),
}
