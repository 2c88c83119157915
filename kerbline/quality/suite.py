"""Data quality check definitions for the raw tables, staging models and marts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.keys import CAR_KEY
from kerbline.operators.rows import union_by_name
from kerbline.plans.models import COMPARED_DRIVERS, telemetry_mart_name
from kerbline.plans.staging import SECTOR_TIMES, STAGING_MODELS
from kerbline.quality.checks import (
    WHOLE_ROW,
    Assertion,
    Check,
    ModelRows,
    accepted_values,
    expression,
    not_null,
    relationship,
    unique,
    unique_combination,
)
from kerbline.sources.schemas import RAW_KEYS

# Valid session types, and the subset included in the fastest lap mart.
SESSION_TYPES = (
    "PRACTICE",
    "QUALIFYING",
    "RACE",
    "SPRINT",
    "SPRINT QUALIFYING",
    "SPRINT SHOOTOUT",
)
TIMED_SESSION_TYPES = ("PRACTICE", "QUALIFYING", "SPRINT QUALIFYING")

# Valid values for car sensor readings.
THROTTLE_RANGE = "BETWEEN 0 AND 100"
GEAR_RANGE = "BETWEEN 0 AND 8"
BRAKE_VALUES = (0, 1)

READING_CHECKS = (
    expression("stg_car_telemetry", "speed", ">= 0", where="speed IS NOT NULL"),
    expression(
        "stg_car_telemetry", "throttle", THROTTLE_RANGE, where="throttle IS NOT NULL"
    ),
    accepted_values("stg_car_telemetry", "brake", BRAKE_VALUES),
    expression("stg_car_telemetry", "n_gear", GEAR_RANGE, where="n_gear IS NOT NULL"),
)


def build_check_suite(drivers: Sequence[int] = COMPARED_DRIVERS) -> list[Check]:
    """Return all checks for a warehouse that has a telemetry mart for each of `drivers`."""
    return [
        *_source_checks(),
        *_staging_checks(),
        *_session_dimension_checks(),
        *_fastest_lap_checks(),
        *(check for driver in drivers for check in _telemetry_mart_checks(driver)),
        Assertion("stg_laps", "laps_without_driver", WHOLE_ROW, cars_without_entry),
        Assertion(
            "fct_telemetry",
            "telemetry_location_mismatch",
            WHOLE_ROW,
            lambda models: find_unmatched_positions(models, drivers),
        ),
    ]


def cars_without_entry(models: ModelRows) -> DataFrame:
    """Return the cars that have laps in a session but no matching driver record."""
    driver_keys = models["stg_drivers"].select(*CAR_KEY).distinct()
    return (
        models["stg_laps"]
        .select(*CAR_KEY)
        .distinct()
        .join(driver_keys, list(CAR_KEY), "left_anti")
    )


def find_unmatched_positions(models: ModelRows, drivers: Sequence[int]) -> DataFrame:
    """Return the drivers' telemetry mart rows whose position is not in the same session's location feed."""
    join_keys = [*CAR_KEY, "time", "x", "y"]
    marts = union_by_name(
        models[telemetry_mart_name(driver)].select(*join_keys) for driver in drivers
    )
    positions = (
        models["stg_car_location"]
        .filter(F.col("driver_number").isin(*drivers))
        .select(*join_keys)
    )
    # Set the partition count explicitly, or AQE would coalesce these partitions into sorts of millions of rows.
    repartitioned = positions.repartition(
        positions.sparkSession._jconf.numShufflePartitions(), *join_keys
    )
    return marts.join(repartitioned.hint("merge"), join_keys, "left_anti")


def _source_checks() -> list[Check]:
    key_checks = [
        check for table, key in RAW_KEYS.items() for check in not_null(table, *key)
    ]
    return [*key_checks, *not_null("sessions", "meeting_key", "time_loaded")]


def _staging_checks() -> list[Check]:
    child_models = [
        model.view for table, model in STAGING_MODELS.items() if table != "sessions"
    ]
    car_load_key = (*CAR_KEY, "time_loaded")
    return [
        *not_null(
            "stg_sessions", "session_sk", "session_id", "meeting_id", "time_loaded"
        ),
        *not_null("stg_sessions", "session_type", "date_start", "year"),
        unique("stg_sessions", "session_sk", stands_for=["session_id", "time_loaded"]),
        accepted_values("stg_sessions", "session_type", SESSION_TYPES),
        *(relationship(model, "session_id", "stg_sessions") for model in child_models),
        *not_null(
            "stg_drivers",
            *car_load_key,
            "driver_sk",
            "full_name",
            "name_acronym",
            "team_name"
        ),
        unique("stg_drivers", "driver_sk", stands_for=car_load_key),
        unique_combination("stg_drivers", *car_load_key),
        *not_null("stg_laps", *car_load_key, "meeting_id", "lap_number", "time_start"),
        unique_combination("stg_laps", *car_load_key, "lap_number"),
        expression(
            "stg_laps", "lap_duration", ">= 0", where="lap_duration IS NOT NULL"
        ),
        *not_null(
            "stg_stints",
            *car_load_key,
            "stint_number",
            "lap_start",
            "lap_end",
            "compound"
        ),
        unique_combination("stg_stints", *car_load_key, "stint_number"),
        expression("stg_stints", "lap_end", ">= lap_start"),
        expression(
            "stg_stints",
            "tyre_age_at_start",
            ">= 0",
            where="tyre_age_at_start IS NOT NULL",
        ),
        *_result_checks("stg_session_result", car_load_key),
        *_result_checks("stg_fp3_result", CAR_KEY),
        *not_null("stg_car_telemetry", *car_load_key, "meeting_id", "time"),
        unique_combination("stg_car_telemetry", *car_load_key, "time"),
        *READING_CHECKS,
        *not_null("stg_car_location", *car_load_key, "meeting_id", "time", "x", "y"),
        unique_combination("stg_car_location", *car_load_key, "time"),
    ]


def _result_checks(model: str, key: Sequence[str]) -> list[Check]:
    return [
        *not_null(model, *key),
        unique_combination(model, *key),
        expression(model, "position", ">= 1", where="position IS NOT NULL"),
        expression(model, "number_of_laps", ">= 0", where="number_of_laps IS NOT NULL"),
    ]


def _session_dimension_checks() -> list[Check]:
    model = "dim_sessions"
    return [
        *not_null(
            model,
            "session_sk",
            "session_id",
            "session_type",
            "session_name",
            "date_start",
            "date_end",
        ),
        *not_null(
            model,
            "meeting_id",
            "circuit_id",
            "circuit_name",
            "country_code",
            "city",
            "year",
        ),
        unique(model, "session_sk", stands_for=["session_id"]),
    ]


def _fastest_lap_checks() -> list[Check]:
    model = "fct_fastest_lap"
    return [
        *not_null(
            model, *CAR_KEY, "session_type", "lap_number", "lap_duration", *SECTOR_TIMES
        ),
        *not_null(model, "compound", "tyre_age", "rn", "time_start"),
        unique_combination(model, *CAR_KEY),
        relationship(model, "session_id", "dim_sessions"),
        accepted_values(model, "session_type", TIMED_SESSION_TYPES),
        accepted_values(model, "rn", [1]),
        expression(model, "lap_duration", "> 0"),
        expression(model, "tyre_age", ">= 0"),
    ]


def _telemetry_mart_checks(driver: int) -> list[Check]:
    model = telemetry_mart_name(driver)
    return [
        *not_null(
            model,
            *CAR_KEY,
            "meeting_id",
            "time",
            "speed",
            "throttle",
            "brake",
            "rpm",
            "n_gear",
            "x",
            "y"
        ),
        unique_combination(model, *CAR_KEY, "time"),
        relationship(model, "session_id", "dim_sessions"),
        accepted_values(model, "driver_number", [driver]),
        accepted_values(model, "brake", BRAKE_VALUES),
        expression(model, "speed", "> 0"),
        expression(model, "throttle", THROTTLE_RANGE),
        expression(model, "rpm", ">= 0"),
        expression(model, "n_gear", GEAR_RANGE),
    ]
