"""Menus and summary metrics that the viewer shows beside its charts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.keys import CAR_KEY, ascending
from kerbline.functions.timestamps import clock_text, format_timestamp_millis
from kerbline.operators.numbering import with_row_number
from kerbline.operators.rows import first_per_key, latest_per_key
from kerbline.plans.staging import SECTOR_TIMES

# Default filters for the session menu.
DEFAULT_SEASON = 2025
DEFAULT_SESSION_NAME = "QUALIFYING"

LAP_SUMMARY_COLUMNS = (
    "compound",
    "tyre_age",
    "starts_at",
    "lap_duration",
    *SECTOR_TIMES,
)


def filter_sessions(sessions: DataFrame, year: int, session_name: str) -> DataFrame:
    """Filter sessions by year and name. The `session_name` argument is case-insensitive."""
    return sessions.filter(
        (F.col("year") == year) & (F.col("session_name") == session_name.upper())
    )


def build_session_menu(sessions: DataFrame, year: int, session_name: str) -> DataFrame:
    """Return the matching sessions with their circuit names, numbered in session ID order."""
    entries = filter_sessions(sessions, year, session_name).select(
        "session_id", "circuit_name"
    )
    return with_row_number(entries, [], ascending(*entries.columns), "position").select(
        "position", *entries.columns
    )


def get_circuit_labels(sessions: DataFrame) -> DataFrame:
    """Return the circuit name from each session's latest load."""
    circuit_names = sessions.select("session_id", "circuit_name", "time_loaded")
    return latest_per_key(circuit_names, ["session_id"]).drop("time_loaded")


def lap_metadata(fastest_laps: DataFrame) -> DataFrame:
    """Return timing and tyre data for each fastest lap, with the start time formatted as a string."""
    formatted_start = format_timestamp_millis(F.col("time_start")).alias("time_start")
    return fastest_laps.select(
        *CAR_KEY, formatted_start, "lap_duration", *SECTOR_TIMES, "compound", "tyre_age"
    )


def get_lap_summaries(fastest_laps: DataFrame) -> DataFrame:
    """Return the lap panel's summary columns, deduplicated per car when stints have conflicting tyre data."""
    laps = first_per_key(fastest_laps, CAR_KEY, ascending("compound", "tyre_age"))
    return laps.withColumn("starts_at", clock_text(F.col("time_start"))).select(
        *CAR_KEY, *LAP_SUMMARY_COLUMNS
    )
