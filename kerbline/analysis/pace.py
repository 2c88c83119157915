"""Compare lap times. Inputs are staging models with one row per key unless otherwise documented."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.keys import CAR_KEY, LAP_KEY, all_not_null
from kerbline.functions.timestamps import seconds_between
from kerbline.operators.joins import lookup_join, pair_join
from kerbline.plans.laps import filter_laps_with_timing, get_session_circuits
from kerbline.plans.staging import BEST_QUALIFYING_TIME, SECTOR_TIMES
from kerbline.plans.telemetry import with_lap_end

# Identifies a driver at a race weekend.
ENTRANT_KEY = ("meeting_id", "driver_number")

RECORD_SALT_BUCKETS = 1024

_CHRONOLOGICAL_ORDER = ("time_start", "lap_duration", *LAP_KEY)


def compute_ideal_laps(laps: DataFrame) -> DataFrame:
    """Compare each car's best lap with the sum of its best sector times, which may come from untimed laps."""
    aliases = {
        "lap_duration": "best_lap",
        **{name: name.replace("duration", "best") for name in SECTOR_TIMES},
    }
    min_exprs = (
        F.expr(f"min({column}) FILTER (WHERE {column} > 0) AS {alias}")
        for column, alias in aliases.items()
    )
    best_times = laps.groupBy(*CAR_KEY).agg(*min_exprs)
    sector_sum = " + ".join(aliases[sector] for sector in SECTOR_TIMES)
    return best_times.filter("best_lap IS NOT NULL").selectExpr(
        "*",
        f"round({sector_sum}, 3) AS ideal_lap",
        f"round(best_lap - ({sector_sum}), 3) AS time_lost",
    )


def teammate_gaps(fastest_laps: DataFrame, drivers: DataFrame) -> DataFrame:
    """Compute the fastest-lap gap for each pair of teammates in a session."""
    driver_teams = drivers.selectExpr(*CAR_KEY, "trim(team_name) AS team").filter(
        "team != ''"
    )
    team_laps = driver_teams.join(
        fastest_laps.select(*CAR_KEY, "lap_duration"), list(CAR_KEY)
    )
    return pair_join(team_laps, ["session_id", "team"], "driver_number").selectExpr(
        "session_id",
        "a.driver_number AS driver_a",
        "b.driver_number AS driver_b",
        "team",
        "a.lap_duration AS lap_a",
        "b.lap_duration AS lap_b",
        "round(lap_b - lap_a, 3) AS gap_seconds",
        "CASE WHEN lap_a < lap_b THEN driver_a WHEN lap_b < lap_a THEN driver_b END AS quicker_driver",
    )


def get_best_practice_times(practice_results: DataFrame) -> DataFrame:
    """Return each entrant's best third practice (FP3) time across all loads."""
    valid_results = practice_results.filter(all_not_null(ENTRANT_KEY)).filter(
        "duration > 0"
    )
    return valid_results.groupBy(*ENTRANT_KEY).agg(
        F.min("duration").alias("practice_time")
    )


def get_best_qualifying_times(results: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return each entrant's best time in any segment of the main qualifying session, across all loads."""
    # Pre-aggregate per session to remove duplicate results before the join.
    per_session = (
        results.filter(all_not_null(ENTRANT_KEY))
        .groupBy("session_id", *ENTRANT_KEY)
        .agg(F.expr(f"min({BEST_QUALIFYING_TIME}) AS best"))
        .filter("best IS NOT NULL")
    )
    qualifying = (
        sessions.filter("session_name = 'QUALIFYING'").select("session_id").distinct()
    )
    return (
        per_session.join(qualifying, "session_id")
        .groupBy(*ENTRANT_KEY)
        .agg(F.min("best").alias("qualifying_time"))
    )


def compare_practice_to_qualifying(
    practice: DataFrame, qualifying: DataFrame
) -> DataFrame:
    """Compute each entrant's time gain and per-meeting ranks from their best practice and qualifying times."""
    rank_exprs = [
        f"bigint(rank() OVER (PARTITION BY meeting_id ORDER BY {session_type}_time)) AS {session_type}_rank"
        for session_type in ("practice", "qualifying")
    ]
    joined = practice.join(qualifying, list(ENTRANT_KEY))
    return joined.selectExpr(
        "*", "round(practice_time - qualifying_time, 3) AS gain_seconds", *rank_exprs
    )


def compute_record_progression(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the laps that set a new circuit record, numbered chronologically.

    The circuit key has low cardinality, so records are first found within salt buckets. Every circuit record is
    also a record in its bucket, and each bucket contributes only a few candidates to the final per-circuit window.
    """
    timed_laps = filter_laps_with_timing(laps).select(*_CHRONOLOGICAL_ORDER)
    circuit_laps = lookup_join(
        timed_laps,
        get_session_circuits(sessions),
        ["session_id"],
        salt_by=["lap_number"],
    )
    salt = F.pmod(F.xxhash64(*LAP_KEY), F.lit(RECORD_SALT_BUCKETS))
    records = _records(_records(circuit_laps, ["circuit_id", salt]), ["circuit_id"])
    record_number = (
        F.row_number()
        .over(Window.partitionBy("circuit_id").orderBy(*_CHRONOLOGICAL_ORDER))
        .cast("bigint")
    )
    return records.select(
        "circuit_id",
        record_number.alias("record_number"),
        *LAP_KEY,
        "time_start",
        "lap_duration",
        "previous_record",
    )


def filter_race_sessions(df: DataFrame, sessions: DataFrame, salt_by: str) -> DataFrame:
    """Keep only rows from race and sprint sessions."""
    races = sessions.filter("session_type IN ('RACE', 'SPRINT')").select("session_id")
    return lookup_join(df, races, ["session_id"], salt_by=[salt_by], how="left_semi")


def build_lap_chart(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute each car's position and gap to the leader at the end of every race and sprint lap.

    For a lap without valid timing, the end time falls back to the start of the car's next lap.
    """
    race_laps = with_lap_end(filter_race_sessions(laps, sessions, "lap_number"))
    # Emit each lap's end time, plus its start time keyed to the previous lap, to avoid sorting a car's whole race.
    lap_boundaries = race_laps.selectExpr(
        *CAR_KEY,
        """stack(2, lap_number, true, if(lap_duration > 0, time_end, NULL),
                    try_subtract(lap_number, 1), false, time_start) AS (lap_number, is_own, time)""",
    )
    crossing_expr = "coalesce(max(time) FILTER (WHERE is_own), if(bool_or(is_own), max(time), NULL)) AS crossed_at"
    crossings = (
        lap_boundaries.repartition("session_id", "lap_number")
        .groupBy(*LAP_KEY)
        .agg(F.expr(crossing_expr))
    )
    lap_window = Window.partitionBy("session_id", "lap_number").orderBy(
        "crossed_at", "driver_number"
    )
    return crossings.filter("crossed_at IS NOT NULL").select(
        "session_id",
        "lap_number",
        "driver_number",
        "crossed_at",
        F.row_number().over(lap_window).cast("bigint").alias("position"),
        seconds_between(
            F.first("crossed_at").over(lap_window), F.col("crossed_at")
        ).alias("gap_seconds"),
    )


def _records(laps: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*_CHRONOLOGICAL_ORDER)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_previous_record = laps.withColumn(
        "previous_record", F.min("lap_duration").over(window)
    )
    return with_previous_record.filter(
        "previous_record IS NULL OR lap_duration < previous_record"
    )
