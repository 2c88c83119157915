"""Fastest laps and the tyres they were set on. All inputs are staging models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.keys import CAR_KEY, all_not_null, ascending
from kerbline.operators.joins import interval_join, lookup_join
from kerbline.operators.numbering import with_row_number
from kerbline.operators.rows import first_per_key
from kerbline.plans.staging import SECTOR_TIMES

# A stint's first and last laps are its out-lap and in-lap, so INSIDE_STINT excludes them.
INSIDE_STINT = "lap_start < lap_number AND lap_number < lap_end"
WITHIN_STINT = "lap_number BETWEEN lap_start AND lap_end"

LAPS_PER_BUCKET = 16

_TYRE_AGE = (
    "try_add(tyre_age_at_start, try_subtract(lap_number, lap_start)) AS tyre_age"
)
_STINT_COLUMNS = (
    *CAR_KEY,
    "stint_number",
    "lap_start",
    "lap_end",
    "compound",
    "tyre_age_at_start",
)
_FASTEST_LAP_ORDER = ("lap_duration", "lap_number", "time_start")


def get_timed_sessions(sessions: DataFrame) -> DataFrame:
    """Return the ID and type of each practice or qualifying session row."""
    timed_sessions = sessions.filter(
        "session_type LIKE '%QUALIFYING%' OR session_type LIKE '%PRACTICE%'"
    )
    return timed_sessions.select("session_id", "session_type")


def get_session_circuits(sessions: DataFrame) -> DataFrame:
    """Return the session and circuit IDs of sessions with a non-null circuit."""
    return sessions.filter("circuit_id IS NOT NULL").select("session_id", "circuit_id")


def filter_laps_with_timing(laps: DataFrame) -> DataFrame:
    """Keep laps with a start time and a positive duration."""
    return laps.filter("time_start IS NOT NULL AND lap_duration > 0")


def rank_session_laps(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Rank each driver's laps in each timed session, fastest first with null durations last."""
    session_laps = lookup_join(
        laps.select(*CAR_KEY, *_FASTEST_LAP_ORDER),
        get_timed_sessions(sessions),
        ["session_id"],
        salt_by=["lap_number"],
    )
    ranked = with_row_number(
        session_laps, CAR_KEY, ascending(*_FASTEST_LAP_ORDER, "session_type"), "rn"
    )
    return ranked.select(
        *CAR_KEY, "rn", "session_type", "lap_number", "lap_duration", "time_start"
    )


def get_best_laps(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return each driver's fastest lap in each timed session, across all loads.

    The lap is selected before joining to sessions, reducing the join input to one row per driver and session.
    """
    sort_cols = (*_FASTEST_LAP_ORDER, *SECTOR_TIMES)
    best_laps = first_per_key(
        laps.filter(all_not_null(CAR_KEY)).select(*CAR_KEY, *sort_cols),
        CAR_KEY,
        ascending(*sort_cols),
    )
    session_types = (
        get_timed_sessions(sessions)
        .groupBy("session_id")
        .agg(F.min("session_type").alias("session_type"))
    )
    return best_laps.join(session_types, "session_id")


def with_stints(lap_per_car: DataFrame, stints: DataFrame) -> DataFrame:
    """Join one lap per driver and session to all of that driver's stints in the session."""
    return lookup_join(
        stints.select(*_STINT_COLUMNS),
        lap_per_car,
        CAR_KEY,
        salt_by=["lap_start"],
        salts=2,
    )


def build_fastest_lap_mart(
    laps: DataFrame, sessions: DataFrame, stints: DataFrame, inclusive: bool = False
) -> DataFrame:
    """Build the fastest-lap mart, with one row per best lap and stint row that contains it.

    A best lap that is the first or last of its stint is dropped unless `inclusive` is set, and a reloaded stint
    produces a duplicate. Use `build_corrected_fastest_laps` for exactly one row per driver and session.
    """
    matched = with_stints(get_best_laps(laps, sessions), stints).filter(
        WITHIN_STINT if inclusive else INSIDE_STINT
    )
    return matched.selectExpr(
        "session_id",
        "session_type",
        "driver_number",
        "lap_number",
        "lap_duration",
        *SECTOR_TIMES,
        "compound",
        _TYRE_AGE,
        "1L AS rn",
        "time_start",
    )


def get_valid_best_laps(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return each driver's fastest lap in each timed session, considering only positive durations."""
    return get_best_laps(laps.filter("lap_duration > 0"), sessions)


def build_corrected_fastest_laps(
    laps: DataFrame, sessions: DataFrame, stints: DataFrame
) -> DataFrame:
    """Return exactly one valid best lap per driver and timed session. Inputs must hold only the latest row versions.

    Tyre columns come from the last stint that contains the lap, bounds inclusive, and are null if none matches.
    """
    best_laps = get_valid_best_laps(laps, sessions).select(
        *CAR_KEY, "lap_number", "lap_duration", "time_start"
    )
    matched = with_stints(best_laps, stints).filter(WITHIN_STINT)
    tyres = first_per_key(matched, CAR_KEY, [F.desc("stint_number")]).selectExpr(
        *CAR_KEY, "compound", _TYRE_AGE
    )
    return best_laps.join(tyres, list(CAR_KEY), "left")


def join_laps_to_stints(laps: DataFrame, stints: DataFrame) -> DataFrame:
    """Join each lap to every stint row that contains it, bounds exclusive, adding tyre compound and age."""
    joined = interval_join(
        laps.select(*CAR_KEY, "lap_number", "lap_duration"),
        stints.select(*_STINT_COLUMNS),
        CAR_KEY,
        at="lap_number",
        between=("lap_start", "lap_end"),
        bucket_width=LAPS_PER_BUCKET,
    )
    stint_laps = joined.filter(INSIDE_STINT)
    return stint_laps.selectExpr(
        *CAR_KEY, "lap_number", "lap_duration", "stint_number", "compound", _TYRE_AGE
    )
