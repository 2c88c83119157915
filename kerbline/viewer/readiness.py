"""Data readiness checks that report which session menu entries the viewer cannot plot, and why."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.keys import CAR_KEY
from kerbline.operators.rows import union_by_name

# Ordered from least to most complete data for a car.
READINESS_STATES = (
    "no_laps",
    "not_in_mart",
    "no_lap_window",
    "no_samples",
    "no_distance",
    "ready",
)


def compute_readiness(
    sessions: DataFrame,
    drivers: Sequence[int],
    laps: DataFrame,
    lap_timing: DataFrame,
    traces: DataFrame,
) -> DataFrame:
    """Return one row per session and given driver, with the highest state it reaches in `READINESS_STATES`."""

    def select_state_rank(df: DataFrame, state_expr: str) -> DataFrame:
        return df.select(
            *CAR_KEY,
            F.array_position(F.lit(list(READINESS_STATES)), F.expr(state_expr))
            .cast("int")
            .alias("step")
        )

    session_drivers = sessions.withColumn(
        "driver_number", F.explode(F.lit(list(drivers)).cast("array<bigint>"))
    )
    state_ranks = union_by_name(
        [
            select_state_rank(session_drivers, "'no_laps'"),
            select_state_rank(laps, "'not_in_mart'"),
            select_state_rank(
                lap_timing, "if(time_start <= time_end, 'no_samples', 'no_lap_window')"
            ),
            select_state_rank(traces, "if(progress IS NULL, 'no_distance', 'ready')"),
        ]
    )
    return (
        state_ranks.filter(
            F.col("session_id").isNotNull() & F.col("driver_number").isin(*drivers)
        )
        .groupBy(*CAR_KEY)
        .agg(
            F.element_at(F.lit(list(READINESS_STATES)), F.max("step")).alias("state"),
            F.expr("min(step) = 1 AS is_offered"),
        )
        .filter("is_offered")
        .drop("is_offered")
    )
