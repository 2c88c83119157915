"""Estimate tyre degradation by regressing lap time on tyre age."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.keys import CAR_KEY
from kerbline.plans.laps import join_laps_to_stints, get_session_circuits

# Laps slower than this multiple of the stint's best lap time are excluded as not being at racing speed.
MAX_LAP_TIME_RATIO = 1.07

_STINT_KEY = (*CAR_KEY, "stint_number")


def estimate_degradation(
    laps: DataFrame, stints: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Estimate seconds lost per lap of tyre age, by circuit and compound. Inputs must hold current rows.

    Uses a fixed-effects regression: stints share the least-squares slope, but each has its own intercept, which
    absorbs the car, driver and fuel load. The fit needs only two sums per stint.
    """
    stint_laps = join_laps_to_stints(
        laps.filter("lap_duration > 0"), stints.filter("compound IS NOT NULL")
    )
    max_lap_time = (
        F.min("lap_duration").over(Window.partitionBy(*_STINT_KEY)) * MAX_LAP_TIME_RATIO
    )
    stint_stats = (
        stint_laps.withColumn("_limit", max_lap_time)
        .filter("lap_duration <= _limit")
        .groupBy(*_STINT_KEY, F.upper("compound").alias("compound"))
        .agg(
            F.count("*").alias("lap_count"),
            F.regr_sxy("lap_duration", "lap_number").alias("covariation"),
            F.regr_sxx("lap_duration", "lap_number").alias("variation"),
        )
        .filter("lap_count >= 2")
    )
    return (
        stint_stats.join(get_session_circuits(sessions), "session_id")
        .groupBy("circuit_id", "compound")
        .agg(
            F.count("*").alias("stint_count"),
            F.sum("lap_count").alias("lap_count"),
            F.try_divide(F.sum("covariation"), F.sum("variation")).alias(
                "seconds_per_lap"
            ),
        )
    )
