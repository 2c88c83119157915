"""Compute pit stop time loss and position changes. Inputs are staging models with one row per key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.analysis.pace import filter_race_sessions, build_lap_chart
from kerbline.functions.keys import CAR_KEY, LAP_KEY
from kerbline.sources.scratch import materialize


def compute_pit_stops(
    laps: DataFrame, stints: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return one row per pair of consecutive race or sprint stints, with time lost and positions before and after.

    Time lost is the sum of the in-lap and out-lap times minus twice the median of the car's non-pit laps.
    """
    stint_window = Window.partitionBy(*CAR_KEY).orderBy("stint_number")
    stint_pairs = filter_race_sessions(stints, sessions, "stint_number").select(
        *CAR_KEY,
        F.row_number().over(stint_window).cast("bigint").alias("stop_number"),
        F.struct("lap_end", "compound").alias("before"),
        F.lead(F.struct("lap_start", "compound")).over(stint_window).alias("after"),
    )
    stops = stint_pairs.filter("after IS NOT NULL").selectExpr(
        *CAR_KEY,
        "stop_number",
        "before.lap_end AS in_lap",
        "after.lap_start AS out_lap",
        "before.compound AS compound_before",
        "after.compound AS compound_after",
    )
    stops = materialize(stops, "stops")
    race_laps = materialize(
        filter_race_sessions(laps, sessions, "lap_number").select(
            *LAP_KEY, "time_start", "lap_duration"
        ),
        "race-laps",
    )

    # Unpivot each stop into its three relevant laps, so lap times and positions are each joined only once.
    unpivot_expr = "stack(3, 'before', try_subtract(in_lap, 1), 'in', in_lap, 'out', out_lap) AS (role, lap_number)"
    stop_laps = stops.selectExpr("*", unpivot_expr)
    timed_laps = race_laps.filter("lap_duration > 0").select(*LAP_KEY, "lap_duration")
    non_pit_laps = timed_laps.join(
        stop_laps.filter("role != 'before'"), list(LAP_KEY), "left_anti"
    )
    baseline = non_pit_laps.groupBy(*CAR_KEY).agg(
        F.median("lap_duration").alias("normal")
    )
    positions = build_lap_chart(race_laps, sessions).select(*LAP_KEY, "position")
    stop_metrics = (
        stop_laps.join(timed_laps, list(LAP_KEY), "left")
        .join(positions, list(LAP_KEY), "left")
        .groupBy(*stops.columns)
        .agg(
            F.expr("max(lap_duration) FILTER (WHERE role = 'in') AS in_time"),
            F.expr("max(lap_duration) FILTER (WHERE role = 'out') AS out_time"),
            F.expr("max(position) FILTER (WHERE role = 'before') AS position_before"),
            F.expr("max(position) FILTER (WHERE role = 'out') AS position_after"),
        )
    )
    loss_expr = "if(out_lap = try_add(in_lap, 1), round(in_time + out_time - 2 * normal, 3), NULL) AS seconds_lost"
    return stop_metrics.join(baseline, list(CAR_KEY), "left").selectExpr(
        *stops.columns, loss_expr, "position_before", "position_after"
    )
