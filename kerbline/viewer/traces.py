"""Compute per-sample distance, lap progress and sector for fastest laps.

Samples are filtered to one lap per car before any window function runs, so each window partition holds about a
minute of data regardless of session length. All of the per-lap window functions share one shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.geometry import point, euclidean_distance
from kerbline.functions.keys import CAR_KEY, ascending
from kerbline.functions.timestamps import add_seconds
from kerbline.operators.joins import lookup_join
from kerbline.plans.telemetry import with_lap_end

# Sample columns displayed by the viewer. Also the sort order: ties on time are broken by the remaining columns.
SAMPLE_COLUMNS = ("time", "x", "y", "speed", "rpm", "gear", "throttle", "brake")
TRACE_COLUMNS = (
    *CAR_KEY,
    *SAMPLE_COLUMNS,
    "sample_idx",
    "seg_dist",
    "cum_dist",
    "progress",
    "sector",
)
METRICS = ("speed", "throttle", "gear", "brake")


def compute_lap_timing(fastest_laps: DataFrame) -> DataFrame:
    """Compute the start, end and two sector boundary times of each fastest lap; one row per session and car."""
    laps = fastest_laps.select(
        *CAR_KEY, "time_start", "lap_duration", "duration_sector_1", "duration_sector_2"
    ).distinct()
    sector_1_end = add_seconds(F.col("time_start"), F.col("duration_sector_1"))
    sector_2_end = add_seconds(sector_1_end, F.col("duration_sector_2"))
    return with_lap_end(laps).select(
        *CAR_KEY,
        "time_start",
        "time_end",
        sector_1_end.alias("line_1"),
        sector_2_end.alias("line_2"),
    )


def get_lap_samples(samples: DataFrame, lap_timing: DataFrame) -> DataFrame:
    """Return the samples within each car's fastest lap, joined to that lap's row from `compute_lap_timing`."""
    joined = lookup_join(samples, lap_timing, CAR_KEY, salt_by=["time"])
    return joined.filter("time BETWEEN time_start AND time_end")


def trace(lap_samples: DataFrame) -> DataFrame:
    """Add `sample_idx`, `seg_dist`, `cum_dist`, `progress` and `sector` to the output of `get_lap_samples`.

    The samples must include positions. Progress is null for a lap that covers no distance, and the sector is null
    if a sector time is missing. The sample nearest to a sector boundary is the first of the next sector.
    """
    lap_window = Window.partitionBy(*CAR_KEY)
    ordered_window = lap_window.orderBy(*ascending(*SAMPLE_COLUMNS))
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    segments = lap_samples.withColumnRenamed("n_gear", "gear").withColumns(
        {
            "sample_idx": F.row_number().over(ordered_window).cast("bigint") - 1,
            "seg_dist": euclidean_distance(
                F.lag(point()).over(ordered_window), point()
            ),
        }
    )
    sector = (
        F.when(F.col("line_2").isNull(), None)
        .when(
            F.col("sample_idx")
            < _nearest_sample_value("line_1", "sample_idx").over(lap_window),
            1,
        )
        .when(
            F.col("sample_idx")
            < _nearest_sample_value("line_2", "sample_idx").over(lap_window),
            2,
        )
        .otherwise(3)
    )
    return segments.withColumn(
        "cum_dist", F.sum("seg_dist").over(cumulative_window)
    ).withColumns(
        {
            "progress": F.try_divide("cum_dist", F.max("cum_dist").over(lap_window)),
            "sector": sector.cast("bigint"),
        }
    )


def find_sector_boundaries(traces: DataFrame) -> DataFrame:
    """Find the sample nearest in time to each of a lap's two sector boundaries."""
    candidates = traces.selectExpr(
        *CAR_KEY,
        "time",
        "sample_idx",
        "stack(2, 1L, line_1, 2L, line_2) AS (boundary, boundary_time)",
    )
    return (
        candidates.filter("boundary_time IS NOT NULL")
        .groupBy(*CAR_KEY, "boundary", "boundary_time")
        .agg(
            _nearest_sample_value("boundary_time", "sample_idx").alias("sample_idx"),
            _nearest_sample_value("boundary_time", "time").alias("sample_time"),
        )
    )


def build_track_outline(traces: DataFrame, driver: int) -> DataFrame:
    """Build each session's track outline from one driver's trace, with points indexed from 0."""
    driver_traces = traces.filter(F.col("driver_number") == driver)
    return driver_traces.selectExpr(
        "session_id", "sample_idx AS point_index", "x", "y", "sector", "progress"
    )


def unpivot_metrics(traces: DataFrame, against: str) -> DataFrame:
    """Unpivot traces to one row per sample and metric, keeping `against` as the x-axis column."""
    stack_args = ", ".join(f"'{metric.upper()}', {metric}" for metric in METRICS)
    series = traces.selectExpr(
        *CAR_KEY,
        "sample_idx",
        against,
        f"stack({len(METRICS)}, {stack_args}) AS (metric, value)",
    )
    return series.select(*CAR_KEY, "sample_idx", "metric", against, "value")


def filter_comparable_traces(traces: DataFrame, drivers: Sequence[int]) -> DataFrame:
    """Filter traces to the given drivers, keeping only sessions where all of them have a trace."""
    driver_count = F.size(
        F.collect_set("driver_number").over(Window.partitionBy("session_id"))
    )
    driver_traces = traces.filter(F.col("driver_number").isin(*drivers)).withColumn(
        "_present", driver_count
    )
    return driver_traces.filter(F.col("_present") == len(set(drivers))).drop("_present")


def _nearest_sample_value(target_time: str, column: str) -> Column:
    """Return an aggregate that selects `column` from the sample nearest to `target_time`; ties use the later sample."""
    return F.expr(f"min_by({column}, struct(abs(time - {target_time}), -sample_idx))")
