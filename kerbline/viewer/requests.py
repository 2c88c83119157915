"""Resolve viewer requests in batch. Join keys may be skewed, since many requests can target the same car."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.keys import CAR_KEY, all_not_null, ascending
from kerbline.functions.timestamps import parse_utc
from kerbline.operators.joins import lookup_join
from kerbline.operators.nearest import join_nearest_by_fraction
from kerbline.operators.numbering import with_row_number
from kerbline.plans.telemetry import (
    MOVING,
    filter_positions_by_spans,
    join_samples_to_spans,
    with_position,
)
from kerbline.sources.scratch import materialize
from kerbline.viewer.panels import LAP_SUMMARY_COLUMNS, get_lap_summaries
from kerbline.viewer.traces import SAMPLE_COLUMNS, build_track_outline


def resolve_lap_requests(requests: DataFrame, fastest_laps: DataFrame) -> DataFrame:
    """The lap panel for every request of kind `lap`; `found` is false if the car has no fastest lap."""
    summaries = get_lap_summaries(fastest_laps).withColumn("found", F.lit(True))
    results = lookup_join(
        _filter_requests_by_kind(requests, "lap"),
        summaries,
        CAR_KEY,
        salt_by=["request_id"],
        how="left",
    )
    return results.selectExpr(
        "request_id", "found IS NOT NULL AS found", *LAP_SUMMARY_COLUMNS
    )


def resolve_window_requests(
    requests: DataFrame, telemetry: DataFrame, positions: DataFrame
) -> DataFrame:
    """Return the moving-car samples in each `window` request's time range, numbered in time order.

    Invalid bounds produce no rows. Samples are filtered to the requested ranges before positions are joined.
    """
    windows = _filter_requests_by_kind(
        requests, "window", "time_from", "time_to"
    ).withColumns(
        {
            "time_start": parse_utc(F.col("time_from")),
            "time_end": parse_utc(F.col("time_to")),
        }
    )
    windows = materialize(
        windows.filter(all_not_null(CAR_KEY)).drop("time_from", "time_to"), "windows"
    )
    requested_samples = join_samples_to_spans(
        telemetry.filter(MOVING).withColumnRenamed("n_gear", "gear"), windows
    )
    positioned_samples = with_position(
        requested_samples, filter_positions_by_spans(positions, windows)
    )
    results = positioned_samples.select("request_id", "driver_number", *SAMPLE_COLUMNS)
    numbered = with_row_number(
        results, ["request_id"], ascending(*SAMPLE_COLUMNS), "position"
    )
    return numbered.select("request_id", "position", "driver_number", *SAMPLE_COLUMNS)


def resolve_progress_requests(requests: DataFrame, traces: DataFrame) -> DataFrame:
    """Return the fastest-lap sample nearest to the lap fraction given in each `progress` request."""
    output_columns = ("time", "x", "y", "speed", "gear", "throttle", "brake")
    samples = traces.select(*CAR_KEY, "sample_idx", "progress", *output_columns)
    results = join_nearest_by_fraction(
        _filter_requests_by_kind(requests, "progress", "progress"),
        samples,
        CAR_KEY,
        "progress",
        "sample_idx",
    )
    return results.selectExpr(
        "request_id",
        *CAR_KEY,
        "nearest.sample_idx",
        "nearest.progress AS sample_progress",
        *(f"nearest.{column}" for column in output_columns),
    )


def resolve_point_requests(
    requests: DataFrame, traces: DataFrame, outline_driver: int
) -> DataFrame:
    """For each `point` request, return the car's position at the lap progress of the clicked outline point."""
    samples = materialize(
        traces.select(*CAR_KEY, "sample_idx", "progress", "sector", "x", "y"), "paths"
    )
    outline_points = build_track_outline(samples, outline_driver).select(
        "session_id", "point_index", "progress"
    )
    point_requests = _filter_requests_by_kind(requests, "point", "point_index").filter(
        all_not_null(CAR_KEY)
    )
    probes = point_requests.join(outline_points, ["session_id", "point_index"])
    results = join_nearest_by_fraction(
        probes, samples.drop("sector"), CAR_KEY, "progress", "sample_idx"
    )
    return results.selectExpr(
        "request_id",
        *CAR_KEY,
        "progress",
        "nearest.sample_idx",
        "nearest.x",
        "nearest.y",
    )


def _filter_requests_by_kind(
    requests: DataFrame, kind: str, *extra_columns: str
) -> DataFrame:
    filtered = requests.filter(F.col("kind") == kind)
    return filtered.selectExpr(
        "request_id", "session_key AS session_id", "driver_number", *extra_columns
    )
