"""Serve driver comparison and track map click requests using only prebuilt marts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.keys import CAR_KEY
from kerbline.operators.joins import lookup_join
from kerbline.operators.nearest import join_nearest_by_fraction
from kerbline.plans.models import COMPARED_DRIVERS
from kerbline.sources.scratch import materialize
from kerbline.sources.tables import TableFolder
from kerbline.viewer.panels import get_lap_summaries
from kerbline.viewer.sources import load_traces
from kerbline.viewer.traces import filter_comparable_traces

TELEMETRY_COLUMNS = (
    "progress",
    "sector",
    "x",
    "y",
    "speed",
    "throttle",
    "gear",
    "brake",
)
LAP_METADATA_COLUMNS = ("lap_duration", "compound", "tyre_age")


def resolve_comparison_requests(
    warehouse: TableFolder,
    requests: DataFrame,
    sessions: Sequence[int] | None = None,
    drivers: Sequence[int] = COMPARED_DRIVERS,
) -> DataFrame:
    """Resolve `lap` and `point` requests, optionally filtered to the given sessions.

    A `lap` request returns every sample of each driver's fastest lap. A `point` request identifies a sample of the
    first driver, uses its progress as `cursor_progress`, and returns each driver's nearest sample. A request
    returns no rows if it cannot be resolved, or if any of the drivers has no trace in its session.
    """
    comparison_requests = requests.filter("kind IN ('lap', 'point')")
    traces = load_traces(
        warehouse.spark,
        None,
        drivers,
        comparison_requests,
        warehouse_dir=warehouse.root,
        sessions=sessions,
    )
    laps = warehouse.read("fct_fastest_lap").filter(
        F.col("driver_number").isin(*drivers)
    )
    if sessions is not None:
        laps = laps.filter(F.col("session_id").isin(*sessions))
    enriched_traces = filter_comparable_traces(traces, drivers).join(
        get_lap_summaries(laps), list(CAR_KEY)
    )
    samples = materialize(
        enriched_traces.select(
            *CAR_KEY, "sample_idx", *TELEMETRY_COLUMNS, *LAP_METADATA_COLUMNS
        ),
        "comparisons",
    )

    comparison_requests = comparison_requests.selectExpr(
        "request_id", "kind", "session_key AS session_id", "point_index"
    )
    lap_results = lookup_join(
        comparison_requests.filter("kind = 'lap'"),
        samples,
        ["session_id"],
        salt_by=["request_id"],
    )
    outline = samples.filter(F.col("driver_number") == drivers[0])
    points = outline.selectExpr("session_id", "sample_idx AS point_index", "progress")
    cursors = lookup_join(
        comparison_requests.filter("kind = 'point'"),
        points,
        ["session_id", "point_index"],
        salt_by=["request_id"],
    )
    driver_cursors = cursors.withColumn(
        "driver_number", F.explode(F.lit(list(drivers)).cast("array<bigint>"))
    )
    point_results = join_nearest_by_fraction(
        driver_cursors, samples, CAR_KEY, "progress", "sample_idx"
    ).selectExpr(
        "request_id", "kind", *CAR_KEY, "progress AS cursor_progress", "nearest.*"
    )
    results = lap_results.unionByName(point_results, allowMissingColumns=True)
    return results.select(
        "request_id",
        "kind",
        *CAR_KEY,
        "sample_idx",
        "cursor_progress",
        *TELEMETRY_COLUMNS,
        *LAP_METADATA_COLUMNS
    )
