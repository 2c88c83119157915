"""Entry points that compute the viewer's data for every session, from the tables in `data_dir`.

Trace queries can read a prebuilt `warehouse_dir` instead, and can be filtered by `sessions`.
"""

from collections.abc import Sequence
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.keys import CAR_KEY
from kerbline.plans.models import COMPARED_DRIVERS, ModelCatalog
from kerbline.sources.tables import TableFolder
from kerbline.viewer import panels, requests, traces
from kerbline.viewer.comparisons import resolve_comparison_requests
from kerbline.viewer.readiness import compute_readiness
from kerbline.viewer.sources import TraceScope, load_traces

OUTLINE_DRIVER = COMPARED_DRIVERS[0]


def session_list(
    spark: SparkSession,
    data_dir: str,
    year: int = panels.DEFAULT_SEASON,
    session_name: str = panels.DEFAULT_SESSION_NAME,
) -> DataFrame:
    """Build the session menu: sessions matching the year and name, with their circuits, numbered in ID order."""
    return panels.build_session_menu(
        ModelCatalog(spark, data_dir)["dim_sessions"], year, session_name
    )


def session_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every session with the circuit name from its latest load."""
    return panels.get_circuit_labels(ModelCatalog(spark, data_dir)["stg_sessions"])


def fastest_lap_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end times of each driver's fastest lap."""
    return traces.compute_lap_timing(
        ModelCatalog(spark, data_dir)["fct_fastest_lap"]
    ).select(*CAR_KEY, "time_start", "time_end")


def fastest_lap_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return display metadata for each fastest lap: formatted start time, lap and sector times, and tyre data."""
    return panels.lap_metadata(ModelCatalog(spark, data_dir)["fct_fastest_lap"])


def fastest_lap_trace(
    spark: SparkSession, data_dir: str, **scope: Unpack[TraceScope]
) -> DataFrame:
    """Return the samples of each fastest lap, with cumulative distance, lap progress and sector."""
    return load_traces(spark, data_dir, **scope).select(*traces.TRACE_COLUMNS)


def sector_boundaries(
    spark: SparkSession, data_dir: str, **scope: Unpack[TraceScope]
) -> DataFrame:
    """Find the two sector boundaries in each fastest-lap trace."""
    return traces.find_sector_boundaries(load_traces(spark, data_dir, **scope))


def track_outline(
    spark: SparkSession,
    data_dir: str,
    driver: int = OUTLINE_DRIVER,
    **scope: Unpack[TraceScope]
) -> DataFrame:
    """Build each session's track outline, split into three sectors, from one driver's fastest lap."""
    return traces.build_track_outline(
        load_traces(spark, data_dir, [driver], **scope), driver
    ).drop("progress")


def driver_comparison(
    spark: SparkSession,
    data_dir: str,
    drivers: Sequence[int] = COMPARED_DRIVERS,
    **scope: Unpack[TraceScope]
) -> DataFrame:
    """Unpivot speed, throttle, gear and brake by lap progress, for sessions where both drivers have a trace."""
    comparable_traces = traces.filter_comparable_traces(
        load_traces(spark, data_dir, drivers, **scope), drivers
    )
    return traces.unpivot_metrics(comparable_traces, against="progress")


def metric_time_series(
    spark: SparkSession, data_dir: str, **scope: Unpack[TraceScope]
) -> DataFrame:
    """Unpivot speed, throttle, gear and brake into time series for each fastest lap."""
    return traces.unpivot_metrics(load_traces(spark, data_dir, **scope), against="time")


def lap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lap summary for each lap panel request."""
    models = ModelCatalog(spark, data_dir)
    return requests.resolve_lap_requests(
        models.raw.read("viewer_requests"), models["fct_fastest_lap"]
    )


def telemetry_for_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the car's telemetry and positions for each time window request, numbered in time order."""
    models = ModelCatalog(spark, data_dir)
    viewer_requests = models.raw.read("viewer_requests")
    return requests.resolve_window_requests(
        viewer_requests, models["stg_car_telemetry"], models["stg_car_location"]
    )


def nearest_progress(
    spark: SparkSession, data_dir: str, **scope: Unpack[TraceScope]
) -> DataFrame:
    """Return the nearest fastest-lap sample for each lap progress request."""
    progress_requests = (
        TableFolder(spark, data_dir).read("viewer_requests").filter("kind = 'progress'")
    )
    return requests.resolve_progress_requests(
        progress_requests,
        load_traces(spark, data_dir, requests=progress_requests, **scope),
    )


def position_at_point(
    spark: SparkSession,
    data_dir: str,
    outline_driver: int = OUTLINE_DRIVER,
    **scope: Unpack[TraceScope]
) -> DataFrame:
    """Return the requested car's position at the lap progress of each point clicked on the track map."""
    point_requests = (
        TableFolder(spark, data_dir).read("viewer_requests").filter("kind = 'point'")
    )
    return requests.resolve_point_requests(
        point_requests,
        load_traces(spark, data_dir, requests=point_requests, **scope),
        outline_driver,
    )


def serve_comparisons(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sessions: Sequence[int] | None = None,
    drivers: Sequence[int] = COMPARED_DRIVERS,
) -> DataFrame:
    """Build the marts, then resolve lap comparison and track map click requests using only those marts."""
    models = ModelCatalog(spark, data_dir, drivers)
    warehouse = TableFolder.for_output(spark, output_dir)
    models.write_marts(warehouse, ["fct_fastest_lap", *models.telemetry_marts])
    return resolve_comparison_requests(
        warehouse, models.raw.read("viewer_requests"), sessions, drivers
    )


def comparison_readiness(
    spark: SparkSession,
    data_dir: str,
    year: int = panels.DEFAULT_SEASON,
    session_name: str = panels.DEFAULT_SESSION_NAME,
    drivers: Sequence[int] = COMPARED_DRIVERS,
) -> DataFrame:
    """Report whether each compared driver's lap can be plotted for each menu session, and if not, why."""
    models = ModelCatalog(spark, data_dir)
    menu_sessions = panels.filter_sessions(models["dim_sessions"], year, session_name)
    lap_timing = traces.compute_lap_timing(models["fct_fastest_lap"])
    return compute_readiness(
        menu_sessions,
        drivers,
        models["stg_laps"],
        lap_timing,
        load_traces(spark, data_dir, drivers),
    )
