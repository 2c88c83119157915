"""Entry points for pace, driving and track analyses over the raw tables in `data_dir`."""

from collections.abc import Sequence
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from kerbline.analysis import comparison, driving, pace, stops, track, traffic
from kerbline.plans.laps import get_valid_best_laps
from kerbline.plans.models import COMPARED_DRIVERS, ModelCatalog
from kerbline.sources.tables import TableFolder
from kerbline.viewer.sources import TraceScope, load_traces


def ideal_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each driver's best sector times per session and compute the gap to their best lap."""
    return pace.compute_ideal_laps(ModelCatalog(spark, data_dir).current("laps"))


def teammate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare teammates' fastest laps in every practice and qualifying session."""
    models = ModelCatalog(spark, data_dir)
    fastest_laps = get_valid_best_laps(
        models.current("laps"), models.current("sessions")
    )
    return pace.teammate_gaps(fastest_laps, models.current("drivers"))


def practice_to_qualifying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each driver's best time and rank between third practice and qualifying."""
    models = ModelCatalog(spark, data_dir)
    qualifying = pace.get_best_qualifying_times(
        models["stg_session_result"], models["stg_sessions"]
    )
    return pace.compare_practice_to_qualifying(
        pace.get_best_practice_times(models["stg_fp3_result"]), qualifying
    )


def circuit_record_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each circuit's lap record history across all sessions and seasons."""
    models = ModelCatalog(spark, data_dir)
    return pace.compute_record_progression(
        models.current("laps"), models.current("sessions")
    )


def race_lap_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's position and gap to the leader after every race and sprint lap."""
    models = ModelCatalog(spark, data_dir)
    return pace.build_lap_chart(models.current("laps"), models.current("sessions"))


def pit_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every race and sprint pit stop, with the time lost and the positions before and after."""
    models = ModelCatalog(spark, data_dir)
    return stops.compute_pit_stops(
        models.current("laps"), models.current("stint"), models.current("sessions")
    )


def laps_in_traffic(
    spark: SparkSession, data_dir: str, radius: int = 500, seconds: int = 3
) -> DataFrame:
    """Compute the share of each lap spent near another car's recent position, by default within 50 metres and 3 s."""
    models = ModelCatalog(spark, data_dir)
    return traffic.compute_traffic_shares(
        models.current("car_location"), models.current("laps"), radius, seconds
    )


def lap_telemetry_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate car telemetry into speed, full-throttle share and brake share per timed lap."""
    models = ModelCatalog(spark, data_dir)
    return driving.compute_lap_statistics(
        models.current("car_telemetry"), models.current("laps")
    )


def braking_zones(
    spark: SparkSession, data_dir: str, max_gap_seconds: int = 3
) -> DataFrame:
    """List each car's braking events, splitting on telemetry gaps longer than `max_gap_seconds`."""
    return driving.braking_zones(
        ModelCatalog(spark, data_dir).current("car_telemetry"), max_gap_seconds
    )


def speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentile of speed in each session."""
    return driving.compute_speed_quantiles(
        ModelCatalog(spark, data_dir)["stg_car_telemetry"]
    )


def track_speed_map(
    spark: SparkSession, data_dir: str, cell_size: int = 250
) -> DataFrame:
    """Aggregate speed and braking per circuit and grid cell, using 25-metre cells by default."""
    models = ModelCatalog(spark, data_dir)
    return track.build_speed_map(
        models.telemetry(), models.current("sessions"), cell_size
    )


def slow_corner_regions(
    spark: SparkSession, data_dir: str, cell_size: int = 500, threshold: float = 140
) -> DataFrame:
    """Find each session's slow corners: connected grid cells with a mean speed below `threshold` km/h."""
    return track.find_slow_regions(
        ModelCatalog(spark, data_dir).telemetry(), cell_size, threshold
    )


def simplified_outline(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = 50,
    **scope: Unpack[TraceScope],
) -> DataFrame:
    """Simplify the path of every fastest lap for plotting, with a default tolerance of five metres."""
    return track.simplify_paths(load_traces(spark, data_dir, **scope), tolerance)


def lap_time_delta(
    spark: SparkSession,
    data_dir: str,
    drivers: Sequence[int] = COMPARED_DRIVERS,
    steps: int = 100,
    **scope: Unpack[TraceScope],
) -> DataFrame:
    """Compute the cumulative time delta between two drivers' fastest laps from start to finish."""
    return comparison.compute_time_delta(
        load_traces(spark, data_dir, drivers, **scope), drivers, steps
    )


def mini_sector_leaders(
    spark: SparkSession,
    data_dir: str,
    mini_sectors: int = 25,
    **scope: Unpack[TraceScope],
) -> DataFrame:
    """Return the fastest driver and the runner-up for each session and mini-sector."""
    return comparison.find_mini_sector_leaders(
        load_traces(spark, data_dir, **scope), mini_sectors
    )


def lap_warp_distance(
    spark: SparkSession, data_dir: str, **scope: Unpack[TraceScope]
) -> DataFrame:
    """Compute pairwise dynamic time warping distances between the fastest-lap speed traces of each session."""
    return comparison.compute_dtw_distances(load_traces(spark, data_dir, **scope))


def similar_laps(
    spark: SparkSession, data_dir: str, count: int = 5, **scope: Unpack[TraceScope]
) -> DataFrame:
    """For every fastest lap, find the laps at the same circuit with the most similar speed profiles."""
    warehouse_dir = scope.get("warehouse_dir")
    sessions = (
        TableFolder(spark, warehouse_dir).read("dim_sessions")
        if warehouse_dir
        else ModelCatalog(spark, data_dir)["dim_sessions"]
    )
    return comparison.find_similar_laps(
        load_traces(spark, data_dir, **scope), sessions, count
    )
