"""Entry points that stage the raw tables in `data_dir` and build the marts.

Jobs that write take an `output_dir`, which defaults to a new directory in the shared scratch space.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.operators.rows import union_by_name
from kerbline.plans import laps, people, telemetry
from kerbline.plans.models import COMPARED_DRIVERS, ModelCatalog, write_mart
from kerbline.sources.tables import TableFolder


def stg_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish sessions with upper-case descriptions and a surrogate key per session and load."""
    return ModelCatalog(spark, data_dir).publish_view("stg_sessions")


def stg_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish driver entries with upper-case names and a surrogate key per session, driver and load."""
    return ModelCatalog(spark, data_dir).publish_view("stg_drivers")


def stg_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish lap times, sector times and speed-trap readings with standardized column names."""
    return ModelCatalog(spark, data_dir).publish_view("stg_laps")


def stg_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish tyre stints with standardized column names."""
    return ModelCatalog(spark, data_dir).publish_view("stg_stints")


def stg_session_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish official qualifying, sprint and race results with standardized column names."""
    return ModelCatalog(spark, data_dir).publish_view("stg_session_result")


def stg_fp3_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish official FP3 results with standardized column names."""
    return ModelCatalog(spark, data_dir).publish_view("stg_fp3_result")


def stg_car_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the car telemetry feed with standardized column names."""
    return ModelCatalog(spark, data_dir).publish_view("stg_car_telemetry")


def stg_car_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the car position feed with standardized column names."""
    return ModelCatalog(spark, data_dir).publish_view("stg_car_location")


def dim_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the session dimension, which has one row per session and load."""
    warehouse = TableFolder.for_output(spark, output_dir)
    return write_mart(
        warehouse, "dim_sessions", ModelCatalog(spark, data_dir)["dim_sessions"]
    )


def dim_driver_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the SCD Type 2 driver dimension, with a new version for each change of team or car number."""
    models = ModelCatalog(spark, data_dir)
    history = people.build_driver_history(
        models.current("drivers"), models.current("sessions")
    )
    return write_mart(
        TableFolder.for_output(spark, output_dir), "dim_driver_history", history
    )


def fct_fastest_lap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the mart of each driver's fastest practice or qualifying lap and return it sorted by start time."""
    warehouse = TableFolder.for_output(spark, output_dir)
    mart = write_mart(
        warehouse, "fct_fastest_lap", ModelCatalog(spark, data_dir)["fct_fastest_lap"]
    )
    return mart.orderBy(F.asc_nulls_last("time_start"))


def fct_telemetry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drivers: Sequence[int] | None = None,
) -> DataFrame:
    """Rebuild the mart of moving samples joined to track positions, optionally filtered by driver."""
    warehouse = TableFolder.for_output(spark, output_dir)
    return write_mart(
        warehouse, "fct_telemetry", ModelCatalog(spark, data_dir).telemetry(drivers)
    )


def driver_telemetry_marts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drivers: Sequence[int] = COMPARED_DRIVERS,
) -> DataFrame:
    """Rebuild one telemetry mart per compared driver and return their union."""
    models = ModelCatalog(spark, data_dir, drivers)
    return union_by_name(
        models.write_marts(
            TableFolder.for_output(spark, output_dir), models.telemetry_marts
        )
    )


def build_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drivers: Sequence[int] = COMPARED_DRIVERS,
) -> DataFrame:
    """Build the whole warehouse and return row counts per published model and session."""
    models = ModelCatalog(spark, data_dir, drivers)
    models.build(TableFolder.for_output(spark, output_dir))
    rows = union_by_name(
        models[name].selectExpr(f"'{name}' AS model", "session_id")
        for name in models.views + models.marts
    )
    return rows.groupBy("model", "session_id").agg(F.count("*").alias("row_count"))


def rank_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each driver's laps within every practice and qualifying session, fastest first."""
    models = ModelCatalog(spark, data_dir)
    return laps.rank_session_laps(models["stg_laps"], models["stg_sessions"])


def lap_tyre_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tyre compound and age for every lap strictly inside a stint."""
    models = ModelCatalog(spark, data_dir)
    return laps.join_laps_to_stints(models["stg_laps"], models["stg_stints"])


def fastest_lap_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one fastest lap per driver and timed session, using the latest loads and inclusive stint bounds."""
    models = ModelCatalog(spark, data_dir)
    return laps.build_corrected_fastest_laps(
        models.current("laps"), models.current("sessions"), models.current("stint")
    )


def align_feeds_nearest(
    spark: SparkSession, data_dir: str, tolerance_seconds: float = 0.5
) -> DataFrame:
    """Join each moving sample to the position with the nearest timestamp, to align feeds that are out of sync."""
    models = ModelCatalog(spark, data_dir)
    samples = models.current("car_telemetry")
    positions = models.current("car_location")
    return telemetry.join_nearest_positions(samples, positions, tolerance_seconds)
