"""Load lap traces from the raw tables or from prebuilt warehouse marts."""

from collections.abc import Sequence
from typing import TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.operators.rows import union_by_name
from kerbline.plans.models import ModelCatalog, telemetry_mart_name
from kerbline.plans.telemetry import (
    MART_COLUMNS,
    MOVING,
    filter_positions_by_spans,
    with_position,
)
from kerbline.sources import files
from kerbline.sources.scratch import materialize
from kerbline.sources.tables import TableFolder
from kerbline.viewer.traces import compute_lap_timing, get_lap_samples, trace


class TraceScope(TypedDict, total=False):
    """Options for trace queries: a prebuilt warehouse to read from and a session filter."""

    warehouse_dir: str
    sessions: Sequence[int]


def load_traces(
    spark: SparkSession,
    data_dir: str | None,
    drivers: Sequence[int] | None = None,
    requests: DataFrame | None = None,
    *,
    warehouse_dir: str | None = None,
    sessions: Sequence[int] | None = None,
) -> DataFrame:
    """Load fastest-lap traces, optionally filtered by `drivers`, `sessions` and the sessions in `requests`.

    If `warehouse_dir` is set, no raw table is read. Lap windows are materialized first so that Spark knows their
    size. When they are small enough to broadcast, samples outside them are dropped before any shuffle.
    """
    if warehouse_dir is None:
        models = ModelCatalog(spark, data_dir)
        laps, samples = models["fct_fastest_lap"], models["stg_car_telemetry"].filter(
            MOVING
        )
    else:
        warehouse = TableFolder(spark, warehouse_dir)
        laps, samples = warehouse.read("fct_fastest_lap"), load_mart_samples(
            warehouse, drivers
        )

    for column, filter_values in (("session_id", sessions), ("driver_number", drivers)):
        if filter_values is not None:
            laps, samples = (
                df.filter(F.col(column).isin(*filter_values)) for df in (laps, samples)
            )
    if requests is not None:
        laps = laps.join(
            requests.selectExpr("session_key AS session_id").distinct(),
            "session_id",
            "left_semi",
        )

    windows = materialize(compute_lap_timing(laps), "lap-windows")
    lap_samples = get_lap_samples(samples, windows)
    if warehouse_dir is None:
        lap_samples = with_position(
            lap_samples, filter_positions_by_spans(models["stg_car_location"], windows)
        )
    return trace(lap_samples)


def load_mart_samples(
    warehouse: TableFolder, drivers: Sequence[int] | None = None
) -> DataFrame:
    """Read the drivers' telemetry and positions from the marts; raise `LookupError` if a required mart is missing."""
    file_names = files.list_names(warehouse.spark, warehouse.root, "fct_telemetry*")
    available_marts = {name.removesuffix(".parquet") for name in file_names}
    required_marts = (
        available_marts if drivers is None else set(map(telemetry_mart_name, drivers))
    )
    if "fct_telemetry" in available_marts and (
        drivers is None or not required_marts <= available_marts
    ):
        required_marts = {"fct_telemetry"}
    if not required_marts or not required_marts <= available_marts:
        cars = "any car" if drivers is None else f"one of cars {list(drivers)}"
        raise LookupError(
            f"The warehouse was built without a telemetry mart for {cars}"
        )
    return union_by_name(
        warehouse.read(name, MART_COLUMNS) for name in sorted(required_marts)
    )
