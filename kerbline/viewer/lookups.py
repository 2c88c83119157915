"""Point lookups against a prebuilt warehouse, for an application that shows one session at a time."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.keys import ascending
from kerbline.functions.timestamps import utc_literal
from kerbline.plans.models import COMPARED_DRIVERS
from kerbline.sources.tables import TableFolder
from kerbline.viewer import panels, traces
from kerbline.viewer.comparisons import resolve_comparison_requests
from kerbline.viewer.sources import load_mart_samples


class LapViewer:
    """Queries the marts written by `ModelCatalog`, pushing session, driver and time filters down to the file scan."""

    def __init__(self, warehouse: TableFolder):
        self.warehouse = warehouse

    def sessions(
        self,
        year: int = panels.DEFAULT_SEASON,
        session_name: str = panels.DEFAULT_SESSION_NAME,
    ) -> DataFrame:
        """Return the session menu, ordered by position."""
        return panels.build_session_menu(
            self.warehouse.read("dim_sessions"), year, session_name
        ).orderBy("position")

    def lap_window(
        self, session_id: int, driver_number: int
    ) -> tuple[datetime | None, datetime | None]:
        """Return the start and end times of a driver's fastest lap; raise `LookupError` if the mart has none."""
        lap = traces.compute_lap_timing(
            self._fastest_lap(session_id, driver_number)
        ).first()
        if lap is None:
            raise LookupError(
                f"Car {driver_number} has no fastest lap in session {session_id}"
            )
        return lap.time_start, lap.time_end

    def lap_metadata(self, session_id: int, driver_number: int) -> DataFrame:
        """Return timing and tyre data for a driver's fastest lap."""
        return panels.lap_metadata(self._fastest_lap(session_id, driver_number))

    def telemetry(
        self, session_id: int, driver_number: int, start: datetime, end: datetime
    ) -> DataFrame:
        """Return a driver's telemetry and positions from `start` to `end` inclusive, ordered by time."""
        samples = self._samples(session_id, driver_number).withColumnRenamed(
            "n_gear", "gear"
        )
        samples_in_range = samples.filter(
            F.col("time").between(utc_literal(start), utc_literal(end))
        )
        return samples_in_range.select("driver_number", *traces.SAMPLE_COLUMNS).orderBy(
            *ascending(*traces.SAMPLE_COLUMNS)
        )

    def trace(self, session_id: int, driver_number: int) -> DataFrame:
        """Return a driver's fastest-lap trace, ordered by sample index."""
        samples = self._samples(session_id, driver_number)
        lap = self._fastest_lap(session_id, driver_number)
        lap_samples = traces.get_lap_samples(samples, traces.compute_lap_timing(lap))
        return (
            traces.trace(lap_samples)
            .select(*traces.TRACE_COLUMNS)
            .orderBy("sample_idx")
        )

    def comparison(
        self, session_id: int, drivers: Sequence[int] = COMPARED_DRIVERS
    ) -> DataFrame:
        """Return each driver's ordered fastest-lap trace with tyre data, or no rows if any driver has no trace."""
        return self._answer("lap", session_id, None, drivers).drop("cursor_progress")

    def click(
        self,
        session_id: int,
        point_index: int,
        drivers: Sequence[int] = COMPARED_DRIVERS,
    ) -> DataFrame:
        """Return each driver's sample nearest in lap progress to a point on the first driver's track outline."""
        return self._answer("point", session_id, point_index, drivers)

    def _answer(
        self,
        kind: str,
        session_id: int,
        point_index: int | None,
        drivers: Sequence[int],
    ) -> DataFrame:
        request = (
            self.warehouse.spark.range(0, 1, 1, 1)
            .toDF("request_id")
            .withColumns(
                {
                    "kind": F.lit(kind),
                    "session_key": F.lit(session_id).cast("bigint"),
                    "point_index": F.lit(point_index).cast("bigint"),
                }
            )
        )
        results = resolve_comparison_requests(
            self.warehouse, request, [session_id], drivers
        )
        return results.drop("request_id", "kind").orderBy("driver_number", "sample_idx")

    def _fastest_lap(self, session_id: int, driver_number: int) -> DataFrame:
        car_filter = (F.col("session_id") == session_id) & (
            F.col("driver_number") == driver_number
        )
        return self.warehouse.read("fct_fastest_lap").filter(car_filter)

    def _samples(self, session_id: int, driver_number: int) -> DataFrame:
        car_filter = (F.col("session_id") == session_id) & (
            F.col("driver_number") == driver_number
        )
        return load_mart_samples(self.warehouse, [driver_number]).filter(car_filter)
