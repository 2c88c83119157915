"""Streaming jobs that process the car position feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.geometry import euclidean_distance
from kerbline.functions.keys import CAR_KEY, all_not_null
from kerbline.functions.timestamps import time_bucket
from kerbline.merges.current import open_current_table
from kerbline.operators.joins import with_join_hint
from kerbline.operators.rows import first_per_key, union_by_name
from kerbline.operators.spans import BLOCK_SECONDS
from kerbline.plans import staging
from kerbline.plans.telemetry import (
    FEED_JOIN_KEYS,
    MART_COLUMNS,
    MOVING,
    build_telemetry_mart,
)
from kerbline.sources.batch_log import BatchLog
from kerbline.sources.schemas import TIMESTAMP, Columns
from kerbline.streaming.history import record, build_range_filter
from kerbline.streaming.job import AggregatingJob, StreamJob

_LEG_METADATA_COLUMNS = {"block": "bigint", "batch_id": "bigint"}
_LEG_KEY = (*CAR_KEY, "block")


class CurrentPositions(AggregatingJob):
    """Deduplicates positions by car and timestamp, keeping the latest load regardless of arrival order."""

    name = "current_positions"

    @property
    def table(self) -> BatchLog:
        return open_current_table(self.output, "car_location")

    def changes(self) -> DataFrame:
        return self.follow("car_location")


class FeedAlignment(StreamJob):
    """Joins moving cars' telemetry to their positions, emitting each match in the batch where its second row arrives."""

    name = "live_telemetry"

    @property
    def history(self) -> BatchLog:
        """All rows processed from both feeds, in files sorted by time block."""
        return self.stored(
            "feed_history",
            {**MART_COLUMNS, "is_control": "boolean", **_LEG_METADATA_COLUMNS},
            ["block"],
        )

    def tables(self) -> list[BatchLog]:
        return [self.history]

    def changes(self) -> DataFrame:
        telemetry = (
            staging.car_telemetry(self.follow("car_telemetry"))
            .filter(MOVING)
            .drop("time_loaded")
        )
        positions = staging.car_location(self.follow("car_location")).select(
            *FEED_JOIN_KEYS, "x", "y"
        )
        combined = union_by_name(
            [
                telemetry.withColumn("is_control", F.lit(True)),
                positions.withColumn("is_control", F.lit(False)),
            ]
        )
        return combined.filter(all_not_null(FEED_JOIN_KEYS)).withColumn(
            "block", time_bucket(F.col("time"), BLOCK_SECONDS)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        def join_feeds(telemetry: DataFrame, positions: DataFrame) -> DataFrame:
            return build_telemetry_mart(
                telemetry.filter("is_control").drop("x", "y"),
                positions.filter("NOT is_control"),
            )

        # One side of each join is the batch, so a small batch is broadcast and the history is not shuffled.
        new_rows, prior_rows = record(self.history, batch, batch_id)
        joined = join_feeds(with_join_hint(new_rows), new_rows.union(prior_rows)).union(
            join_feeds(prior_rows, with_join_hint(new_rows))
        )
        self.output.replace_partitions(
            self.name, joined.withColumn("batch_id", F.lit(batch_id)), ["batch_id"]
        )

    def result(self) -> DataFrame:
        return self.output.read_or_empty(self.name, MART_COLUMNS)


class DistanceCovered(StreamJob):
    """Incrementally computes the distance covered per car and session from points that may arrive out of order.

    A car's path is stored as one leg (path segment) per time block. A late point changes only its own leg, and the
    total is the sum of the distances within and between legs, so the session's other points are never re-read.
    """

    name = "distance_covered"

    @property
    def history(self) -> BatchLog:
        """All points processed so far, in files sorted by time block."""
        point_columns = {
            **dict.fromkeys(CAR_KEY, "bigint"),
            "time": TIMESTAMP,
            "x": "bigint",
            "y": "bigint",
        }
        return self.stored(
            "point_history", {**point_columns, **_LEG_METADATA_COLUMNS}, ["block"]
        )

    @property
    def legs(self) -> BatchLog:
        """The table of path legs, each with its first and last point."""
        point_type = f"struct<time: {TIMESTAMP}, x: bigint, y: bigint>"
        return self._growing(
            "path_legs", _LEG_KEY, {"first_point": point_type, "last_point": point_type}
        )

    @property
    def totals(self) -> BatchLog:
        """The table of distance totals per car and session."""
        return self._growing(
            self.name, CAR_KEY, {"first_time": TIMESTAMP, "last_time": TIMESTAMP}
        )

    def tables(self) -> list[BatchLog]:
        return [self.history, self.legs, self.totals]

    def changes(self) -> DataFrame:
        point_columns = [*CAR_KEY, "time", "x", "y"]
        points = (
            staging.car_location(self.follow("car_location"))
            .select(*point_columns)
            .filter(all_not_null(point_columns))
        )
        return points.withColumn("block", time_bucket(F.col("time"), BLOCK_SECONDS))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_points, prior_points = record(self.history, batch, batch_id)
        points = new_points.unionByName(
            prior_points.join(
                new_points.select(*_LEG_KEY).distinct(), list(_LEG_KEY), "left_semi"
            )
        ).distinct()
        point_exprs = (
            f"struct(time, x, y) AS {boundary}_point" for boundary in ("first", "last")
        )
        single_point_legs = points.selectExpr(
            *_LEG_KEY, "1L AS point_count", *point_exprs, "0D AS distance"
        )
        legs = updated_legs = self.legs.append(
            _merge_legs(single_point_legs, *_LEG_KEY), batch_id
        )
        if batch_id:
            candidate_legs = self.legs.read().filter(
                build_range_filter(updated_legs, "session_id")
            )
            legs = candidate_legs.join(
                updated_legs.select(*CAR_KEY).distinct(), list(CAR_KEY), "left_semi"
            )
        time_exprs = (
            f"{boundary}_point.time AS {boundary}_time"
            for boundary in ("first", "last")
        )
        self.totals.append(
            _merge_legs(legs, *CAR_KEY).selectExpr("*", *time_exprs), batch_id
        )

    def result(self) -> DataFrame:
        return self.totals.read()

    def _growing(
        self, name: str, keys: Sequence[str], boundary_columns: Columns
    ) -> BatchLog:
        """Return a table deduplicated by key. Points are append-only, so the highest `point_count` is the latest."""
        columns = {
            **dict.fromkeys((*keys, "point_count"), "bigint"),
            **boundary_columns,
            "distance": "double",
        }
        return self.stored(
            name,
            columns,
            keys,
            lambda df: first_per_key(df, keys, [F.desc("point_count")]),
        )


def _merge_legs(legs: DataFrame, *keys: str) -> DataFrame:
    """Merge each key's legs in time order, adding the straight-line distance between consecutive legs."""
    window = Window.partitionBy(*keys).orderBy(
        "first_point.time", "first_point.x", "first_point.y"
    )
    gap_distance = euclidean_distance(
        F.lag("last_point").over(window), F.col("first_point")
    )
    return (
        legs.withColumn("distance", F.col("distance") + gap_distance)
        .groupBy(*keys)
        .agg(
            F.sum("point_count").alias("point_count"),
            F.min("first_point").alias("first_point"),
            F.max("last_point").alias("last_point"),
            F.sum("distance").alias("distance"),
        )
    )
