"""Join car telemetry to positions and time intervals. All inputs are staging models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.keys import CAR_KEY, LAP_KEY
from kerbline.functions.timestamps import add_seconds, epoch_seconds
from kerbline.operators.joins import get_broadcast_threshold, interval_join
from kerbline.operators.nearest import join_nearest_by_time
from kerbline.plans.laps import filter_laps_with_timing
from kerbline.sources.schemas import TIMESTAMP

MOVING = "speed > 0"
FULL_THROTTLE = "throttle = 100"
BRAKING = "brake = 1"

# The feed reports (0, 0) when a car's position is unavailable.
HAS_POSITION = "x IS NOT NULL AND y IS NOT NULL AND (x != 0 OR y != 0)"

# The session is not part of the join key, so a position with the wrong session ID still matches.
FEED_JOIN_KEYS = ("time", "driver_number")

SECONDS_PER_BUCKET = 60

# Size of one (driver number, bucket) row in a broadcast table.
BYTES_PER_BUCKET = 64

MART_COLUMNS = {
    **dict.fromkeys(("session_id", "meeting_id", "driver_number"), "bigint"),
    "time": TIMESTAMP,
    **dict.fromkeys(
        ("speed", "throttle", "brake", "rpm", "n_gear", "drs", "x", "y"), "bigint"
    ),
}


def with_position(samples: DataFrame, positions: DataFrame) -> DataFrame:
    """Add `x` and `y` with an inner join on driver number and exact timestamp, producing one row per match."""
    return samples.join(
        positions.select(*FEED_JOIN_KEYS, "x", "y"), list(FEED_JOIN_KEYS)
    )


def filter_positions_by_spans(positions: DataFrame, spans: DataFrame) -> DataFrame:
    """Prefilter positions to the time buckets of materialized spans and hint a sort-merge join, which can spill.

    The filter applies only if a count shows that the buckets fit the broadcast threshold; other positions are then
    dropped during the scan. Like the position join, it matches on driver number and ignores the session.
    """
    first_bucket, last_bucket = (
        F.floor(epoch_seconds(F.col(bound)) / SECONDS_PER_BUCKET)
        for bound in ("time_start", "time_end")
    )
    spans = spans.filter("time_start <= time_end")
    (bucket_count,) = spans.agg(
        F.sum((last_bucket - first_bucket + 1).cast("double"))
    ).first()
    if (bucket_count or 0) * BYTES_PER_BUCKET <= get_broadcast_threshold(
        spans.sparkSession
    ):
        buckets = spans.select(
            "driver_number",
            F.explode(F.sequence(first_bucket, last_bucket)).alias("_bucket"),
        )
        bucketed = positions.withColumn(
            "_bucket", F.floor(epoch_seconds(F.col("time")) / SECONDS_PER_BUCKET)
        )
        positions = bucketed.join(
            F.broadcast(buckets), ["driver_number", "_bucket"], "left_semi"
        ).drop("_bucket")
    return positions.hint("merge")


def build_telemetry_mart(
    samples: DataFrame, positions: DataFrame, drivers: Sequence[int] | None = None
) -> DataFrame:
    """Build the mart of moving samples joined to track positions, optionally filtered by driver."""
    moving_samples = samples.filter(MOVING)
    if drivers is not None:
        moving_samples = moving_samples.filter(F.col("driver_number").isin(*drivers))
    return with_position(moving_samples, positions).selectExpr(*MART_COLUMNS)


def join_nearest_positions(
    samples: DataFrame, positions: DataFrame, tolerance_seconds: float = 0.5
) -> DataFrame:
    """Join each moving sample to the car's position nearest in time, recovering rows that an exact join drops.

    Both feeds must be unique by car and time. Position columns are null if there is no match within the tolerance.
    """
    matched = join_nearest_by_time(
        samples.filter(MOVING).select(*CAR_KEY, "time", "speed"),
        positions.filter("x IS NOT NULL AND y IS NOT NULL").select(
            *CAR_KEY, "time", "x", "y"
        ),
        CAR_KEY,
        "time",
        tolerance_seconds,
    )
    return matched.selectExpr(
        *CAR_KEY,
        "time",
        "speed",
        "nearest.time AS position_time",
        "nearest.x",
        "nearest.y"
    )


def with_lap_end(laps: DataFrame) -> DataFrame:
    """Add `time_end`: the start of the lap plus its duration."""
    return laps.withColumn(
        "time_end", add_seconds(F.col("time_start"), F.col("lap_duration"))
    )


def join_samples_to_spans(samples: DataFrame, spans: DataFrame) -> DataFrame:
    """Join each sample to every span of the same car that contains it, from `time_start` to `time_end` inclusive."""
    return interval_join(
        samples,
        spans,
        CAR_KEY,
        at="time",
        between=("time_start", "time_end"),
        bucket_width=SECONDS_PER_BUCKET,
        axis=epoch_seconds,
    )


def join_samples_to_laps(samples: DataFrame, laps: DataFrame) -> DataFrame:
    """Join each sample to its lap number and timing. A sample exactly on a lap boundary matches both laps."""
    return join_samples_to_spans(
        samples,
        with_lap_end(
            filter_laps_with_timing(laps).select(*LAP_KEY, "time_start", "lap_duration")
        ),
    )
