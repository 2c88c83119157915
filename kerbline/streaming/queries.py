"""Entry points that run a streaming job over the available files in `data_dir` and return its results.

When rerun with the same `output_dir`, a job resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbline.streaming.controls import QualityCountsJob, SpeedWindowsJob, TrackRuns
from kerbline.streaming.landing import ResponseLandingJob
from kerbline.streaming.positions import (
    CurrentPositions,
    DistanceCovered,
    FeedAlignment,
)
from kerbline.streaming.timing import TimingBoard

STREAM_JOBS = {
    job.name: job
    for job in (
        ResponseLandingJob,
        TimingBoard,
        FeedAlignment,
        CurrentPositions,
        SpeedWindowsJob,
        TrackRuns,
        DistanceCovered,
        QualityCountsJob,
    )
}


def stream_land_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the earliest successful response for each weekly fact partition and return the manifest."""
    return ResponseLandingJob(spark, data_dir, output_dir).catch_up()


def stream_fastest_laps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the timing board: each driver's best lap, position and gap in practice and qualifying."""
    return TimingBoard(spark, data_dir, output_dir).catch_up()


def stream_align_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the telemetry and position streams, regardless of which side arrives first."""
    return FeedAlignment(spark, data_dir, output_dir).catch_up()


def stream_current_positions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert current positions from a feed that contains duplicates and corrections."""
    return CurrentPositions(spark, data_dir, output_dir).catch_up()


def stream_speed_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each car's speed and throttle aggregates over 60-second windows that slide every 30 seconds."""
    return SpeedWindowsJob(spark, data_dir, output_dir).catch_up()


def stream_track_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each car's track runs: periods of movement separated by more than a minute of inactivity."""
    return TrackRuns(spark, data_dir, output_dir).catch_up()


def stream_distance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the distance that each car has covered in each session."""
    return DistanceCovered(spark, data_dir, output_dir).catch_up()


def stream_quality_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the per-load counts of telemetry samples that fail the staging checks."""
    return QualityCountsJob(spark, data_dir, output_dir).catch_up()
