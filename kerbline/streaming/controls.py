"""Streaming jobs that aggregate the car telemetry feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.keys import CAR_KEY, all_not_null
from kerbline.operators.spans import find_activity_spans, merge_spans
from kerbline.plans import staging
from kerbline.plans.telemetry import FULL_THROTTLE, MOVING
from kerbline.quality.quarantine import QUARANTINE_RULES, get_known_sessions
from kerbline.sources.batch_log import BatchLog
from kerbline.sources.schemas import TIMESTAMP
from kerbline.streaming.job import AggregatingJob

_CAR_TOTALS_SCHEMA = dict.fromkeys((*CAR_KEY, "sample_count", "max_speed"), "bigint")
_SPEED_AGGREGATES = ("sum(sample_count) AS sample_count", "max(max_speed) AS max_speed")


def _get_moving_samples(telemetry: DataFrame) -> DataFrame:
    """Return samples of moving cars with non-null keys, each as a single-sample partial aggregate."""
    moving_samples = (
        staging.car_telemetry(telemetry)
        .filter(all_not_null([*CAR_KEY, "time"]))
        .filter(MOVING)
    )
    return moving_samples.selectExpr(
        *CAR_KEY,
        "time",
        "1L AS sample_count",
        "double(speed) AS speed_sum",
        "speed AS max_speed",
        f"if({FULL_THROTTLE}, 1L, 0L) AS full_throttle_count",
    )


class SpeedWindowsJob(AggregatingJob):
    """Aggregates speed and throttle use per car over sliding windows; late samples update their event-time windows."""

    name = "speed_windows"
    length, slide = "60 seconds", "30 seconds"

    @property
    def table(self) -> BatchLog:
        window_columns = {"window_start": TIMESTAMP, "window_end": TIMESTAMP}
        columns = {
            **_CAR_TOTALS_SCHEMA,
            **window_columns,
            "speed_sum": "double",
            "full_throttle_count": "bigint",
        }
        agg_exprs = (
            *_SPEED_AGGREGATES,
            "sum(speed_sum) AS speed_sum",
            "sum(full_throttle_count) AS full_throttle_count",
        )
        group_keys = [*CAR_KEY, *window_columns]
        return self.stored(
            self.name,
            columns,
            group_keys,
            lambda df: df.groupBy(*group_keys).agg(*map(F.expr, agg_exprs)),
        )

    def changes(self) -> DataFrame:
        samples = _get_moving_samples(self.follow("car_telemetry"))
        windowed = samples.withColumn(
            "window", F.window("time", self.length, self.slide)
        )
        return windowed.selectExpr(
            "* EXCEPT (time, window)",
            "window.start AS window_start",
            "window.end AS window_end",
        )

    def result(self) -> DataFrame:
        metric_exprs = (
            "sample_count",
            "speed_sum / sample_count AS mean_speed",
            "max_speed",
            "full_throttle_count",
        )
        return self.table.read().selectExpr(
            *CAR_KEY, "window_start", "window_end", *metric_exprs
        )


class TrackRuns(AggregatingJob):
    """Sessionizes each car's movement into runs. New activity spans merge with stored ones and may bridge them."""

    name = "track_runs"
    max_pause_seconds = 60

    @property
    def table(self) -> BatchLog:
        def merge_runs(spans: DataFrame) -> DataFrame:
            return merge_spans(
                spans, CAR_KEY, self.max_pause_seconds, _SPEED_AGGREGATES
            )

        return self.stored(
            self.name,
            {**_CAR_TOTALS_SCHEMA, "start": TIMESTAMP, "end": TIMESTAMP},
            [*CAR_KEY, "start"],
            merge_runs,
        )

    def changes(self) -> DataFrame:
        return _get_moving_samples(self.follow("car_telemetry")).drop(
            "speed_sum", "full_throttle_count"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append(
            find_activity_spans(
                batch, CAR_KEY, "time", self.max_pause_seconds, _SPEED_AGGREGATES
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.table.read().selectExpr(
            *CAR_KEY,
            "start AS run_start",
            "end AS run_end",
            "sample_count",
            "max_speed",
        )


class QualityCountsJob(AggregatingJob):
    """Counts the rows that fail each staging check, per load."""

    name = "quality_counts"

    # Maps each count column to its quarantine rule.
    counters = {
        "missing_key": "missing_key",
        "unknown_session": "unknown_session",
        "bad_speed": "speed",
        "bad_throttle": "throttle",
        "bad_brake": "brake",
        "bad_gear": "n_gear",
    }

    @property
    def table(self) -> BatchLog:
        count_columns = dict.fromkeys(("row_count", *self.counters), "bigint")

        def sum_counts(df: DataFrame) -> DataFrame:
            return df.groupBy("time_loaded").agg(
                *(F.sum(name).alias(name) for name in count_columns)
            )

        return self.stored(
            self.name,
            {"time_loaded": TIMESTAMP, **count_columns},
            ["time_loaded"],
            sum_counts,
        )

    def changes(self) -> DataFrame:
        return self.follow("car_telemetry").drop("rpm", "drs")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Aggregate by session before the join, so each session is looked up once and raw rows are not shuffled.
        violation_counts = (
            F.expr(f"count_if({QUARANTINE_RULES[rule]}) AS {counter}")
            for counter, rule in self.counters.items()
            if rule != "unknown_session"
        )
        session_counts = (
            batch.groupBy("time_loaded", "session_key")
            .agg(F.count("*").alias("row_count"), *violation_counts)
            .join(
                get_known_sessions(self.source.read("sessions")), "session_key", "left"
            )
            .withColumn(
                "unknown_session",
                F.expr(f"if({QUARANTINE_RULES['unknown_session']}, row_count, 0)"),
            )
        )
        self.table.append(session_counts, batch_id)
