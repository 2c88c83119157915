"""Compute speed, throttle and braking metrics from staged car telemetry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.keys import CAR_KEY, LAP_KEY
from kerbline.operators.spans import find_flagged_spans
from kerbline.plans.telemetry import (
    FULL_THROTTLE,
    MOVING,
    BRAKING,
    join_samples_to_laps,
)

SPEED_QUANTILES = {"speed_p50": 0.5, "speed_p90": 0.9, "speed_p99": 0.99}

# The rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY of the session's sample count.
QUANTILE_ACCURACY = 1000


def compute_lap_statistics(telemetry: DataFrame, laps: DataFrame) -> DataFrame:
    """Aggregate speed, throttle and braking over each timed lap's moving samples. Both inputs hold current rows."""
    samples = join_samples_to_laps(
        telemetry.filter(MOVING).select(*CAR_KEY, "time", "speed", "throttle", "brake"),
        laps,
    )
    return samples.groupBy(*LAP_KEY).agg(
        F.expr("count(*) AS sample_count"),
        F.expr("avg(speed) AS mean_speed"),
        F.expr("max(speed) AS max_speed"),
        F.expr(f"count_if({FULL_THROTTLE}) / count(*) AS full_throttle_share"),
        F.expr(f"count_if({BRAKING}) / count(*) AS brake_share"),
    )


def braking_zones(telemetry: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Return each continuous braking interval with its entry, exit and minimum speed. Expects current rows."""
    speed_exprs = [f"speed AS {name}_speed" for name in ("entry", "exit", "min")]
    samples = telemetry.selectExpr(
        *CAR_KEY, "time", "speed", "brake", "1L AS sample_count", *speed_exprs
    )
    agg_exprs = (
        "sum(sample_count) AS sample_count",
        "min_by(entry_speed, start) AS entry_speed",
        "max_by(exit_speed, end) AS exit_speed",
        "min(min_speed) AS min_speed",
    )
    zones = find_flagged_spans(
        samples,
        CAR_KEY,
        "time",
        F.expr(f"{BRAKING} AND {MOVING}"),
        max_gap_seconds,
        agg_exprs,
    )
    return zones.withColumnsRenamed({"start": "zone_start", "end": "zone_end"})


def compute_speed_quantiles(telemetry: DataFrame) -> DataFrame:
    """Estimate the median and upper speed percentiles of each session's moving samples using mergeable sketches."""
    quantiles = F.percentile_approx(
        "speed", list(SPEED_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        telemetry.filter(f"session_id IS NOT NULL AND {MOVING}")
        .groupBy("session_id")
        .agg(
            F.count("*").alias("sample_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(SPEED_QUANTILES)
            ),
        )
    )
