"""Detect laps whose telemetry deviates from the baseline for their circuit."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.geometry import lap_segment, point, euclidean_distance
from kerbline.functions.keys import CAR_KEY, LAP_KEY
from kerbline.functions.timestamps import seconds_between
from kerbline.operators.joins import lookup_join
from kerbline.plans.laps import filter_laps_with_timing, get_session_circuits
from kerbline.plans.telemetry import HAS_POSITION, join_samples_to_laps
from kerbline.quality.suite import READING_CHECKS
from kerbline.sources.scratch import materialize

PROFILE_SEGMENTS = 8

# Weight of the global prior in each circuit's profile, as an equivalent number of laps.
PRIOR_WEIGHT_LAPS = 2

# Interquartile range of a normal distribution, in standard deviations.
IQR_PER_STDDEV = 1.349


class Measure(NamedTuple):
    """Anomaly settings for a measure: likely cause, minimum spread (noise floor) and whether to profile by circuit."""

    cause: str
    least_spread: float
    by_circuit: bool = True


MEASURES = {
    "mean_speed": Measure("pace", 5.0),
    **{
        f"relative_speed_{i + 1}": Measure("traffic_or_mistake", 0.04)
        for i in range(PROFILE_SEGMENTS)
    },
    "path_length": Measure("position_fault", 2000.0),
    "samples_per_second": Measure("feed_outage", 0.03, by_circuit=False),
    "positions_per_second": Measure("position_fault", 0.025, by_circuit=False),
    "faulty_share": Measure("sensor_fault", 0.01, by_circuit=False),
}


def compute_lap_measures(
    controls: DataFrame, positions: DataFrame, laps: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return the circuit and `MEASURES` for each timed lap of a car with telemetry. Inputs must hold current rows.

    A lap missing a feed gets a rate of 0 if the car has that feed on another lap of the session. Samples outside all
    laps are ignored because they may be assigned to the wrong session. Segment speeds are normalized by the lap's
    mean speed, so a uniformly slow lap still has a normal speed profile.
    """
    elapsed_fraction = seconds_between(F.col("time_start"), F.col("time")) / F.col(
        "lap_duration"
    )
    fault_condition = " OR ".join(f"({check.violated})" for check in READING_CHECKS)
    relative_speed_exprs = (
        f"try_divide(avg(speed) FILTER (WHERE stretch = {i}), avg(speed)) AS relative_speed_{i + 1}"
        for i in range(PROFILE_SEGMENTS)
    )
    control_stats = (
        join_samples_to_laps(controls, laps)
        .withColumn("stretch", lap_segment(elapsed_fraction, PROFILE_SEGMENTS))
        .groupBy(*LAP_KEY)
        .agg(
            F.expr("avg(speed) AS mean_speed"),
            *map(F.expr, relative_speed_exprs),
            F.expr("count(*) AS samples"),
            F.expr(f"count_if({fault_condition}) / count(*) AS faulty_share"),
        )
    )
    step = euclidean_distance(
        F.lag(point()).over(Window.partitionBy(*LAP_KEY).orderBy("time")), point()
    )
    path = join_samples_to_laps(
        positions.filter(HAS_POSITION).select(*CAR_KEY, "time", "x", "y"), laps
    ).withColumn("step", step)
    path_stats = path.groupBy(*LAP_KEY).agg(
        F.sum("step").alias("path_length"), F.count("*").alias("positions")
    )

    lap_stats = materialize(
        control_stats.join(path_stats, list(LAP_KEY), "full"), "sampled-laps"
    )
    feeds = ("samples", "positions")
    feed_flags = lap_stats.groupBy(*CAR_KEY).agg(
        *(F.expr(f"count({name}) > 0 AS has_{name}") for name in feeds)
    )
    timed_laps = lookup_join(
        filter_laps_with_timing(laps).select(*LAP_KEY, "lap_duration"),
        feed_flags,
        CAR_KEY,
        salt_by=["lap_number"],
    )
    rates = {
        f"{name}_per_second": F.expr(
            f"if(has_{name}, zeroifnull({name}) / lap_duration, NULL)"
        )
        for name in feeds
    }
    lap_measures = timed_laps.join(lap_stats, list(LAP_KEY), "left").withColumns(rates)
    with_circuit = lookup_join(
        lap_measures,
        get_session_circuits(sessions),
        ["session_id"],
        salt_by=["lap_number"],
        how="left",
    )
    return with_circuit.select(*LAP_KEY, "circuit_id", *MEASURES)


def fit_baseline_profiles(lap_measures: DataFrame) -> DataFrame:
    """Estimate each measure's baseline (`normal`) and `spread` per circuit, using quartiles for outlier robustness.

    Each circuit's profile is shrunk towards the global profile, more strongly for circuits with fewer laps. The spread
    is widened by the resulting baseline shift, so a lap is not flagged just because its circuit is atypical.
    Laps at unknown circuits share one profile.
    """
    values = _unpivot_measures(lap_measures)
    quartiles = F.percentile_approx("value", [0.25, 0.5, 0.75])
    profile_stats = values.groupBy("profile", "measure", "least_spread").agg(
        quartiles.alias("own"), F.count("*").alias("laps")
    )
    global_stats = values.groupBy("measure").agg(quartiles.alias("pooled"))
    robust_stddev = f"((1 - pull) * (own[2] - own[0]) + pull * (pooled[2] - pooled[0])) / {IQR_PER_STDDEV}"
    smoothed = profile_stats.join(F.broadcast(global_stats), "measure").selectExpr(
        "profile",
        f"{PRIOR_WEIGHT_LAPS} / (laps + {PRIOR_WEIGHT_LAPS}) AS pull",
        "pull * (pooled[1] - own[1]) AS shift",
        "own[1] + shift AS normal",
        f"greatest({robust_stddev} + abs(shift), least_spread) AS spread",
    )
    return smoothed.select("profile", "normal", "spread")


def detect_anomalous_laps(
    lap_measures: DataFrame, profiles: DataFrame, min_score: float
) -> DataFrame:
    """Return laps where any measure's absolute robust z-score exceeds `min_score`, with the top-scoring measure."""
    with_baseline = lookup_join(
        _unpivot_measures(lap_measures), profiles, ["profile"], salt_by=LAP_KEY
    )
    outliers = with_baseline.withColumn(
        "score", F.expr("abs(value - normal) / spread")
    ).filter(F.col("score") > min_score)
    top_outlier = F.expr("max(struct(score, cause, measure, value, normal)) AS worst")
    flagged = outliers.groupBy(*LAP_KEY, "circuit_id").agg(
        top_outlier, F.count("*").alias("unusual_measures")
    )
    return flagged.select(*LAP_KEY, "circuit_id", "worst.*", "unusual_measures")


def _unpivot_measures(lap_measures: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        "'{0}', '{1}', {2}D, {3}, {0}".format(name, *measure)
        for name, measure in MEASURES.items()
    )
    stack_expr = f"stack({len(MEASURES)}, {stack_args}) AS (measure, cause, least_spread, by_circuit, value)"
    values = lap_measures.selectExpr(*LAP_KEY, "circuit_id", stack_expr).filter(
        "value IS NOT NULL"
    )
    return values.withColumn(
        "profile",
        F.expr("struct(measure, if(by_circuit, circuit_id, NULL) AS circuit_id)"),
    )
