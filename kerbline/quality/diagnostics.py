"""Diagnose issues the declared checks miss: dropped or duplicated mart rows, feed outages and timing mismatches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.keys import CAR_KEY, all_not_null
from kerbline.functions.timestamps import seconds_between
from kerbline.operators.spans import find_activity_spans
from kerbline.plans.laps import INSIDE_STINT, WITHIN_STINT, get_best_laps, with_stints
from kerbline.plans.staging import BEST_QUALIFYING_TIME
from kerbline.plans.telemetry import FEED_JOIN_KEYS, MOVING

# Times have millisecond precision, so values less than half a millisecond apart are treated as equal.
TIME_TOLERANCE_SECONDS = 0.0005

# 2^14 HyperLogLog registers give the distinct counts a standard error below 1%.
SKETCH_PRECISION_BITS = 14


def diagnose_fastest_lap_losses(
    laps: DataFrame, sessions: DataFrame, stints: DataFrame
) -> DataFrame:
    """Report each best lap's row count in the fastest-lap mart, and the reason if it is dropped or duplicated."""
    best_laps = get_best_laps(laps, sessions).select(
        *CAR_KEY, "lap_number", "lap_duration"
    )
    stint_coverage = (
        with_stints(best_laps, stints)
        .groupBy(*CAR_KEY)
        .agg(
            F.expr(f"count_if({INSIDE_STINT}) AS inside"),
            F.expr(f"count_if({WITHIN_STINT}) AS within"),
        )
    )
    outcome = """CASE WHEN inside = 1 THEN 'kept' WHEN inside > 1 THEN 'multiplied' WHEN within > 0 THEN 'stint_edge'
                      WHEN within = 0 THEN 'uncovered' ELSE 'no_stints' END"""
    joined = best_laps.join(stint_coverage, list(CAR_KEY), "left")
    return joined.selectExpr(
        *best_laps.columns, "coalesce(inside, 0) AS mart_rows", f"{outcome} AS outcome"
    )


def feed_match_rates(samples: DataFrame, positions: DataFrame) -> DataFrame:
    """Report per car how many moving samples match a position on exact timestamp, and the resulting row count."""
    # Pre-aggregate both feeds by timestamp so that duplicates do not cause join fan-out.
    samples_by_time = samples.filter(all_not_null(CAR_KEY)).groupBy(*CAR_KEY, "time")
    sample_counts = samples_by_time.agg(
        F.count("*").alias("samples"), F.expr(f"count_if({MOVING}) AS moving")
    )
    position_counts = positions.groupBy(*FEED_JOIN_KEYS).agg(
        F.count("*").alias("positions")
    )
    return (
        sample_counts.join(position_counts.hint("merge"), list(FEED_JOIN_KEYS), "left")
        .groupBy(*CAR_KEY)
        .agg(
            F.expr("sum(samples) AS samples"),
            F.expr("sum(moving) AS moving"),
            F.expr("sum(if(positions IS NULL, 0, moving)) AS matched"),
            F.expr("sum(moving * coalesce(positions, 0)) AS mart_rows"),
        )
        .withColumn("match_rate", F.try_divide("matched", "moving"))
    )


def feed_gaps(feeds: DataFrame, min_gap_seconds: int) -> DataFrame:
    """Find gaps longer than `min_gap_seconds` between consecutive samples for each `feed` and car."""
    series_key = ["feed", *CAR_KEY]
    spans = find_activity_spans(
        feeds.filter(all_not_null([*CAR_KEY, "time"])),
        series_key,
        "time",
        min_gap_seconds,
    )
    previous_end = F.lag("end").over(Window.partitionBy(*series_key).orderBy("start"))
    gaps = spans.select(
        *series_key, previous_end.alias("gap_start"), F.col("start").alias("gap_end")
    )
    gap_seconds = seconds_between(F.col("gap_start"), F.col("gap_end"))
    return gaps.filter("gap_start IS NOT NULL").withColumn("gap_seconds", gap_seconds)


def estimate_distinct_samples(feeds: DataFrame) -> DataFrame:
    """Count rows and estimate distinct samples per `feed` and month. The total merges the monthly HLL sketches."""
    sample_key = [*CAR_KEY, "time"]
    monthly = (
        feeds.filter(all_not_null(sample_key))
        .groupBy("feed", F.expr("trunc(date(time), 'month') AS first_day"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64(*sample_key), SKETCH_PRECISION_BITS).alias(
                "sketch"
            ),
        )
    )
    return (
        monthly.withColumn(
            "month",
            F.expr("explode(array(substring_index(string(first_day), '-', 2), 'all'))"),
        )
        .groupBy("feed", "month")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_samples"),
        )
    )


def compute_load_delays(loaded_rows: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute the delay from session end to first load per `raw_table`, with row counts for the first and later loads.

    `sessions` must contain only the latest version of each session.
    """
    loads = loaded_rows.filter(all_not_null(["session_id", "time_loaded"])).groupBy(
        "raw_table", "session_id", "time_loaded"
    )
    load_stats = (
        loads.count()
        .groupBy("raw_table", "session_id")
        .agg(
            F.expr("count(*) AS load_count"),
            F.expr("min(time_loaded) AS first_loaded"),
            F.expr("max(time_loaded) AS last_loaded"),
            F.expr("min_by(count, time_loaded) AS first_rows"),
            F.expr("sum(count) - min_by(count, time_loaded) AS later_rows"),
        )
    )
    joined = load_stats.join(
        sessions.select("session_id", "date_end"), "session_id", "left"
    )
    delay_hours = seconds_between(F.col("date_end"), F.col("first_loaded")) / 3600
    return joined.select(*load_stats.columns, delay_hours.alias("delay_hours"))


def reconcile_official_times(results: DataFrame, laps: DataFrame) -> DataFrame:
    """Compare each official qualifying time with the best timed lap. Both inputs must contain only the latest records."""
    official_times = results.selectExpr(
        *CAR_KEY, f"{BEST_QUALIFYING_TIME} AS official_time"
    ).filter("official_time IS NOT NULL")
    best_laps = (
        laps.filter("lap_duration > 0")
        .groupBy(*CAR_KEY)
        .agg(F.min("lap_duration").alias("best_lap"))
    )
    verdict = f"""CASE WHEN best_lap IS NULL THEN 'no_laps'
                       WHEN abs(best_lap - official_time) < {TIME_TOLERANCE_SECONDS} THEN 'match'
                       WHEN best_lap < official_time THEN 'lap_quicker' ELSE 'official_quicker' END"""
    return official_times.join(best_laps, list(CAR_KEY), "left").withColumn(
        "verdict", F.expr(verdict)
    )
