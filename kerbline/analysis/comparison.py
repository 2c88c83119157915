"""Compare fastest-lap telemetry traces."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.geometry import lap_segment
from kerbline.functions.keys import CAR_KEY
from kerbline.functions.timestamps import seconds_between
from kerbline.operators.joins import pair_join
from kerbline.operators.neighbours import find_nearest_neighbours
from kerbline.operators.rows import first_per_key
from kerbline.sources.scratch import materialize

PROFILE_SEGMENTS = 10


def compute_time_delta(
    traces: DataFrame, drivers: Sequence[int], steps: int
) -> DataFrame:
    """Interpolate two drivers' elapsed times at evenly spaced lap steps and compute the first driver's lead.

    Each interval between consecutive samples is exploded into the steps it covers, which avoids a join to a grid.
    """
    first, second = drivers
    elapsed = seconds_between(F.col("time_start"), F.col("time"))
    sample = F.struct("progress", elapsed.alias("elapsed"))
    intervals = traces.filter(
        F.col("driver_number").isin(first, second) & F.col("progress").isNotNull()
    ).select(
        *CAR_KEY,
        sample.alias("to"),
        F.lag(sample)
        .over(Window.partitionBy(*CAR_KEY).orderBy("sample_idx"))
        .alias("since"),
    )
    steps_expr = f"explode(sequence(floor(coalesce(since.progress, 0) * {steps}), ceil(to.progress * {steps}))) AS step"
    covered_steps = (
        intervals.selectExpr("*", steps_expr)
        .withColumn("share", F.col("step") / steps)
        .filter("share <= to.progress AND (since IS NULL OR share > since.progress)")
    )
    weight = "(share - since.progress) / (to.progress - since.progress)"
    interpolated = F.expr(
        f"if(since IS NULL, to.elapsed, since.elapsed + (to.elapsed - since.elapsed) * {weight})"
    )
    times = [
        F.max(F.when(F.col("driver_number") == driver, interpolated))
        for driver in drivers
    ]
    return (
        covered_steps.groupBy("session_id", "step")
        .agg(
            *(time.alias(f"elapsed_{driver}") for driver, time in zip(drivers, times)),
            (times[1] - times[0]).alias("delta_seconds"),
        )
        .filter("delta_seconds IS NOT NULL")
    )


def find_mini_sector_leaders(traces: DataFrame, mini_sectors: int) -> DataFrame:
    """Return the top two drivers by mean speed for each session and equal-length mini-sector."""
    mini_sector = (lap_segment(F.col("progress"), mini_sectors) + 1).alias(
        "mini_sector"
    )
    speeds = (
        traces.filter("progress IS NOT NULL")
        .groupBy(*CAR_KEY, mini_sector)
        .agg(F.avg("speed").alias("speed"))
    )
    speeds = materialize(speeds, "stretch-speeds")
    keys = ["session_id", "mini_sector"]
    top_two = F.expr(
        "sort_array(collect_list(struct(-speed, driver_number, speed))) AS best"
    )
    leaders = (
        first_per_key(speeds, keys, [F.desc("speed"), "driver_number"], count=2)
        .groupBy(*keys)
        .agg(top_two)
    )
    return leaders.join(
        speeds.groupBy(*keys).agg(F.count("speed").alias("driver_count")), keys
    ).selectExpr(
        *keys,
        "driver_count",
        "best[0].driver_number AS leader",
        "best[0].speed AS leader_speed",
        "get(best, 1).driver_number AS runner_up",
        "get(best, 1).speed AS runner_up_speed",
    )


def compute_dtw_distances(traces: DataFrame) -> DataFrame:
    """Compute the dynamic time warping (DTW) distance between the speed traces of each driver pair in a session."""
    laps = traces.groupBy(*CAR_KEY).agg(
        F.expr("sort_array(collect_list(struct(sample_idx, speed))).speed AS speeds")
    )
    return pair_join(
        materialize(laps, "speeds"), ["session_id"], "driver_number"
    ).select(
        "session_id",
        F.col("a.driver_number").alias("driver_a"),
        F.col("b.driver_number").alias("driver_b"),
        F.size("a.speeds").cast("bigint").alias("samples_a"),
        F.size("b.speeds").cast("bigint").alias("samples_b"),
        F.arrow_udf(_dtw_distance_batch, "bigint")("a.speeds", "b.speeds").alias(
            "warp_distance"
        ),
    )


def find_similar_laps(
    traces: DataFrame, sessions: DataFrame, num_neighbours: int
) -> DataFrame:
    """Find each lap's nearest neighbours at the same circuit, using mean speed per segment as the feature vector."""
    mean_speeds = ", ".join(
        f"avg(speed) FILTER (WHERE stretch = {segment})"
        for segment in range(PROFILE_SEGMENTS)
    )
    profiles = (
        traces.withColumn("stretch", lap_segment(F.col("progress"), PROFILE_SEGMENTS))
        .groupBy(*CAR_KEY)
        .agg(F.expr(f"array({mean_speeds}) AS vector"))
        .filter("forall(vector, speed -> speed IS NOT NULL)")
    )
    circuits = (
        sessions.filter("circuit_id IS NOT NULL")
        .groupBy("session_id")
        .agg(F.max("circuit_id").alias("group"))
    )
    laps = profiles.join(circuits, "session_id").select(
        F.struct(*CAR_KEY).alias("id"), "group", "vector"
    )
    return find_nearest_neighbours(laps, num_neighbours).selectExpr(
        "id.*",
        "rank AS neighbour_rank",
        *(f"neighbour.{name} AS other_{name}" for name in CAR_KEY),
        "distance",
    )


def _dtw_distance_batch(first: pa.Array, second: pa.Array) -> pa.Array:
    pairs = zip(
        first.to_numpy(zero_copy_only=False), second.to_numpy(zero_copy_only=False)
    )
    return pa.array(
        [_dtw_distance(*sorted(pair, key=len)) for pair in pairs], pa.int64()
    )


def _dtw_distance(shorter: np.ndarray, longer: np.ndarray) -> int:
    """Return the minimum alignment cost, storing one cost matrix row and vectorizing it with a cumulative minimum."""
    costs = np.abs(longer - shorter[0]).cumsum()
    for speed in shorter[1:]:
        abs_diffs = np.abs(longer - speed)
        cumulative_diffs = abs_diffs.cumsum()
        costs[1:] = np.minimum(costs[1:], costs[:-1])
        costs = cumulative_diffs + np.minimum.accumulate(
            costs + abs_diffs - cumulative_diffs
        )
    return int(costs[-1])
