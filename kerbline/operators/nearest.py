"""Nearest-match joins that compare each probe row only with its adjacent candidates, not the whole group."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.timestamps import epoch_seconds, seconds_interval
from kerbline.operators.rows import first_per_key

BLOCK_SECONDS = 600
FRACTION_BUCKETS = 16


def join_nearest_by_time(
    probes: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance_seconds: float,
) -> DataFrame:
    """Add a `nearest` struct to each probe, holding the candidate with the same key that is closest in time.

    Ties go to the later candidate, and the struct is null if none is within the tolerance. Both inputs must be
    unique on key and time. They are merged into one timeline and sorted in time blocks to distribute a long series
    across tasks; candidates near a block boundary are replicated to the adjacent block.
    """
    join_keys = [*keys, time_col]
    timestamp = F.col(time_col)
    tolerance = seconds_interval(tolerance_seconds)
    aliases = {
        name: f"_candidate_{name}"
        for name in candidates.columns
        if name not in join_keys
    }
    timeline = probes.withColumn("_is_probe", F.lit(True)).join(
        candidates.withColumnsRenamed(aliases).withColumn("_is_candidate", F.lit(True)),
        join_keys,
        "full",
    )
    margin = math.ceil(tolerance_seconds)
    block_width = max(BLOCK_SECONDS, 2 * margin)

    def get_block_id(offset_seconds: int) -> Column:
        return F.call_function(
            "div", epoch_seconds(timestamp) + offset_seconds, F.lit(block_width)
        )

    # Shuffle flat rows with one timestamp. They compress best with values shared by consecutive rows first and last.
    block_ids = F.explode(
        F.sequence(get_block_id(-margin), get_block_id(margin))
    ).alias("_block")
    value_cols = [
        *(name for name in probes.columns if name not in join_keys),
        *aliases.values(),
    ]
    flat = timeline.select(
        *keys, block_ids, "_is_probe", "_is_candidate", *value_cols, time_col
    )
    # Set the partition count explicitly, because AQE would give a task more rows the better they compress.
    repartitioned = flat.repartition(
        flat.sparkSession._jconf.numShufflePartitions(), "_block", *keys
    )
    fields = (
        F.col(aliases.get(name, name)).alias(name)
        for name in candidates.columns
        if name not in keys
    )
    nested = repartitioned.withColumn(
        "_candidate", F.when(F.col("_is_candidate"), F.struct(*fields))
    )

    window = f"IGNORE NULLS OVER (PARTITION BY _block, {', '.join(keys)} ORDER BY {time_col})"
    with_adjacent = nested.selectExpr(
        "*",
        f"lag(_candidate) {window} AS _before",
        f"lead(_candidate) {window} AS _after",
    )
    prev_gap = timestamp - F.col("_before")[time_col]
    next_gap = F.col("_after")[time_col] - timestamp
    nearest = F.when(next_gap <= F.least(prev_gap, tolerance), F.col("_after")).when(
        prev_gap <= tolerance, F.col("_before")
    )
    unique_probes = with_adjacent.filter(
        F.col("_is_probe") & (F.col("_block") == get_block_id(0))
    )
    return unique_probes.select(
        *probes.columns, F.coalesce("_candidate", nearest).alias("nearest")
    )


def join_nearest_by_fraction(
    probes: DataFrame,
    path: DataFrame,
    keys: Sequence[str],
    fraction_col: str,
    index_col: str,
) -> DataFrame:
    """Add a `nearest` struct to each probe, holding the point on its key's path with the closest `fraction_col`.

    Along a path, the fraction increases from 0 to 1 in `index_col` order, and ties go to the lowest index.
    Probe fractions are clamped to [0, 1]; probes without a path or a finite fraction are dropped. The path is split
    into segments so that each probe matches exactly one, and bucketing by fraction reduces skew on hot keys.
    """
    points = first_per_key(
        path.filter(F.col(fraction_col).isNotNull()), [*keys, fraction_col], [index_col]
    )
    point = F.struct(*(name for name in path.columns if name not in keys))
    segments = points.select(
        *keys,
        point.alias("_from"),
        F.lead(point)
        .over(Window.partitionBy(*keys).orderBy(fraction_col))
        .alias("_to"),
    )
    start = F.col("_from")[fraction_col]
    end = F.col("_to")[fraction_col]
    target = F.col("_wanted")
    buckets = F.sequence(
        F.floor(start * FRACTION_BUCKETS),
        F.floor(F.coalesce(end, start) * FRACTION_BUCKETS),
    )
    bucketed_probes = (
        probes.filter(F.abs(fraction_col) < float("inf"))
        .withColumn("_wanted", F.expr(f"least(greatest({fraction_col}, 0D), 1D)"))
        .withColumn("_band", F.floor(target * FRACTION_BUCKETS))
    )
    joined = bucketed_probes.join(
        segments.withColumn("_band", F.explode(buckets)), [*keys, "_band"]
    )
    nearest = F.when(end - target < target - start, F.col("_to")).otherwise(
        F.col("_from")
    )
    in_segment = (start <= target) & (end.isNull() | (target < end))
    return joined.filter(in_segment).select(*probes.columns, nearest.alias("nearest"))
