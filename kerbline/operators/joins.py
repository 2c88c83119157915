"""Skew-resistant equi-joins: lookup joins, point-in-interval joins and pairwise self-joins."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.operators.rows import spread

LOOKUP_SALT_BUCKETS = 8
BUCKETS_PER_INTERVAL = 64
PAIR_TILE_SIZE = 64

# Spark estimates sizes from compressed files. In memory, timing data is about this many times larger.
DECOMPRESSION_FACTOR = 10


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes, or a negative value if it is disabled."""
    return spark._jconf.autoBroadcastJoinThreshold()


def can_broadcast(df: DataFrame, decompression: int = DECOMPRESSION_FACTOR) -> bool:
    """Return whether the estimated decompressed size of `df` is within the broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes * decompression <= get_broadcast_threshold(df.sparkSession)


def with_join_hint(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the materialized `df` is small enough, otherwise a sort-merge join, which can spill."""
    return df.hint("broadcast" if can_broadcast(df) else "merge")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the key columns from `left`."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    salt_by: Sequence[str],
    how: str = "inner",
    salts: int = LOOKUP_SALT_BUCKETS,
) -> DataFrame:
    """Join a potentially skewed fact table to a lookup table with few rows per key.

    If either side is small enough to broadcast, skew is not a concern. Otherwise facts are salted with a hash
    of `salt_by`, which is deterministic across task retries, and the lookup is replicated once per salt. Salting
    also gives each side its own shuffle, which Spark needs in order to split any partition that is still skewed.
    """
    if can_broadcast(facts) or can_broadcast(lookup):
        return facts.join(lookup, list(keys), how)
    salted = facts.withColumn(
        "_salt", F.expr(f"pmod(hash({', '.join(salt_by)}), {salts})")
    )
    replicated = lookup.withColumn(
        "_salt", F.expr(f"explode(sequence(0, {salts - 1}))")
    )
    if can_broadcast(salted, decompression=1) or can_broadcast(
        replicated, decompression=1
    ):
        # Prevent a broadcast based on the compressed size. In other cases, AQE decides from measured shuffle sizes.
        replicated = replicated.hint("merge")
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    *,
    at: str,
    between: tuple[str, str],
    bucket_width: int,
    axis: Callable[[Column], Column] = lambda value: value,
) -> DataFrame:
    """Join each point to every interval with the same key that contains it, bounds inclusive.

    Joining on the key alone would produce a Cartesian product per key, so the axis is split into buckets that
    become part of the join key. Unusually long intervals use coarser buckets to bound their replication, and
    points are replicated once for each bucket level in use.

    `axis` must be an order-preserving mapping of the three columns to numbers in the unit of `bucket_width`.
    """
    start, end = (F.col(name) for name in between)

    def to_bucket(value: Column) -> Column:
        return F.floor(
            axis(value)
            / F.expr(f"{bucket_width} * pow({BUCKETS_PER_INTERVAL}, _level)")
        )

    base_bucket_count = (
        axis(end).cast("double") - axis(start).cast("double")
    ) / bucket_width
    level = F.floor(
        F.log(float(BUCKETS_PER_INTERVAL), F.greatest(base_bucket_count, F.lit(1.0)))
    )
    valid_intervals = intervals.filter(start <= end).withColumn("_level", level)
    bucketed_intervals = valid_intervals.withColumn(
        "_bucket", F.explode(F.sequence(to_bucket(start), to_bucket(end)))
    )
    bucketed_points = (
        points.withColumn(
            "_level", valid_intervals.select(F.collect_set("_level")).scalar()
        )
        .withColumn("_level", F.explode_outer("_level"))
        .withColumn("_bucket", to_bucket(F.col(at)))
    )
    joined = bucketed_points.join(bucketed_intervals, [*keys, "_level", "_bucket"])
    return joined.filter(F.col(at).between(start, end)).drop("_level", "_bucket")


def pair_join(
    df: DataFrame, keys: Sequence[str], member_col: str, tile_side: int = PAIR_TILE_SIZE
) -> DataFrame:
    """Return every unordered pair within each group as structs `a` and `b`, with the lower `member_col` in `a`.

    Intended for reports that need all pairs, as every generated pair is returned. Members must be unique within
    a group. Large groups are hashed into buckets of about `tile_side` members, and each pair of buckets is joined
    as a separate tile, so no single task processes the whole group.
    """
    bucket_counts = df.groupBy(*keys).agg(
        F.ceil(F.count("*") / tile_side).alias("_strips")
    )
    bucketed = lookup_join(df, bucket_counts, keys, salt_by=[member_col]).select(
        *keys,
        F.struct(*(name for name in df.columns if name not in keys)).alias("_member"),
        F.pmod(F.xxhash64(member_col), "_strips").alias("_strip"),
        (F.col("_strips") - 1).alias("_last_strip"),
    )
    left = bucketed.selectExpr(
        *keys,
        "_member AS a",
        "_strip AS _row",
        "explode(sequence(_strip, _last_strip)) AS _col",
    )
    right = bucketed.selectExpr(
        *keys, "_member AS b", "explode(sequence(0L, _strip)) AS _row", "_strip AS _col"
    )
    tile_keys = [*keys, "_row", "_col"]
    is_ordered = f"a.{member_col} < b.{member_col}"
    pairs = (
        spread(left, *tile_keys)
        .join(spread(right, *tile_keys), tile_keys)
        .filter(f"_row < _col OR {is_ordered}")
    )
    return pairs.selectExpr(
        *keys, f"if({is_ordered}, a, b) AS a", f"if({is_ordered}, b, a) AS b"
    )
