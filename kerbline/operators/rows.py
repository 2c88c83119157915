"""Deduplicate, union and repartition DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.keys import all_not_null


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int = 1,
) -> DataFrame:
    """Return the first `count` rows per key in the given order.

    Spark plans this as a window group limit before and after the shuffle, so each task shuffles at most `count`
    rows per key regardless of how many duplicates it reads.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        rows.withColumn("_place", row_number)
        .filter(f"_place <= {count}")
        .drop("_place")
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], version: str = "time_loaded"
) -> DataFrame:
    """Deduplicate by key, keeping the row with the latest `version` and dropping rows with any null key column.

    Ties are broken by the remaining columns in schema order, descending with nulls last. This is a total order,
    so the result does not depend on how the rows are batched.
    """
    sort_cols = sorted(
        (name for name in rows.columns if name not in keys),
        key=lambda name: name != version,
    )
    return first_per_key(
        rows.filter(all_not_null(keys)), keys, [F.desc(name) for name in sort_cols]
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def spread(rows: DataFrame, *columns: str) -> DataFrame:
    """Repartition across all cores before a step that is expensive relative to its input size.

    The partition count is explicit because AQE would otherwise coalesce the small partitions.
    """
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *columns)


def is_underpartitioned(df: DataFrame) -> bool:
    """Return whether a scan has fewer partitions than the default parallelism."""
    return df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism


def ensure_parallelism(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition a scan by `columns` if it would leave cores idle; otherwise return it unchanged."""
    return spread(df, *columns) if is_underpartitioned(df) else df
