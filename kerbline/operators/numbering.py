"""Row numbering that scales to groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.operators.joins import null_safe_join
from kerbline.sources.scratch import materialize

MAX_ROWS_PER_WINDOW = 200_000


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    name: str,
    max_rows_per_window: int = MAX_ROWS_PER_WINDOW,
) -> DataFrame:
    """Add column `name` with a 1-based row number per key, or across the whole table if `keys` is empty.

    A window sorts each group in a single task, so it is used only if no group exceeds `max_rows_per_window`.
    The input is materialized first so that the size check does not compute it twice.
    """
    # The ID lets a partition boundary fall between tied rows. Row and partition IDs are materialized to be retry-safe.
    with_ids = materialize(
        df.withColumn("_tag", F.monotonically_increasing_id()), "tagged"
    )
    if (
        not with_ids.groupBy(*keys)
        .count()
        .filter(F.col("count") > max_rows_per_window)
        .isEmpty()
    ):
        return _number_by_range_partition(with_ids, keys, order_by, name)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return with_ids.drop("_tag").withColumn(name, row_number.cast("bigint"))


def _number_by_range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], name: str
) -> DataFrame:
    """Range-partition the rows, number each partition, and offset by the key's row count in earlier partitions."""
    partitioned = df.repartitionByRange(*keys, *order_by, "_tag")
    materialized = materialize(
        partitioned.withColumn("_slice", F.spark_partition_id()).drop("_tag"), "sliced"
    )

    # A key has one entry per partition it spans, so the collected list is bounded by the number of partitions.
    partition_sizes = materialized.groupBy(*keys, "_slice").count()
    offsets = (
        partition_sizes.groupBy(*keys)
        .agg(F.expr("collect_list(struct(_slice, count)) AS sizes"))
        .filter("size(sizes) > 1")
        .selectExpr(*keys, "sizes", "explode(sizes._slice) AS _slice")
        .selectExpr(
            *keys,
            "_slice",
            "aggregate(sizes, 0L, (n, s) -> n + if(s._slice < _slice, s.count, 0)) AS _before",
        )
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    )
    numbered = null_safe_join(
        materialized.withColumn(name, local_row_number),
        offsets,
        [*keys, "_slice"],
        "left",
    )
    return numbered.withColumn(name, F.expr(f"{name} + coalesce(_before, 0L)")).drop(
        "_slice", "_before"
    )
