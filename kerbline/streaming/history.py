"""Use range filters to read only the stored rows that a micro-batch can affect."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.sources.batch_log import BatchLog

MAX_RANGES = 64


def build_range_filter(batch: DataFrame, column: str) -> Column:
    """Build a predicate matching all of a batch's values in an integer column, with few false positives.

    Values are grouped into equal-width buckets, each contributing one min/max range. This bounds the predicate's
    size, keeps a few late rows from widening it, and lets Parquet skip row groups.
    """
    min_value, max_value = batch.agg(F.min(column), F.max(column)).first()
    if min_value is None:
        return F.lit(False)
    bucket = F.floor(
        (F.col(column).cast("double") - min_value)
        / ((max_value - min_value) // MAX_RANGES + 1)
    )
    ranges = batch.groupBy(bucket).agg(F.min(column), F.max(column)).collect()
    return reduce(
        operator.or_,
        (F.col(column).between(lower, upper) for _, lower, upper in ranges),
    )


def record(
    history: BatchLog, batch: DataFrame, batch_id: int
) -> tuple[DataFrame, DataFrame]:
    """Append a batch to `history` and return the new rows and the earlier rows in the same block ranges.

    The history table must have `block` and `batch_id` columns.
    """
    new_rows = history.append(
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id
    )
    block_filter = build_range_filter(new_rows, "block") if batch_id else F.lit(False)
    prior_rows = history.read().filter(block_filter & (F.col("batch_id") < batch_id))
    return new_rows.drop("batch_id"), prior_rows.drop("batch_id")
