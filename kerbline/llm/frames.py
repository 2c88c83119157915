"""Join key, sampling and broadcast helpers shared by the operators."""

import math
import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class _PickleByValue:
    """Wrapper that unpickles as its value, class definition included, so executors do not need this package."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker deserialises it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def named(name: str) -> Column:
    """Return the top-level column with this name, even if the name contains a dot."""
    return F.col(quote_identifier(name))


def quote_identifier(name: str) -> str:
    """Quote a column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def row_key(identifier: Column, *content_columns: Column) -> Column:
    """Build a non-null join key that two rows share only if they have the same id and content."""
    hashes = (F.xxhash64(column) for column in content_columns)
    return F.struct(identifier.alias("id"), F.xxhash64(*hashes).alias("content"))


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("draw"), *columns), 11) / float(
        1 << 53
    )


def oversampled_size(target_size: int) -> float:
    """Return the expected sample size needed to get at least `target_size` rows with high probability."""
    return target_size + 6 * math.sqrt(target_size) + 10


def bounded_sample(df: DataFrame, limit: int, *hash_columns: Column | str) -> DataFrame:
    """Return the first `limit` distinct rows ordered by the hash of `hash_columns`, regardless of partitioning.

    A count-based cutoff first filters to slightly more than `limit` rows, so the final sort is small at any scale.
    """
    sample_key = deterministic_uniform(*hash_columns)
    cutoff = oversampled_size(limit) / max(df.select(sample_key).distinct().count(), 1)
    return (
        df.filter(sample_key < cutoff)
        .distinct()
        .orderBy(sample_key, *map(named, df.columns))
        .limit(limit)
    )
