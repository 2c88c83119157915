"""Scratch storage in the cluster's shared checkpoint directory, where results survive executor loss."""

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, label: str, partition_by: Sequence[str] = (), **options: object
) -> DataFrame:
    """Write `df` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage like `checkpoint()`, but preserves column pruning and accurate size estimates.
    """
    path = new_scratch_path(df.sparkSession, label)
    df.write.options(**options).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="kerbline-"))
    # Spark gives each application its own subdirectory under spark.checkpoint.dir.
    return sc.getCheckpointDir()
