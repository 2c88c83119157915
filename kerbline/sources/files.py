"""Metadata helpers for any Hadoop-compatible file system available to the Spark session."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def batched_listing(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit file listing to one task per core, unless the session sets its own limit.

    By default Spark starts one task per folder, and that overhead far exceeds the cost of listing a few files.
    """
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is not None:
        yield
        return
    spark.conf.set(_LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_LISTING_PARALLELISM_KEY)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names in a folder that match a glob pattern, or an empty list if the folder is missing."""
    return [entry.getPath().getName() for entry in _matches(spark, folder, pattern)]


def list_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the full paths under a folder that match a glob pattern, which may span several levels."""
    return [entry.getPath().toString() for entry in _matches(spark, folder, pattern)]


def to_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, so it resolves the same way on every node."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def _matches(spark: SparkSession, folder: str, pattern: str):
    file_system, path = _get_filesystem_and_path(spark, f"{folder}/{pattern}")
    return file_system.globStatus(path) or []


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
