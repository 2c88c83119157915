"""Read and write a folder of named Parquet tables, such as the input data, raw layer or warehouse."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kerbline.sources import files
from kerbline.sources.schemas import INPUT_TABLES, Columns, to_ddl
from kerbline.sources.scratch import new_scratch_path


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(0)
        .selectExpr(
            *(f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in columns.items())
        )
        .limit(0)
    )


def read_folders(
    spark: SparkSession, paths: Sequence[str], columns: Columns, **options: object
) -> DataFrame:
    """Read Parquet folders with an explicit schema. Partition folders (`day=1`) under a `basePath` become columns."""
    if not paths:
        return create_empty_df(spark, columns)
    reader = spark.read.schema(to_ddl(columns)).options(**options)
    with files.batched_listing(spark):
        df = reader.parquet(*paths)
    return df if df.columns == list(columns) else df.selectExpr(*columns)


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], **options: object
) -> None:
    """Idempotently overwrite only the partitions present in `df`.

    Dynamic partition overwrite moves partitions sequentially on the Spark driver, so a new path uses a plain write.
    """
    writer = df.write.options(**options).partitionBy(*partition_by)
    if files.exists(df.sparkSession, path):
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


@dataclass(frozen=True)
class TableFolder:
    """Tables stored as `<root>/<name>.parquet`, each a single file or a folder of files."""

    spark: SparkSession
    root: str

    @classmethod
    def for_output(cls, spark: SparkSession, root: str | None) -> TableFolder:
        """Return the table folder at `root`, or a new one in shared scratch storage if no root is given."""
        return cls(spark, root or new_scratch_path(spark, "tables"))

    def path(self, name: str) -> str:
        """Return a table's storage path."""
        return f"{self.root}/{name}.parquet"

    def read(self, name: str, columns: Columns | None = None) -> DataFrame:
        """Read a table. Input tables use their declared schema to avoid inferring it from Parquet footers."""
        columns = columns or INPUT_TABLES.get(name)
        if columns is None:
            return self.spark.read.parquet(self.path(name))
        return read_folders(self.spark, [self.path(name)], columns)

    def read_or_empty(self, name: str, columns: Columns | None = None) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist yet."""
        if files.exists(self.spark, self.path(name)):
            return self.read(name, columns)
        return create_empty_df(self.spark, columns or INPUT_TABLES[name])

    def stream(self, name: str, options: Mapping[str, str] | None = None) -> DataFrame:
        """Read an input table as a streaming file source."""
        columns = INPUT_TABLES[name]
        reader = self.spark.readStream.schema(to_ddl(columns)).options(
            **(options or {})
        )
        # The streaming file source rejects a path to a single file, but accepts a glob that matches it.
        return reader.parquet(f"{self.root}/{{{name}.parquet}}").selectExpr(*columns)

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table with `df` and read it back."""
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Overwrite only the table partitions present in `df`."""
        overwrite_partitions(df, self.path(name), partition_by)

    def append(self, name: str, df: DataFrame, **options: object) -> None:
        """Append `df` to a table in a new subfolder, so leftover output from a failed job is not committed with it."""
        df.write.options(**options).parquet(
            f"{self.path(name)}/addition={uuid.uuid4()}"
        )
