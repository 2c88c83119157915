"""The landing store: each partition is a folder of numbered Parquet files plus a completion marker, written last.

A partition is complete if and only if it has a marker, regardless of the writer, and readers skip all others. A job
can therefore stop at any point: the next run finds the partition unmarked and rewrites it. Folders are checked,
listed, written and read in executor tasks, so the file listing is never collected on a single machine.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from kerbline.functions.json_text import is_object, parse_json_object
from kerbline.functions.timestamps import iso_text, parse_utc
from kerbline.ingest.responses import VARIANT_TYPE, RECORD_FIELDS, parse_typed_records
from kerbline.ingest.settings import DIMENSION_ENDPOINTS, FACT_ENDPOINTS
from kerbline.ingest.store_files import MARKER_NAME, StoreFiles, as_json, conform
from kerbline.ingest.worklist import PARTITION, WEEK_PARTITION_COLUMNS
from kerbline.operators.rows import spread, ensure_parallelism
from kerbline.session import run_concurrently
from kerbline.sources import files
from kerbline.sources.schemas import INPUT_TABLES, TIMESTAMP, to_ddl
from kerbline.sources.scratch import materialize, new_scratch_path
from kerbline.sources.tables import TableFolder

RECORDS_PER_TASK = 2_000_000

_OBJECT_COLUMNS = {
    name: dtype
    for name, dtype in INPUT_TABLES["landing_objects"].items()
    if name != "object_key"
}
_PARTITION_COLUMN_TYPES = dict(
    zip(PARTITION, ("string", "bigint", "string", "bigint", "bigint"))
)
_PREFIX_PATTERN = r"^endpoint=(\w+)/year=(\d+)/ingestion_week=([^/]+)/session_key=(-?\d+)/(?:driver_number=(-?\d+)/)?\z"
_PART_KEY_PATTERN = re.compile(
    r"response_id=(?P<response_id>-?\d+)/part_number=(?P<part_number>\d+)/part-[^/]*\.parquet"
)
_MARKER_SCHEMA = (
    "status string, part_count bigint, record_count bigint, completed_at string"
)


@dataclass(frozen=True)
class LandingStore:
    """A store of partitions at `<root>/<prefix>`. Only one job may write to a store at a time.

    Tasks access files through Arrow, which takes credentials from the executor environment rather than the session's
    Hadoop configuration. If that is not enough, pass an Arrow `file_system`; `root` is then a path within it.
    """

    spark: SparkSession
    root: str
    file_system: fs.FileSystem | None = None

    @classmethod
    def for_output(cls, spark: SparkSession, root: str | None) -> LandingStore:
        """Return the store at `root`, or an empty one in the shared scratch space if no root is given."""
        return cls(spark, root or new_scratch_path(spark, "landing"))

    @property
    def files(self) -> StoreFiles:
        """File-level access to the store, for use in executor tasks."""
        if self.file_system is not None:
            return StoreFiles(self.file_system, self.root)
        return StoreFiles(
            *fs.FileSystem.from_uri(
                files.to_qualified_uri(self.spark, self.root).replace(
                    "s3a://", "s3://", 1
                )
            )
        )

    def objects(self) -> DataFrame:
        """List all files, with the row count of each data file and the body of each marker."""
        listing = self._file_keys().withColumn(
            "object", self._describe(F.col("object_key"))
        )
        return listing.where("object IS NOT NULL").select("object_key", "object.*")

    def markers(self, partitions: DataFrame | None = None) -> DataFrame:
        """Read all markers, or look up those of `partitions` by `prefix` without listing the store.

        Fields that cannot be parsed from a marker's body are null.
        """
        if partitions is None:
            keys = self._file_keys().where(
                F.col("object_key").endswith(f"/{MARKER_NAME}")
            )
        else:
            keys = partitions.selectExpr(
                f"prefix || '{MARKER_NAME}' AS object_key"
            ).distinct()
        existing = keys.withColumn("object", self._describe(F.col("object_key"))).where(
            "object IS NOT NULL"
        )
        body = F.col("object.body")
        parsed = existing.withColumn(
            "said", F.when(is_object(body), parse_json_object(body, _MARKER_SCHEMA))
        )
        flattened = parsed.selectExpr(
            "object_key AS marker_key",
            "said.*",
            "object.body",
            "object.modified_at AS marked_at",
        )
        return flattened.withColumnRenamed("completed_at", "completed_at_text")

    def manifest(self, partitions: DataFrame | None = None) -> DataFrame:
        """Return one row per complete partition from the current `markers`, optionally limited to `partitions`."""
        prefix = F.expr(f"left(marker_key, length(marker_key) - {len(MARKER_NAME)})")
        markers = (
            self.markers(partitions)
            .withColumn("prefix", prefix)
            .where(F.col("prefix").rlike(_PREFIX_PATTERN))
        )
        partition_columns = (
            F.regexp_extract("prefix", _PREFIX_PATTERN, group)
            .try_cast(dtype)
            .alias(name)
            for group, (name, dtype) in enumerate(_PARTITION_COLUMN_TYPES.items(), 1)
        )
        completed_at = parse_utc(F.col("completed_at_text")).alias("completed_at")
        return markers.select(
            *partition_columns,
            "prefix",
            "status",
            "part_count",
            "record_count",
            completed_at,
            "marked_at",
        )

    def is_complete(self, prefix: Column) -> Column:
        """Return whether a partition has a completion marker, regardless of the marker's contents."""
        return self._describe(F.concat(prefix, F.lit(MARKER_NAME))).isNotNull()

    def response_id(self, prefix: Column) -> Column:
        """Return the ID of a partition's source response, or null if another writer landed it."""
        return _call_store_udf(self.files.response_id, prefix, "bigint")

    def land(
        self,
        partitions: DataFrame,
        get_responses: Callable[[str], DataFrame],
        max_rows_per_file: int,
        supersede: bool = False,
    ) -> None:
        """Write partitions and their markers, dimensions before facts. Skip complete ones unless `supersede` is set.

        `partitions` has one row per partition. `get_responses` returns an endpoint's rows with `prefix`, `run_dt`,
        `response_id` and `records`. One task parses a response and writes its files, so records are never shuffled.
        """
        write_batches = partial(
            _write_partitions, self.files, max_rows_per_file, supersede
        )

        def write_endpoint(endpoint: str) -> None:
            responses = get_responses(endpoint).withColumn(
                "completed_at", iso_text(F.col("run_dt"))
            )
            records = parse_typed_records(
                responses, endpoint, keep=["prefix", "response_id", "completed_at"]
            )
            written = records.drop("record_index").mapInArrow(
                write_batches, "prefix string"
            )
            written.write.format("noop").mode("append").save()

        pending_endpoints = {
            endpoint
            for (endpoint,) in partitions.select("endpoint").distinct().collect()
        }
        for endpoints in (DIMENSION_ENDPOINTS, FACT_ENDPOINTS):
            run_concurrently(
                self.spark,
                [
                    partial(write_endpoint, endpoint)
                    for endpoint in endpoints
                    if endpoint in pending_endpoints
                ],
            )

    def read(
        self, endpoints: Sequence[str], manifest: DataFrame | None = None
    ) -> dict[str, DataFrame]:
        """Read complete partitions with one schema per endpoint, adding `completed_at` and `object_key`.

        A record field that collides with a partition column is renamed to `record_<name>`. Pass a materialized
        subset of the manifest to read only those partitions.
        """
        partitions = (
            materialize(self.manifest(), "manifest") if manifest is None else manifest
        )
        endpoint_counts = (
            partitions.groupBy("endpoint")
            .agg(F.count("*"), F.sum("record_count"))
            .collect()
        )
        num_cores = self.spark.sparkContext.defaultParallelism
        task_counts = {
            name: min(
                num_partitions, max(num_cores, (num_records or 0) // RECORDS_PER_TASK)
            )
            for name, num_partitions, num_records in endpoint_counts
        }
        return {
            name: self._records(
                partitions.where(F.col("endpoint") == name).repartition(
                    task_counts.get(name, 1), "prefix"
                ),
                name,
            )
            for name in endpoints
        }

    def _records(self, partitions: DataFrame, endpoint: str) -> DataFrame:
        """Read an endpoint's records. Other writers store timestamps as strings, so those are parsed as a fallback."""
        fields = RECORD_FIELDS[endpoint]
        partition_columns = _get_partition_columns(endpoint)
        timestamp_fields = [
            name for name, dtype in fields.items() if dtype == TIMESTAMP
        ]
        source_fields = {
            f"record_{name}" if name in partition_columns else name: (name, dtype)
            for name, dtype in fields.items()
        }
        source_fields |= {f"{name}_text": (name, "string") for name in timestamp_fields}
        readers = {
            column: (
                partial(as_json, name=name)
                if dtype == VARIANT_TYPE
                else partial(conform, name=name, kind=_ddl_to_arrow_type(dtype))
            )
            for column, (name, dtype) in source_fields.items()
        }
        partition_metadata = partitions.select(
            "prefix", *partition_columns, "completed_at"
        )
        column_types = {
            column: "string" if dtype == VARIANT_TYPE else dtype
            for column, (_, dtype) in source_fields.items()
        }
        column_types |= {
            **dict(partition_metadata.drop("prefix").dtypes),
            "object_key": "string",
        }
        records = partition_metadata.mapInArrow(
            partial(_read_partitions, self.files, readers), to_ddl(column_types)
        )
        parsed_timestamps = {
            name: F.coalesce(name, parse_utc(F.col(f"{name}_text")))
            for name in timestamp_fields
        }
        return records.withColumns(parsed_timestamps).drop(
            *(f"{name}_text" for name in timestamp_fields)
        )

    def _file_keys(self) -> DataFrame:
        """List file keys in parallel: weeks, then sessions, then files, repartitioning between the steps."""
        keys = _list_top_level_keys(
            self.spark, self.files, 1 + len(WEEK_PARTITION_COLUMNS)
        )
        for depth in (1, float("inf")):
            keys = spread(keys, "object_key").mapInArrow(
                partial(_list_child_keys, self.files, depth), keys.schema
            )
        return keys

    def _describe(self, key: Column) -> Column:
        return _call_store_udf(self.files.describe, key, to_ddl(_OBJECT_COLUMNS))


def write_numbered_parts(
    responses: DataFrame,
    endpoint: str,
    folder: TableFolder,
    max_rows: int,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Write each valid response of an endpoint in record order, one file per `part_number`, and read them back.

    Spark would commit and list these many small folders serially on the driver, so tasks write and read the files
    directly. The result has `response_id`, `part_number` and the given `columns` (all by default).
    """
    store = LandingStore(folder.spark, folder.path(endpoint)).files
    is_new = not files.exists(folder.spark, folder.path(endpoint))
    endpoint_responses = ensure_parallelism(
        responses.where(F.col("endpoint") == endpoint), "response_id"
    )
    records = parse_typed_records(
        endpoint_responses, endpoint, keep=["response_id"]
    ).select("response_id", "record_index", "fields.*")
    written = materialize(
        records.mapInArrow(partial(_write_parts, store, max_rows), "object_key string"),
        "written",
    )

    # Only a pre-existing table can contain other responses, so a new one needs no listing.
    prefixes = written if is_new else _list_top_level_keys(folder.spark, store, 1)
    column_types = dict(records.drop("response_id").dtypes)
    selected_types = {name: column_types[name] for name in columns or column_types}
    schema = to_ddl(
        {**selected_types, "response_id": "bigint", "part_number": "bigint"}
    )
    return spread(prefixes, "object_key").mapInArrow(
        partial(_read_parts, store, list(selected_types)), schema
    )


def _get_partition_columns(endpoint: str) -> list[str]:
    """Return the partition columns below the endpoint folder."""
    return (
        [*WEEK_PARTITION_COLUMNS, "session_key"]
        if endpoint in DIMENSION_ENDPOINTS
        else [*WEEK_PARTITION_COLUMNS, "session_key", "driver_number"]
    )


def _ddl_to_arrow_type(kind: str) -> pa.DataType:
    return to_arrow_type(DataType.fromDDL(kind))


def _call_store_udf(
    lookup: Callable[[str], object], key: Column, return_type: str
) -> Column:
    """Look up each key in a UDF. The store can change, so it is marked nondeterministic to prevent re-evaluation."""
    arrow_type = _ddl_to_arrow_type(return_type)

    def lookup_batch(keys: pa.Array) -> pa.Array:
        return pa.array(map(lookup, keys.to_pylist()), arrow_type)

    return F.arrow_udf(lookup_batch, return_type).asNondeterministic()(key)


def _list_top_level_keys(
    spark: SparkSession, store: StoreFiles, levels: int
) -> DataFrame:
    root_df = spark.range(0, 1, 1, 1).selectExpr("'' AS object_key")
    return root_df.mapInArrow(partial(_list_child_keys, store, levels), root_df.schema)


def _list_child_keys(
    store: StoreFiles, levels: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        child_keys = [
            child_key
            for key in batch["object_key"].to_pylist()
            for child_key in store.keys(key, levels)
        ]
        yield pa.record_batch([child_keys], batch.schema)


def _read_partitions(
    store: StoreFiles, readers: dict[str, Callable], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, prefix in enumerate(batch["prefix"].to_pylist()):
            for key, records in store.records(prefix):
                metadata = {
                    name: batch[name][row_index] for name in batch.column_names[1:]
                } | {"object_key": key}
                columns = {name: reader(records) for name, reader in readers.items()}
                columns |= {
                    name: pa.repeat(value, len(records))
                    for name, value in metadata.items()
                }
                yield pa.record_batch(columns)


def _write_partitions(
    store: StoreFiles, max_rows: int, supersede: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each partition. Its records are contiguous and ordered, so only one file's worth is buffered at a time."""
    group_columns = ("prefix", "response_id", "completed_at")
    by_partition = groupby(
        _split_batches_by_key(batches, "prefix"),
        lambda batch: [batch[name][0].as_py() for name in group_columns],
    )
    for (prefix, response_id, completed_at), partition_batches in by_partition:
        records = (
            pa.Table.from_struct_array(batch["fields"]) for batch in partition_batches
        )
        store.land(
            prefix,
            _chunk_tables(records, max_rows),
            response_id,
            completed_at,
            supersede,
        )
        yield pa.record_batch({"prefix": [prefix]})


def _write_parts(
    store: StoreFiles, max_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each response's records, which arrive contiguous and ordered. Fixed file names make retries idempotent."""
    for response_id, response_batches in groupby(
        _split_batches_by_key(batches, "response_id"),
        lambda batch: batch["response_id"][0].as_py(),
    ):
        prefix = f"response_id={response_id}/"
        parts = enumerate(
            _chunk_tables(
                (
                    pa.table(batch.drop_columns("response_id"))
                    for batch in response_batches
                ),
                max_rows,
            )
        )
        store.replace_folder(
            prefix,
            (
                (f"part_number={number}/part-00000.parquet", part)
                for number, part in parts
            ),
        )
        yield pa.record_batch({"object_key": [prefix]})


def _read_parts(
    store: StoreFiles, columns: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = (
            key
            for prefix in batch["object_key"].to_pylist()
            for key in store.keys(prefix)
        )
        for key_match in filter(None, map(_PART_KEY_PATTERN.fullmatch, keys)):
            part = store.read(key_match.string, columns)
            for name, value in key_match.groupdict().items():
                part = part.append_column(
                    name, pa.repeat(pa.scalar(int(value), pa.int64()), len(part))
                )
            yield from part.to_batches()


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], key_column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches wherever the value of `key_column` changes."""
    for batch in batches:
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch[key_column]).run_ends.to_pylist()]
        ):
            yield batch[start:end]


def _chunk_tables(tables: Iterable[pa.Table], chunk_size: int) -> Iterator[pa.Table]:
    buffer = None
    for table in tables:
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while len(buffer) > chunk_size:
            yield buffer[:chunk_size]
            buffer = buffer[chunk_size:]
    yield buffer
