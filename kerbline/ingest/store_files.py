"""File operations on the landing store, for use inside Spark tasks.

Tasks use Arrow for I/O because Spark cannot control output file names or read files with conflicting column types.
"""

import json
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs

MARKER_NAME = "_SUCCESS"
DATA_FILE_PATTERN = r"part-\d{5}\.parquet"

# Staging directory for in-progress writes, and quarantine directory for stale files found during a write.
DRAFTS, SET_ASIDE = "_drafts", "_set_aside"


@dataclass(frozen=True)
class StoreFiles:
    """Access to objects by key, relative to `root`. Directory keys end with a slash."""

    file_system: fs.FileSystem
    root: str

    def keys(self, key: str, max_depth: float = float("inf")) -> Iterator[str]:
        """Recursively list the keys under a directory, up to `max_depth` levels. A file yields its own key."""
        if not max_depth or key[-1:] not in ("", "/"):
            yield key
            return
        for entry in self.file_system.get_file_info(
            fs.FileSelector(self._path(key), allow_not_found=True)
        ):
            if entry.is_file or entry.base_name not in (DRAFTS, SET_ASIDE):
                yield from self.keys(
                    key + entry.base_name + ("" if entry.is_file else "/"),
                    max_depth - 1,
                )

    def describe(self, key: str) -> dict | None:
        """Return a file's size and modification time, or None if the key is not a file.

        Also includes the body of a success marker, or the row count of a data file with a readable footer.
        """
        entry = self.file_system.get_file_info(self._path(key))
        if not entry.is_file:
            return None
        metadata = {
            "size_bytes": entry.size,
            "modified_at": entry.mtime.replace(tzinfo=None),
        }
        if entry.base_name == MARKER_NAME:
            with self.file_system.open_input_stream(entry.path) as marker:
                metadata["body"] = marker.read().decode(errors="replace")
        elif re.fullmatch(DATA_FILE_PATTERN, entry.base_name) and (
            footer := self._footer(key)
        ):
            metadata["row_count"] = footer.num_rows
        return metadata

    def response_id(self, prefix: str) -> int | None:
        """Return the ID of a partition's source response, or None if this library did not write the partition."""
        footer = self._footer(f"{prefix}part-00000.parquet")
        stored_id = footer and (footer.metadata or {}).get(b"response_id")
        return int(stored_id) if stored_id else None

    def records(self, prefix: str) -> Iterator[tuple[str, pa.RecordBatch]]:
        """Yield (file key, record batch) pairs from a partition's data files."""
        for key in sorted(self.keys(prefix, 1)):
            if re.fullmatch(DATA_FILE_PATTERN, key.removeprefix(prefix)):
                with pq.ParquetFile(
                    self._path(key), filesystem=self.file_system
                ) as parquet_file:
                    yield from (
                        (key, batch)
                        for batch in parquet_file.iter_batches(use_threads=False)
                    )

    def read(self, key: str, columns: Sequence[str]) -> pa.Table:
        """Read the given columns from one data file."""
        with pq.ParquetFile(
            self._path(key), filesystem=self.file_system
        ) as parquet_file:
            return parquet_file.read(columns, use_threads=False)

    def land(
        self,
        prefix: str,
        parts: Iterable[pa.Table],
        response_id: int,
        completed_at: str,
        supersede: bool,
    ) -> None:
        """Write a partition's data files, then its success marker. Idempotent across task retries.

        A partition that already has a marker is skipped, unless `supersede` is set and it came from another response.
        """
        existing_files = {
            key.removeprefix(prefix)
            for key in self.keys(prefix, 1)
            if not key.endswith("/")
        }
        if MARKER_NAME in existing_files:
            if not supersede or self.response_id(prefix) == response_id:
                return
            self._set_aside(prefix, MARKER_NAME)
        for folder in (prefix, DRAFTS):
            self.file_system.create_dir(self._path(folder))

        row_counts = {}
        metadata = {"response_id": str(response_id)}
        for part in parts:
            name = f"part-{len(row_counts):05d}.parquet"
            self.put(
                prefix + name, _serialize_table(part.replace_schema_metadata(metadata))
            )
            row_counts[name] = part.num_rows
        for name in existing_files - {MARKER_NAME, *row_counts}:
            self._set_aside(prefix, name)
        counts = {
            "part_count": len(row_counts),
            "record_count": sum(row_counts.values()),
        }
        body = {"status": "complete", **counts, "completed_at": completed_at}
        self.put(prefix + MARKER_NAME, json.dumps(body, separators=(",", ":")).encode())

    def replace_folder(
        self, prefix: str, tables: Iterable[tuple[str, pa.Table]]
    ) -> None:
        """Write each table to its key under `prefix`, then quarantine all other files under that prefix."""
        stale_keys = set(self.keys(prefix))
        self.file_system.create_dir(self._path(DRAFTS))
        for key, table in tables:
            self.file_system.create_dir(self._path(posixpath.dirname(prefix + key)))
            self.put(prefix + key, _serialize_table(table))
            stale_keys.discard(prefix + key)
        for folder, name in map(posixpath.split, stale_keys):
            self._set_aside(f"{folder}/", name)

    def put(self, key: str, content: bytes | pa.Buffer) -> None:
        """Write a file atomically, so readers never see partial content."""
        staging_path = self._path(f"{DRAFTS}/{uuid.uuid4().hex}")
        with self.file_system.open_output_stream(staging_path) as stream:
            stream.write(content)
        self.file_system.move(staging_path, self._path(key))

    def _set_aside(self, prefix: str, name: str) -> None:
        """Quarantine a stale file for inspection, renaming it so readers do not treat it as data."""
        self.file_system.create_dir(self._path(f"{SET_ASIDE}/{prefix}"))
        self.file_system.move(
            self._path(prefix + name),
            self._path(f"{SET_ASIDE}/{prefix}{name}.{uuid.uuid4().hex}"),
        )

    def _footer(self, key: str) -> pq.FileMetaData | None:
        try:
            return pq.read_metadata(self._path(key), filesystem=self.file_system)
        except (pa.ArrowInvalid, FileNotFoundError):
            return None

    def _path(self, key: str) -> str:
        return f"{self.root}/{key}".rstrip("/")


def conform(batch: pa.RecordBatch, name: str, kind: pa.DataType) -> pa.Array:
    """Cast a column to the target type. Whole-number doubles cast to integers; incompatible values become null."""
    values = batch[name] if name in batch.column_names else pa.nulls(len(batch))
    if pa.types.is_dictionary(values.type):
        values = values.dictionary_decode()
    if pa.types.is_floating(values.type) and pa.types.is_integer(kind):
        is_whole = pc.and_(
            pc.equal(pc.floor(values), values), pc.less(pc.abs(values), 2.0**63)
        )
        values = pc.if_else(is_whole, values, None)
    return (
        values.cast(kind, safe=False)
        if _get_type_family(values.type) == _get_type_family(kind)
        else pa.nulls(len(batch), kind)
    )


def as_json(batch: pa.RecordBatch, name: str) -> pa.Array:
    """Return a variable-type column as JSON strings, whether it was stored as JSON, numbers or lists."""
    if name not in batch.column_names or _get_type_family(batch[name].type) == "text":
        return conform(batch, name, pa.string())
    return pa.array(
        [json.dumps(value, default=str) for value in batch[name].to_pylist()],
        pa.string(),
    )


def _serialize_table(table: pa.Table) -> pa.Buffer:
    sink = pa.BufferOutputStream()
    pq.write_table(table, sink, compression="snappy")
    return sink.getvalue()


def _get_type_family(kind: pa.DataType) -> str:
    if pa.types.is_integer(kind) or pa.types.is_floating(kind):
        return "number"
    if pa.types.is_string(kind) or pa.types.is_large_string(kind):
        return "text"
    return "time" if pa.types.is_timestamp(kind) else str(kind)
