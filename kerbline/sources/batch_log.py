"""An append-only, merge-on-read Parquet table whose write cost scales with batch size.

Plain Parquet has no MERGE, and the cost of rewriting affected partitions scales with the stored data. Instead, each
batch gets its own folder, readers merge the folders, and a separate job periodically compacts them into a snapshot.
Folders are visible only once committed and are then immutable, so compaction can run alongside a writer and readers.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kerbline.sources import files
from kerbline.sources.schemas import Columns
from kerbline.sources.tables import read_folders

# Group batch folders so that file listing can skip groups already covered by a snapshot.
BATCHES_PER_GROUP = 100


@dataclass(frozen=True)
class BatchLog:
    """A merge-on-read table at `root` that supports one appending job at a time.

    `resolve` reduces rows to their current versions. It must return the same result even if some of its input
    was already resolved. Files are sorted by `order` to enable data skipping for filters on those columns.
    """

    spark: SparkSession
    root: str
    columns: Columns
    order: Sequence[str]
    resolve: Callable[[DataFrame], DataFrame] = lambda df: df

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return max(self._folders(), default=-1)

    def append(self, batch: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append a batch idempotently and return its stored rows. IDs must increase; the default is the next ID."""
        last_batch_id = self.last_batch()
        batch_id = last_batch_id + 1 if batch_id is None else batch_id
        folder = self._batch_folder(batch_id)
        if batch_id > last_batch_id:
            self._write(self.resolve(batch), folder)
        return read_folders(self.spark, [folder], self.columns)

    def read(self) -> DataFrame:
        """Return the current rows as a point-in-time view that later batches do not affect."""
        folders = list(self._folders().values())
        df = read_folders(self.spark, folders, self.columns)
        return self.resolve(df).select(*self.columns) if len(folders) > 1 else df

    def compact(self) -> None:
        """Write the current rows as a snapshot, clustered by `order`, that supersedes all existing folders."""
        if len(folders := self._folders()) > 1:
            df = self.resolve(
                read_folders(self.spark, list(folders.values()), self.columns)
            )
            self._write(
                df.repartitionByRange(*self.order),
                f"{self.root}/snapshots/{max(folders)}",
            )

    def unused_folders(self) -> list[str]:
        """List superseded folders for a retention job to delete. Excludes the last batch, which may be replayed."""
        retained = {*self._folders().values(), self._batch_folder(self.last_batch())}
        committed = [
            *self._committed("snapshots").values(),
            *map(self._batch_folder, self._committed("batches/*")),
        ]
        return [folder for folder in committed if folder not in retained]

    def _write(self, df: DataFrame, folder: str) -> None:
        """Write `df` to a folder, overwriting any uncommitted output from an earlier attempt."""
        writer = (
            df.select(*self.columns)
            .sortWithinPartitions(*self.order)
            .write.mode("overwrite")
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            folder
        )

    def _folders(self) -> dict[int, str]:
        """Return the folders of the latest snapshot and later batches, keyed by the last batch ID in each."""
        snapshots = self._committed("snapshots")
        snapshot_id = max(snapshots, default=-1)
        folders = {snapshot_id: snapshots[snapshot_id]} if snapshots else {}
        for group in files.list_names(self.spark, f"{self.root}/batches", "[0-9]*"):
            if int(group) >= snapshot_id // BATCHES_PER_GROUP:
                folders |= {
                    key: path
                    for key, path in self._committed(f"batches/{group}").items()
                    if key > snapshot_id
                }
        return folders

    def _committed(self, parent: str) -> dict[int, str]:
        batch_ids = (
            path.split("/")[-2]
            for path in files.list_paths(self.spark, self.root, f"{parent}/*/_SUCCESS")
        )
        return {
            int(batch_id): f"{self.root}/{parent}/{batch_id}" for batch_id in batch_ids
        }

    def _batch_folder(self, batch_id: int) -> str:
        return f"{self.root}/batches/{batch_id // BATCHES_PER_GROUP}/{batch_id}"
