"""Base classes for streaming jobs, covering sources, sinks, triggers and checkpointing."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbline.sources.batch_log import BatchLog
from kerbline.sources.schemas import Columns
from kerbline.sources.tables import TableFolder


class StreamJob(ABC):
    """Streams input tables from `data_dir` and writes results and checkpoints to `output_dir`.

    A job restarted with the same directories resumes from its checkpoint. Without an `output_dir` it uses a new
    directory in the shared scratch space. `max_files_per_batch` splits a backlog into several micro-batches.
    """

    name: str

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        max_files_per_batch: int = 10_000,
    ):
        self.spark = spark
        self.source = TableFolder(spark, data_dir)
        self.output = TableFolder.for_output(spark, output_dir)
        self.max_files_per_batch = max_files_per_batch

    @abstractmethod
    def changes(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to `apply`."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. Must be idempotent, since Spark can replay the last batch after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the results written so far."""

    def tables(self) -> list[BatchLog]:
        """Return the tables that the job appends to."""
        return []

    def start(self, every: str | None = "1 minute") -> StreamingQuery:
        """Start the query with trigger interval `every`; if it is None, process the available files and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.changes()
            .writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", f"{self.output.root}/progress/{self.name}")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available files and return the result."""
        self.start(every=None).awaitTermination()
        return self.result()

    def follow(self, table: str) -> DataFrame:
        """Read an input table as a stream."""
        # By default Spark skips files that are a week older than the newest it has seen.
        options = {
            "maxFilesPerTrigger": str(self.max_files_per_batch),
            "maxFileAge": "36500d",
        }
        return self.source.stream(table, options)

    def stored(
        self,
        name: str,
        columns: Columns,
        sort_columns: Sequence[str],
        resolve: Callable = BatchLog.resolve,
    ) -> BatchLog:
        """Return the `BatchLog` for a table in this job's output directory."""
        return BatchLog(
            self.spark, f"{self.output.root}/{name}", columns, sort_columns, resolve
        )


class AggregatingJob(StreamJob):
    """A job that appends each micro-batch's partial aggregates to one table and merges them on read."""

    @property
    @abstractmethod
    def table(self) -> BatchLog:
        """The output table."""

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append(batch, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()

    def tables(self) -> list[BatchLog]:
        return [self.table]
