"""Ingest API responses into the landing store as they arrive, instead of once a week."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.ingest.landing import LandingStore
from kerbline.ingest.responses import classify_responses
from kerbline.ingest.settings import DEFAULT_SETTINGS, FACT_ENDPOINTS
from kerbline.ingest.worklist import PARTITION, add_partition_columns
from kerbline.operators.joins import with_join_hint
from kerbline.operators.rows import first_per_key, ensure_parallelism
from kerbline.sources.service import REQUEST_COLUMNS
from kerbline.streaming.job import StreamJob

# Target uncompressed JSON size per task. File size is a poor estimate because the payloads compress very well.
PAYLOAD_BYTES_PER_TASK = 64 * 2**20


class ResponseLandingJob(StreamJob):
    """Writes the earliest successful response for each fact partition to a landing store.

    A late-arriving response with an earlier run time overwrites the partition. If the job stops between writing
    the data and the marker, the partition is left unmarked, and the response is written when its batch is replayed.
    """

    name = "landing"

    @property
    def store(self) -> LandingStore:
        """The landing store that the job writes to."""
        return LandingStore(self.spark, f"{self.output.root}/{self.name}")

    def changes(self) -> DataFrame:
        return self.follow("api_responses").filter(
            "session_key IS NOT NULL AND driver_number IS NOT NULL"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        facts = batch.filter(F.col("endpoint").isin(*FACT_ENDPOINTS))
        with _cached(_select_response_metadata(facts)) as metadata, _cached(
            self._winners(metadata.filter("outcome = 'ok'"))
        ) as winners:
            payload_sizes = dict(
                metadata.groupBy("endpoint").sum("payload_bytes").collect()
            )
            load_records = partial(_attach_records, winners, facts, payload_sizes)
            self.store.land(
                winners,
                load_records,
                DEFAULT_SETTINGS.max_rows_per_file,
                supersede=True,
            )

    def result(self) -> DataFrame:
        return self._held().select(
            *PARTITION, "response_id", "record_count", "completed_at"
        )

    def _held(self, partitions: DataFrame | None = None) -> DataFrame:
        return self.store.manifest(partitions).withColumn(
            "response_id", self.store.response_id(F.col("prefix"))
        )

    def _winners(self, successful_responses: DataFrame) -> DataFrame:
        candidates = add_partition_columns(successful_responses).select(
            "endpoint", "prefix", "run_dt", "response_id"
        )
        existing = self._held(candidates).selectExpr(
            "prefix", "struct(completed_at AS run_dt, response_id) AS held"
        )
        joined = first_per_key(candidates, ["prefix"], ["run_dt", "response_id"]).join(
            existing, "prefix", "left"
        )
        return joined.filter("held IS NULL OR struct(run_dt, response_id) < held").drop(
            "held"
        )


def _select_response_metadata(facts: DataFrame) -> DataFrame:
    """Select the metadata needed to choose responses. Records are omitted because a backlog is too large to cache."""
    responses = ensure_parallelism(facts, "response_id").withColumn(
        "payload_bytes", F.octet_length("payload")
    )
    return classify_responses(responses).select(
        "response_id", *REQUEST_COLUMNS, "outcome", "payload_bytes"
    )


def _attach_records(
    winners: DataFrame, facts: DataFrame, sizes: dict[str, int], endpoint: str
) -> DataFrame:
    """Re-read an endpoint's payloads, repartition based on total size, then parse and join them to `winners`."""
    num_partitions = max(
        facts.sparkSession.sparkContext.defaultParallelism,
        sizes[endpoint] // PAYLOAD_BYTES_PER_TASK + 1,
    )
    endpoint_filter = F.col("endpoint") == endpoint
    records = classify_responses(
        facts.filter(endpoint_filter).repartition(num_partitions, "response_id")
    ).select("response_id", "records")
    return records.join(with_join_hint(winners.filter(endpoint_filter)), "response_id")


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. A scratch table would be left behind on every trigger."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
