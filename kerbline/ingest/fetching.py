"""Fetch pending work units from the timing service and archive the responses.

Responses are persisted before parsing, so downstream steps, retries and reruns do not repeat a request.
"""

from collections.abc import Iterator, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.timestamps import iso_text, utc_literal
from kerbline.ingest.landing import LandingStore
from kerbline.ingest.responses import LARGE_ROW_WRITE_OPTIONS, classify_responses
from kerbline.ingest.runs import IngestReport, ingest
from kerbline.ingest.settings import DEFAULT_SETTINGS, IngestSettings
from kerbline.ingest.worklist import lookback_start, build_worklist
from kerbline.operators.joins import null_safe_join
from kerbline.sources.scratch import materialize
from kerbline.sources.service import (
    RESPONSE_COLUMNS,
    REQUEST_COLUMNS,
    RecordedService,
    TimingService,
)
from kerbline.sources.tables import TableFolder

RESPONSE_TABLE = "api_responses"

# Responses are committed in batches of about this size, so an interruption or a lost task repeats few requests.
CALLS_PER_WAVE = 5000


def fetch_units(
    units: DataFrame, service: TimingService, archive: TableFolder
) -> DataFrame:
    """Fetch the work units that have no archived response yet, and return the full archive."""
    query_expr = "concat_ws('&', 'session_key=' || session_key, 'driver_number=' || driver_number) AS query"
    return _fetch(
        units.filter("endpoint != 'sessions'").selectExpr(*REQUEST_COLUMNS, query_expr),
        service,
        archive,
    )


def run_weekly(
    service: TimingService,
    archive: TableFolder,
    store: LandingStore,
    settings: IngestSettings = DEFAULT_SETTINGS,
    run_dt: datetime | None = None,
) -> IngestReport:
    """Run a live ingestion: list recent sessions, then fetch and land their pending data. `run_dt` defaults to now."""
    run_dt = run_dt or datetime.now(UTC)
    is_current_run = F.col("run_dt") == utc_literal(run_dt)
    listing = _fetch(
        _build_listing_request(archive, run_dt, settings.lookback_days),
        service,
        archive,
    ).filter(is_current_run)
    units = materialize(
        build_worklist(listing, settings).filter(~store.is_complete(F.col("prefix"))),
        "unmarked",
    )

    def fetch_endpoints(endpoints: Sequence[str]) -> DataFrame:
        return fetch_units(
            units.filter(F.col("endpoint").isin(*endpoints)), service, archive
        ).filter(is_current_run)

    responses = fetch_endpoints(settings.dimension_endpoints)
    if classify_responses(responses).filter("fails_run").isEmpty():
        responses = fetch_endpoints(settings.fact_endpoints)
    return ingest(responses, store, settings)


def _build_listing_request(
    archive: TableFolder, run_dt: datetime, lookback_days: int
) -> DataFrame:
    run_df = archive.spark.range(1).select(utc_literal(run_dt).alias("run_dt"))
    bounds = iso_text(lookback_start(lookback_days)), iso_text(F.col("run_dt"))
    return run_df.withColumn(
        "query", F.format_string("date_start>=%s&date_end<=%s", *bounds)
    ).selectExpr(
        "run_dt",
        "'sessions' AS endpoint",
        "bigint(NULL) AS session_key",
        "bigint(NULL) AS driver_number",
        "query",
    )


def _fetch(
    requests: DataFrame, service: TimingService, archive: TableFolder
) -> DataFrame:
    archived = archive.read_or_empty(RESPONSE_TABLE)
    pending_requests = null_safe_join(
        requests, archived.select(*REQUEST_COLUMNS), REQUEST_COLUMNS, "left_anti"
    )
    num_batches = pending_requests.count() // CALLS_PER_WAVE + 1
    max_id = archived.agg(F.max("response_id")).first()[0] or 0
    for batch_index, responses in enumerate(
        _fetch_response_batches(pending_requests, service, num_batches)
    ):
        response_id = (
            F.monotonically_increasing_id() * num_batches + batch_index + max_id + 1
        ).alias("response_id")
        archive.append(
            RESPONSE_TABLE,
            responses.select(response_id, *REQUEST_COLUMNS, *RESPONSE_COLUMNS),
            **LARGE_ROW_WRITE_OPTIONS
        )
    return archive.read(RESPONSE_TABLE)


def _fetch_response_batches(
    requests: DataFrame, service: TimingService, num_batches: int
) -> Iterator[DataFrame]:
    """Query the service once per batch. A recorded service is queried only once, as every lookup is a full scan."""
    if isinstance(service, RecordedService):
        return _split_into_batches(service.answer(requests), num_batches)
    return map(service.answer, _split_into_batches(requests, num_batches))


def _split_into_batches(df: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Materialize requests or responses by batch, so each batch reads only its own files, at most one per core."""
    num_buckets = num_batches * df.sparkSession.sparkContext.defaultParallelism
    bucket = F.pmod(F.xxhash64(*REQUEST_COLUMNS), F.lit(num_buckets))
    batched = materialize(
        df.repartition(bucket).withColumn("wave", bucket % num_batches),
        "waves",
        ["wave"],
        **LARGE_ROW_WRITE_OPTIONS
    )
    return (
        batched.filter(F.col("wave") == batch_index)
        for batch_index in range(num_batches)
    )
