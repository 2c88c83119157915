"""Ingestion job that writes a run's response records to the landing store's pending partitions."""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.timestamps import utc_literal
from kerbline.ingest.landing import LandingStore
from kerbline.ingest.responses import get_status_errors, validated
from kerbline.ingest.settings import (
    DEFAULT_SETTINGS,
    DIMENSION_ENDPOINTS,
    IngestSettings,
)
from kerbline.ingest.worklist import PARTITION, build_worklist
from kerbline.operators.joins import null_safe_join
from kerbline.operators.rows import first_per_key, spread
from kerbline.session import run_concurrently
from kerbline.sources.scratch import materialize
from kerbline.sources.service import REQUEST_COLUMNS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """Results and failures of an ingestion job.

    `failed_runs` holds the timestamps of runs that wrote nothing because a dimension call failed. `failed_calls`
    holds the error responses; a fact payload is validated only if its partition was incomplete. `units` is the
    worklist of the remaining runs. Of its partitions, `landed` are those that this job completed, and `pending`
    those that still lack a successful, non-empty response.
    """

    failed_runs: list[datetime]
    failed_calls: DataFrame
    units: DataFrame
    landed: DataFrame
    pending: DataFrame


def ingest(
    responses: DataFrame,
    store: LandingStore,
    settings: IngestSettings = DEFAULT_SETTINGS,
    run_dt: datetime | None = None,
    complete_elsewhere: DataFrame | None = None,
) -> IngestReport:
    """Ingest the run at `run_dt`, or backfill all runs in `responses`. The job is idempotent.

    A backfill is equivalent to ingesting each run chronologically: a partition is assigned to the earliest run with
    a successful, non-empty response for it, so all runs can be processed in one pass. `complete_elsewhere` lists the
    `prefix` of partitions to treat as complete even though the store has no completion marker for them.

    Work is planned from the dimensions and the markers, so only facts for pending partitions are parsed.
    """
    responses = responses.filter(
        F.col("endpoint").isin(*DIMENSION_ENDPOINTS, *settings.fact_endpoints)
    )
    if run_dt is not None:
        responses = responses.filter(F.col("run_dt") == utc_literal(run_dt))
    dimensions = validated(responses, DIMENSION_ENDPOINTS)
    failed_runs = sorted(
        run
        for (run,) in dimensions.filter("fails_run")
        .select("run_dt")
        .distinct()
        .collect()
    )

    units = build_worklist(dimensions, settings).filter(
        ~F.col("run_dt").isin(*map(utc_literal, failed_runs))
    )
    candidate_units = (
        units
        if complete_elsewhere is None
        else units.join(complete_elsewhere, "prefix", "left_anti")
    )
    unmarked_units = materialize(
        spread(candidate_units, "prefix").filter(~store.is_complete(F.col("prefix"))),
        "unmarked",
    )
    classified_responses = dimensions.unionByName(
        validated(responses, settings.fact_endpoints, unmarked_units)
    )
    incomplete_partitions = materialize(
        _select_first_successful_responses(unmarked_units, classified_responses), "due"
    )
    ready_partitions = incomplete_partitions.filter("response_id IS NOT NULL")
    pending_partitions = incomplete_partitions.filter("response_id IS NULL")

    errors = get_status_errors(responses).unionByName(
        classified_responses.filter("reason = 'not_a_list'")
    )
    failed_calls = errors.select(
        "response_id", *REQUEST_COLUMNS, "reason", "error", "fails_run"
    )
    write_partitions = partial(
        store.land,
        ready_partitions,
        partial(_attach_records, ready_partitions, classified_responses),
        settings.max_rows_per_file,
    )
    run_concurrently(
        store.spark, [write_partitions, partial(_log_failures, failed_calls)]
    )
    partition_dfs = (
        df.select(*PARTITION, "prefix")
        for df in (units, ready_partitions, pending_partitions)
    )
    return IngestReport(failed_runs, failed_calls, *partition_dfs)


def _log_failures(failed_calls: DataFrame) -> None:
    """Log one summary line for each run that had errors."""
    sample_error_expr = F.expr(
        "max_by(concat_ws(', ', endpoint, reason, error), fails_run)"
    )
    run_summaries = sorted(
        failed_calls.groupBy("run_dt")
        .agg(F.count("*"), F.count_if("fails_run"), sample_error_expr)
        .collect()
    )
    for run_dt, error_count, fatal_count, sample_error in run_summaries:
        if fatal_count:
            log.error(
                "Run %s lands nothing: %d of its dimension calls failed (%s)",
                run_dt,
                fatal_count,
                sample_error,
            )
        else:
            log.warning(
                "Run %s goes on past %d failed fact calls (such as %s)",
                run_dt,
                error_count,
                sample_error,
            )


def _select_first_successful_responses(
    units: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return one row per partition with its earliest `ok` response and run; `response_id` is null if there is none."""
    successful_responses = responses.filter(
        "outcome = 'ok' AND endpoint != 'sessions'"
    ).select(*REQUEST_COLUMNS, "response_id")
    candidates = null_safe_join(units, successful_responses, REQUEST_COLUMNS, "left")
    candidates = candidates.withColumn(
        "response_id", F.coalesce("listing_id", "response_id")
    ).drop("listing_id")
    return first_per_key(
        candidates, ["prefix"], [F.col("response_id").isNull(), "run_dt", "response_id"]
    )


def _attach_records(
    landing: DataFrame, responses: DataFrame, endpoint: str
) -> DataFrame:
    """Add `records` to the partitions being written. This runs last to avoid shuffling records during planning.

    For sessions, the record from the session listing is wrapped in a single-element array.
    """
    if endpoint == "sessions":
        return spread(landing.withColumn("records", F.array("listed_record")), "prefix")
    return landing.join(
        responses.select("endpoint", "response_id", "records"),
        ["endpoint", "response_id"],
    )
