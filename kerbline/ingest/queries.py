"""Entry points that ingest the recorded responses in `data_dir`.

Jobs that write accept output directories, which default to new directories in the shared scratch space.
"""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.ingest import inventory, monitoring, worklist
from kerbline.ingest.fetching import fetch_units
from kerbline.ingest.landing import LandingStore, write_numbered_parts
from kerbline.ingest.raw_load import load_raw_tables, split_results, write_raw_tables
from kerbline.ingest.responses import (
    RECORD_FIELDS,
    classify_responses,
    parse_typed_records,
    validated,
)
from kerbline.ingest.runs import ingest
from kerbline.ingest.settings import (
    DEFAULT_SETTINGS,
    DIMENSION_ENDPOINTS,
    IngestSettings,
)
from kerbline.ingest.store_files import DATA_FILE_PATTERN, MARKER_NAME
from kerbline.ingest.worklist import WEEK_PARTITION_COLUMNS
from kerbline.operators.rows import union_by_name, ensure_parallelism
from kerbline.plans.queries import fct_fastest_lap
from kerbline.plans.staging import QUALIFYING_TIMES
from kerbline.session import run_concurrently
from kerbline.sources.schemas import RAW_TABLES
from kerbline.sources.scratch import materialize
from kerbline.sources.service import REQUEST_COLUMNS, RecordedService, TimingService
from kerbline.sources.tables import TableFolder


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response as ok, empty or error, and flag the errors that fail their run."""
    outcomes = classify_responses(
        ensure_parallelism(_read_responses(spark, data_dir), "response_id")
    )
    return outcomes.select(
        "response_id", "endpoint", "outcome", "reason", "record_count", "fails_run"
    )


def json_records(
    spark: SparkSession, data_dir: str, endpoint: str = "laps"
) -> DataFrame:
    """Parse an endpoint's successful responses into one typed row per array element."""
    records = parse_typed_records(
        _read_responses(spark, data_dir), endpoint, keep=["response_id"]
    )
    return records.selectExpr(
        "response_id", "bigint(record_index) AS record_index", "fields.*"
    )


def recent_sessions(
    spark: SparkSession, data_dir: str, settings: IngestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the sessions that fall entirely within each run's lookback window."""
    sessions = worklist.get_recent_sessions(
        _read_responses(spark, data_dir), settings.lookback_days
    )
    output_fields = ("meeting_key", "session_name", "date_start", "date_end")
    return sessions.select(
        "run_dt", "session_key", *(f"fields.{name}" for name in output_fields)
    )


def ingest_worklist(
    spark: SparkSession, data_dir: str, settings: IngestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """List each run's work units and their target partitions."""
    return worklist.build_worklist(_read_responses(spark, data_dir), settings).select(
        *REQUEST_COLUMNS, *WEEK_PARTITION_COLUMNS, "prefix"
    )


def pending_partitions(
    spark: SparkSession, data_dir: str, settings: IngestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the work units that have no completion marker in the store listing, with their leftover file counts."""
    units = worklist.build_worklist(_read_responses(spark, data_dir), settings).select(
        *REQUEST_COLUMNS, "prefix"
    )
    return inventory.get_unmarked_units(units, _read_landing_objects(spark, data_dir))


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every listed partition's files against its completion marker."""
    return inventory.audit(_read_landing_objects(spark, data_dir))


def session_coverage(
    spark: SparkSession, data_dir: str, settings: IngestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report whether each listed session is covered by a run, and the reason if it is not."""
    responses = validated(_read_responses(spark, data_dir), DIMENSION_ENDPOINTS)
    return monitoring.compute_session_coverage(responses, settings.lookback_days)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unknown, missing and unparseable fields in the service's responses."""
    return monitoring.detect_schema_drift(
        validated(_read_responses(spark, data_dir), list(RECORD_FIELDS))
    )


def fetch_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: IngestSettings = DEFAULT_SETTINGS,
    service: TimingService | None = None,
) -> DataFrame:
    """Fetch every work unit without a completion marker, store each response once, and return the call outcomes.

    If `service` is omitted, the recorded responses are replayed.
    """
    recorded_responses = _read_responses(spark, data_dir)
    completed_prefixes = inventory.get_marked_prefixes(
        _read_landing_objects(spark, data_dir)
    )
    units = worklist.build_worklist(recorded_responses, settings).join(
        completed_prefixes, "prefix", "left_anti"
    )
    fetched_responses = fetch_units(
        units,
        service or RecordedService(recorded_responses),
        TableFolder.for_output(spark, output_dir),
    )
    return classify_responses(fetched_responses).select(
        *REQUEST_COLUMNS, "status", "error", "outcome", "reason", "record_count"
    )


def incremental_ingest(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None = None,
    settings: IngestSettings = DEFAULT_SETTINGS,
    run_dt: datetime | None = None,
) -> DataFrame:
    """Ingest the run at `run_dt`, or all runs, and return the manifest of complete partitions."""
    return (
        _ingest_to_store(spark, data_dir, landing_dir, settings, run_dt)
        .manifest()
        .drop("marked_at")
    )


def ingest_dimensions(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None = None,
    settings: IngestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Ingest only the dimension endpoints and return sessions left-joined to their drivers."""
    store = _ingest_to_store(
        spark, data_dir, landing_dir, replace(settings, fact_endpoints=())
    )
    endpoint_dfs = store.read(["sessions", "drivers"])
    join_keys = [*WEEK_PARTITION_COLUMNS, "session_key"]
    sessions = endpoint_dfs["sessions"].selectExpr(
        *join_keys, "record_year AS session_year", "session_name", "date_start"
    )
    drivers = endpoint_dfs["drivers"].select(
        *join_keys, "driver_number", "full_name", "name_acronym", "team_name"
    )
    return sessions.join(drivers, join_keys, "left")


def ingest_facts(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None = None,
    settings: IngestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Ingest only the per-driver fact endpoints, skipping failed calls, and return the car telemetry samples."""
    store = _ingest_to_store(
        spark, data_dir, landing_dir, replace(settings, dimension_endpoints=())
    )
    sample_columns = (
        "meeting_key",
        "date",
        "speed",
        "rpm",
        "n_gear",
        "throttle",
        "brake",
        "drs",
    )
    return store.read(["car_data"])["car_data"].select(
        *WEEK_PARTITION_COLUMNS, "session_key", "driver_number", *sample_columns
    )


def ingest_restart(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None = None,
    settings: IngestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Resume from the store listing: skip partitions marked complete, overwrite partial ones, and ingest the rest."""
    responses = _read_responses(spark, data_dir)
    objects = _read_landing_objects(spark, data_dir)
    store = LandingStore.for_output(spark, landing_dir)
    report = ingest(
        responses,
        store,
        settings,
        complete_elsewhere=inventory.get_marked_prefixes(objects),
    )
    return inventory.classify_restart_actions(
        report.units, objects, store.manifest(report.units)
    )


def completion_markers(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None = None,
    settings: IngestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Ingest all runs and return the JSON completion marker of each complete partition."""
    return (
        _ingest_to_store(spark, data_dir, landing_dir, settings)
        .markers()
        .drop("status", "marked_at")
    )


def ingest_marked_store(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None = None,
    settings: IngestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Ingest all runs, then list the store's data files and markers, each with its partition's audit state."""
    store = _ingest_to_store(spark, data_dir, landing_dir, settings)
    is_data_or_marker = F.col("object_key").rlike(
        rf"(^|/)({DATA_FILE_PATTERN}|{MARKER_NAME})\z"
    )
    objects = materialize(store.objects().filter(is_data_or_marker), "objects")
    manifest = materialize(
        store.manifest(inventory.get_marked_prefixes(objects)), "manifest"
    )
    feeds = union_by_name(
        df.select("object_key", "date")
        for df in store.read(["car_data", "location"], manifest).values()
    )
    marker_columns = ("part_count", "record_count", "completed_at")
    return (
        objects.withColumn("prefix", F.regexp_extract("object_key", "^.*/", 0))
        .join(
            feeds.groupBy("object_key").agg(F.min("date").alias("min_date")),
            "object_key",
            "left",
        )
        .join(
            manifest.selectExpr(
                f"prefix || '{MARKER_NAME}' AS object_key", *marker_columns
            ),
            "object_key",
            "left",
        )
        .join(inventory.audit(objects), "prefix", "left")
        .select("object_key", "row_count", "min_date", *marker_columns, "state")
    )


def bounded_parts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: IngestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write each feed response as numbered part files with a row limit, and return per-file statistics."""
    responses = _read_responses(spark, data_dir)
    folder = TableFolder.for_output(spark, output_dir)
    write_tasks = [
        partial(
            write_numbered_parts,
            responses,
            endpoint,
            folder,
            settings.max_rows_per_file,
            ["date"],
        )
        for endpoint in ("car_data", "location")
    ]
    return (
        union_by_name(run_concurrently(spark, write_tasks))
        .groupBy("response_id", "part_number")
        .agg(
            F.count("*").alias("row_count"),
            F.min("date").alias("min_date"),
            F.max("date").alias("max_date"),
        )
    )


def landing_to_raw(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None = None,
    raw_dir: str | None = None,
    settings: IngestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Ingest all runs, load the eight raw tables, and count rows and loads per table and session."""
    raw_folder = TableFolder.for_output(spark, raw_dir)
    load_raw_tables(
        _ingest_to_store(spark, data_dir, landing_dir, settings), raw_folder
    )
    raw_records = union_by_name(
        raw_folder.read(table).withColumn("raw_table", F.lit(table))
        for table in RAW_TABLES
    )
    return raw_records.groupBy("raw_table", "session_key").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("time_loaded").alias("load_count"),
        F.max("time_loaded").alias("last_loaded"),
    )


def load_results(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None = None,
    raw_dir: str | None = None,
    settings: IngestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Ingest the official results, load them into their two raw tables, and return each with its target table."""
    result_settings = replace(
        settings, dimension_endpoints=("sessions",), fact_endpoints=("session_result",)
    )
    endpoint_dfs = _ingest_to_store(spark, data_dir, landing_dir, result_settings).read(
        ["session_result", "sessions"]
    )
    tables = split_results(endpoint_dfs["session_result"], endpoint_dfs["sessions"])
    write_raw_tables(tables, TableFolder.for_output(spark, raw_dir))
    result_columns = (
        "position",
        "number_of_laps",
        "duration",
        *QUALIFYING_TIMES,
        "dnf",
        "dns",
        "dsq",
    )
    results = union_by_name(
        df.withColumn("raw_table", F.lit(table)) for table, df in tables.items()
    )
    return results.select(
        "raw_table", "session_key", "driver_number", *result_columns, "completed_at"
    )


def responses_to_fastest_laps(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None = None,
    raw_dir: str | None = None,
    output_dir: str | None = None,
    settings: IngestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the pipeline end to end, from responses through landing and raw tables to the fastest-lap mart."""
    raw_folder = TableFolder.for_output(spark, raw_dir)
    load_raw_tables(
        _ingest_to_store(spark, data_dir, landing_dir, settings), raw_folder
    )
    return fct_fastest_lap(spark, raw_folder.root, output_dir)


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir).read("api_responses")


def _read_landing_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir).read("landing_objects")


def _ingest_to_store(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None,
    settings: IngestSettings,
    run_dt: datetime | None = None,
) -> LandingStore:
    store = LandingStore.for_output(spark, landing_dir)
    ingest(_read_responses(spark, data_dir), store, settings, run_dt)
    return store
