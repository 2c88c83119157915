"""Determine which partitions each ingestion run must write to the landing store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.json_text import parse_json_object
from kerbline.functions.timestamps import iso_week
from kerbline.ingest.responses import parse_record_fields, explode_records
from kerbline.ingest.settings import IngestSettings
from kerbline.operators.rows import first_per_key

# Partition columns of the landing store. Dimensions are not partitioned by driver.
WEEK_PARTITION_COLUMNS = ("year", "ingestion_week")
PARTITION = ("endpoint", *WEEK_PARTITION_COLUMNS, "session_key", "driver_number")


def lookback_start(lookback_days: int) -> Column:
    """Return the start of the lookback window for each row's run."""
    return F.col("run_dt") - F.make_dt_interval(days=F.lit(lookback_days))


def get_listed_sessions(responses: DataFrame) -> DataFrame:
    """Return the listed session records with a valid `session_key`, which may arrive as a numeric string.

    Each row also has its `run_dt`, the listing's `response_id`, and the `record` with its `record_index` and `fields`.
    """
    listings = responses.filter("endpoint = 'sessions'")
    sessions = parse_record_fields(
        explode_records(listings, ["run_dt", "response_id"]), "sessions"
    )
    raw_key = parse_json_object(F.col("record"), "session_key string")["session_key"]
    session_key = F.coalesce(
        "fields.session_key",
        F.when(raw_key.rlike(r"^\d+\z"), raw_key.try_cast("bigint")),
    )
    return sessions.withColumn("session_key", session_key).filter(
        "session_key IS NOT NULL"
    )


def is_recent(lookback_days: int) -> Column:
    """Return whether a listed session started and ended within its run's lookback window."""
    return (F.col("fields.date_start") >= lookback_start(lookback_days)) & F.expr(
        "fields.date_end <= run_dt"
    )


def get_recent_sessions(responses: DataFrame, lookback_days: int) -> DataFrame:
    """Return the sessions in the lookback window, deduplicated to the first listed record per run and session."""
    recent = get_listed_sessions(responses).filter(is_recent(lookback_days))
    return first_per_key(
        recent, ["run_dt", "session_key"], ["response_id", "record_index"]
    ).drop("record_index")


def partition_prefix() -> Column:
    """Build the partition path from a row's `PARTITION` columns."""
    path_segments = ", ".join(f"'{column}=' || {column} || '/'" for column in PARTITION)
    return F.expr(f"concat_ws('', {path_segments})")


def add_partition_columns(df: DataFrame) -> DataFrame:
    """Add `year` and `ingestion_week` (from the run date, not the session date) and the partition path `prefix`."""
    with_week = df.withColumns(
        {
            "year": F.year("run_dt").cast("bigint"),
            "ingestion_week": iso_week(F.col("run_dt")),
        }
    )
    return with_week.withColumn("prefix", partition_prefix())


def build_worklist(responses: DataFrame, settings: IngestSettings) -> DataFrame:
    """Return one work unit per run and partition.

    Session records need no extra API call, so their units carry the `listed_record` and its `listing_id`.
    """
    unit_structs = ", ".join(
        f"struct('{endpoint}' AS endpoint, bigint({'NULL' if driver is None else driver}) AS driver_number)"
        for endpoint, driver in settings.units_per_session
    )
    units = get_recent_sessions(responses, settings.lookback_days).selectExpr(
        "*", f"inline(array({unit_structs}))"
    )
    return add_partition_columns(units).selectExpr(
        "run_dt",
        *PARTITION,
        "prefix",
        "if(endpoint = 'sessions', record, NULL) AS listed_record",
        "if(endpoint = 'sessions', response_id, NULL) AS listing_id",
    )
