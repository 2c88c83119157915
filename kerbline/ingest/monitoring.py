"""Detect silent data loss during ingestion: sessions that are never landed and fields lost to schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.json_text import parse_json_object
from kerbline.ingest.responses import (
    RECORD_FIELDS,
    parse_record_fields,
    explode_records,
)
from kerbline.ingest.worklist import is_recent, get_listed_sessions
from kerbline.operators.rows import union_by_name

_COVERAGE_EXPR = """CASE WHEN bool_or(is_recent AND NOT run_failed) THEN 'covered' WHEN bool_or(is_recent) THEN 'run_failed'
                    WHEN count(has_ended) = 0 THEN 'no_times' WHEN bool_or(has_ended) THEN 'missed'
                    ELSE 'not_ended' END"""


def compute_session_coverage(responses: DataFrame, lookback_days: int) -> DataFrame:
    """Return the `coverage` of each session listed in the classified responses, and the `first_run` that covers it.

    A session is `covered` if it was in a successful run's lookback window, and `run_failed` if only failed runs
    included it. Otherwise it has `no_times`, has `not_ended` yet, or was `missed`: it started before the lookback
    window of the first run after it ended. This happens to in-progress sessions when runs are a full window apart.
    """
    failed_runs = responses.filter("fails_run").select("run_dt", "fails_run").distinct()
    listings = get_listed_sessions(responses).select(
        "session_key",
        "run_dt",
        is_recent(lookback_days).alias("is_recent"),
        F.expr(
            "if(fields.date_start IS NULL, NULL, fields.date_end <= run_dt) AS has_ended"
        ),
    )
    return (
        listings.distinct()
        .join(failed_runs, "run_dt", "left")
        .withColumn("run_failed", F.col("fails_run").isNotNull())
        .groupBy("session_key")
        .agg(
            F.expr(f"{_COVERAGE_EXPR} AS coverage"),
            F.expr(
                "min(run_dt) FILTER (WHERE is_recent AND NOT run_failed) AS first_run"
            ),
        )
    )


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Count the records in which a `field` is `unknown`, `missing` or `unreadable`, per run and endpoint.

    Landing drops unknown fields and stores null for missing or unreadable ones. An explicit null is not drift.
    """
    findings = union_by_name(
        _detect_endpoint_drift(responses, endpoint) for endpoint in RECORD_FIELDS
    )
    return findings.groupBy("run_dt", "endpoint", "field", "finding").agg(
        F.sum("count").alias("record_count")
    )


def _detect_endpoint_drift(responses: DataFrame, endpoint: str) -> DataFrame:
    """Detect drift for one endpoint. Nearly all records share a shape, so shapes are counted before exploding."""
    raw_records = explode_records(
        responses.filter(F.col("endpoint") == endpoint), ["run_dt", "endpoint"]
    )
    records = parse_record_fields(raw_records, endpoint).withColumn(
        "sent", parse_json_object(F.col("record"), "map<string, string>")
    )
    fields = RECORD_FIELDS[endpoint]
    unreadable_exprs = ", ".join(
        f"if(fields.{name} IS NULL AND sent.{name} IS NOT NULL, '{name}', NULL)"
        for name in fields
    )
    record_shapes = records.selectExpr(
        "run_dt",
        "endpoint",
        "coalesce(map_keys(sent), array()) AS present",
        f"array({unreadable_exprs}) AS lost",
    )
    expected_fields = F.lit(list(fields))
    fields_by_finding = F.create_map(
        F.lit("unknown"),
        F.array_except("present", expected_fields),
        F.lit("missing"),
        F.array_except(expected_fields, "present"),
        F.lit("unreadable"),
        F.array_compact("lost"),
    )
    return (
        record_shapes.groupBy(*record_shapes.columns)
        .count()
        .select(
            "run_dt",
            "endpoint",
            "count",
            F.explode(fields_by_finding).alias("finding", "field"),
        )
        .withColumn("field", F.explode("field"))
    )
