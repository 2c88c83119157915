"""Validate raw car telemetry against the staging checks and quarantine invalid rows."""

from pyspark.sql import DataFrame

from kerbline.operators.joins import lookup_join
from kerbline.quality.suite import READING_CHECKS
from kerbline.sources.tables import TableFolder

SAMPLE_VERSION_KEY = ("session_key", "driver_number", "date", "time_loaded")

# SQL predicate for each quarantine reason, in reporting order. `is_known` and `copies` must be joined in first.
QUARANTINE_RULES = {
    "missing_key": " OR ".join(
        f"{column} IS NULL" for column in (*SAMPLE_VERSION_KEY, "meeting_key")
    ),
    "unknown_session": "session_key IS NOT NULL AND is_known IS NULL",
    "duplicate": "copies > 1",
    **{check.column_name: check.violated for check in READING_CHECKS},
}


def get_known_sessions(sessions: DataFrame) -> DataFrame:
    """Return a lookup of distinct raw `session_key` values with an `is_known` flag to mark join matches."""
    return sessions.selectExpr("session_key", "true AS is_known").distinct()


def with_quarantine_reasons(samples: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add `reasons`: a comma-separated list of the rules a row violates, empty for a valid row."""
    # Join on a struct for null-safe equality, because duplicate detection treats nulls as equal.
    version_expr = f"struct({', '.join(SAMPLE_VERSION_KEY)}) AS version"
    duplicates = (
        samples.groupBy(*SAMPLE_VERSION_KEY)
        .count()
        .filter("count > 1")
        .selectExpr(version_expr, "count AS copies")
    )
    with_session_flag = lookup_join(
        samples,
        get_known_sessions(sessions),
        ["session_key"],
        salt_by=["date"],
        how="left",
    )
    with_counts = with_session_flag.selectExpr("*", version_expr).join(
        duplicates, "version", "left"
    )
    reasons = ", ".join(
        f"if({predicate}, '{reason}', NULL)"
        for reason, predicate in QUARANTINE_RULES.items()
    )
    return with_counts.selectExpr(
        *samples.columns, f"concat_ws(',', {reasons}) AS reasons"
    )


def split_samples(
    samples: DataFrame, sessions: DataFrame, output: TableFolder
) -> tuple[DataFrame, DataFrame]:
    """Write the accepted and quarantined rows, and return them in that order.

    Both are partitions of a single write, so they are committed together and always add up to the input.
    """
    verdict = "if(reasons = '', 'accepted', 'quarantined') AS verdict"
    validated = with_quarantine_reasons(samples, sessions).selectExpr("*", verdict)
    stored = output.replace(
        "screened_car_telemetry", validated, partition_by=["verdict"]
    )
    accepted = stored.filter("verdict = 'accepted'").drop("verdict", "reasons")
    return accepted, stored.filter("verdict = 'quarantined'").drop("verdict")
