"""Validate the service's responses and parse their JSON arrays into typed rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.json_text import array_elements, parse_json_object, text_of
from kerbline.functions.timestamps import parse_utc
from kerbline.ingest.settings import DIMENSION_ENDPOINTS
from kerbline.operators.joins import null_safe_join
from kerbline.operators.rows import is_underpartitioned, spread
from kerbline.sources.schemas import RAW_TABLES, TIMESTAMP, Columns, to_ddl
from kerbline.sources.scratch import materialize
from kerbline.sources.service import REQUEST_COLUMNS

# Target raw table for each endpoint. Results are omitted because they are split across two tables.
RAW_TABLE_BY_ENDPOINT = {
    "sessions": "sessions",
    "drivers": "drivers",
    "car_data": "car_telemetry",
    "location": "car_location",
    "laps": "laps",
    "stints": "stint",
}

# Type of a field whose shape varies between records. It is stored as JSON text to avoid data loss.
VARIANT_TYPE = "variant"

RECORD_FIELDS: dict[str, Columns] = {
    **{
        endpoint: {
            name: data_type
            for name, data_type in RAW_TABLES[table].items()
            if name != "time_loaded"
        }
        for endpoint, table in RAW_TABLE_BY_ENDPOINT.items()
    },
    "session_result": {**RAW_TABLES["fp3_result"], "duration": VARIANT_TYPE},
}

# Write options for rows that hold a whole response. Spark reads batches of thousands of rows, but a batch never
# crosses a row group boundary, so small row groups limit the reader's memory usage.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
}

_HTTP_OK_CONDITION = "status < 400"
_ERROR_REASON_EXPR = f"""CASE WHEN status IS NULL THEN 'no_answer' WHEN NOT {_HTTP_OK_CONDITION} THEN 'http_error'
                   WHEN record_count IS NULL THEN 'not_a_list' END"""
_OUTCOME_EXPR = "CASE WHEN record_count > 0 THEN 'ok' WHEN record_count = 0 THEN 'empty' ELSE 'error' END"


def classify_responses(responses: DataFrame) -> DataFrame:
    """Split each payload into `records`; add `record_count`, `outcome` (ok, empty or error), `reason` and `fails_run`.

    Only dimension endpoint errors fail a run, because facts cannot be identified without their dimensions.
    """
    with_records = responses.withColumn("records", _records(responses)).drop("payload")
    return with_records.withColumn(
        "record_count", F.array_size("records").cast("bigint")
    ).withColumns(
        {
            "outcome": F.expr(_OUTCOME_EXPR),
            "reason": F.expr(_ERROR_REASON_EXPR),
            "fails_run": F.col("record_count").isNull()
            & F.col("endpoint").isin(*DIMENSION_ENDPOINTS),
        }
    )


def get_status_errors(responses: DataFrame) -> DataFrame:
    """Return classified responses with a missing or error HTTP status, without reading any payloads."""
    return classify_responses(
        responses.filter(f"({_HTTP_OK_CONDITION}) IS NOT TRUE").withColumn(
            "payload", F.lit(None).cast("string")
        )
    )


def validated(
    responses: DataFrame, endpoints: Sequence[str], calls: DataFrame | None = None
) -> DataFrame:
    """Classify the responses for `endpoints`, optionally limited to `calls`, and materialize them by endpoint.

    This is the only scan of their payloads: planning then reads none, and each endpoint reads its own partition.
    """
    endpoint_responses = responses.filter(F.col("endpoint").isin(*endpoints))
    selected_responses = (
        endpoint_responses
        if calls is None
        else null_safe_join(
            endpoint_responses,
            calls.select(*REQUEST_COLUMNS),
            REQUEST_COLUMNS,
            "left_semi",
        )
    )
    if is_underpartitioned(endpoint_responses):
        selected_responses = spread(selected_responses, "response_id")
    return materialize(
        classify_responses(selected_responses),
        "validated",
        partition_by=["endpoint"],
        **LARGE_ROW_WRITE_OPTIONS,
    )


def explode_records(responses: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode successful responses into one row per element, with the `keep` columns, `record_index` and `record`."""
    return responses.select(
        *keep, F.posexplode(_records(responses)).alias("record_index", "record")
    )


def parse_record_fields(records: DataFrame, endpoint: str) -> DataFrame:
    """Parse each record into a `fields` struct using the endpoint's schema. Unparseable values become null."""
    fields = RECORD_FIELDS[endpoint]
    json_schema = {
        name: {TIMESTAMP: "string", "string": VARIANT_TYPE}.get(data_type, data_type)
        for name, data_type in fields.items()
    }
    converters = {TIMESTAMP: parse_utc, "string": text_of, VARIANT_TYPE: F.to_json}
    typed_columns = [
        (
            converters[data_type](F.col(f"fields.{name}")).alias(name)
            if data_type in converters
            else f"fields.{name}"
        )
        for name, data_type in fields.items()
    ]
    # Exploding a single-element array blocks predicate pushdown, so downstream filters do not re-parse the JSON.
    parsed = records.withColumn(
        "fields",
        F.explode(F.array(parse_json_object(F.col("record"), to_ddl(json_schema)))),
    )
    return parsed.withColumn("fields", F.struct(*typed_columns))


def parse_typed_records(
    responses: DataFrame, endpoint: str, keep: Sequence[str]
) -> DataFrame:
    """Parse an endpoint's successful responses into rows of the `keep` columns, `record_index` and a `fields` struct."""
    json_records = explode_records(
        responses.filter(F.col("endpoint") == endpoint), keep
    )
    return parse_record_fields(json_records, endpoint).drop("record")


def _records(responses: DataFrame) -> Column:
    """Return a response's records as JSON strings, or null for an error. Reuses `records` if already classified."""
    if "records" in responses.columns:
        return F.col("records")
    return F.when(F.expr(_HTTP_OK_CONDITION), array_elements(F.col("payload")))
