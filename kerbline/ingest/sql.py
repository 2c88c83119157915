"""Independent DuckDB SQL reference implementations of the ingestion queries, used by the tests."""

from kerbline.plans.sql import FCT_FASTEST_LAP
from kerbline.sources.schemas import RAW_TABLES
from kerbline.viewer.sql import to_utc

_JSON_TYPES = {
    "bigint": "'BIGINT', 'UBIGINT'",
    "double": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    "boolean": "'BOOLEAN'",
    "string": "'VARCHAR'",
}


def _value(path: str, kind: str, record: str = "record") -> str:
    """Build SQL that extracts the value at a JSON path, or null if it is not of the given type."""
    text_expr = f"({record} ->> '$.{path}')"
    if kind in _JSON_TYPES:
        return f"CASE WHEN json_type({record}, '$.{path}') IN ({_JSON_TYPES[kind]}) THEN TRY_CAST({text_expr} AS {kind}) END"
    return to_utc(text_expr)


def _fields_sql(table: str, *excluded_columns: str) -> str:
    """Build a select list that extracts a raw table's columns from a JSON record."""
    columns = {
        name: kind
        for name, kind in RAW_TABLES[table].items()
        if name not in ("time_loaded", *excluded_columns)
    }
    return ", ".join(
        f"{_value(name, kind)} AS {name}" for name, kind in columns.items()
    )


CLASSIFIED = """
SELECT *, CASE WHEN status < 400 AND json_type(TRY_CAST(payload AS JSON)) = 'ARRAY'
               THEN json_extract(TRY_CAST(payload AS JSON), '$[*]') END AS records,
       len(records) AS record_count, records IS NULL AND endpoint IN ('sessions', 'drivers') AS fails_run
FROM api_responses"""

FETCH_OUTCOMES = f"""
SELECT response_id, endpoint,
       CASE WHEN records IS NULL THEN 'error' WHEN record_count = 0 THEN 'empty' ELSE 'ok' END AS outcome,
       CASE WHEN status IS NULL THEN 'no_answer' WHEN status >= 400 THEN 'http_error'
            WHEN records IS NULL THEN 'not_a_list' END AS reason,
       record_count, fails_run
FROM ({CLASSIFIED})"""

_ELEMENTS = f"""
SELECT response_id, run_dt, endpoint, unnest(records) AS record, unnest(range(record_count)) AS record_index
FROM ({CLASSIFIED})"""

JSON_RECORDS = f"SELECT response_id, record_index, {_fields_sql('laps')} FROM ({_ELEMENTS}) WHERE endpoint = 'laps'"

_LISTED_SESSIONS = f"""
SELECT *, date_start >= run_dt - INTERVAL 7 DAY AND date_end <= run_dt AS is_recent FROM (
    SELECT *, TRY_CAST(record ->> 'session_key' AS BIGINT) AS session_key, {_fields_sql("sessions", "session_key")}
    FROM ({_ELEMENTS}) WHERE endpoint = 'sessions')
WHERE (regexp_full_match(record ->> 'session_key', '[0-9]+') OR json_type(record, '$.session_key') = 'BIGINT')
  AND session_key IS NOT NULL"""

_RECENT_SESSION_RECORDS = f"""
SELECT * FROM ({_LISTED_SESSIONS}) WHERE is_recent
QUALIFY row_number() OVER (PARTITION BY run_dt, session_key ORDER BY response_id, record_index) = 1"""

SESSION_COVERAGE = f"""
WITH graded AS (
    SELECT session_key, run_dt,
           CASE WHEN is_recent AND run_dt NOT IN (SELECT run_dt FROM ({CLASSIFIED}) WHERE fails_run) THEN 1
                WHEN is_recent THEN 2 WHEN date_start IS NULL OR date_end IS NULL THEN 5
                WHEN date_end <= run_dt THEN 3 ELSE 4 END AS grade
    FROM ({_LISTED_SESSIONS}))
SELECT session_key, ['covered', 'run_failed', 'missed', 'not_ended', 'no_times'][min(grade)] AS coverage,
       min(run_dt) FILTER (grade = 1) AS first_run
FROM graded GROUP BY session_key"""

_SCHEMA_TABLE_BY_ENDPOINT = {
    **{name: name for name in ("sessions", "drivers", "laps")},
    **{
        "car_data": "car_telemetry",
        "location": "car_location",
        "stints": "stint",
        "session_result": "fp3_result",
    },
}


def _schema_drift_sql(endpoint: str) -> str:
    """Build SQL that checks each record's fields against the endpoint's schema; `finding` is null for a match."""
    fields = {
        name: kind
        for name, kind in RAW_TABLES[_SCHEMA_TABLE_BY_ENDPOINT[endpoint]].items()
        if name != "time_loaded"
    }
    null_checks = " ".join(
        f"WHEN '{name}' THEN {_value(name, kind)} IS NULL"
        for name, kind in fields.items()
    )
    return f"""
    SELECT run_dt, endpoint, field,
           CASE WHEN field NOT IN {tuple(fields)} THEN 'unknown' WHEN NOT json_exists(record, field) THEN 'missing'
                WHEN json_type(record, field) != 'NULL' AND field != 'duration' AND CASE field {null_checks} END
                THEN 'unreadable' END AS finding
    FROM (SELECT *, unnest(list_distinct(json_keys(record) || {list(fields)})) AS field
          FROM elements WHERE endpoint = '{endpoint}')"""


SCHEMA_DRIFT = f"""
WITH elements AS MATERIALIZED ({_ELEMENTS})
SELECT *, count(*) AS record_count FROM ({" UNION ALL ".join(map(_schema_drift_sql, _SCHEMA_TABLE_BY_ENDPOINT))})
WHERE finding IS NOT NULL GROUP BY ALL"""

RECENT_SESSIONS = f"SELECT run_dt, session_key, meeting_key, session_name, date_start, date_end FROM ({_RECENT_SESSION_RECORDS})"

_WORK_UNITS = f"""
SELECT run_dt, unit.endpoint, session_key, driver_number, year(run_dt) AS year,
       strftime(run_dt, '%G-W%V') AS ingestion_week,
       concat('endpoint=', unit.endpoint, '/year=', year(run_dt), '/ingestion_week=', ingestion_week,
              '/session_key=', session_key, '/', 'driver_number=' || driver_number || '/') AS prefix, record
FROM ({_RECENT_SESSION_RECORDS}), (
    SELECT unnest(['sessions', 'drivers']) AS endpoint, NULL::BIGINT AS driver_number
    UNION ALL SELECT unnest(['car_data', 'location', 'laps', 'stints', 'session_result']), car
    FROM (VALUES (1), (81)) cars(car)) unit"""

INGEST_WORKLIST = f"SELECT * EXCLUDE (record) FROM ({_WORK_UNITS})"

_HAS_MARKER = "prefix || '_SUCCESS' IN (SELECT object_key FROM landing_objects)"
_OBJECTS = r"""
SELECT *, regexp_extract(object_key, '^.*/') AS prefix, object_key[len(prefix) + 1:] = '_SUCCESS' AS is_marker,
       regexp_full_match(object_key[len(prefix) + 1:], 'part-\d{5}\.parquet') AS is_data
FROM landing_objects WHERE contains(object_key, '/')"""

PENDING_PARTITIONS = f"""
SELECT run_dt, endpoint, session_key, driver_number, prefix,
       (SELECT count(*) FROM ({_OBJECTS}) o WHERE o.prefix = u.prefix AND is_data) AS leftover_files
FROM ({_WORK_UNITS}) u WHERE NOT {_HAS_MARKER}"""

LANDING_AUDIT = f"""
WITH objects AS (
    SELECT *, {_value("part_count", "bigint", "TRY_CAST(body AS JSON)")} AS parts,
           {_value("record_count", "bigint", "TRY_CAST(body AS JSON)")} AS records,
           is_marker AND parts IS NOT NULL AND records IS NOT NULL AS readable
    FROM ({_OBJECTS}) WHERE is_marker OR is_data)
SELECT prefix, count(*) FILTER (is_data) AS file_count,
       coalesce(sum(row_count) FILTER (is_data), 0)::BIGINT AS file_rows,
       max(parts) FILTER (readable) AS marker_parts, max(records) FILTER (readable) AS marker_records,
       CASE WHEN NOT bool_or(is_marker) THEN 'unfinished' WHEN NOT bool_or(readable) THEN 'bad_marker'
            WHEN (marker_parts, marker_records) != (file_count, file_rows) THEN 'mismatch' ELSE 'complete'
       END AS state
FROM objects GROUP BY prefix"""

_RESPONSE_JOIN_CONDITION = """r.run_dt = u.run_dt AND r.endpoint = u.endpoint AND r.session_key = u.session_key
    AND r.driver_number IS NOT DISTINCT FROM u.driver_number"""

FETCH_RESPONSES = f"""
SELECT u.run_dt, u.endpoint, u.session_key, u.driver_number, status,
       if(response_id IS NULL, 'no answer was recorded', error) AS error, coalesce(outcome, 'error') AS outcome,
       if(response_id IS NULL, 'no_answer', reason) AS reason, record_count
FROM ({PENDING_PARTITIONS}) u LEFT JOIN api_responses r ON {_RESPONSE_JOIN_CONDITION}
LEFT JOIN ({FETCH_OUTCOMES}) USING (response_id)
WHERE u.endpoint != 'sessions' QUALIFY row_number() OVER (PARTITION BY u.run_dt, prefix ORDER BY response_id) = 1"""

_WITH_LANDED = f"""
WITH classified AS MATERIALIZED ({CLASSIFIED}),
units AS (SELECT * FROM ({_WORK_UNITS}) WHERE run_dt NOT IN (SELECT run_dt FROM classified WHERE fails_run)),
partitions AS MATERIALIZED (
    SELECT u.* EXCLUDE (record, run_dt), u.run_dt AS completed_at,
           CASE WHEN u.endpoint = 'sessions' THEN [record] ELSE r.records END AS landed
    FROM units u LEFT JOIN classified r ON {_RESPONSE_JOIN_CONDITION} AND r.record_count > 0
    WHERE landed IS NOT NULL QUALIFY row_number() OVER (PARTITION BY prefix ORDER BY u.run_dt, response_id) = 1),
manifest AS (
    SELECT endpoint, year, ingestion_week, session_key, driver_number, prefix, 'complete' AS status,
           ceil(len(landed) / 30000)::BIGINT AS part_count, len(landed) AS record_count, completed_at
    FROM partitions),
landed AS (SELECT * EXCLUDE (landed), unnest(landed) AS record FROM partitions),
routed AS (
    SELECT *, CASE endpoint WHEN 'car_data' THEN 'car_telemetry' WHEN 'location' THEN 'car_location'
                            WHEN 'stints' THEN 'stint' WHEN 'session_result' THEN coalesce(route, endpoint)
                            ELSE endpoint END AS raw_table
    FROM landed LEFT JOIN (
        SELECT year, ingestion_week, session_key, 'fp3_result' AS route FROM landed
        WHERE endpoint = 'sessions' AND lower(record ->> 'session_name') = 'practice 3'
    ) USING (year, ingestion_week, session_key))"""

INCREMENTAL_INGEST = f"{_WITH_LANDED} SELECT * FROM manifest"

INGEST_DIMENSIONS = f"""{_WITH_LANDED}
SELECT year, ingestion_week, session_key, {_value("year", "bigint", "s.record")} AS session_year,
       {_value("session_name", "string", "s.record")} AS session_name,
       {_value("date_start", "time", "s.record")} AS date_start,
       {_value("driver_number", "bigint", "d.record")} AS driver_number,
       {_value("full_name", "string", "d.record")} AS full_name,
       {_value("name_acronym", "string", "d.record")} AS name_acronym,
       {_value("team_name", "string", "d.record")} AS team_name
FROM (SELECT * FROM landed WHERE endpoint = 'sessions') s
LEFT JOIN (SELECT * FROM landed WHERE endpoint = 'drivers') d USING (year, ingestion_week, session_key)"""

INGEST_FACTS = f"""{_WITH_LANDED}
SELECT year, ingestion_week, session_key, driver_number, {_fields_sql("car_telemetry", "session_key", "driver_number")}
FROM landed WHERE endpoint = 'car_data'"""

INGEST_RESTART = f"""{_WITH_LANDED}
SELECT prefix,
       CASE WHEN {_HAS_MARKER} THEN 'skipped' WHEN completed_at IS NULL THEN 'pending'
            WHEN prefix IN (SELECT prefix FROM ({_OBJECTS})) THEN 'rewritten' ELSE 'written' END AS action,
       record_count, part_count, completed_at
FROM (SELECT DISTINCT prefix FROM units) LEFT JOIN (SELECT * FROM manifest WHERE NOT {_HAS_MARKER}) USING (prefix)"""

COMPLETION_MARKERS = f"""{_WITH_LANDED}
SELECT prefix || '_SUCCESS' AS marker_key, part_count, record_count,
       replace(strftime(completed_at, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS completed_at_text,
       json_object('status', status, 'part_count', part_count, 'record_count', record_count,
                   'completed_at', completed_at_text)::VARCHAR AS body
FROM manifest"""

_FEED_DATE = (
    f"CASE WHEN endpoint IN ('car_data', 'location') THEN {_value('date', 'time')} END"
)

INGEST_MARKED_STORE = f"""{_WITH_LANDED}
SELECT prefix || printf('part-%05d.parquet', place // 30000) AS object_key, count(*) AS row_count,
       min({_FEED_DATE}) AS min_date, NULL::BIGINT AS part_count, NULL::BIGINT AS record_count,
       NULL::TIMESTAMP AS completed_at, 'complete' AS state
FROM (SELECT endpoint, prefix, unnest(landed) AS record, unnest(range(len(landed))) AS place FROM partitions)
GROUP BY object_key
UNION ALL SELECT prefix || '_SUCCESS', NULL, NULL, part_count, record_count, completed_at, 'complete' FROM manifest"""

# Expected raw table control totals for each complete partition.
LANDED_TOTALS = f"""{_WITH_LANDED}
SELECT prefix, completed_at, count(*) AS loaded_rows, min({_FEED_DATE}) AS min_date,
       sum(CASE endpoint WHEN 'car_data' THEN {_value("speed", "bigint")}
                         WHEN 'location' THEN {_value("x", "bigint")} END)::BIGINT AS reading_sum
FROM landed GROUP BY ALL"""

BOUNDED_PARTS = f"""
SELECT response_id, record_index // 30000 AS part_number, count(*) AS row_count,
       min({_value("date", "time")}) AS min_date, max({_value("date", "time")}) AS max_date
FROM ({_ELEMENTS}) WHERE endpoint IN ('car_data', 'location') GROUP BY ALL"""

LANDING_TO_RAW = f"""{_WITH_LANDED}
SELECT raw_table, session_key, count(*) AS row_count,
       count(DISTINCT completed_at) FILTER (raw_table != 'fp3_result') AS load_count,
       max(completed_at) FILTER (raw_table != 'fp3_result') AS last_loaded
FROM routed GROUP BY ALL"""

LOAD_RESULTS = f"""{_WITH_LANDED}
SELECT raw_table, session_key, driver_number, position, number_of_laps,
       if(raw_table = 'fp3_result', duration, NULL) AS duration,
       if(raw_table = 'fp3_result', NULL, {_value("duration[0]", "double")}) AS duration_q1,
       if(raw_table = 'fp3_result', NULL, {_value("duration[1]", "double")}) AS duration_q2,
       if(raw_table = 'fp3_result', NULL, {_value("duration[2]", "double")}) AS duration_q3,
       dnf, dns, dsq, completed_at
FROM (SELECT *, {_fields_sql("fp3_result", "session_key", "driver_number")} FROM routed)
WHERE endpoint = 'session_result'"""

RESPONSES_TO_FASTEST_LAPS = (
    _WITH_LANDED
    + "".join(
        f""", {table} AS (SELECT session_key, driver_number, {_fields_sql(table, "session_key", "driver_number")}
                          FROM routed WHERE raw_table = '{table}')"""
        for table in ("sessions", "laps", "stint")
    )
    + FCT_FASTEST_LAP
)
