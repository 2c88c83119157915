"""Input table schemas. All columns are nullable and all timestamps are UTC."""

from collections.abc import Mapping

Columns = Mapping[str, str]

TIMESTAMP = "timestamp_ntz"

_SESSION_ID_COLUMNS = {"session_key": "bigint", "meeting_key": "bigint"}
_DRIVER_ID_COLUMNS = {**_SESSION_ID_COLUMNS, "driver_number": "bigint"}
_RESULT_FLAGS = {"dnf": "boolean", "dns": "boolean", "dsq": "boolean"}
_LOAD_COLUMNS = {"time_loaded": TIMESTAMP}

RAW_TABLES: dict[str, Columns] = {
    "sessions": {
        **_SESSION_ID_COLUMNS,
        "session_type": "string",
        "session_name": "string",
        "date_start": TIMESTAMP,
        "date_end": TIMESTAMP,
        "circuit_key": "bigint",
        "circuit_short_name": "string",
        "country_key": "bigint",
        "country_code": "string",
        "location": "string",
        "year": "bigint",
        **_LOAD_COLUMNS,
    },
    "drivers": {
        **_DRIVER_ID_COLUMNS,
        "full_name": "string",
        "first_name": "string",
        "last_name": "string",
        "name_acronym": "string",
        "broadcast_name": "string",
        "team_name": "string",
        **_LOAD_COLUMNS,
    },
    "laps": {
        **_DRIVER_ID_COLUMNS,
        "date_start": TIMESTAMP,
        "lap_number": "bigint",
        "lap_duration": "double",
        "duration_sector_1": "double",
        "duration_sector_2": "double",
        "duration_sector_3": "double",
        "i1_speed": "bigint",
        "i2_speed": "bigint",
        "st_speed": "bigint",
        "is_pit_out_lap": "boolean",
        **_LOAD_COLUMNS,
    },
    "stint": {
        **_DRIVER_ID_COLUMNS,
        "stint_number": "bigint",
        "lap_start": "bigint",
        "lap_end": "bigint",
        "compound": "string",
        "tyre_age_at_start": "bigint",
        **_LOAD_COLUMNS,
    },
    "session_result": {
        **_DRIVER_ID_COLUMNS,
        "position": "bigint",
        "number_of_laps": "bigint",
        "duration_q1": "double",
        "duration_q2": "double",
        "duration_q3": "double",
        **_RESULT_FLAGS,
        **_LOAD_COLUMNS,
    },
    "fp3_result": {
        **_DRIVER_ID_COLUMNS,
        "position": "bigint",
        "duration": "double",
        "number_of_laps": "bigint",
        **_RESULT_FLAGS,
    },
    "car_telemetry": {
        **_DRIVER_ID_COLUMNS,
        "date": TIMESTAMP,
        "speed": "bigint",
        "rpm": "bigint",
        "n_gear": "bigint",
        "throttle": "bigint",
        "brake": "bigint",
        "drs": "bigint",
        **_LOAD_COLUMNS,
    },
    "car_location": {
        **_DRIVER_ID_COLUMNS,
        "date": TIMESTAMP,
        "x": "bigint",
        "y": "bigint",
        "z": "bigint",
        **_LOAD_COLUMNS,
    },
}

# Natural key of each raw table. Reloaded and duplicate rows share the same key.
RAW_KEYS: dict[str, tuple[str, ...]] = {
    "sessions": ("session_key",),
    "drivers": ("session_key", "driver_number"),
    "laps": ("session_key", "driver_number", "lap_number"),
    "stint": ("session_key", "driver_number", "stint_number"),
    "session_result": ("session_key", "driver_number"),
    "fp3_result": ("session_key", "driver_number"),
    "car_telemetry": ("session_key", "driver_number", "date"),
    "car_location": ("session_key", "driver_number", "date"),
}

INPUT_TABLES: dict[str, Columns] = {
    **RAW_TABLES,
    "api_responses": {
        "response_id": "bigint",
        "run_dt": TIMESTAMP,
        "endpoint": "string",
        "session_key": "bigint",
        "driver_number": "bigint",
        "status": "int",
        "payload": "string",
        "error": "string",
    },
    "landing_objects": {
        "object_key": "string",
        "size_bytes": "bigint",
        "row_count": "bigint",
        "modified_at": TIMESTAMP,
        "body": "string",
    },
    "viewer_requests": {
        "request_id": "bigint",
        "requested_at": TIMESTAMP,
        "kind": "string",
        "session_key": "bigint",
        "driver_number": "bigint",
        "point_index": "bigint",
        "progress": "double",
        "time_from": "string",
        "time_to": "string",
    },
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
