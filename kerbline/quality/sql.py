"""Independent DuckDB SQL reference implementations of the quality queries, used by the tests."""

from collections.abc import Iterable

from kerbline.plans.sql import (
    BEST_LAPS,
    DRIVER_TELEMETRY_MARTS,
    FCT_TELEMETRY,
    PUBLISHED_MODELS,
    latest_rows_sql,
)

_MODEL_CTES = "WITH " + ", ".join(
    f"{name} AS ({model})" for name, model in PUBLISHED_MODELS.items()
)
_CAR_MARTS = ("fct_telemetry_4", "fct_telemetry_81")
_CAR_KEY = "session_id driver_number"

_REQUIRED_COLUMNS = {
    "sessions": "session_key meeting_key time_loaded",
    **dict.fromkeys(
        ["drivers", "session_result", "fp3_result"], "session_key driver_number"
    ),
    "laps": "session_key driver_number lap_number",
    "stint": "session_key driver_number stint_number",
    **dict.fromkeys(
        ["car_telemetry", "car_location"], "session_key driver_number date"
    ),
    "stg_sessions": "session_id time_loaded session_sk meeting_id session_type date_start year",
    "stg_drivers": f"{_CAR_KEY} time_loaded driver_sk full_name name_acronym team_name",
    "stg_laps": f"{_CAR_KEY} time_loaded meeting_id lap_number time_start",
    "stg_stints": f"{_CAR_KEY} time_loaded stint_number lap_start lap_end compound",
    "stg_session_result": f"{_CAR_KEY} time_loaded",
    "stg_fp3_result": _CAR_KEY,
    "stg_car_telemetry": f"{_CAR_KEY} time_loaded meeting_id time",
    "stg_car_location": f"{_CAR_KEY} time_loaded meeting_id time x y",
    "dim_sessions": """session_sk session_id session_type session_name date_start date_end meeting_id circuit_id
                       circuit_name country_code city year""",
    "fct_fastest_lap": f"""{_CAR_KEY} session_type lap_number lap_duration duration_sector_1 duration_sector_2
                           duration_sector_3 compound tyre_age rn time_start""",
    **dict.fromkeys(
        _CAR_MARTS, f"{_CAR_KEY} meeting_id time speed throttle brake rpm n_gear x y"
    ),
}

# Each model's key columns in addition to session and driver: (item number, sample time, load time).
_KEYS = {
    **dict.fromkeys(["stg_fp3_result", "fct_fastest_lap"], ("NULL", "NULL", "NULL")),
    **dict.fromkeys(
        ["stg_drivers", "stg_session_result"], ("NULL", "NULL", "time_loaded")
    ),
    "stg_laps": ("lap_number", "NULL", "time_loaded"),
    "stg_stints": ("stint_number", "NULL", "time_loaded"),
    **dict.fromkeys(
        ["stg_car_telemetry", "stg_car_location"], ("NULL", "time", "time_loaded")
    ),
    **dict.fromkeys(_CAR_MARTS, ("NULL", "time", "NULL")),
}

_TIMED_TYPES = "'PRACTICE', 'QUALIFYING', 'SPRINT QUALIFYING'"
_ACCEPTED_VALUES = [
    (
        "stg_sessions",
        "session_type",
        f"{_TIMED_TYPES}, 'RACE', 'SPRINT', 'SPRINT SHOOTOUT'",
    ),
    ("fct_fastest_lap", "session_type", _TIMED_TYPES),
    ("fct_fastest_lap", "rn", "1"),
    *((model, "brake", "0, 1") for model in ("stg_car_telemetry", *_CAR_MARTS)),
    ("fct_telemetry_4", "driver_number", "4"),
    ("fct_telemetry_81", "driver_number", "81"),
]

_VIOLATION_CONDITIONS = [
    ("stg_laps", "lap_duration", "< 0"),
    ("stg_stints", "lap_end", "< lap_start"),
    ("stg_stints", "tyre_age_at_start", "< 0"),
    *((model, "position", "< 1") for model in ("stg_session_result", "stg_fp3_result")),
    *(
        (model, "number_of_laps", "< 0")
        for model in ("stg_session_result", "stg_fp3_result")
    ),
    ("stg_car_telemetry", "speed", "< 0"),
    ("fct_fastest_lap", "lap_duration", "<= 0"),
    ("fct_fastest_lap", "tyre_age", "< 0"),
    *((model, "speed", "<= 0") for model in _CAR_MARTS),
    *((model, "rpm", "< 0") for model in _CAR_MARTS),
    *(
        (model, "throttle", "NOT BETWEEN 0 AND 100")
        for model in ("stg_car_telemetry", *_CAR_MARTS)
    ),
    *(
        (model, "n_gear", "NOT BETWEEN 0 AND 8")
        for model in ("stg_car_telemetry", *_CAR_MARTS)
    ),
]


def _union_all(queries: Iterable[str]) -> str:
    return " UNION ALL ".join(f"({query})" for query in queries)


_NULL_COUNTS = _union_all(
    f"SELECT '{model}' AS model, '{column}' AS column_name, count(*) - count({column}) AS failures FROM {model}"
    for model, columns in _REQUIRED_COLUMNS.items()
    for column in columns.split()
)

_SURROGATE_KEYS = [
    ("stg_sessions", "session_sk", "stg_sessions", "NULL::BIGINT"),
    ("dim_sessions", "session_sk", "stg_sessions", "NULL::BIGINT"),
    ("stg_drivers", "driver_sk", "stg_drivers", "driver_number"),
]
_DUPLICATE_SURROGATE_KEYS = _union_all(
    f"""SELECT '{model}' AS model, '{column}' AS column_name, session_id, {driver_expr} AS driver_number, time_loaded,
               {column} AS surrogate_key, count(*) AS row_count FROM {source} GROUP BY ALL HAVING count(*) > 1"""
    for model, column, source, driver_expr in _SURROGATE_KEYS
)

_DUPLICATE_KEYS = _union_all(
    f"""SELECT '{model}' AS model, session_id, driver_number, {item_number}::BIGINT AS item_number,
               {sample_time}::TIMESTAMP AS time, {load_time}::TIMESTAMP AS time_loaded, count(*) AS row_count
        FROM {model} GROUP BY ALL HAVING count(*) > 1"""
    for model, (item_number, sample_time, load_time) in _KEYS.items()
)

_UNKNOWN_SESSIONS = _union_all(
    f"""SELECT '{model}' AS model, session_id, count(*) AS row_count FROM {model}
        ANTI JOIN sessions ON session_key = session_id WHERE session_id IS NOT NULL GROUP BY ALL"""
    for model in _KEYS
)

_INVALID_VALUES = _union_all(
    f"""SELECT '{model}' AS model, '{column}' AS column_name, {column}::VARCHAR AS value, count(*) AS row_count
        FROM {model} WHERE {column} NOT IN ({values}) GROUP BY ALL"""
    for model, column, values in _ACCEPTED_VALUES
)

_RULE_VIOLATIONS = _union_all(
    f"""SELECT '{model}' AS model, '{column}' AS column_name, session_id, count(*) AS row_count
        FROM {model} WHERE {column} {condition} GROUP BY ALL"""
    for model, column, condition in _VIOLATION_CONDITIONS
)

CHECK_NOT_NULL = f"{_MODEL_CTES} {_NULL_COUNTS}"
CHECK_UNIQUE = f"{_MODEL_CTES} {_DUPLICATE_SURROGATE_KEYS}"
CHECK_UNIQUE_COMBINATION = f"{_MODEL_CTES} {_DUPLICATE_KEYS}"
CHECK_RELATIONSHIPS = f"{_MODEL_CTES} {_UNKNOWN_SESSIONS}"
CHECK_ACCEPTED_VALUES = f"{_MODEL_CTES} {_INVALID_VALUES}"
CHECK_EXPRESSION = f"{_MODEL_CTES} {_RULE_VIOLATIONS}"

LAPS_WITHOUT_DRIVER = """
SELECT DISTINCT session_key AS session_id, driver_number
FROM laps ANTI JOIN drivers USING (session_key, driver_number)"""

TELEMETRY_LOCATION_MISMATCH = f"""
SELECT session_id, driver_number, time, x, y FROM ({DRIVER_TELEMETRY_MARTS})
ANTI JOIN ({PUBLISHED_MODELS["stg_car_location"]}) USING (session_id, driver_number, time, x, y)"""

_DECLARED_CHECKS = [
    *((model, "unique", column) for model, column, _, _ in _SURROGATE_KEYS),
    *((model, "unique_combination", "*") for model in _KEYS),
    *((model, "relationships", "session_id") for model in _KEYS),
    *((model, "accepted_values", column) for model, column, _ in _ACCEPTED_VALUES),
    *((model, "expression", column) for model, column, _ in _VIOLATION_CONDITIONS),
]

QUALITY_REPORT = f"""{_MODEL_CTES}
SELECT model, check_name, column_name, sum(failures)::BIGINT AS failures, sum(failures) = 0 AS passed FROM (
    SELECT model, 'not_null' AS check_name, column_name, failures FROM ({_NULL_COUNTS})
    UNION ALL SELECT *, 0 FROM (VALUES {", ".join(map(str, _DECLARED_CHECKS))})
    UNION ALL SELECT model, 'unique', column_name, 1 FROM ({_DUPLICATE_SURROGATE_KEYS})
    UNION ALL SELECT model, 'unique_combination', '*', 1 FROM ({_DUPLICATE_KEYS})
    UNION ALL SELECT model, 'relationships', 'session_id', row_count FROM ({_UNKNOWN_SESSIONS})
    UNION ALL SELECT model, 'accepted_values', column_name, row_count FROM ({_INVALID_VALUES})
    UNION ALL SELECT model, 'expression', column_name, row_count FROM ({_RULE_VIOLATIONS})
    UNION ALL SELECT 'stg_laps', 'laps_without_driver', '*', count(*) FROM ({LAPS_WITHOUT_DRIVER})
    UNION ALL SELECT 'fct_telemetry', 'telemetry_location_mismatch', '*', count(*) FROM ({TELEMETRY_LOCATION_MISMATCH})
) GROUP BY ALL"""

SAMPLE_FAULTS = """
SELECT *, session_key IS NULL OR meeting_key IS NULL OR driver_number IS NULL OR date IS NULL
              OR time_loaded IS NULL AS missing_key,
       session_key IS NOT NULL
           AND session_key NOT IN (SELECT session_key FROM sessions WHERE session_key IS NOT NULL) AS unknown_session,
       count(*) OVER (PARTITION BY session_key, driver_number, date, time_loaded) > 1 AS duplicate,
       speed < 0 AS bad_speed, throttle < 0 OR throttle > 100 AS bad_throttle, brake NOT IN (0, 1) AS bad_brake,
       n_gear < 0 OR n_gear > 8 AS bad_gear
FROM car_telemetry"""

QUARANTINE_CAR_SAMPLES = f"""
SELECT session_key, meeting_key, driver_number, date, speed, rpm, n_gear, throttle, brake, drs, time_loaded,
       concat_ws(',', if(missing_key, 'missing_key', NULL), if(unknown_session, 'unknown_session', NULL),
                 if(duplicate, 'duplicate', NULL), if(bad_speed, 'speed', NULL), if(bad_throttle, 'throttle', NULL),
                 if(bad_brake, 'brake', NULL), if(bad_gear, 'n_gear', NULL)) AS reasons
FROM ({SAMPLE_FAULTS}) WHERE reasons != ''"""

FASTEST_LAP_LOSSES = f"""
SELECT session_key AS session_id, driver_number, lap_number, lap_duration,
       count(*) FILTER (lap_start < lap_number AND lap_number < lap_end) AS mart_rows,
       CASE WHEN mart_rows = 1 THEN 'kept' WHEN mart_rows > 1 THEN 'multiplied'
            WHEN bool_or(lap_number BETWEEN lap_start AND lap_end) THEN 'stint_edge'
            WHEN count(s.session_key) > 0 THEN 'uncovered' ELSE 'no_stints' END AS outcome
FROM ({BEST_LAPS}) LEFT JOIN stint s USING (session_key, driver_number)
GROUP BY session_key, driver_number, lap_number, lap_duration"""

FEED_MATCH_RATES = f"""
WITH samples AS (
    SELECT session_key AS session_id, driver_number, speed > 0 AS is_moving,
           EXISTS (FROM car_location p WHERE p.driver_number = c.driver_number AND p.date = c.date) AS is_placed
    FROM car_telemetry c WHERE session_key IS NOT NULL AND driver_number IS NOT NULL),
mart AS (SELECT session_id, driver_number, count(*) AS n FROM ({FCT_TELEMETRY}) GROUP BY ALL)
SELECT session_id, driver_number, count(*) AS samples, count(*) FILTER (is_moving) AS moving,
       count(*) FILTER (is_moving AND is_placed) AS matched, coalesce(max(n), 0) AS mart_rows,
       matched / nullif(moving, 0) AS match_rate
FROM samples LEFT JOIN mart USING (session_id, driver_number) GROUP BY session_id, driver_number"""

_FEEDS = _union_all(
    f"""SELECT '{feed}' AS feed, session_key AS session_id, driver_number, date FROM {feed}
        WHERE session_key IS NOT NULL AND driver_number IS NOT NULL AND date IS NOT NULL"""
    for feed in ("car_telemetry", "car_location")
)

FEED_GAPS = f"""
SELECT feed, session_id, driver_number,
       lag(date) OVER (PARTITION BY feed, session_id, driver_number ORDER BY date) AS gap_start, date AS gap_end,
       (epoch_us(date) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM ({_FEEDS}) QUALIFY gap_seconds > 5"""

EXACT_SAMPLE_COUNTS = f"""
SELECT feed, coalesce(strftime(date, '%Y-%m'), 'all') AS month, count(*) AS row_count,
       count(DISTINCT (session_id, driver_number, date)) AS distinct_samples
FROM ({_FEEDS}) GROUP BY feed, ROLLUP (strftime(date, '%Y-%m'))"""

_LOAD_TIMES = _union_all(
    f"SELECT '{table}' AS raw_table, session_key, time_loaded FROM {table}"
    for table in (
        "sessions",
        "drivers",
        "laps",
        "stint",
        "session_result",
        "car_telemetry",
        "car_location",
    )
)

LOAD_DELAYS = f"""
WITH loaded AS (
    SELECT *, min(time_loaded) OVER (PARTITION BY raw_table, session_key) AS first_loaded
    FROM ({_LOAD_TIMES}) WHERE session_key IS NOT NULL AND time_loaded IS NOT NULL)
SELECT raw_table, session_key AS session_id, count(DISTINCT time_loaded) AS load_count, first_loaded,
       max(time_loaded) AS last_loaded, count(*) FILTER (time_loaded = first_loaded) AS first_rows,
       count(*) FILTER (time_loaded > first_loaded) AS later_rows,
       (epoch_us(first_loaded) - epoch_us(date_end)) / 3.6e9 AS delay_hours
FROM loaded LEFT JOIN (SELECT session_key, date_end FROM {latest_rows_sql("sessions")}) USING (session_key) GROUP BY ALL"""

QUALIFYING_TIME = "list_min(list_filter([duration_q1, duration_q2, duration_q3], lambda part: part > 0))"

OFFICIAL_TIME_CHECK = f"""
SELECT session_key AS session_id, driver_number, {QUALIFYING_TIME} AS official_time, best_lap,
       CASE WHEN best_lap IS NULL THEN 'no_laps' WHEN abs(best_lap - official_time) < 0.0005 THEN 'match'
            WHEN best_lap < official_time THEN 'lap_quicker' ELSE 'official_quicker' END AS verdict
FROM {latest_rows_sql("session_result")} LEFT JOIN (
    SELECT session_key, driver_number, min(lap_duration) AS best_lap
    FROM {latest_rows_sql("laps")} WHERE lap_duration > 0 GROUP BY ALL) USING (session_key, driver_number)
WHERE official_time IS NOT NULL"""
