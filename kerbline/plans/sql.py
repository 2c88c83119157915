"""Independent DuckDB SQL reference implementations of the staging and mart queries, used by the tests."""

from kerbline.sources.schemas import RAW_KEYS, RAW_TABLES


def upper(expr: str) -> str:
    """Return SQL that upper-cases `expr` and maps the German sharp s to SS, which DuckDB's `upper` does not do."""
    return f"upper(replace({expr}, 'ß', 'SS'))"


def add_seconds(timestamp: str, seconds: str) -> str:
    """Return SQL that adds seconds to a timestamp, rounded to the nearest microsecond."""
    return f"({timestamp} + to_microseconds(CAST(round({seconds} * 1e6) AS BIGINT)))"


def latest_rows_sql(table: str, *extra_keys: str) -> str:
    """Return a subquery for the latest row per key of a raw table, excluding rows with a null key column."""
    keys = (*RAW_KEYS[table], *extra_keys)
    order_by = ", ".join(
        f"{name} DESC NULLS LAST" for name in ("time_loaded", *RAW_TABLES[table])
    )
    return f"""(
        SELECT * FROM {table} WHERE {" AND ".join(f"{key} IS NOT NULL" for key in keys)}
        QUALIFY row_number() OVER (PARTITION BY {", ".join(keys)} ORDER BY {order_by}) = 1)"""


def _hash(*columns: str) -> str:
    return (
        "md5(concat_ws('|', "
        + ", ".join(f"coalesce({name}::VARCHAR, 'null')" for name in columns)
        + "))"
    )


IS_TIMED = "regexp_matches(upper(session_type), 'QUALIFYING|PRACTICE')"

STG_SESSIONS = f"""
SELECT {_hash("session_key", "time_loaded")} AS session_sk, session_key AS session_id,
       {upper("session_type")} AS session_type, {upper("session_name")} AS session_name, date_start, date_end,
       meeting_key AS meeting_id, circuit_key AS circuit_id, {upper("circuit_short_name")} AS circuit_name,
       country_key AS country_id, country_code, {upper("location")} AS city, year, time_loaded
FROM sessions"""

STG_DRIVERS = f"""
SELECT {_hash("session_key", "driver_number", "time_loaded")} AS driver_sk, session_key AS session_id,
       meeting_key AS meeting_id, {upper("full_name")} AS full_name, {upper("first_name")} AS first_name,
       {upper("last_name")} AS last_name, driver_number, name_acronym,
       {upper("broadcast_name")} AS broadcast_name, {upper("team_name")} AS team_name, time_loaded
FROM drivers"""

_ID_ALIASES = "session_key AS session_id, meeting_key AS meeting_id"
_FLAG_ALIASES = "dnf AS is_dnf, dns AS is_dns, dsq AS is_dsq"

STG_LAPS = f"SELECT * RENAME ({_ID_ALIASES}, date_start AS time_start) FROM laps"
STG_STINTS = f"SELECT * RENAME ({_ID_ALIASES}) FROM stint"
STG_SESSION_RESULT = (
    f"SELECT * RENAME ({_ID_ALIASES}, {_FLAG_ALIASES}) FROM session_result"
)
STG_FP3_RESULT = f"SELECT * RENAME ({_ID_ALIASES}, {_FLAG_ALIASES}) FROM fp3_result"
STG_CAR_TELEMETRY = f"SELECT * RENAME ({_ID_ALIASES}, date AS time) FROM car_telemetry"
STG_CAR_LOCATION = (
    f"SELECT date AS time, * EXCLUDE (date) RENAME ({_ID_ALIASES}) FROM car_location"
)

DIM_SESSIONS = f"SELECT * EXCLUDE (country_id, time_loaded) FROM ({STG_SESSIONS})"

_TIMED_LAPS = f"""
SELECT l.*, {upper("s.session_type")} AS session_type
FROM laps l JOIN sessions s USING (session_key) WHERE {IS_TIMED}"""

BEST_LAPS = f"""
SELECT * FROM ({_TIMED_LAPS}) WHERE driver_number IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY session_key, driver_number
    ORDER BY lap_duration, lap_number, date_start, duration_sector_1, duration_sector_2, duration_sector_3,
             session_type) = 1"""

FCT_FASTEST_LAP = f"""
SELECT session_key AS session_id, session_type, driver_number, lap_number, lap_duration,
       COLUMNS('duration_sector_.'), compound, tyre_age_at_start + lap_number - lap_start AS tyre_age,
       1::BIGINT AS rn, date_start AS time_start
FROM ({BEST_LAPS}) JOIN stint USING (session_key, driver_number)
WHERE lap_start < lap_number AND lap_number < lap_end"""

FCT_TELEMETRY = """
SELECT c.session_key AS session_id, c.meeting_key AS meeting_id, driver_number, date AS time,
       c.speed, c.throttle, c.brake, c.rpm, c.n_gear, c.drs, p.x, p.y
FROM car_telemetry c JOIN car_location p USING (driver_number, date) WHERE c.speed > 0"""

DRIVER_TELEMETRY_MARTS = (
    f"SELECT * FROM ({FCT_TELEMETRY}) WHERE driver_number IN (4, 81)"
)

PUBLISHED_MODELS = {
    "stg_sessions": STG_SESSIONS,
    "stg_drivers": STG_DRIVERS,
    "stg_laps": STG_LAPS,
    "stg_stints": STG_STINTS,
    "stg_session_result": STG_SESSION_RESULT,
    "stg_fp3_result": STG_FP3_RESULT,
    "stg_car_telemetry": STG_CAR_TELEMETRY,
    "stg_car_location": STG_CAR_LOCATION,
    "dim_sessions": DIM_SESSIONS,
    "fct_fastest_lap": FCT_FASTEST_LAP,
    "fct_telemetry_4": f"{FCT_TELEMETRY} AND driver_number = 4",
    "fct_telemetry_81": f"{FCT_TELEMETRY} AND driver_number = 81",
}

BUILD_MODELS = " UNION ALL ".join(
    f"SELECT '{name}' AS model, session_id, count(*) AS row_count FROM ({query}) GROUP BY session_id"
    for name, query in PUBLISHED_MODELS.items()
)

RANK_LAPS = f"""
SELECT session_key AS session_id, driver_number,
       row_number() OVER (PARTITION BY session_key, driver_number
                          ORDER BY lap_duration, lap_number, date_start, session_type) AS rn,
       session_type, lap_number, lap_duration, date_start AS time_start
FROM ({_TIMED_LAPS})"""

LAP_TYRE_STATE = """
SELECT session_key AS session_id, driver_number, lap_number, lap_duration, stint_number, compound,
       tyre_age_at_start + lap_number - lap_start AS tyre_age
FROM laps JOIN stint USING (session_key, driver_number) WHERE lap_start < lap_number AND lap_number < lap_end"""

FASTEST_LAP_CORRECTED = f"""
WITH best AS (
    SELECT * FROM {latest_rows_sql("laps")}
    WHERE lap_duration > 0 AND session_key IN (SELECT session_key FROM {latest_rows_sql("sessions")} WHERE {IS_TIMED})
    QUALIFY row_number() OVER (PARTITION BY session_key, driver_number ORDER BY lap_duration, lap_number) = 1)
SELECT b.session_key AS session_id, b.driver_number, lap_number, lap_duration, date_start AS time_start, compound,
       tyre_age_at_start + lap_number - lap_start AS tyre_age
FROM best b LEFT JOIN {latest_rows_sql("stint")} s
  ON s.session_key = b.session_key AND s.driver_number = b.driver_number AND lap_number BETWEEN lap_start AND lap_end
QUALIFY row_number() OVER (PARTITION BY b.session_key, b.driver_number ORDER BY stint_number DESC) = 1"""

ALIGN_FEEDS_NEAREST = f"""
SELECT c.session_key AS session_id, c.driver_number, c.date AS time, speed, p.date AS position_time, x, y
FROM {latest_rows_sql("car_telemetry")} c
LEFT JOIN (SELECT * FROM {latest_rows_sql("car_location")} WHERE x IS NOT NULL AND y IS NOT NULL) p
  ON p.session_key = c.session_key AND p.driver_number = c.driver_number
 AND p.date BETWEEN c.date - INTERVAL 500 MILLISECOND AND c.date + INTERVAL 500 MILLISECOND
WHERE speed > 0
QUALIFY row_number() OVER (PARTITION BY c.session_key, c.driver_number, c.date
                           ORDER BY abs(epoch_us(p.date) - epoch_us(c.date)), p.date DESC) = 1"""

DIM_DRIVER_HISTORY = f"""
WITH entries AS (
    SELECT {upper("trim(full_name, ' ')")} AS person, {upper("trim(team_name, ' ')")} AS team,
           driver_number, date_start, session_key
    FROM {latest_rows_sql("drivers")} JOIN {latest_rows_sql("sessions")} USING (session_key)
    WHERE date_start IS NOT NULL AND person != '' AND team != ''),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY person ORDER BY date_start, session_key, driver_number) AS place,
           row_number() OVER (PARTITION BY person, team, driver_number ORDER BY date_start, session_key) AS in_seat
    FROM entries),
spells AS (
    SELECT person, team, driver_number, min(place) AS place, min(date_start) AS valid_from, count(*) AS entry_count
    FROM numbered GROUP BY person, team, driver_number, place - in_seat)
SELECT person, row_number() OVER career AS version, team, driver_number, valid_from,
       lead(valid_from) OVER career AS valid_to, valid_to IS NULL AS is_current, entry_count
FROM spells WINDOW career AS (PARTITION BY person ORDER BY place)"""
