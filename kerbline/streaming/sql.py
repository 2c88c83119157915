"""Independent DuckDB reference queries that tests use to verify each streaming job's final output."""

from kerbline.ingest.sql import CLASSIFIED
from kerbline.plans.sql import FCT_TELEMETRY, IS_TIMED, latest_rows_sql
from kerbline.quality.sql import SAMPLE_FAULTS

STREAM_LAND_RESPONSES = f"""
SELECT endpoint, year(run_dt) AS year, strftime(run_dt, '%G-W%V') AS ingestion_week, session_key, driver_number,
       response_id, record_count, run_dt AS completed_at
FROM ({CLASSIFIED})
WHERE record_count > 0 AND endpoint IN ('car_data', 'location', 'laps', 'stints', 'session_result')
  AND session_key IS NOT NULL AND driver_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY endpoint, year, ingestion_week, session_key, driver_number
                           ORDER BY run_dt, response_id) = 1"""

STREAM_FASTEST_LAPS = f"""
SELECT *, rank() OVER field AS position, round(lap_duration - min(lap_duration) OVER field, 3) AS gap_seconds
FROM (
    SELECT session_key AS session_id, driver_number, lap_number, lap_duration FROM laps
    WHERE driver_number IS NOT NULL AND lap_number IS NOT NULL AND lap_duration > 0
      AND session_key IN (SELECT session_key FROM sessions WHERE {IS_TIMED})
    QUALIFY row_number() OVER (PARTITION BY session_key, driver_number ORDER BY lap_duration, lap_number) = 1)
WINDOW field AS (PARTITION BY session_id ORDER BY lap_duration)"""

STREAM_ALIGN_FEEDS = FCT_TELEMETRY

STREAM_CURRENT_POSITIONS = f"SELECT * FROM {latest_rows_sql('car_location')}"

_MOVING = """
SELECT * RENAME (session_key AS session_id) FROM car_telemetry
WHERE session_key IS NOT NULL AND driver_number IS NOT NULL AND date IS NOT NULL AND speed > 0"""

STREAM_SPEED_WINDOWS = f"""
SELECT session_id, driver_number, window_start, window_start + INTERVAL 60 SECOND AS window_end,
       count(*) AS sample_count, avg(speed) AS mean_speed, max(speed) AS max_speed,
       count(*) FILTER (throttle = 100) AS full_throttle_count
FROM (SELECT *, time_bucket(INTERVAL 30 SECOND, date) - to_seconds(unnest([0, 30])) AS window_start FROM ({_MOVING}))
GROUP BY ALL"""

STREAM_TRACK_RUNS = f"""
WITH marked AS (
    SELECT *, date - lag(date) OVER (PARTITION BY session_id, driver_number ORDER BY date) > INTERVAL 60 SECOND AS opens
    FROM ({_MOVING})),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY session_id, driver_number ORDER BY date) AS run FROM marked)
SELECT session_id, driver_number, min(date) AS run_start, max(date) AS run_end, count(*) AS sample_count,
       max(speed) AS max_speed
FROM numbered GROUP BY session_id, driver_number, run"""

STREAM_DISTANCE = """
WITH points AS (
    SELECT * FROM (SELECT DISTINCT session_key AS session_id, driver_number, date, x, y FROM car_location)
    WHERE COLUMNS(*) IS NOT NULL),
steps AS (
    SELECT *, sqrt((x - lag(x) OVER car) ** 2 + (y - lag(y) OVER car) ** 2) AS step FROM points
    WINDOW car AS (PARTITION BY session_id, driver_number ORDER BY date, x, y))
SELECT session_id, driver_number, count(*) AS point_count, min(date) AS first_time, max(date) AS last_time,
       coalesce(sum(step), 0) AS distance
FROM steps GROUP BY ALL"""

STREAM_QUALITY_COUNTS = f"""
SELECT time_loaded, count(*) AS row_count, count(*) FILTER (missing_key) AS missing_key,
       count(*) FILTER (unknown_session) AS unknown_session, count(*) FILTER (bad_speed) AS bad_speed,
       count(*) FILTER (bad_throttle) AS bad_throttle, count(*) FILTER (bad_brake) AS bad_brake,
       count(*) FILTER (bad_gear) AS bad_gear
FROM ({SAMPLE_FAULTS}) GROUP BY time_loaded"""
