"""Independent DuckDB SQL reference implementations of the merge queries, used by the tests."""

from kerbline.ingest.sql import JSON_RECORDS
from kerbline.plans.sql import FCT_FASTEST_LAP, latest_rows_sql

UPSERT_LAPS = f"SELECT * FROM {latest_rows_sql('laps')}"
UPSERT_CAR_SAMPLES = f"SELECT * FROM {latest_rows_sql('car_telemetry')}"

MERGE_LAP_RESPONSES = f"""
WITH candidates AS (
    SELECT * FROM {latest_rows_sql("laps")}
    UNION ALL BY NAME
    SELECT r.*, run_dt AS time_loaded FROM ({JSON_RECORDS}) r JOIN api_responses USING (response_id))
SELECT * EXCLUDE (response_id, record_index),
       CASE WHEN response_id IS NULL THEN 'kept' WHEN bool_or(response_id IS NULL) OVER lap THEN 'updated'
            ELSE 'inserted' END AS action
FROM candidates WHERE session_key IS NOT NULL AND driver_number IS NOT NULL AND lap_number IS NOT NULL
WINDOW lap AS (PARTITION BY session_key, driver_number, lap_number)
QUALIFY row_number() OVER (lap ORDER BY time_loaded DESC, response_id DESC, record_index DESC) = 1"""

_BACKFILL_CTES = ", ".join(
    f"{table} AS (SELECT * FROM main.{table} WHERE time_loaded < '2025-07-01')"
    for table in ("sessions", "laps", "stint")
)
_MART_ENTRIES = f"""
SELECT session_id, driver_number, list(m::VARCHAR ORDER BY m::VARCHAR) AS rows, min(lap_duration) AS lap_duration
FROM ({FCT_FASTEST_LAP}) m GROUP BY session_id, driver_number"""

REFRESH_FASTEST_LAPS = f"""
SELECT session_id, driver_number,
       CASE WHEN o.rows IS NULL THEN 'inserted' WHEN n.rows IS NULL THEN 'deleted'
            WHEN o.rows = n.rows THEN 'unchanged' ELSE 'updated' END AS change,
       coalesce(len(o.rows), 0) AS old_rows, coalesce(len(n.rows), 0) AS new_rows,
       o.lap_duration AS old_lap_duration, n.lap_duration AS new_lap_duration
FROM (WITH {_BACKFILL_CTES} {_MART_ENTRIES}) o FULL JOIN ({_MART_ENTRIES}) n USING (session_id, driver_number)"""

RELOAD_CHANGES = " UNION ALL ".join(
    f"""(SELECT session_key AS session_id, driver_number, lap_number, time_loaded, '{name}' AS column_name,
                lag(time_loaded) OVER lap AS previous_loaded, lag({name}) OVER lap AS old_value, {name} AS new_value
         FROM {latest_rows_sql("laps", "time_loaded")}
         WINDOW lap AS (PARTITION BY session_key, driver_number, lap_number ORDER BY time_loaded)
         QUALIFY previous_loaded IS NOT NULL AND old_value IS DISTINCT FROM new_value)"""
    for name in (
        "lap_duration",
        "duration_sector_1",
        "duration_sector_2",
        "duration_sector_3",
    )
)
