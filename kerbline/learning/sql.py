"""Independent DuckDB reference queries for model inputs and outputs, used by the tests."""

from kerbline.analysis.sql import CIRCUITS, LAP_TELEMETRY_STATS, PRACTICE_TO_QUALIFYING
from kerbline.plans.sql import latest_rows_sql, upper

TYRE_DEGRADATION = f"""
WITH racing AS (
    SELECT *, (session_key, driver_number, stint_number) AS stint_id
    FROM {latest_rows_sql("laps")} JOIN {latest_rows_sql("stint")} USING (session_key, driver_number)
    JOIN {CIRCUITS} USING (session_key)
    WHERE lap_start < lap_number AND lap_number < lap_end AND lap_duration > 0 AND compound IS NOT NULL
    QUALIFY lap_duration <= 1.07 * min(lap_duration) OVER (PARTITION BY stint_id)),
centred AS (
    SELECT *, lap_number - avg(lap_number) OVER run AS age, lap_duration - avg(lap_duration) OVER run AS loss
    FROM racing WINDOW run AS (PARTITION BY stint_id) QUALIFY count(*) OVER run >= 2)
SELECT circuit_id, {upper("compound")} AS compound, count(DISTINCT stint_id) AS stint_count, count(*) AS lap_count,
       sum(age * loss) / sum(age * age) AS seconds_per_lap
FROM centred GROUP BY ALL"""

DUELS = f"""
WITH entries AS (
    SELECT session_key, {upper("full_name")} AS person, position
    FROM {latest_rows_sql("session_result")} JOIN {latest_rows_sql("drivers")} USING (session_key, driver_number) WHERE position >= 1)
SELECT a.person AS winner, b.person AS loser
FROM entries a JOIN entries b USING (session_key) WHERE a.position < b.position AND a.person != b.person"""

TIMES_TO_PREDICT = f"""
SELECT meeting_id, driver_number, practice_time, qualifying_time FROM ({PRACTICE_TO_QUALIFYING})
WHERE (SELECT max(year) FROM sessions WHERE meeting_key = meeting_id) >= 2025"""

_RUNNING_SAMPLES = (
    f"(SELECT * FROM {latest_rows_sql('car_telemetry')} WHERE speed > 0 AND rpm > 0)"
)

GEARS_TO_PREDICT = f"""
SELECT session_key AS session_id, driver_number, date AS time, n_gear FROM {_RUNNING_SAMPLES} WHERE year(date) >= 2025"""

SPEED_ONLY_GEAR_ACCURACY = f"""
WITH labelled AS (SELECT *, speed // 20 AS step FROM {_RUNNING_SAMPLES} WHERE n_gear BETWEEN 1 AND 8),
guesses AS (
    SELECT step, n_gear AS guess FROM labelled WHERE year(date) < 2025 GROUP BY step, n_gear
    QUALIFY row_number() OVER (PARTITION BY step ORDER BY count(*) DESC, n_gear) = 1)
SELECT avg((n_gear = coalesce(guess, 1))::INT) AS accuracy
FROM labelled LEFT JOIN guesses USING (step) WHERE year(date) >= 2025"""

STYLE_POINTS = f"""
SELECT session_id, driver_number, avg(full_throttle_share) - avg(avg(full_throttle_share)) OVER field AS throttle_diff,
       avg(brake_share) - avg(avg(brake_share)) OVER field AS brake_diff
FROM ({LAP_TELEMETRY_STATS}) GROUP BY session_id, driver_number
WINDOW field AS (PARTITION BY session_id) QUALIFY count(*) OVER field >= 2"""
