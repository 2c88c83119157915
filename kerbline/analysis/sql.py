"""Independent DuckDB reference queries that the tests use to validate the analysis results."""

from kerbline.plans.sql import (
    FASTEST_LAP_CORRECTED,
    FCT_TELEMETRY,
    latest_rows_sql,
    add_seconds,
    upper,
)
from kerbline.quality.sql import QUALIFYING_TIME
from kerbline.viewer.sql import TIMED_TRACES

IDEAL_LAPS = f"""
SELECT session_key AS session_id, driver_number, min(lap_duration) FILTER (lap_duration > 0) AS best_lap,
       min(duration_sector_1) FILTER (duration_sector_1 > 0) AS best_sector_1,
       min(duration_sector_2) FILTER (duration_sector_2 > 0) AS best_sector_2,
       min(duration_sector_3) FILTER (duration_sector_3 > 0) AS best_sector_3,
       round(best_sector_1 + best_sector_2 + best_sector_3, 3) AS ideal_lap,
       round(best_lap - (best_sector_1 + best_sector_2 + best_sector_3), 3) AS time_lost
FROM {latest_rows_sql("laps")} GROUP BY session_key, driver_number HAVING best_lap IS NOT NULL"""

TEAMMATE_GAPS = f"""
WITH seats AS (
    SELECT f.*, {upper("trim(team_name, ' ')")} AS team
    FROM ({FASTEST_LAP_CORRECTED}) f JOIN {latest_rows_sql("drivers")} d
      ON d.session_key = f.session_id AND d.driver_number = f.driver_number)
SELECT session_id, a.driver_number AS driver_a, b.driver_number AS driver_b, team, a.lap_duration AS lap_a,
       b.lap_duration AS lap_b, round(lap_b - lap_a, 3) AS gap_seconds,
       CASE sign(lap_b - lap_a) WHEN 1 THEN driver_a WHEN -1 THEN driver_b END AS quicker_driver
FROM seats a JOIN seats b USING (session_id, team) WHERE team != '' AND driver_a < driver_b"""

PRACTICE_TO_QUALIFYING = f"""
WITH practice AS (
    SELECT meeting_key, driver_number, min(duration) AS practice_time FROM fp3_result WHERE duration > 0 GROUP BY ALL),
qualifying AS (
    SELECT meeting_key, driver_number, min({QUALIFYING_TIME}) AS qualifying_time FROM session_result
    WHERE session_key IN (SELECT session_key FROM sessions WHERE upper(session_name) = 'QUALIFYING') GROUP BY ALL)
SELECT meeting_key AS meeting_id, driver_number, practice_time, qualifying_time,
       round(practice_time - qualifying_time, 3) AS gain_seconds,
       rank() OVER (PARTITION BY meeting_key ORDER BY practice_time) AS practice_rank,
       rank() OVER (PARTITION BY meeting_key ORDER BY qualifying_time) AS qualifying_rank
FROM practice JOIN qualifying USING (meeting_key, driver_number) WHERE qualifying_time IS NOT NULL"""

CIRCUITS = f"(SELECT session_key, circuit_key AS circuit_id FROM {latest_rows_sql('sessions')} WHERE circuit_key IS NOT NULL)"

CIRCUIT_RECORD_PROGRESSION = f"""
SELECT circuit_id, row_number() OVER (PARTITION BY circuit_id ORDER BY lap_duration DESC) AS record_number,
       session_key AS session_id, driver_number, lap_number, date_start AS time_start, lap_duration, previous_record
FROM (
    SELECT *, min(lap_duration) OVER (
        PARTITION BY circuit_id ORDER BY date_start, lap_duration, session_key, driver_number, lap_number
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_record
    FROM {latest_rows_sql("laps")} JOIN {CIRCUITS} USING (session_key) WHERE date_start IS NOT NULL AND lap_duration > 0)
WHERE (lap_duration >= previous_record) IS NOT TRUE"""

RACE_LAP_CHART = f"""
WITH crossings AS (
    SELECT l.session_key AS session_id, l.lap_number, l.driver_number,
           CASE WHEN l.date_start IS NOT NULL AND l.lap_duration > 0
                THEN {add_seconds("l.date_start", "l.lap_duration")} ELSE n.date_start END AS crossed_at
    FROM {latest_rows_sql("laps")} l LEFT JOIN {latest_rows_sql("laps")} n
      ON (n.session_key, n.driver_number, n.lap_number) = (l.session_key, l.driver_number, l.lap_number + 1)
    WHERE l.session_key IN (
        SELECT session_key FROM {latest_rows_sql("sessions")} WHERE upper(session_type) IN ('RACE', 'SPRINT')))
SELECT *, row_number() OVER field AS position,
       (epoch_us(crossed_at) - epoch_us(min(crossed_at) OVER field)) / 1e6 AS gap_seconds
FROM crossings WHERE crossed_at IS NOT NULL
WINDOW field AS (PARTITION BY session_id, lap_number ORDER BY crossed_at, driver_number)"""

PIT_STOPS = f"""
WITH stops AS (
    SELECT session_key, driver_number, row_number() OVER car AS stop_number, lap_end AS in_lap,
           lead(lap_start) OVER car AS out_lap, compound AS compound_before, lead(compound) OVER car AS compound_after
    FROM {latest_rows_sql("stint")}
    WHERE session_key IN (SELECT session_key FROM {latest_rows_sql("sessions")} WHERE upper(session_type) IN ('RACE', 'SPRINT'))
    WINDOW car AS (PARTITION BY session_key, driver_number ORDER BY stint_number)
    QUALIFY lead(stint_number) OVER car IS NOT NULL),
timed AS (SELECT session_key, driver_number, lap_number, lap_duration FROM {latest_rows_sql("laps")} WHERE lap_duration > 0),
normals AS (
    SELECT session_key, driver_number, median(lap_duration) AS normal
    FROM timed NATURAL ANTI JOIN (SELECT session_key, driver_number, unnest([in_lap, out_lap]) AS lap_number FROM stops)
    GROUP BY ALL),
places AS (SELECT session_id AS session_key, driver_number, lap_number, position FROM ({RACE_LAP_CHART}))
SELECT session_key AS session_id, driver_number, stop_number, in_lap, out_lap, compound_before, compound_after,
       if(out_lap = in_lap + 1, round(in_time + out_time - 2 * normal, 3), NULL) AS seconds_lost,
       position_before, position_after
FROM (SELECT *, in_lap - 1 AS lap_before FROM stops) NATURAL LEFT JOIN normals
NATURAL LEFT JOIN timed a(session_key, driver_number, in_lap, in_time)
NATURAL LEFT JOIN timed b(session_key, driver_number, out_lap, out_time)
NATURAL LEFT JOIN places c(session_key, driver_number, lap_before, position_before)
NATURAL LEFT JOIN places d(session_key, driver_number, out_lap, position_after)"""

LAPS_IN_TRAFFIC = f"""
WITH samples AS MATERIALIZED (
    SELECT session_key, driver_number, lap_number, date, x, y, epoch_us(date) // 3000000 AS period
    FROM {latest_rows_sql("laps")} JOIN {latest_rows_sql("car_location")} USING (session_key, driver_number)
    WHERE lap_duration > 0 AND abs(x) + abs(y) > 0
      AND date BETWEEN date_start AND {add_seconds("date_start", "lap_duration")}),
busy AS (
    SELECT session_key, driver_number, lap_number, count(*) AS busy_samples
    FROM samples s SEMI JOIN (SELECT *, unnest([period, period + 1]) AS reached FROM samples) o
      ON o.session_key = s.session_key AND o.reached = s.period AND o.driver_number != s.driver_number
     AND epoch_us(s.date) - epoch_us(o.date) BETWEEN 0 AND 3000000 AND (s.x - o.x) ** 2 + (s.y - o.y) ** 2 <= 500 ** 2
    GROUP BY ALL)
SELECT session_key AS session_id, driver_number, lap_number, count(*) AS sample_count,
       coalesce(max(busy_samples), 0) AS traffic_samples, traffic_samples / sample_count AS traffic_share
FROM samples NATURAL LEFT JOIN busy GROUP BY session_key, driver_number, lap_number"""

LAP_TELEMETRY_STATS = f"""
SELECT session_key AS session_id, driver_number, lap_number, count(*) AS sample_count, avg(speed) AS mean_speed,
       max(speed) AS max_speed, count(*) FILTER (throttle = 100) / count(*) AS full_throttle_share,
       count(*) FILTER (brake = 1) / count(*) AS brake_share
FROM {latest_rows_sql("laps")} JOIN {latest_rows_sql("car_telemetry")} USING (session_key, driver_number)
WHERE lap_duration > 0 AND speed > 0 AND date BETWEEN date_start AND {add_seconds("date_start", "lap_duration")}
GROUP BY ALL"""

BRAKING_ZONES = f"""
WITH marked AS (
    SELECT *, brake = 1 AND speed > 0 AS braking,
           lag(braking) OVER car AND date - lag(date) OVER car <= INTERVAL 3 SECOND AS continues
    FROM {latest_rows_sql("car_telemetry")} WINDOW car AS (PARTITION BY session_key, driver_number ORDER BY date)),
numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE)
              OVER (PARTITION BY session_key, driver_number ORDER BY date) AS zone_number
    FROM marked WHERE braking)
SELECT session_key AS session_id, driver_number, min(date) AS zone_start, max(date) AS zone_end,
       count(*) AS sample_count, arg_min(speed, date) AS entry_speed, arg_max(speed, date) AS exit_speed,
       min(speed) AS min_speed
FROM numbered GROUP BY session_key, driver_number, zone_number"""

SORTED_SPEEDS = """
SELECT session_key AS session_id, list(speed ORDER BY speed) AS speeds
FROM car_telemetry WHERE session_key IS NOT NULL AND speed > 0 GROUP BY ALL"""

TRACK_SPEED_MAP = f"""
SELECT circuit_id, floor(x / 250)::BIGINT AS cell_x, floor(y / 250)::BIGINT AS cell_y, count(*) AS sample_count,
       count(DISTINCT session_id) AS session_count, avg(speed) AS mean_speed, max(speed) AS max_speed,
       count(*) FILTER (brake = 1) / count(*) AS brake_share
FROM ({FCT_TELEMETRY}) JOIN {CIRCUITS} ON session_key = session_id WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL"""

SLOW_CORNER_REGIONS = f"""
WITH RECURSIVE cells AS MATERIALIZED (
    SELECT session_id, floor(x / 500)::BIGINT AS i, floor(y / 500)::BIGINT AS j, list(speed) AS speeds
    FROM ({FCT_TELEMETRY}) WHERE session_id IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
    GROUP BY ALL HAVING avg(speed) < 140),
reached AS (
    SELECT session_id, i, j, [i, j] AS origin FROM cells
    UNION
    SELECT c.session_id, c.i, c.j, origin FROM reached r JOIN cells c
      ON c.session_id = r.session_id AND abs(c.i - r.i) <= 1 AND abs(c.j - r.j) <= 1),
labelled AS (SELECT session_id, i, j, min(origin) AS origin FROM reached GROUP BY ALL)
SELECT session_id, origin[1] AS cell_x, origin[2] AS cell_y, count(DISTINCT (i, j)) AS cell_count,
       count(*) AS sample_count, avg(speed) AS mean_speed, min(speed) AS min_speed
FROM (SELECT *, unnest(speeds) AS speed FROM cells JOIN labelled USING (session_id, i, j)) GROUP BY ALL"""

LAP_TIME_DELTA = f"""
WITH samples AS (
    SELECT *, (epoch_us(time) - epoch_us(time_start)) / 1e6 AS t1, lag(t1) OVER lap AS t0, lag(progress) OVER lap AS p0
    FROM ({TIMED_TRACES}) WHERE progress IS NOT NULL
    WINDOW lap AS (PARTITION BY session_id, driver_number ORDER BY sample_idx)),
steps AS (
    SELECT session_id, driver_number, step,
           if(sample_idx = 0, t1, t0 + (t1 - t0) * (step / 100 - p0) / (progress - p0)) AS elapsed
    FROM samples JOIN range(101) grid(step) ON progress >= step / 100 WHERE driver_number IN (81, 4)
    QUALIFY row_number() OVER (PARTITION BY session_id, driver_number, step ORDER BY sample_idx) = 1)
SELECT session_id, step, a.elapsed AS elapsed_81, b.elapsed AS elapsed_4, elapsed_4 - elapsed_81 AS delta_seconds
FROM steps a JOIN steps b USING (session_id, step) WHERE a.driver_number = 81 AND b.driver_number = 4"""

MINI_SECTOR_LEADERS = f"""
WITH speeds AS (
    SELECT session_id, driver_number, least(floor(progress * 25) + 1, 25)::BIGINT AS mini_sector, avg(speed) AS speed
    FROM ({TIMED_TRACES}) WHERE progress IS NOT NULL GROUP BY ALL),
fields AS (
    SELECT session_id, mini_sector, list(speeds ORDER BY speed DESC, driver_number) AS field FROM speeds GROUP BY ALL)
SELECT session_id, mini_sector, len(field) AS driver_count, field[1].driver_number AS leader,
       field[1].speed AS leader_speed, field[2].driver_number AS runner_up, field[2].speed AS runner_up_speed
FROM fields"""

SIMILAR_LAPS = f"""
WITH stretches AS (
    SELECT session_id, driver_number, least(floor(progress * 10), 9) AS stretch, avg(speed) AS speed
    FROM ({TIMED_TRACES}) WHERE progress IS NOT NULL GROUP BY ALL),
profiles AS (
    SELECT session_id, driver_number, list(speed ORDER BY stretch) AS profile,
           (SELECT max(circuit_key) FROM sessions WHERE session_key = session_id) AS circuit_id
    FROM stretches GROUP BY session_id, driver_number HAVING count(*) = 10),
candidates AS (
    SELECT a.session_id, a.driver_number, b.session_id AS other_session_id, b.driver_number AS other_driver_number,
           list_distance(a.profile, b.profile) AS distance
    FROM profiles a JOIN profiles b USING (circuit_id)
    WHERE (a.session_id, a.driver_number) != (b.session_id, b.driver_number))
SELECT session_id, driver_number,
       row_number() OVER (PARTITION BY session_id, driver_number
                          ORDER BY distance, other_session_id, other_driver_number) AS neighbour_rank,
       other_session_id, other_driver_number, distance
FROM candidates QUALIFY neighbour_rank <= 5"""
