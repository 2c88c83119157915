"""Independent DuckDB SQL reference implementations of the viewer queries, used by the tests."""

from kerbline.plans.sql import FCT_FASTEST_LAP, FCT_TELEMETRY, STG_SESSIONS, add_seconds

_SAMPLE_ORDER = "time, x, y, speed, rpm, n_gear, throttle, brake"


def to_utc(expr: str) -> str:
    """Return SQL that parses an ISO 8601 string as a UTC timestamp, regardless of the connection's time zone."""
    return rf"""CASE WHEN regexp_matches({expr}, ':\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)$')
        THEN make_timestamp(epoch_us(TRY_CAST({expr} AS TIMESTAMPTZ))) ELSE TRY_CAST({expr} AS TIMESTAMP) END"""


SESSION_LIST = f"""
SELECT row_number() OVER (ORDER BY session_id, circuit_name) AS position, session_id, circuit_name
FROM ({STG_SESSIONS}) WHERE year = 2025 AND session_name = 'QUALIFYING'"""

SESSION_LABELS = f"""
SELECT session_id, circuit_name FROM ({STG_SESSIONS}) WHERE session_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY time_loaded DESC, circuit_name DESC) = 1"""

_LAP_TIMING = f"""
SELECT DISTINCT session_id, driver_number, time_start, {add_seconds("time_start", "lap_duration")} AS time_end,
       {add_seconds("time_start", "duration_sector_1")} AS line_1,
       {add_seconds("line_1", "duration_sector_2")} AS line_2
FROM ({FCT_FASTEST_LAP})"""

FASTEST_LAP_WINDOW = (
    f"SELECT session_id, driver_number, time_start, time_end FROM ({_LAP_TIMING})"
)

FASTEST_LAP_METADATA = f"""
SELECT session_id, driver_number, strftime(time_start, '%Y-%m-%d %H:%M:%S.%g') AS time_start,
       COLUMNS('duration'), compound, tyre_age
FROM ({FCT_FASTEST_LAP})"""

# Cumulative distance uses list_reduce because a windowed sum may add in a different order and differ in the last bit.
TIMED_TRACES = f"""
WITH steps AS (
    SELECT *, row_number() OVER lap - 1 AS sample_idx,
           coalesce(sqrt((x - lag(x) OVER lap) ** 2 + (y - lag(y) OVER lap) ** 2), 0) AS seg_dist
    FROM ({FCT_TELEMETRY}) JOIN ({_LAP_TIMING}) USING (session_id, driver_number)
    WHERE time BETWEEN time_start AND time_end
    WINDOW lap AS (PARTITION BY session_id, driver_number ORDER BY {_SAMPLE_ORDER})),
measured AS (
    SELECT *, list_reduce(list(seg_dist) OVER (lap ORDER BY sample_idx), lambda a, b: a + b) AS cum_dist,
           first(sample_idx) OVER (lap ORDER BY abs(epoch_us(time) - epoch_us(line_1)), sample_idx DESC) AS i1,
           first(sample_idx) OVER (lap ORDER BY abs(epoch_us(time) - epoch_us(line_2)), sample_idx DESC) AS i2
    FROM steps WINDOW lap AS (PARTITION BY session_id, driver_number))
SELECT session_id, driver_number, time, x, y, speed, rpm, n_gear AS gear, throttle, brake, sample_idx, seg_dist,
       cum_dist, cum_dist / nullif(max(cum_dist) OVER (PARTITION BY session_id, driver_number), 0) AS progress,
       CASE WHEN line_2 IS NULL THEN NULL WHEN sample_idx < i1 THEN 1 WHEN sample_idx < i2 THEN 2 ELSE 3
       END::BIGINT AS sector, time_start, line_1, line_2
FROM measured"""

FASTEST_LAP_TRACE = (
    f"SELECT * EXCLUDE (time_start, line_1, line_2) FROM ({TIMED_TRACES})"
)

SECTOR_BOUNDARIES = f"""
SELECT session_id, driver_number, boundary, boundary_time, sample_idx, time AS sample_time
FROM (SELECT *, unnest([1, 2])::BIGINT AS boundary, unnest([line_1, line_2]) AS boundary_time FROM ({TIMED_TRACES}))
WHERE boundary_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY session_id, driver_number, boundary
                           ORDER BY abs(epoch_us(time) - epoch_us(boundary_time)), sample_idx DESC) = 1"""

TRACK_OUTLINE = f"""
SELECT session_id, sample_idx AS point_index, x, y, sector FROM ({TIMED_TRACES}) WHERE driver_number = 81"""

_METRICS = f"""
SELECT *, unnest(['SPEED', 'THROTTLE', 'GEAR', 'BRAKE']) AS metric, unnest([speed, throttle, gear, brake]) AS value
FROM ({TIMED_TRACES})"""

METRIC_TIME_SERIES = f"SELECT session_id, driver_number, sample_idx, metric, time, value FROM ({_METRICS})"

DRIVER_COMPARISON = f"""
SELECT session_id, driver_number, sample_idx, metric, progress, value FROM ({_METRICS})
WHERE driver_number IN (81, 4) QUALIFY count(DISTINCT driver_number) OVER (PARTITION BY session_id) = 2"""

LAP_SUMMARY = f"""
SELECT request_id, rn IS NOT NULL AS found, compound, tyre_age, strftime(time_start, '%H:%M:%S.%g') AS starts_at,
       COLUMNS('duration')
FROM viewer_requests r LEFT JOIN ({FCT_FASTEST_LAP}) f
  ON f.session_id = r.session_key AND f.driver_number = r.driver_number
WHERE kind = 'lap' QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY compound, tyre_age) = 1"""

TELEMETRY_FOR_WINDOW = f"""
WITH windows AS (
    SELECT request_id, session_key AS session_id, driver_number,
           {to_utc("time_from")} AS opens, {to_utc("time_to")} AS closes
    FROM viewer_requests WHERE kind = 'window')
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY {_SAMPLE_ORDER}) AS position,
       driver_number, time, x, y, speed, rpm, n_gear AS gear, throttle, brake
FROM windows JOIN ({FCT_TELEMETRY}) USING (session_id, driver_number) WHERE time BETWEEN opens AND closes"""

NEAREST_PROGRESS = f"""
SELECT request_id, session_id, t.driver_number, sample_idx, t.progress AS sample_progress,
       time, x, y, speed, gear, throttle, brake
FROM viewer_requests r JOIN ({TIMED_TRACES}) t ON t.session_id = r.session_key AND t.driver_number = r.driver_number
WHERE kind = 'progress' AND isfinite(r.progress) AND t.progress IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY abs(t.progress - r.progress), sample_idx) = 1"""

POSITION_AT_POINT = f"""
WITH traces AS ({TIMED_TRACES})
SELECT request_id, t.session_id, t.driver_number, o.progress, t.sample_idx, t.x, t.y
FROM viewer_requests r
JOIN traces o ON o.session_id = r.session_key AND o.driver_number = 81 AND o.sample_idx = r.point_index
JOIN traces t ON t.session_id = r.session_key AND t.driver_number = r.driver_number
WHERE kind = 'point' AND o.progress IS NOT NULL AND t.progress IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY abs(t.progress - o.progress), t.sample_idx) = 1"""

SERVE_COMPARISONS = f"""
WITH traces AS MATERIALIZED (
    SELECT * FROM ({FASTEST_LAP_TRACE}) WHERE driver_number IN (81, 4)
    QUALIFY count(DISTINCT driver_number) OVER (PARTITION BY session_id) = 2),
headlines AS (
    SELECT session_id, driver_number, lap_duration, compound, tyre_age FROM ({FCT_FASTEST_LAP})
    QUALIFY row_number() OVER (PARTITION BY session_id, driver_number ORDER BY compound, tyre_age) = 1),
cursors AS (
    SELECT request_id, kind, session_key AS session_id, o.progress AS cursor_progress
    FROM viewer_requests LEFT JOIN traces o
      ON kind = 'point' AND o.session_id = session_key AND o.driver_number = 81 AND o.sample_idx = point_index)
SELECT request_id, kind, session_id, driver_number, sample_idx, cursor_progress, progress, sector, x, y,
       speed, throttle, gear, brake, lap_duration, compound, tyre_age
FROM cursors JOIN traces USING (session_id) JOIN headlines USING (session_id, driver_number)
WHERE kind = 'lap' OR progress - cursor_progress IS NOT NULL
QUALIFY kind = 'lap' OR row_number() OVER (
    PARTITION BY request_id, driver_number ORDER BY abs(progress - cursor_progress), sample_idx) = 1"""

COMPARISON_READINESS = f"""
SELECT session_id, driver_number,
       CASE WHEN distance > 0 THEN 'ready' WHEN distance = 0 THEN 'no_distance'
            WHEN time_start <= time_end THEN 'no_samples' WHEN timing.session_id IS NOT NULL THEN 'no_lap_window'
            WHEN lap_count > 0 THEN 'not_in_mart' ELSE 'no_laps' END AS state
FROM (SELECT DISTINCT session_id, unnest([81, 4])::BIGINT AS driver_number FROM ({SESSION_LIST}))
NATURAL LEFT JOIN (SELECT session_key AS session_id, driver_number, count(*) AS lap_count FROM laps GROUP BY ALL)
NATURAL LEFT JOIN ({FASTEST_LAP_WINDOW}) timing
NATURAL LEFT JOIN (SELECT session_id, driver_number, max(cum_dist) AS distance FROM ({TIMED_TRACES}) GROUP BY ALL)
WHERE session_id IS NOT NULL"""
