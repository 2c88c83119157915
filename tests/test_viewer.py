import math

import pytest

from kerbline.plans.models import ModelCatalog
from kerbline.sources.tables import TableFolder
from kerbline.viewer import queries
from kerbline.viewer.lookups import LapViewer
from tests.building import (
    RELOAD_TIME,
    timestamp_at,
    control,
    lap,
    position,
    make_requests,
    collect_sorted_rows,
    session,
    stint,
    make_traced_lap_tables,
)

CAR = {"session_key": 101, "driver_number": 81}

# (telemetry time, speed, position time, x, y). The lap runs from 0 to 4 seconds.
SAMPLES = [
    (-1, 90, -1, -3, -4),
    (0, 100, 0, 0, 0),
    (1, 150, 1, 3, 4),
    (2, 200, 2, 6, 8),
    (2.5, 0, 2.5, 6, 8),
    (3, 120, 3, 6, 8),
    (3.5, 180, 3.6, 9, 12),
    (4, 250, 4, 12, 16),
    (5, 260, 5, 15, 20),
]
TRACE_METRIC_COLUMNS = ("sample_idx", "cum_dist", "progress", "sector")
EXPECTED_TRACE = [
    (0, 0, 0, 1),
    (1, 5, 0.25, 1),
    (2, 10, 0.5, 2),
    (3, 10, 0.5, 3),
    (4, 20, 1, 3),
]

SINGLE_LAP_TABLES = {
    "sessions": [session(101)],
    "laps": [lap(101, 81, 2, 4.0, sectors=(1.5, 1.25, 1.25))],
    "stint": [stint(101, 81, 1, 3, age=2), stint(101, 81, 1, 3, compound="HARD")],
    "car_telemetry": [control(101, 81, second, speed) for second, speed, *_ in SAMPLES],
    "car_location": [
        position(101, 81, *position_fields) for _, _, *position_fields in SAMPLES
    ],
}


def test_trace_contains_moving_matched_samples_within_inclusive_lap_bounds(
    spark, tables
):
    assert (
        collect_sorted_rows(
            queries.fastest_lap_trace(spark, tables(**SINGLE_LAP_TABLES)),
            *TRACE_METRIC_COLUMNS,
        )
        == EXPECTED_TRACE
    )


def test_zero_distance_lap_has_null_progress_and_null_coordinate_adds_no_distance(
    spark, tables
):
    paths = {
        (1, 4): [(5, 5, 100)],
        (1, 81): [(0, 0, 100), (None, 9, 100), (3, 0, 100), (3, 4, 100)],
    }
    trace_df = queries.fastest_lap_trace(spark, tables(**make_traced_lap_tables(paths)))
    assert collect_sorted_rows(trace_df, "driver_number", "cum_dist", "progress") == [
        (4, 0, None),
        *[(81, 0, 0)] * 3,
        (81, 4, 1),
    ]


def test_sector_boundary_between_samples_maps_to_later_sample(spark, tables):
    boundaries_df = queries.sector_boundaries(spark, tables(**SINGLE_LAP_TABLES))
    assert collect_sorted_rows(
        boundaries_df, "boundary", "boundary_time", "sample_idx"
    ) == [(1, timestamp_at(1.5), 2), (2, timestamp_at(2.75), 3)]


def test_comparison_requires_traces_for_both_drivers(spark, tables):
    path = [(0, 0, 100), (5, 0, 110)]
    data_dir = tables(
        **make_traced_lap_tables(
            dict.fromkeys([(1, 4), (1, 81), (1, 44), (2, 81), (2, 44)], path)
        )
    )
    comparison_df = queries.driver_comparison(spark, data_dir)
    assert collect_sorted_rows(
        comparison_df.groupBy("session_id", "driver_number").count()
    ) == [(1, 4, 8), (1, 81, 8)]


def test_progress_and_point_requests_return_earliest_nearest_sample(spark, tables):
    requests = make_requests(
        *(
            {"kind": "progress", "progress": progress} | CAR
            for progress in (0.375, 0.5, -2.0, 7.0, math.nan, None)
        ),
        *({"kind": "point", "point_index": index} | CAR for index in (3, 5, -1, None)),
    )
    data_dir = tables(**SINGLE_LAP_TABLES, viewer_requests=requests)
    by_progress_df = queries.nearest_progress(spark, data_dir)
    by_point_df = queries.position_at_point(spark, data_dir)
    assert collect_sorted_rows(by_progress_df, "request_id", "sample_idx") == [
        (0, 1),
        (1, 2),
        (2, 0),
        (3, 4),
    ]
    assert collect_sorted_rows(by_point_df, "request_id", "sample_idx") == [(6, 2)]


def test_invalid_time_windows_return_no_rows_without_failing(spark, tables):
    bounds = [
        ("2025-03-09T03:30:01+01:00", "2025-03-09 02:30:03"),
        ("2025-03-09T02:30:03Z", "2025-03-09T02:30:01Z"),
        ("soon", "2025-03-09T02:30:03Z"),
        (None, "2025-03-09T02:30:03Z"),
        ("2025-03-09T02:30:05Z", "9999-01-01T00:00:00Z"),
    ]
    requests = make_requests(
        *(
            {"kind": "window", "time_from": start, "time_to": end} | CAR
            for start, end in bounds
        )
    )
    telemetry_df = queries.telemetry_for_window(
        spark, tables(**SINGLE_LAP_TABLES, viewer_requests=requests)
    )
    assert collect_sorted_rows(telemetry_df, "request_id", "position", "speed") == [
        (0, 1, 150),
        (0, 2, 200),
        (0, 3, 120),
        (4, 1, 260),
    ]


def test_lap_summary_returns_one_row_per_request(spark, tables):
    requests = make_requests({"kind": "lap"} | CAR, {"kind": "lap", "session_key": 101})
    summary_df = queries.lap_summary(
        spark, tables(**SINGLE_LAP_TABLES, viewer_requests=requests)
    )
    assert collect_sorted_rows(summary_df) == [
        (0, True, "HARD", 1, "02:30:00.000", 4.0, 1.5, 1.25, 1.25),
        (1, False, *[None] * 7),
    ]


def test_readiness_reports_step_where_lap_is_dropped(spark, tables):
    rows_by_table = make_traced_lap_tables(
        {(1, 81): [(0, 0, 99), (5, 0, 99)], (1, 4): [(0, 0, 99)], (2, 81): []}
    )
    rows_by_table["sessions"] += [session(3), session(4, "Race")]
    rows_by_table["laps"] += [
        lap(2, 4, 2, None),
        lap(3, 81, 1, 80.0),
        lap(4, 81, 2, 80.0),
    ]
    rows_by_table["stint"] += [stint(2, 4, 1, 3), stint(3, 81, 1, 3)]
    assert collect_sorted_rows(
        queries.comparison_readiness(spark, tables(**rows_by_table))
    ) == [
        (1, 4, "no_distance"),
        (1, 81, "ready"),
        (2, 4, "no_lap_window"),
        (2, 81, "no_samples"),
        (3, 4, "no_laps"),
        (3, 81, "not_in_mart"),
    ]


def test_viewer_lookups_read_from_built_warehouse(spark, tables, tmp_path):
    warehouse = TableFolder(spark, str(tmp_path))
    ModelCatalog(spark, tables(**SINGLE_LAP_TABLES)).build(warehouse)
    viewer = LapViewer(warehouse)

    assert viewer.sessions(2025, "Qualifying").collect() == [(1, 101, "RING")]
    assert viewer.lap_window(101, 81) == (timestamp_at(0), timestamp_at(4))
    assert viewer.lap_metadata(101, 81).first().time_start == "2025-03-09 02:30:00.000"
    assert [
        row.speed
        for row in viewer.telemetry(101, 81, timestamp_at(2), timestamp_at(4)).collect()
    ] == [200, 120, 250]
    assert (
        viewer.trace(101, 81).select(*TRACE_METRIC_COLUMNS).collect() == EXPECTED_TRACE
    )
    with pytest.raises(LookupError, match="no fastest lap"):
        viewer.lap_window(101, 4)
    with pytest.raises(LookupError, match="without a telemetry mart"):
        viewer.trace(101, 44)


def test_session_label_uses_latest_load_even_if_name_is_null(spark, tables):
    session_rows = [
        *(session(1, circuit_short_name=name) for name in ("Alpha", "Straße ", None)),
        session(1, circuit_short_name="Zulu", time_loaded=None),
        session(2),
        session(2, circuit_short_name=None, time_loaded=RELOAD_TIME),
        session(None),
    ]
    assert collect_sorted_rows(
        queries.session_labels(spark, tables(sessions=session_rows))
    ) == [(1, "STRASSE "), (2, None)]


def test_track_outline_keeps_duplicate_points_and_matches_positions_with_wrong_session_key(
    spark, tables
):
    wrong_session_rows = [
        row | {"session_key": 999} for row in SINGLE_LAP_TABLES["car_location"]
    ]
    outline_df = queries.track_outline(
        spark, tables(**SINGLE_LAP_TABLES | {"car_location": wrong_session_rows})
    ).drop("session_id")
    assert collect_sorted_rows(outline_df) == [
        (0, 0, 0, 1),
        (1, 3, 4, 1),
        (2, 6, 8, 2),
        (3, 6, 8, 3),
        (4, 12, 16, 3),
    ]


def test_time_series_keeps_anomalous_readings_and_duplicate_timestamps(spark, tables):
    telemetry_rows = [
        control(101, 81, 1, 150, throttle=None, n_gear=47),
        control(101, 81, 1, 90),
    ]
    series_df = queries.metric_time_series(
        spark, tables(**SINGLE_LAP_TABLES | {"car_telemetry": telemetry_rows})
    )
    assert collect_sorted_rows(series_df.select("time").distinct()) == [
        (timestamp_at(1),)
    ]
    assert collect_sorted_rows(series_df, "sample_idx", "metric", "value") == [
        *[(0, "BRAKE", 0), (0, "GEAR", 5), (0, "SPEED", 90), (0, "THROTTLE", 100)],
        *[(1, "BRAKE", 0), (1, "GEAR", 47), (1, "SPEED", 150), (1, "THROTTLE", None)],
    ]


def test_comparisons_and_clicks_are_served_from_marts_only(spark, tables, tmp_path):
    uniform_path = [(0, 0, 100), (5, 0, 110), (10, 0, 120)]
    nonuniform_path = [(0, 0, 200), (2, 0, 210), (6, 0, 220), (8, 0, 230)]
    requests = make_requests(
        {"kind": "lap", "session_key": 1},
        *(
            {
                "kind": "point",
                "session_key": 1,
                "driver_number": 44,
                "point_index": index,
            }
            for index in (1, 3, None)
        ),
        *({"kind": "lap", "session_key": key} for key in (2, None)),
    )
    data_dir = tables(
        **make_traced_lap_tables(
            {(1, 81): uniform_path, (1, 4): nonuniform_path, (2, 81): uniform_path}
        ),
        viewer_requests=requests,
    )
    comparison_df = queries.serve_comparisons(spark, data_dir, str(tmp_path))
    assert collect_sorted_rows(
        comparison_df, "request_id", "driver_number", "cursor_progress", "speed"
    ) == [
        *((0, 4, None, speed) for speed in (200, 210, 220, 230)),
        *((0, 81, None, speed) for speed in (100, 110, 120)),
        *[(1, 4, 0.5, 210), (1, 81, 0.5, 110)],
    ]

    viewer = LapViewer(TableFolder(spark, str(tmp_path)))
    assert [row.speed for row in viewer.comparison(1).collect()] == [
        200,
        210,
        220,
        230,
        100,
        110,
        120,
    ]
    assert viewer.click(1, 2).select(
        "driver_number", "x", "lap_duration"
    ).collect() == [(4, 8, 4.0), (81, 10, 3.0)]
    outline_df = queries.track_outline(
        spark, "no raw tables", warehouse_dir=str(tmp_path), sessions=[2]
    )
    assert collect_sorted_rows(outline_df, "session_id", "x") == [
        (2, 0),
        (2, 5),
        (2, 10),
    ]
