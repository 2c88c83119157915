import pyarrow.parquet as pq
import pytest

from kerbline.plans import queries
from kerbline.plans.laps import build_fastest_lap_mart
from kerbline.plans.models import ModelCatalog
from kerbline.sources.tables import TableFolder
from tests.building import (
    RELOAD_TIME,
    timestamp_at,
    control,
    driver,
    lap,
    position,
    collect_sorted_rows,
    session,
    stint,
)

FASTEST_LAP_COLUMNS = ("session_id", "driver_number", "lap_number", "tyre_age")


@pytest.fixture
def weekend():
    return {
        "sessions": [
            session(101),
            session(102, "Practice"),
            session(103, "Race"),
            session(104, "Sprint Shootout"),
        ],
        "laps": [
            *(
                lap(101, 81, number, time, start=50)
                for number, time in [(1, None), (2, 4.0), (3, 5.0)]
            ),
            *(lap(101, 4, number, time) for number, time in [(1, 3.9), (2, 4.2)]),
            *(lap(102, 81, number, 6.0, start=10) for number in (3, 2)),
            *(lap(key, 81, 2, 3.0) for key in (103, 104, None)),
        ],
        "stint": [
            stint(101, 81, 1, 3, age=2),
            stint(101, 4, 1, 3),
            stint(102, 81, 1, 4, age=5),
            *(stint(key, 81, 1, 3) for key in (103, 104, None)),
        ],
    }


def test_staging_uppercases_without_trimming_or_dropping_rows(spark, tables):
    input_dir = tables(
        sessions=[
            session(1, location="Großhain "),
            session(1, location=None),
            session(None),
        ]
    )
    queries.stg_sessions(spark, input_dir)
    assert collect_sorted_rows(spark.table("stg_sessions"), "session_id", "city") == [
        (1, "GROSSHAIN "),
        (1, None),
        (None, "TOWN"),
    ]


def test_fastest_lap_mart_is_sorted_by_time_and_excludes_stint_boundary_laps(
    spark, tables, weekend
):
    mart_df = queries.fct_fastest_lap(spark, tables(**weekend))
    assert mart_df.select(*FASTEST_LAP_COLUMNS).collect() == [
        (102, 81, 2, 6),
        (101, 81, 2, 3),
    ]


def test_inclusive_bounds_keep_first_lap_of_stint(spark, tables, weekend):
    models = ModelCatalog(spark, tables(**weekend))
    mart_df = build_fastest_lap_mart(
        models["stg_laps"], models["stg_sessions"], models["stg_stints"], inclusive=True
    )
    assert collect_sorted_rows(mart_df, *FASTEST_LAP_COLUMNS) == [
        (101, 4, 1, 0),
        (101, 81, 2, 3),
        (102, 81, 2, 6),
    ]


def test_reloaded_stint_is_deduplicated_only_in_corrected_mart(spark, tables, weekend):
    weekend["stint"].append(stint(101, 81, 1, 3, age=7, time_loaded=RELOAD_TIME))
    input_dir = tables(**weekend)
    mart_df = queries.fct_fastest_lap(spark, input_dir)
    corrected_df = queries.fastest_lap_corrected(spark, input_dir)
    assert collect_sorted_rows(mart_df, *FASTEST_LAP_COLUMNS) == [
        (101, 81, 2, 3),
        (101, 81, 2, 8),
        (102, 81, 2, 6),
    ]
    assert collect_sorted_rows(corrected_df, *FASTEST_LAP_COLUMNS) == [
        (101, 4, 1, 0),
        (101, 81, 2, 8),
        (102, 81, 2, 6),
    ]


def test_feeds_join_on_driver_number_and_exact_timestamp_across_sessions(spark, tables):
    input_dir = tables(
        car_telemetry=[
            control(1, 4, 0),
            control(1, 4, 1, speed=0),
            control(1, 4, 2),
            control(1, 4, None),
        ],
        car_location=[
            position(2, 4, 0, 10, 0),
            position(1, 81, 0, 20, 0),
            position(1, 4, 1, 30, 0),
            position(1, 4, 2.1, 40, 0),
            position(1, 4, None, 50, 0),
        ],
    )
    assert collect_sorted_rows(
        queries.fct_telemetry(spark, input_dir), "session_id", "time", "x"
    ) == [(1, timestamp_at(0), 10)]
    assert collect_sorted_rows(
        queries.align_feeds_nearest(spark, input_dir), "time", "x"
    ) == [(timestamp_at(0), None), (timestamp_at(2), 40)]


def test_feed_alignment_excludes_superseded_and_incomplete_samples(spark, tables):
    car_keys = [(1, 4), (1, None), (None, 4)]
    telemetry = [
        control(*car_key, second) for car_key in car_keys for second in (0, 1, 2, None)
    ]
    positions = [
        position(*car_key, second, 10, 0)
        for car_key in car_keys
        for second in (0, 0.5, 1, None)
    ]
    input_dir = tables(
        car_telemetry=[
            *telemetry * 2,
            control(1, 4, 2, speed=0, time_loaded=RELOAD_TIME),
        ],
        car_location=[
            *positions * 2,
            position(1, 4, 1, None, 0, time_loaded=RELOAD_TIME),
        ],
    )
    aligned_df = queries.align_feeds_nearest(spark, input_dir)
    assert collect_sorted_rows(aligned_df) == [
        (1, 4, timestamp_at(0), 200, timestamp_at(0), 10, 0),
        (1, 4, timestamp_at(1), 200, timestamp_at(0.5), 10, 0),
    ]


def test_rebuild_overwrites_marts_and_preserves_other_files(
    spark, tables, weekend, tmp_path
):
    (tmp_path / "notes.txt").write_text("kept")
    queries.build_models(spark, tables(**weekend), str(tmp_path))
    counts_df = queries.build_models(
        spark, tables(sessions=[session(7)]), str(tmp_path)
    )
    assert collect_sorted_rows(counts_df) == [
        ("dim_sessions", 7, 1),
        ("stg_sessions", 7, 1),
    ]
    assert (tmp_path / "notes.txt").exists()


def test_telemetry_mart_files_are_clustered_by_session(
    spark, tables, tmp_path, nothing_is_small
):
    sample_keys = [
        (key, 81, 100 * second + key) for second in range(50) for key in range(32)
    ]
    feeds = {
        "car_telemetry": [control(*k) for k in sample_keys],
        "car_location": [position(*k, 1, 2) for k in sample_keys],
    }
    ModelCatalog(spark, tables(**feeds)).write_marts(
        TableFolder(spark, str(tmp_path)), ["fct_telemetry_81"]
    )
    sessions_per_file = [
        set(pq.read_table(path)["session_id"].to_pylist())
        for path in tmp_path.rglob("part-*.parquet")
    ]
    assert len(sessions_per_file) == 8
    assert {
        sum(key in sessions for sessions in sessions_per_file) for key in range(32)
    } <= {1, 2}


def test_rank_laps_breaks_ties_by_lap_number_and_sorts_nulls_last(spark, tables):
    lap_times = [(1, None), (2, 80.0), (3, 80.0), (4, 0.0), (None, 80.0)]
    input_dir = tables(
        sessions=[
            session(1, "practice "),
            session(2, "Race"),
            session(3),
            session(3, time_loaded=RELOAD_TIME),
        ],
        laps=[
            *(lap(1, 4, *entry) for entry in lap_times),
            lap(1, None, 9, 99.0),
            lap(2, 4, 7, 70.0),
            lap(3, 4, 7, 70.0),
        ],
    )
    assert collect_sorted_rows(
        queries.rank_laps(spark, input_dir).drop("time_start")
    ) == [
        (1, 4, 1, "PRACTICE ", 4, 0.0),
        (1, 4, 2, "PRACTICE ", 2, 80.0),
        (1, 4, 3, "PRACTICE ", 3, 80.0),
        (1, 4, 4, "PRACTICE ", None, 80.0),
        (1, 4, 5, "PRACTICE ", 1, None),
        (1, None, 1, "PRACTICE ", 9, 99.0),
        (3, 4, 1, "QUALIFYING", 7, 70.0),
        (3, 4, 2, "QUALIFYING", 7, 70.0),
    ]


def test_lap_tyre_state_joins_all_matching_stints_with_exclusive_bounds(spark, tables):
    stints = [
        stint(1, 4, 1, 4, age=-3),
        stint(1, 4, 2, 5, None, stint_number=2, compound="hard"),
        stint(1, 4, None, 9),
    ]
    input_dir = tables(
        laps=[lap(1, car, number, 80.0) for car in (4, None) for number in range(1, 7)],
        stint=stints,
    )
    tyre_states = collect_sorted_rows(
        queries.lap_tyre_state(spark, input_dir),
        "lap_number",
        "stint_number",
        "compound",
        "tyre_age",
    )
    assert tyre_states == [
        (2, 1, "SOFT", -2),
        (3, 1, "SOFT", -1),
        (3, 2, "hard", None),
        (4, 2, "hard", None),
    ]


def test_driver_history_versions_each_team_or_number_change_including_reverts(
    spark, tables
):
    starts = {
        1: timestamp_at(0),
        2: timestamp_at(10**6),
        3: timestamp_at(2 * 10**6),
        4: timestamp_at(2 * 10**6),
        5: timestamp_at(3 * 10**6),
        6: None,
    }
    assignments = [
        (1, 4, "Weiß"),
        (2, 4, " WEISS"),
        (3, 4, "Apex"),
        (4, 4, "Weiss"),
        (5, 1, "Weiss"),
        (6, 9, "Apex"),
    ]
    drivers = [driver(key, car, team_name=team) for key, car, team in assignments]
    drivers += [
        driver(2, 4, team_name="Old", time_loaded=None),
        driver(1, 7, " "),
        driver(2, 7, "Bo", team_name=None),
    ]
    input_dir = tables(
        sessions=[session(key, date_start=start) for key, start in starts.items()],
        drivers=drivers,
    )
    assert collect_sorted_rows(queries.dim_driver_history(spark, input_dir)) == [
        ("ADA APEX", 1, "WEISS", 4, starts[1], starts[3], False, 2),
        ("ADA APEX", 2, "APEX", 4, starts[3], starts[3], False, 1),
        ("ADA APEX", 3, "WEISS", 4, starts[3], starts[5], False, 1),
        ("ADA APEX", 4, "WEISS", 1, starts[5], None, True, 1),
    ]
