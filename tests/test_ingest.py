"""Ingestion tests. All responses are synthetic, and the malformed ones are intentional."""

import io
import json
from datetime import datetime, timedelta
from pathlib import Path
from urllib.error import HTTPError
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from kerbline.ingest import fetching, queries, runs
from kerbline.ingest.fetching import run_weekly
from kerbline.ingest.inventory import audit
from kerbline.ingest.landing import LandingStore, write_numbered_parts
from kerbline.ingest.raw_load import load_raw_tables
from kerbline.ingest.runs import ingest
from kerbline.ingest.settings import IngestSettings
from kerbline.ingest.store_files import StoreFiles
from kerbline.ingest.takeover import take_over_store
from kerbline.sources.service import HttpService, RecordedService
from kerbline.sources.tables import TableFolder
from tests.building import (
    START_TIME,
    timestamp_at,
    control,
    driver,
    lap,
    responses,
    collect_sorted_rows,
    session,
)

SUNDAY = datetime(2025, 3, 9, 20)
MONDAY = SUNDAY + timedelta(days=1)
TUESDAY = SUNDAY + timedelta(days=2)

LAPS_ONLY = IngestSettings(
    dimension_endpoints=(), fact_endpoints=("laps",), max_rows_per_file=3
)
CAR_81_LAPS_PARTITION = (
    "endpoint=laps/year=2025/ingestion_week=2025-W11/session_key=5/driver_number=81/"
)


def listing(run_dt, kind="Qualifying"):
    return run_dt, "sessions", None, None, [session(5, kind)]


def make_laps_response(run_dt, driver_number, lap_count):
    return (
        run_dt,
        "laps",
        5,
        driver_number,
        [lap(5, driver_number, number, 90.0) for number in range(lap_count)],
    )


def count_rows_per_file(directory) -> dict[Path, int]:
    return {
        path: pq.read_metadata(path).num_rows
        for path in sorted(Path(directory).rglob("part-*.parquet"))
    }


@pytest.fixture
def store(spark, tmp_path):
    return LandingStore(spark, str(tmp_path / "landing"))


@pytest.fixture
def recorded(spark, tables):
    return lambda *response_specs: TableFolder(
        spark, tables(api_responses=responses(*response_specs))
    ).read("api_responses")


def test_fetch_outcomes_report_first_matching_failure_reason(spark, tables):
    bodies = [("[1, 2]",), ("[]",), ("[1]", 500), (None, None), ('{"a": 1}',)]
    response_rows = responses(
        *((MONDAY, "laps", 5, 81, *body) for body in bodies),
        (MONDAY, "drivers", 5, None, "[{"),
    )
    outcomes_df = queries.fetch_outcomes(
        spark, tables(api_responses=response_rows)
    ).drop("endpoint")
    assert collect_sorted_rows(outcomes_df) == [
        (0, "ok", None, 2, False),
        (1, "empty", None, 0, False),
        (2, "error", "http_error", None, False),
        (3, "error", "no_answer", None, False),
        (4, "error", "not_a_list", None, False),
        (5, "error", "not_a_list", None, True),
    ]


def test_unparseable_field_does_not_affect_other_fields_or_records(spark, tables):
    records = [
        {"lap_number": "two", "lap_duration": 80, "date_start": "yesterday"},
        {
            "flags": [{"lap_number": 9}],
            "lap_number": {"deep": [1]},
            "lap_duration": 81.5,
        },
        7,
        [{"lap_number": 8}],
        '{"lap_number": 8}',
        None,
        {
            "date_start": "2025-03-09T04:30:00+02:00",
            "lap_number": 3,
            "lap_duration": "NaN",
        },
    ]
    parsed_df = queries.json_records(
        spark, tables(api_responses=responses((MONDAY, "laps", 5, 81, records)))
    )
    assert collect_sorted_rows(
        parsed_df, "record_index", "lap_number", "lap_duration", "date_start"
    ) == [
        (0, None, 80.0, None),
        (1, None, 81.5, None),
        *((index, None, None, None) for index in range(2, 6)),
        (6, 3, None, START_TIME),
    ]


def test_recent_sessions_have_valid_key_and_fall_within_lookback_window(spark, tables):
    week_ago = MONDAY - timedelta(days=7)
    one_microsecond = timedelta(microseconds=1)
    sessions = [
        session(1, date_start=week_ago, date_end=MONDAY),
        session(1, "Race"),
        session(2, date_start=week_ago - one_microsecond),
        session(3, date_end=MONDAY + one_microsecond),
        session(4, date_end=None),
        *map(session, ["05", "6a", 7.5, None]),
    ]
    recent_df = queries.recent_sessions(
        spark,
        tables(api_responses=responses((MONDAY, "sessions", None, None, sessions))),
    )
    assert collect_sorted_rows(recent_df, "session_key", "session_name") == [
        (1, "Qualifying"),
        (5, "Qualifying"),
    ]


def test_session_in_progress_at_run_time_is_reported_as_missed(spark, tables):
    def make_session(key, day_offset, duration_hours):
        start = MONDAY + timedelta(days=day_offset, hours=-1)
        return session(
            key,
            date_start=start,
            date_end=duration_hours and start + timedelta(hours=duration_hours),
        )

    run_times = [MONDAY + timedelta(weeks=week) for week in range(3)]
    sessions = [
        make_session(1, -1, 1),
        make_session(2, 0, 2),
        make_session(3, 10, 1),
        make_session(4, 14, 2),
        make_session(5, 1, None),
    ]
    response_rows = responses(
        *((run_dt, "sessions", None, None, sessions) for run_dt in run_times),
        (run_times[2], "drivers", 3, None, ""),
    )
    assert collect_sorted_rows(
        queries.session_coverage(spark, tables(api_responses=response_rows))
    ) == [
        (1, "covered", MONDAY),
        (2, "missed", None),
        (3, "run_failed", None),
        (4, "not_ended", None),
        (5, "no_times", None),
    ]


def test_schema_drift_reports_added_dropped_and_retyped_fields(spark, tables):
    base_record = {
        "session_key": 5,
        "meeting_key": None,
        "driver_number": 81,
        "date": START_TIME,
        "x": 1,
        "y": 2,
    }
    records = [
        base_record | {"z": 3},
        base_record,
        base_record | {"z": "high", "heading": [90]},
        base_record | {"z": 1.5},
    ]
    drift_df = queries.schema_drift(
        spark, tables(api_responses=responses((MONDAY, "location", 5, 81, records)))
    )
    expected = [("heading", "unknown", 1), ("z", "missing", 1), ("z", "unreadable", 2)]
    assert collect_sorted_rows(drift_df, "field", "finding", "record_count") == expected


def test_settings_reject_unknown_dimension_endpoint():
    with pytest.raises(ValueError, match="weather"):
        IngestSettings(dimension_endpoints=("sessions", "weather"))


def test_ingest_respects_max_rows_per_file_and_is_idempotent(store, recorded):
    responses_df = recorded(
        listing(MONDAY),
        make_laps_response(MONDAY, 81, 7),
        make_laps_response(MONDAY, 81, 2),
    )
    ingest(responses_df, store, LAPS_ONLY)
    rows_per_file = count_rows_per_file(f"{store.root}/{CAR_81_LAPS_PARTITION}")
    expected_rows_per_file = {
        "part-00000.parquet": 3,
        "part-00001.parquet": 3,
        "part-00002.parquet": 1,
    }
    assert {
        path.name: row_count for path, row_count in rows_per_file.items()
    } == expected_rows_per_file
    assert sum(
        (
            pq.ParquetFile(path).read()["lap_number"].to_pylist()
            for path in rows_per_file
        ),
        [],
    ) == [*range(7)]
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in rows_per_file
    } == {"SNAPPY"}

    assert ingest(responses_df, store, LAPS_ONLY).landed.isEmpty()
    assert count_rows_per_file(f"{store.root}/endpoint=laps") == rows_per_file
    assert collect_sorted_rows(
        store.manifest(), "prefix", "part_count", "record_count"
    ) == [(CAR_81_LAPS_PARTITION, 3, 7)]

    marker = json.loads(Path(store.root, CAR_81_LAPS_PARTITION, "_SUCCESS").read_text())
    expected_counts = {"part_count": 3, "record_count": 7}
    assert marker == {
        "status": "complete",
        **expected_counts,
        "completed_at": "2025-03-10T20:00:00+00:00",
    }


def test_failed_dimension_request_fails_only_its_own_run(store, recorded):
    failed_run_responses = [
        listing(MONDAY),
        (MONDAY, "drivers", 5, None, None, 503),
        make_laps_response(MONDAY, 81, 1),
    ]
    report = ingest(
        recorded(
            *failed_run_responses, listing(TUESDAY), make_laps_response(TUESDAY, 81, 2)
        ),
        store,
    )
    assert report.failed_runs == [MONDAY]
    manifest_rows = collect_sorted_rows(
        store.manifest(), "endpoint", "record_count", "completed_at"
    )
    assert manifest_rows == [("laps", 2, TUESDAY), ("sessions", 1, TUESDAY)]


def test_backfill_matches_sequential_runs(spark, store, recorded, tmp_path):
    responses_df = recorded(
        *map(listing, (SUNDAY, MONDAY, TUESDAY)),
        make_laps_response(SUNDAY, 81, 1),
        make_laps_response(SUNDAY, 1, 0),
        make_laps_response(MONDAY, 81, 2),
        (*make_laps_response(MONDAY, 1, 3), 500),
        make_laps_response(TUESDAY, 81, 4),
        make_laps_response(TUESDAY, 1, 5),
    )
    _, monday_report, _ = (
        ingest(responses_df, store, LAPS_ONLY, run_dt)
        for run_dt in (SUNDAY, MONDAY, TUESDAY)
    )
    assert collect_sorted_rows(
        monday_report.failed_calls, "driver_number", "reason"
    ) == [(1, "http_error")]
    assert collect_sorted_rows(monday_report.pending, "driver_number") == [(1,)]

    backfill_store = LandingStore(spark, str(tmp_path / "caught-up"))
    ingest(responses_df, backfill_store, LAPS_ONLY)
    expected = [
        ("2025-W10", 81, SUNDAY, 1),
        ("2025-W11", 1, TUESDAY, 5),
        ("2025-W11", 81, MONDAY, 2),
    ]
    for landing_store in (store, backfill_store):
        partitions = landing_store.read(["laps"])["laps"].groupBy(
            "ingestion_week", "driver_number", "completed_at"
        )
        assert collect_sorted_rows(partitions.count()) == expected


def test_uncommitted_partition_is_hidden_until_retry_replaces_it(
    store, recorded, monkeypatch
):
    original_put = StoreFiles.put

    def fail_on_success_marker(files, key, content):
        if key.endswith("_SUCCESS"):
            raise InterruptedError
        original_put(files, key, content)

    ingest(
        recorded(listing(MONDAY), make_laps_response(MONDAY, 1, 1)), store, LAPS_ONLY
    )
    with monkeypatch.context() as patch, pytest.raises(
        PythonException, match="InterruptedError"
    ):
        patch.setattr(StoreFiles, "put", fail_on_success_marker)
        ingest(
            recorded(listing(MONDAY), make_laps_response(MONDAY, 81, 7)),
            store,
            LAPS_ONLY,
        )
    assert len(count_rows_per_file(f"{store.root}/{CAR_81_LAPS_PARTITION}")) == 3
    assert collect_sorted_rows(store.read(["laps"])["laps"], "driver_number") == [(1,)]

    ingest(
        recorded(listing(TUESDAY), make_laps_response(TUESDAY, 81, 2)), store, LAPS_ONLY
    )
    assert list(
        count_rows_per_file(f"{store.root}/{CAR_81_LAPS_PARTITION}").values()
    ) == [2]
    assert (
        len(list(Path(store.root, "_set_aside", CAR_81_LAPS_PARTITION).iterdir())) == 2
    )
    assert collect_sorted_rows(
        store.manifest(), "driver_number", "part_count", "record_count"
    ) == [(1, 1, 1), (81, 1, 2)]
    assert collect_sorted_rows(audit(store.objects()), "state") == [("complete",)] * 2


def test_truncated_file_from_external_writer_is_ignored(
    store, recorded, nothing_is_small
):
    truncated_file = Path(store.root, CAR_81_LAPS_PARTITION, "part-00000.parquet")
    truncated_file.parent.mkdir(parents=True)
    truncated_file.write_text("PAR1 and nothing more")
    ingest(
        recorded(listing(MONDAY), make_laps_response(MONDAY, 1, 2)), store, LAPS_ONLY
    )
    assert collect_sorted_rows(
        store.read(["laps"])["laps"], "driver_number", "lap_number"
    ) == [(1, 0), (1, 1)]
    assert collect_sorted_rows(audit(store.objects()), "state") == [
        ("complete",),
        ("unfinished",),
    ]


def test_externally_committed_partition_is_unmodified_and_loaded_once(
    spark, store, tables, tmp_path
):
    partition_dir = Path(store.root, CAR_81_LAPS_PARTITION)
    partition_dir.mkdir(parents=True)
    string_date_part = {
        "lap_number": [1.0, None, 2.5],
        "date_start": ["2025-03-09T04:30:00+02:00", "soon", None],
    }
    timestamp_part = {
        "lap_number": [4],
        "date_start": [timestamp_at(60)],
        "lap_duration": [90],
        "st_speed": ["fast"],
        "new": [1],
    }
    for part_number, columns in enumerate((string_date_part, timestamp_part)):
        pq.write_table(
            pa.table(columns), partition_dir / f"part-0000{part_number}.parquet"
        )
    (partition_dir / "_SUCCESS").write_text(
        '{"part_count": 2, "record_count": 4, "completed_at": "2025-03-09T20:00:00Z"}'
    )
    original_contents = {path: path.read_bytes() for path in partition_dir.iterdir()}

    response_rows = responses(
        listing(MONDAY),
        make_laps_response(MONDAY, 81, 1),
        make_laps_response(MONDAY, 1, 1),
    )
    input_dir = tables(
        api_responses=response_rows,
        landing_objects=[{"object_key": f"{CAR_81_LAPS_PARTITION}_SUCCESS"}],
    )
    restart_df = queries.ingest_restart(spark, input_dir, store.root, LAPS_ONLY)
    assert collect_sorted_rows(restart_df, "action", "record_count") == [
        ("skipped", None),
        ("written", 1),
    ]
    queries.incremental_ingest(spark, input_dir, store.root, LAPS_ONLY)
    raw_tables = TableFolder(spark, str(tmp_path / "raw"))
    load_raw_tables(store, raw_tables)
    partitions_df = take_over_store(
        store,
        TableFolder(spark, input_dir).read("api_responses"),
        raw_tables,
        LAPS_ONLY,
    )

    assert {
        path: path.read_bytes() for path in partition_dir.iterdir()
    } == original_contents
    assert collect_sorted_rows(
        partitions_df, "state", "completed_at", "loaded_rows"
    ) == [("adopted", SUNDAY, 4), ("adopted", MONDAY, 1)]
    external_laps_df = raw_tables.read("laps").filter("driver_number = 81")
    assert collect_sorted_rows(
        external_laps_df, "lap_number", "date_start", "lap_duration", "st_speed"
    ) == [
        (1, START_TIME, None, None),
        (4, timestamp_at(60), 90.0, None),
        *[(None, None, None, None)] * 2,
    ]


def test_rerun_parses_only_pending_fact_partitions_and_still_reports_failures(
    store, recorded, monkeypatch
):
    failed_responses = (MONDAY, "laps", 5, 1, "[{"), (MONDAY, "laps", 5, 81, "", 500)
    responses_df = recorded(
        listing(MONDAY), make_laps_response(MONDAY, 81, 2), *failed_responses
    )
    ingest(responses_df, store, LAPS_ONLY)
    captured_dfs = []
    original_validated = runs.validated
    monkeypatch.setattr(
        runs,
        "validated",
        lambda *args: captured_dfs.append(original_validated(*args))
        or captured_dfs[-1],
    )
    report = ingest(responses_df, store, LAPS_ONLY)
    assert [
        collect_sorted_rows(df, "endpoint", "driver_number") for df in captured_dfs
    ] == [[("sessions", None)], [("laps", 1)]]
    assert collect_sorted_rows(report.failed_calls, "driver_number", "reason") == [
        (1, "not_a_list"),
        (81, "http_error"),
    ]


def test_string_columns_accept_only_json_strings(spark, tables):
    driver_record = driver(5, 81, {"first": "A"}, team_name=[1, 2], name_acronym='"{}')
    input_dir = tables(
        api_responses=responses(
            listing(MONDAY),
            (MONDAY, "drivers", 5, None, [driver_record, driver(5, 4, 7)]),
        )
    )
    assert collect_sorted_rows(queries.ingest_dimensions(spark, input_dir)) == [
        (
            2025,
            "2025-W11",
            5,
            2025,
            "Qualifying",
            START_TIME,
            4,
            None,
            "ADA",
            "Kerb Racing",
        ),
        (2025, "2025-W11", 5, 2025, "Qualifying", START_TIME, 81, None, '"{}', None),
    ]
    drift_df = queries.schema_drift(spark, input_dir).filter("finding = 'unreadable'")
    assert collect_sorted_rows(drift_df, "field", "record_count") == [
        ("full_name", 2),
        ("team_name", 1),
    ]


def test_partitions_use_run_calendar_year_and_iso_week_and_are_pending_without_success_marker(
    spark, tables
):
    run_dt = datetime(2024, 12, 30, 6)
    session_path = "year=2024/ingestion_week=2025-W01/session_key=5/"
    committed_prefix, partial_prefix = (
        f"endpoint=laps/{session_path}driver_number={car}/" for car in (1, 81)
    )
    unwritten_prefix = f"endpoint=sessions/{session_path}"
    object_keys = [
        f"{committed_prefix}_SUCCESS",
        f"{partial_prefix}part-00000.parquet",
        f"{partial_prefix}part-00001.parquet.tmp",
        f"{partial_prefix}x/_SUCCESS",
    ]
    input_dir = tables(
        api_responses=responses(
            (
                run_dt,
                "sessions",
                None,
                None,
                [session(5, date_start=run_dt, date_end=run_dt)] * 2,
            )
        ),
        landing_objects=[{"object_key": key} for key in object_keys],
    )
    settings = IngestSettings(
        dimension_endpoints=("sessions",), fact_endpoints=("laps",)
    )
    worklist = collect_sorted_rows(
        queries.ingest_worklist(spark, input_dir, settings), "prefix", "driver_number"
    )
    assert worklist == [
        (committed_prefix, 1),
        (partial_prefix, 81),
        (unwritten_prefix, None),
    ]
    pending_df = queries.pending_partitions(spark, input_dir, settings)
    assert collect_sorted_rows(pending_df, "prefix", "leftover_files") == [
        (partial_prefix, 1),
        (unwritten_prefix, 0),
    ]
    assert collect_sorted_rows(
        queries.ingest_restart(spark, input_dir, settings=settings)
    ) == [
        (committed_prefix, "skipped", None, None, None),
        (partial_prefix, "pending", None, None, None),
        (unwritten_prefix, "written", 1, 1, run_dt),
    ]


def test_raw_load_is_idempotent_on_rerun_and_after_interruption(
    spark, store, recorded, tmp_path, monkeypatch
):
    raw_tables = TableFolder(spark, str(tmp_path / "raw"))
    ingest(
        recorded(listing(MONDAY), make_laps_response(MONDAY, 81, 2)), store, LAPS_ONLY
    )
    with monkeypatch.context() as patch:
        patch.setattr(TableFolder, "append", lambda *_: None)
        load_raw_tables(store, raw_tables)
    ingest(
        recorded(listing(TUESDAY), make_laps_response(TUESDAY, 1, 1)), store, LAPS_ONLY
    )
    for _ in range(2):
        load_raw_tables(store, raw_tables)
        assert collect_sorted_rows(
            raw_tables.read("laps"), "driver_number", "time_loaded"
        ) == [(1, TUESDAY), (81, MONDAY), (81, MONDAY)]


def test_load_results_routes_by_session_and_parses_scalar_or_array_duration(
    spark, tables
):
    results = [
        {"position": 1, "duration": 80.5},
        {"position": 2, "duration": [81.5, "none", 79, 78]},
    ]
    session_responses = [listing(SUNDAY, "practice 3"), listing(MONDAY)]
    response_rows = responses(
        *session_responses,
        *((run_dt, "session_result", 5, 81, results) for run_dt in (SUNDAY, MONDAY)),
    )
    loaded_df = queries.load_results(spark, tables(api_responses=response_rows))
    assert collect_sorted_rows(
        loaded_df,
        "raw_table",
        "position",
        "duration",
        "duration_q1",
        "duration_q2",
        "duration_q3",
    ) == [
        ("fp3_result", 1, 80.5, None, None, None),
        ("fp3_result", 2, None, None, None, None),
        ("session_result", 1, None, None, None, None),
        ("session_result", 2, None, 81.5, None, 79.0),
    ]


def test_writing_numbered_parts_preserves_record_order_and_is_idempotent(
    spark, tables, tmp_path
):
    samples = [control(5, 81, second) for second in (9, 8, 7, 1, None)]
    input_dir = tables(api_responses=responses((MONDAY, "car_data", 5, 81, samples)))
    for _ in range(2):
        parts_df = queries.bounded_parts(
            spark, input_dir, str(tmp_path), IngestSettings(max_rows_per_file=2)
        )
        assert collect_sorted_rows(parts_df) == [
            (0, 0, 2, timestamp_at(8), timestamp_at(9)),
            (0, 1, 2, timestamp_at(1), timestamp_at(7)),
            (0, 2, 1, None, None),
        ]
        assert list(count_rows_per_file(tmp_path).values()) == [2, 2, 1]


def test_numbered_parts_are_discovered_on_executors_and_readable_as_partitioned_table(
    spark, recorded, tmp_path
):
    samples = [control(5, 81, second) for second in (9, 8, 7)]
    responses_df = recorded(
        *((run_dt, "car_data", 5, 81, samples) for run_dt in (MONDAY, TUESDAY))
    )
    output_tables = TableFolder(spark, str(tmp_path))
    first_write_df = write_numbered_parts(
        responses_df.filter("response_id = 0"), "car_data", output_tables, 2
    )
    assert not [path for path in first_write_df.inputFiles() if "part_number=" in path]
    assert collect_sorted_rows(
        first_write_df, "part_number", "record_index", "date"
    ) == [(0, 0, timestamp_at(9)), (0, 1, timestamp_at(8)), (1, 2, timestamp_at(7))]

    combined_df = write_numbered_parts(
        responses_df.filter("response_id = 1"), "car_data", output_tables, 2
    )
    assert collect_sorted_rows(combined_df) == collect_sorted_rows(
        output_tables.read("car_data")
    )
    assert list(count_rows_per_file(tmp_path).values()) == [2, 1, 2, 1]
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in count_rows_per_file(tmp_path)
    } == {"SNAPPY"}


def test_rewriting_with_larger_parts_does_not_duplicate_rows(spark, recorded, tmp_path):
    responses_df = recorded(
        (MONDAY, "car_data", 5, 81, [control(5, 81, second) for second in range(3)])
    )
    output_tables = TableFolder(spark, str(tmp_path))
    write_numbered_parts(responses_df, "car_data", output_tables, 1)
    for df in (
        write_numbered_parts(responses_df, "car_data", output_tables, 2),
        output_tables.read("car_data"),
    ):
        assert collect_sorted_rows(df, "part_number", "record_index") == [
            (0, 0),
            (0, 1),
            (1, 2),
        ]


def test_audit_classifies_all_four_partition_states(spark, tables):
    marker_bodies = {
        "complete": '{"part_count": 1, "record_count": 4}',
        "mismatch": '{"part_count": 1, "record_count": 5}',
        "bad_marker": '{"part_count": 1, "record_count": 4',
    }
    objects = [
        {"object_key": f"{state}/_SUCCESS", "body": body}
        for state, body in marker_bodies.items()
    ]
    objects += [
        {"object_key": f"{state}/part-00000.parquet", "row_count": 4}
        for state in (*marker_bodies, "unfinished")
    ]
    objects += [
        {"object_key": key}
        for key in ("complete/part-00001.parquet.tmp", "stray/notes", "_SUCCESS")
    ]
    audit_df = queries.landing_audit(spark, tables(landing_objects=objects))
    assert collect_sorted_rows(audit_df, "prefix", "state") == [
        (f"{state}/", state) for state in sorted((*marker_bodies, "unfinished"))
    ]


def test_live_run_sends_each_request_once_and_tolerates_failures(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(fetching, "CALLS_PER_WAVE", 3)
    log_path = tmp_path / "calls.txt"
    response_bodies = {
        "sessions?date_start>=2025-03-03T20:00:00+00:00&date_end<=2025-03-10T20:00:00+00:00": [
            session(5)
        ],
        "drivers?session_key=5": [driver(5, 81)],
        "laps?session_key=5&driver_number=81": [lap(5, 81, 1, 90.0)],
    }

    # Stub the HTTP opener to avoid network access; the base URL is a placeholder.
    def fake_urlopen(url, timeout):
        relative_url = unquote(url.removeprefix("https://timing.invalid/"))
        with log_path.open("a") as log_file:
            log_file.write(f"{relative_url} within {timeout}\n")
        if relative_url not in response_bodies:
            raise (
                TimeoutError()
                if relative_url.startswith("laps")
                else HTTPError(url, 404, "Not Found", None, None)
            )
        response = io.BytesIO(
            json.dumps(
                response_bodies[relative_url], default=datetime.isoformat
            ).encode()
        )
        response.status = 200
        return response

    service = HttpService("https://timing.invalid/", opener=fake_urlopen)
    archive = TableFolder(spark, str(tmp_path))
    for _ in range(2):
        report = run_weekly(
            service,
            archive,
            store,
            IngestSettings(fact_endpoints=("laps", "stints")),
            MONDAY,
        )
        assert collect_sorted_rows(store.manifest(), "endpoint") == [
            ("drivers",),
            ("laps",),
            ("sessions",),
        ]
        assert collect_sorted_rows(report.failed_calls, "reason") == [
            ("http_error",),
            ("http_error",),
            ("no_answer",),
        ]
    logged_requests = log_path.read_text().splitlines()
    assert len(logged_requests) == len(set(logged_requests)) == 6
    assert all(line.endswith("within 60") for line in logged_requests)


def test_recorded_responses_are_read_once_across_request_batches(
    spark, tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(fetching, "CALLS_PER_WAVE", 1)
    drivers_response = MONDAY, "drivers", 5, None, [driver(5, 81)]
    response_rows = responses(
        listing(MONDAY),
        drivers_response,
        make_laps_response(MONDAY, 81, 2),
        make_laps_response(MONDAY, 81, 3),
    )
    input_dir = tables(api_responses=response_rows)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    responses_df = TableFolder(spark, input_dir).read("api_responses")
    service = RecordedService(
        responses_df.mapInArrow(count_rows_read, responses_df.schema)
    )
    settings = IngestSettings(fact_endpoints=("laps",))
    expected = [
        ("drivers", None, None, 1),
        ("laps", 1, "no answer was recorded", None),
        ("laps", 81, None, 2),
    ]

    def fetch():
        fetched_df = queries.fetch_responses(
            spark, input_dir, str(tmp_path), settings, service
        )
        return collect_sorted_rows(
            fetched_df, "endpoint", "driver_number", "error", "record_count"
        )

    assert fetch() == expected
    assert len(list(tmp_path.glob("api_responses.parquet/addition=*"))) == 4
    assert rows_read.value == len(response_rows)
    assert fetch() == expected
