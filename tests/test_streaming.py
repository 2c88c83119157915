"""Test that streaming results are independent of micro-batch boundaries and restarts."""

import os
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from kerbline.catalog import discover_queries
from kerbline.ingest.landing import LandingStore
from kerbline.streaming import landing, queries
from kerbline.streaming.controls import TrackRuns
from kerbline.streaming.history import build_range_filter
from tests.building import (
    LOAD_TIME,
    RELOAD_TIME,
    timestamp_at,
    control,
    lap,
    position,
    responses,
    collect_sorted_rows,
    session,
)
from tests.comparing import assert_matches_sql, get_reference_sql

STREAMING_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if query.__module__ == queries.__name__
}
SOURCE_TABLES = ("laps", "car_telemetry", "car_location", "api_responses")


def write_source_file(arrow_table, source_dir: Path, table_name: str) -> Path:
    """Append a Parquet file to a streaming source table."""
    table_dir = source_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(arrow_table, path)
    return path


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_out_of_order_late_and_replayed_input_matches_batch_result(
    spark, small_data_dir, tmp_path, name
):
    source_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    write_source_file(
        pq.read_table(f"{small_data_dir}/sessions.parquet"), source_dir, "sessions"
    )
    for batch_index in (0, 1):
        for seed, table_name in enumerate(SOURCE_TABLES):
            arrow_table = pq.read_table(f"{small_data_dir}/{table_name}.parquet")
            path = write_source_file(
                arrow_table.take(
                    np.random.default_rng(seed).permutation(len(arrow_table))[
                        batch_index::2
                    ]
                ),
                source_dir,
                table_name,
            )
            if batch_index:
                os.utime(path, (10**9, 10**9))
        STREAMING_QUERIES[name](spark, str(source_dir), str(output_dir))

    # Delete the last batch's commit to simulate the job stopping just after writing that batch.
    (commit_file,) = output_dir.glob("progress/*/commits/1")
    for path in commit_file.parent.glob("*1*"):
        path.unlink()
    assert_matches_sql(
        STREAMING_QUERIES[name](spark, str(source_dir), str(output_dir)),
        get_reference_sql(STREAMING_QUERIES[name]),
        small_data_dir,
    )
    assert commit_file.exists()


def test_late_sample_merges_two_track_runs(spark, tables, tmp_path):
    job = TrackRuns(
        spark, str(tmp_path / "inbox"), str(tmp_path / "output"), max_files_per_batch=1
    )

    def write_samples(*seconds):
        data_dir = tables(car_telemetry=[control(1, 4, second) for second in seconds])
        write_source_file(
            pq.read_table(f"{data_dir}/car_telemetry.parquet"),
            tmp_path / "inbox",
            "car_telemetry",
        )

    write_samples()
    write_samples(0, 120, 181)
    assert job.catch_up().count() == 3
    write_samples(60)
    runs = collect_sorted_rows(job.catch_up(), "run_start", "run_end", "sample_count")
    assert runs == [
        (timestamp_at(0), timestamp_at(120), 3),
        (timestamp_at(181), timestamp_at(181), 1),
    ]


@pytest.fixture
def in_batches(spark, tables, tmp_path):
    """Run a streaming query after each batch (rows keyed by table name) and return the final result."""

    def run_batches(query, *batches):
        for rows_by_table in batches:
            data_dir = tables(**rows_by_table)
            for table_name in (*SOURCE_TABLES, "sessions"):
                write_source_file(
                    pq.read_table(f"{data_dir}/{table_name}.parquet"),
                    tmp_path / "inbox",
                    table_name,
                )
            result_df = query(spark, str(tmp_path / "inbox"), str(tmp_path / "output"))
        return result_df

    return run_batches


def test_new_fastest_lap_updates_leaderboard_and_ties_share_rank(in_batches):
    initial_laps = [
        lap(1, 4, 3, 80.0),
        lap(1, 81, 1, 80.0),
        lap(1, 44, 1, 0.0),
        lap(2, 4, 1, 70.0),
    ]
    later_laps = [
        lap(1, 44, 2, 79.5),
        lap(1, 4, 2, 80.0),
        lap(1, 81, 1, 95.0, time_loaded=RELOAD_TIME),
    ]
    first_batch = {"sessions": [session(1), session(2, "Race")], "laps": initial_laps}
    leaderboard_df = in_batches(
        queries.stream_fastest_laps, first_batch, {"laps": later_laps}
    )
    assert collect_sorted_rows(leaderboard_df) == [
        (1, 4, 2, 80, 2, 0.5),
        (1, 44, 2, 79.5, 1, 0),
        (1, 81, 1, 80, 2, 0.5),
    ]


def test_feeds_are_joined_regardless_of_arrival_order(in_batches):
    moving_sample = control(1, 4, 0, 100)
    stationary_sample = control(1, 4, 2, 0)
    first_batch = {
        "car_telemetry": [moving_sample, stationary_sample],
        "car_location": [position(2, 4, 9000, 7, 0)],
    }
    second_batch = {
        "car_telemetry": [control(1, 4, 9000, 110)],
        "car_location": [position(1, 4, s, 5, 0) for s in (0, 0, 2)],
    }
    assert collect_sorted_rows(
        in_batches(queries.stream_align_feeds, first_batch, second_batch), "speed", "x"
    ) == [(100, 5), (100, 5), (110, 7)]


def test_position_upsert_ignores_stale_rows_and_writes_incrementally(
    in_batches, tmp_path
):
    initial_rows = [position(1, 4, second, 1, 1) for second in range(3)]
    updates = [
        position(1, 4, 0, 9, 9, time_loaded=None),
        position(1, 4, 1, None, 2, time_loaded=RELOAD_TIME),
    ]
    current_df = in_batches(
        queries.stream_current_positions,
        {"car_location": initial_rows},
        {"car_location": updates * 2},
    )
    assert collect_sorted_rows(current_df, "date", "x", "y") == [
        (timestamp_at(0), 1, 1),
        (timestamp_at(1), None, 2),
        (timestamp_at(2), 1, 1),
    ]
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in tmp_path.glob("output/**/part-*.parquet")
        )
        == 5
    )


def test_sample_belongs_to_two_end_exclusive_sliding_windows(in_batches):
    initial_rows = [control(1, 4, 60, 300), control(1, 4, 61, 0)]
    late_rows = [control(1, 4, 30, 100, throttle=104)]
    windows_df = in_batches(
        queries.stream_speed_windows,
        {"car_telemetry": initial_rows},
        {"car_telemetry": late_rows},
    )
    assert collect_sorted_rows(windows_df.drop("session_id", "driver_number")) == [
        (timestamp_at(0), timestamp_at(60), 1, 100, 100, 0),
        (timestamp_at(30), timestamp_at(90), 2, 200, 300, 1),
        (timestamp_at(60), timestamp_at(120), 1, 300, 300, 1),
    ]


def test_distance_includes_late_positions_in_event_time_order(in_batches):
    initial_rows = [
        position(1, 4, 0, 0, 0),
        position(1, 4, 9000, 6, 0),
        position(1, 81, 0, 5, 5),
    ]
    late_rows = [position(1, 4, 1, 3, 4), position(1, 4, 2, None, 9), initial_rows[0]]
    totals_df = in_batches(
        queries.stream_distance,
        {"car_location": initial_rows},
        {"car_location": late_rows},
    )
    assert collect_sorted_rows(totals_df) == [
        (1, 4, 3, timestamp_at(0), timestamp_at(9000), 10),
        (1, 81, 1, timestamp_at(0), timestamp_at(0), 0),
    ]


def test_quality_violations_accumulate_per_load_and_null_readings_pass(in_batches):
    first_batch = {
        "sessions": [session(1)],
        "car_telemetry": [control(1, 4, 0, -1, throttle=104), control(9, 4, 0, None)],
    }
    second_batch = {
        "car_telemetry": [
            control(None, 4, 0, n_gear=47),
            control(1, 4, 0, brake=100, time_loaded=None),
        ]
    }
    counts_df = in_batches(queries.stream_quality_counts, first_batch, second_batch)
    assert collect_sorted_rows(counts_df) == [
        (LOAD_TIME, 3, 1, 1, 1, 1, 0, 1),
        (None, 1, 1, 0, 0, 0, 1, 0),
    ]


def test_partition_uses_earliest_valid_response_even_if_it_arrives_last(in_batches):
    payloads = ["[]", [lap(5, 4, 1, 80.0)] * 2, [lap(5, 4, 1, 81.0)] * 3]
    empty, earlier, later = responses(
        *((LOAD_TIME, "laps", 5, 4, payload) for payload in payloads)
    )
    landed_df = in_batches(
        queries.stream_land_responses,
        {"api_responses": [empty, later]},
        {"api_responses": [earlier]},
    )
    assert collect_sorted_rows(landed_df) == [
        ("laps", 2025, "2025-W11", 5, 4, 1, 2, LOAD_TIME)
    ]


def test_landing_does_not_cache_records(spark, in_batches, monkeypatch):
    def get_cached_bytes():
        return sum(
            rdd_info.memSize() + rdd_info.diskSize()
            for rdd_info in spark.sparkContext._jsc.sc().getRDDStorageInfo()
        )

    baseline_bytes = get_cached_bytes()
    observed_bytes = []
    original_land = LandingStore.land

    def land_and_record_cache_size(*args, **kwargs):
        original_land(*args, **kwargs)
        observed_bytes.append(get_cached_bytes())

    monkeypatch.setattr(LandingStore, "land", land_and_record_cache_size)
    (response,) = responses(
        (
            LOAD_TIME,
            "laps",
            5,
            4,
            [lap(5, 4, lap_number, 80.0) for lap_number in range(5000)],
        )
    )
    assert collect_sorted_rows(
        in_batches(queries.stream_land_responses, {"api_responses": [response]}),
        "record_count",
    ) == [(5000,)]
    assert max(observed_bytes) - baseline_bytes < len(response["payload"]) / 10


def test_landing_parallelism_scales_with_backlog(
    spark, in_batches, monkeypatch, nothing_is_small
):
    drivers = range(10, 10 + 2 * spark.sparkContext.defaultParallelism)
    api_responses = responses(
        *(
            (LOAD_TIME, "laps", 5, driver, [lap(5, driver, 1, 80.0)])
            for driver in drivers
        )
    )
    partition_counts = []
    original_land = LandingStore.land

    def record_partition_count_and_land(
        store, selected_responses, get_pending, *args, **kwargs
    ):
        partition_counts.append(get_pending("laps").rdd.getNumPartitions())
        original_land(store, selected_responses, get_pending, *args, **kwargs)

    monkeypatch.setattr(LandingStore, "land", record_partition_count_and_land)
    monkeypatch.setattr(
        landing, "PAYLOAD_BYTES_PER_TASK", len(api_responses[0]["payload"])
    )
    landed_df = in_batches(
        queries.stream_land_responses, {"api_responses": api_responses}
    )
    assert collect_sorted_rows(landed_df, "driver_number", "record_count") == [
        (driver, 1) for driver in drivers
    ]
    assert min(partition_counts) >= len(drivers)


def test_single_late_row_does_not_widen_history_range_filter(spark):
    batch_df = spark.createDataFrame([(3,), (9000,), (9002,)], "id long")
    assert collect_sorted_rows(
        spark.range(10_000).filter(build_range_filter(batch_df, "id"))
    ) == [(3,), (9000,), (9001,), (9002,)]
