from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kerbline.merges import queries
from kerbline.merges.current import open_current_table, merge_fetched_laps
from kerbline.sources.batch_log import BATCHES_PER_GROUP, BatchLog
from kerbline.sources.tables import TableFolder
from tests.building import (
    LOAD_TIME,
    RELOAD_TIME,
    control,
    lap,
    responses,
    collect_sorted_rows,
    session,
    stint,
)

SECONDS_PER_DAY = 86_400


@pytest.fixture
def totals(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").sum("total").toDF("key", "total")

    return BatchLog(
        spark, str(tmp_path), {"key": "bigint", "total": "bigint"}, ["key"], sum_by_key
    )


def add(batch_log, rows, batch_id=None):
    return batch_log.append(
        batch_log.spark.createDataFrame(rows, "key long, total long"), batch_id
    )


def count_stored_rows(table_dir) -> int:
    return sum(
        pq.read_metadata(path).num_rows
        for path in Path(table_dir).rglob("part-*.parquet")
    )


def test_append_writes_only_batch_rows_and_preserves_snapshot_isolation(totals):
    add(totals, [(1, 1), (2, 1), (500, 1), (None, 1)])
    snapshot_df = totals.read()
    add(totals, [(2, 4), (2, 6)])
    assert count_stored_rows(totals.root) == 5
    assert collect_sorted_rows(totals.read()) == [(1, 1), (2, 11), (500, 1), (None, 1)]
    assert collect_sorted_rows(snapshot_df) == [(1, 1), (2, 1), (500, 1), (None, 1)]


def test_uncommitted_batch_is_ignored_and_retry_is_idempotent(totals):
    add(totals, [(1, 1)], batch_id=0)
    add(totals, [(1, 10)], batch_id=1)
    Path(totals.root, "batches/0/1/_SUCCESS").unlink()
    assert collect_sorted_rows(totals.read()) == [(1, 1)]
    for _ in range(2):
        add(totals, [(1, 10)], batch_id=1)
        assert collect_sorted_rows(totals.read()) == [(1, 11)]


def test_compaction_preserves_results_and_batch_idempotency(totals):
    add(totals, [(1, 1), (2, 1)], batch_id=0)
    add(totals, [(1, 10)], batch_id=BATCHES_PER_GROUP)
    totals.compact()
    assert all("/snapshots/" in path for path in totals.read().inputFiles())
    assert totals.unused_folders() == [f"{totals.root}/batches/0/0"]
    add(totals, [(1, 10)], batch_id=BATCHES_PER_GROUP)
    add(totals, [(2, 5)])
    assert collect_sorted_rows(totals.read()) == [(1, 11), (2, 6)]


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_upserts_are_order_independent(spark, tables, tmp_path, order):
    initial_rows = [
        control(1, 4, 0, 100),
        control(1, 4, SECONDS_PER_DAY, 110),
        control(1, 4, 90 * SECONDS_PER_DAY, 120),
        control(None, 4, 0, 130),
    ]
    updates = [
        control(1, 4, 0, None, time_loaded=RELOAD_TIME),
        control(1, 4, SECONDS_PER_DAY, 300, time_loaded=None),
    ]
    batches = [initial_rows, [*updates, control(1, 4, 1, 140)]]
    target_table = open_current_table(
        TableFolder(spark, str(tmp_path)), "car_telemetry"
    )
    for batch_index in order:
        target_table.append(
            TableFolder(spark, tables(car_telemetry=batches[batch_index])).read(
                "car_telemetry"
            )
        )
    assert collect_sorted_rows(target_table.read(), "speed") == [
        (110,),
        (120,),
        (140,),
        (None,),
    ]


def test_lap_merge_prefers_fetched_rows_on_ties_and_is_idempotent(spark, tables):
    existing_laps = [
        lap(1, 4, 1, 90.0),
        lap(1, 4, 2, 90.0, time_loaded=RELOAD_TIME),
        lap(1, 4, 4, 90.0),
    ]
    fetched_laps = [lap(1, 4, number, 80.0) for number in (1, 2, 3, None)]
    api_responses = responses(
        (LOAD_TIME, "laps", 1, 4, fetched_laps), (RELOAD_TIME, "laps", 1, 4, [])
    )
    source = TableFolder(spark, tables(laps=existing_laps, api_responses=api_responses))
    merged_df = queries.merge_lap_responses(spark, source.root)
    expected = [
        (1, 80.0, "updated"),
        (2, 90.0, "kept"),
        (3, 80.0, "inserted"),
        (4, 90.0, "kept"),
    ]
    assert (
        collect_sorted_rows(merged_df, "lap_number", "lap_duration", "action")
        == expected
    )
    remerged_df = merge_fetched_laps(
        merged_df.drop("action"), source.read("api_responses")
    )
    assert collect_sorted_rows(remerged_df.drop("action")) == collect_sorted_rows(
        merged_df.drop("action")
    )


def test_refresh_applies_inserts_updates_and_deletes_idempotently(
    spark, tables, tmp_path
):
    reload_fields = {"time_loaded": RELOAD_TIME}
    input_dir = tables(
        sessions=[session(key) for key in (1, 2, 3)] + [session(4, time_loaded=None)],
        laps=[lap(key, 4, 2, 90.0) for key in (1, 2, 3, 4)]
        + [lap(2, 4, 3, 80.0, **reload_fields), lap(3, 4, 1, 80.0, **reload_fields)],
        stint=[stint(key, 4, 1, 9) for key in (1, 2, 3, 4)],
    )
    first_run = collect_sorted_rows(
        queries.refresh_fastest_laps(spark, input_dir, str(tmp_path)),
        "session_id",
        "change",
    )
    assert first_run == [
        (1, "unchanged"),
        (2, "updated"),
        (3, "deleted"),
        (4, "inserted"),
    ]
    second_run = collect_sorted_rows(
        queries.refresh_fastest_laps(spark, input_dir, str(tmp_path)),
        "session_id",
        "change",
    )
    assert second_run == [(1, "unchanged"), (2, "unchanged"), (4, "unchanged")]


def test_reload_changes_reports_updated_backfilled_and_nulled_durations(spark, tables):
    laps = [
        *(lap(1, 4, 1, time, sectors=(None, None, 30.0)) for time in (89.0, 90.0)),
        lap(1, 4, 1, 90.5, sectors=(None, 29.0, None), time_loaded=RELOAD_TIME),
        lap(1, 4, 1, 70.0, time_loaded=None),
        *(
            lap(1, 4, 2, 91.0, time_loaded=load_time)
            for load_time in (LOAD_TIME, RELOAD_TIME)
        ),
        lap(1, 4, 3, 92.0, time_loaded=RELOAD_TIME),
    ]
    assert collect_sorted_rows(queries.reload_changes(spark, tables(laps=laps))) == [
        (1, 4, 1, RELOAD_TIME, "duration_sector_2", LOAD_TIME, None, 29.0),
        (1, 4, 1, RELOAD_TIME, "duration_sector_3", LOAD_TIME, 30.0, None),
        (1, 4, 1, RELOAD_TIME, "lap_duration", LOAD_TIME, 90.0, 90.5),
    ]
