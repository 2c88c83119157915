"""Test the physical plan properties that let jobs scale to large, skewed input."""

import re
from types import SimpleNamespace

import pytest

from kerbline.catalog import discover_queries
from kerbline.operators.joins import lookup_join
from kerbline.plans.models import ModelCatalog
from kerbline.sources.scratch import materialize, new_scratch_path

LAZY_QUERIES = [
    "fastest_lap_trace",
    "nearest_progress",
    "lap_tyre_state",
    "align_feeds_nearest",
    "lap_telemetry_stats",
    "braking_zones",
    "feed_gaps",
    "circuit_record_progression",
    "lap_time_delta",
    "lap_warp_distance",
    "teammate_gaps",
    "check_relationships",
    "pending_partitions",
]


@pytest.fixture
def plan(capsys, nothing_is_small):
    def explain(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_has_no_quadratic_serial_or_forced_broadcast_operators(
    spark, small_data_dir, plan, name
):
    physical_plan = plan(discover_queries()[name](spark, small_data_dir))
    assert not re.findall("CartesianProduct|Broadcast|BatchEvalPython", physical_plan)
    for single_partition_input in re.findall(
        r"Exchange SinglePartition.*\n(.*)", physical_plan
    ):
        assert "partial_collect_set(_level" in single_partition_input


@pytest.mark.parametrize(
    "name", ["fastest_lap_trace", "feed_match_rates", "telemetry_location_mismatch"]
)
def test_feed_joins_do_not_force_hash_join(spark, small_data_dir, plan, name):
    assert "HashJoin" not in plan(discover_queries()[name](spark, small_data_dir))


def test_both_feeds_are_filtered_to_laps_before_shuffle(spark, small_data_dir, capsys):
    discover_queries()["fastest_lap_trace"](spark, small_data_dir).explain()
    stages = capsys.readouterr().out.split("Exchange hashpartitioning")[1:]
    assert (
        len(
            [
                stage
                for stage in stages
                if re.search("BroadcastHashJoin.*FileScan", stage, re.DOTALL)
            ]
        )
        == 2
    )


def test_trace_window_functions_share_one_shuffle(spark, small_data_dir, plan):
    final_stage = plan(
        discover_queries()["fastest_lap_trace"](spark, small_data_dir)
    ).split("Exchange")[0]
    assert all(
        expr in final_stage
        for expr in ("row_number()", "lag(", "sum(seg_dist", "min_by(")
    )


def test_samples_are_replicated_to_track_cells_after_shuffle(
    spark, small_data_dir, plan
):
    physical_plan = plan(discover_queries()["laps_in_traffic"](spark, small_data_dir))
    assert len(re.findall("Exchange.*period", physical_plan)) == 1
    assert not re.findall("Exchange.*cell_|Broadcast", physical_plan)


def test_feed_alignment_shuffles_flat_schema_with_one_time_column(
    spark, small_data_dir, plan
):
    physical_plan = plan(
        discover_queries()["align_feeds_nearest"](spark, small_data_dir), "formatted"
    )
    (shuffle_input,) = re.findall(
        r"Exchange\nInput.*: \[(.*)\]\nArguments: hashpartitioning\(_block",
        physical_plan,
    )
    columns = set(re.findall(r"(\w+)#", shuffle_input)) - {
        "_block",
        "_is_probe",
        "_is_candidate",
    }
    assert columns == {
        "session_id",
        "driver_number",
        "time",
        "speed",
        "_candidate_x",
        "_candidate_y",
    }


def test_location_mismatch_sort_partitions_are_not_coalesced(spark, small_data_dir):
    mismatches_df = discover_queries()["telemetry_location_mismatch"](
        spark, small_data_dir
    )
    assert mismatches_df.rdd.getNumPartitions() >= int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_driver_mart_pushes_filter_down_to_both_feed_scans(spark, small_data_dir, plan):
    physical_plan = plan(
        ModelCatalog(spark, small_data_dir)["fct_telemetry_4"], "formatted"
    )
    assert (
        len(re.findall(r"PushedFilters:.*EqualTo\(driver_number,4\)", physical_plan))
        == 2
    )
    assert (
        "ReadSchema: struct<driver_number:bigint,date:timestamp_ntz,x:bigint,y:bigint>"
        in physical_plan
    )


def test_partial_deduplication_runs_before_shuffle(spark, small_data_dir, plan):
    map_stage = plan(
        ModelCatalog(spark, small_data_dir).current("car_telemetry")
    ).split("Exchange")[1]
    assert re.search("WindowGroupLimit.*Partial", map_stage)


def test_skewed_join_key_is_spread_across_tasks(spark, nothing_is_small):
    facts_df = spark.range(8000).selectExpr("0L AS key", "id")
    lookup_df = spark.range(3).toDF("key")
    joined_df = lookup_join(
        materialize(facts_df, "facts"), lookup_df, ["key"], salt_by=["id"]
    )
    partition_sizes_df = (
        joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 4000


def test_lookup_small_only_on_disk_is_not_broadcast(spark, capsys):
    facts_df = spark.range(10**9).selectExpr("id % 1000 AS key", "id")
    for row_count, is_broadcast in ((10**3, True), (10**6, False)):
        lookup_join(
            facts_df, spark.range(row_count).toDF("key"), ["key"], salt_by=["id"]
        ).explain()
        assert ("Broadcast" in capsys.readouterr().out) == is_broadcast


def test_scratch_path_requires_shared_directory_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "rows")
