import re
from collections import Counter

import pytest

from kerbline.plans.models import ModelCatalog
from kerbline.quality import checks, queries, sql
from kerbline.quality.quarantine import split_samples
from kerbline.quality.suite import build_check_suite
from kerbline.sources.tables import TableFolder
from tests.building import (
    LOAD_TIME,
    RELOAD_TIME,
    timestamp_at,
    control,
    driver,
    lap,
    position,
    result,
    collect_sorted_rows,
    session,
    stint,
    make_traced_lap_tables,
)
from tests.comparing import run_sql


@pytest.fixture
def sound():
    return make_traced_lap_tables({(1, 81): [(0, 0, 100), (5, 0, 110)]}) | {
        "drivers": [driver(1, 81)]
    }


def test_suite_has_expected_count_per_check_type():
    assert Counter(check.check_name for check in build_check_suite()) == {
        "not_null": 111,
        "unique": 3,
        "unique_combination": 10,
        "relationships": 10,
        "accepted_values": 8,
        "expression": 20,
        "laps_without_driver": 1,
        "telemetry_location_mismatch": 1,
    }


def test_reloads_null_readings_and_single_lap_stints_pass_all_checks(
    spark, tables, sound
):
    sound["sessions"].append(session(1, time_loaded=RELOAD_TIME))
    sound["laps"].append(lap(1, 81, 2, None, time_loaded=RELOAD_TIME))
    sound["stint"].append(stint(1, 81, 4, 4, stint_number=2))
    sound["drivers"].append(driver(1, 44))
    sound["car_telemetry"].append(
        control(1, 81, 9, throttle=None, brake=None, drs=None)
    )
    assert (
        collect_sorted_rows(
            queries.quality_report(spark, tables(**sound)), "failures", "passed"
        )
        == [(0, True)] * 164
    )


def test_quality_report_flags_only_injected_violations(spark, tables, sound):
    sound["sessions"] += [session(2, "Race")] * 3
    sound["laps"] += [lap(1, 7, 1, 90.0)] * 2
    sound["stint"].append(stint(1, 81, 9, 8, stint_number=2))
    sound["car_telemetry"] += [
        control(1, 7, 0, throttle=104, brake=100),
        control(1, 4, 0),
    ]
    sound["car_location"].append(position(2, 4, 0, 1, 1))
    report_df = queries.quality_report(
        spark, tables(**sound, session_result=[result(9, 81, 1), result(None, 81, 1)])
    )
    assert collect_sorted_rows(report_df.filter("NOT passed").drop("passed")) == [
        ("dim_sessions", "unique", "session_sk", 1),
        ("fct_telemetry", "telemetry_location_mismatch", "*", 1),
        ("session_result", "not_null", "session_key", 1),
        ("stg_car_telemetry", "accepted_values", "brake", 1),
        ("stg_car_telemetry", "expression", "throttle", 1),
        ("stg_laps", "laps_without_driver", "*", 1),
        ("stg_laps", "unique_combination", "*", 1),
        ("stg_session_result", "not_null", "session_id", 1),
        ("stg_session_result", "relationships", "session_id", 1),
        ("stg_sessions", "unique", "session_sk", 1),
        ("stg_stints", "expression", "lap_end", 1),
    ]


def test_expression_check_applies_where_filter(spark, tables):
    laps = [lap(1, 81, 1, 200.0, is_pit_out_lap=flag) for flag in (True, False, None)]
    check = checks.expression(
        "stg_laps", "lap_duration", "< 120", where="NOT is_pit_out_lap"
    )
    assert collect_sorted_rows(
        checks.run_checks(ModelCatalog(spark, tables(laps=laps)), [check]), "failures"
    ) == [(1,)]


@pytest.mark.parametrize("hot_key", [(7, 7), (None, None)])
@pytest.mark.parametrize("copies", [0, 90])
def test_uniqueness_checks_count_each_duplicate_key_once_in_large_models(
    spark, monkeypatch, hot_key, copies
):
    monkeypatch.setattr(checks, "KEYS_PER_TASK", 50)
    edge_cases = [(None, 1), (1, None), (None, 2), (3, 3), hot_key]
    keys = [
        (None, 2),
        *[hot_key] * copies,
        *((number, number) for number in range(200)),
        *edge_cases,
    ]
    df = spark.createDataFrame(keys, "a long, b long")
    uniqueness_checks = [
        checks.unique("large", "a", stands_for=["b"]),
        *(
            checks.unique_combination(model, "a", "b")
            for model in ("large", "small", "empty")
        ),
    ]
    models = {"large": df, "small": df.filter("b < 3"), "empty": df.limit(0)}
    assert collect_sorted_rows(
        checks.run_checks(models, uniqueness_checks), "model", "column_name", "failures"
    ) == [
        ("empty", "*", 0),
        ("large", "*", sum(count > 1 for count in Counter(keys).values())),
        (
            "large",
            "a",
            sum(
                count > 1
                for count in Counter(a for a, _ in keys if a is not None).values()
            ),
        ),
        ("small", "*", 1),
    ]


@pytest.mark.parametrize("size, tasks", [(300_000, 2), (1_100_000, 5)])
def test_large_models_are_repartitioned_by_size_before_aggregation(
    spark, monkeypatch, capsys, size, tasks
):
    monkeypatch.setattr(checks, "materialize", lambda df, label: df)
    feed_df = spark.range(size).selectExpr("id * 2 AS sample")
    checks.run_checks(
        {"feed": feed_df}, [checks.unique_combination("feed", "sample")]
    ).explain()
    first_stage = capsys.readouterr().out.split("Exchange")[-1]
    assert re.match(rf" hashpartitioning\(sample#\d+L, {tasks}\)", first_stage)
    assert "Aggregate" not in first_stage


def test_hot_key_duplicates_are_counted_across_multiple_partitions(spark, monkeypatch):
    monkeypatch.setattr(checks, "KEYS_PER_TASK", 1000)
    feed_df = spark.range(0, 20_000, numPartitions=10).selectExpr(
        "if(id % 5 = 0, NULL, id) AS sample"
    )
    profiles = checks._profile_large_models(
        {"feed": feed_df}, {0: checks.unique_combination("feed", "sample")}
    )
    candidates_df = checks._find_duplicate_candidates(feed_df, ["sample"], *profiles[0])
    partition_counts = (
        candidates_df.selectExpr("spark_partition_id() AS task", "row_count")
        .groupBy("task")
        .sum("row_count")
        .collect()
    )
    assert sum(row_count for _, row_count in partition_counts) == 4000
    assert max(row_count for _, row_count in partition_counts) < 2000


def test_run_checks_rejects_duplicate_checks():
    with pytest.raises(ValueError, match="same model"):
        checks.run_checks({}, checks.not_null("laps", "lap_number", "lap_number"))


def test_every_input_row_is_accepted_or_quarantined(spark, tables, tmp_path):
    samples = [
        control(1, 4, 0, brake=None),
        control(9, 4, 1, speed=-1, n_gear=47),
        *[control(1, None, 2)] * 2,
    ]
    source = TableFolder(
        spark, tables(sessions=[session(1), session(None)], car_telemetry=samples)
    )
    output = TableFolder(spark, str(tmp_path))
    accepted_df, quarantined_df = split_samples(
        source.read("car_telemetry"), source.read("sessions"), output
    )
    assert collect_sorted_rows(accepted_df, "date") == [(timestamp_at(0),)]
    assert collect_sorted_rows(quarantined_df, "reasons") == [
        *[("missing_key,duplicate",)] * 2,
        ("unknown_session,speed,n_gear",),
    ]


def test_fastest_lap_losses_classifies_missing_and_duplicated_drivers(spark, tables):
    stint_bounds = {
        1: [(1, 3)],
        2: [(1, 3), (1, 4)],
        3: [(2, 3)],
        4: [(5, None)],
        5: [],
    }
    stints = [
        stint(1, car, *lap_range)
        for car, lap_ranges in stint_bounds.items()
        for lap_range in lap_ranges
    ]
    input_dir = tables(
        sessions=[session(1)],
        laps=[lap(1, car, 2, 90.0) for car in stint_bounds],
        stint=stints,
    )
    outcomes = collect_sorted_rows(
        queries.fastest_lap_losses(spark, input_dir), "driver_number", "outcome"
    )
    assert outcomes == list(
        enumerate(["kept", "multiplied", "stint_edge", "uncovered", "no_stints"], 1)
    )


def test_approximate_distinct_sample_counts_are_within_tolerance(
    spark, data_dir, tables
):
    edge_cases = [control(1, 4, 0)] * 50 + [
        control(1, 4, 4e6),
        control(None, 4, 1),
        control(1, 4, None),
    ]
    for input_dir in (data_dir, tables(car_telemetry=edge_cases)):
        exact_counts = sorted(
            tuple(row.values())
            for row in run_sql(sql.EXACT_SAMPLE_COUNTS, input_dir).to_pylist()
        )
        expected = [
            (*group, pytest.approx(sample_count, rel=0.05))
            for *group, sample_count in exact_counts
        ]
        assert (
            collect_sorted_rows(queries.distinct_sample_counts(spark, input_dir))
            == expected
        )


def test_feed_match_rates_count_unmatched_samples_and_join_fanout(spark, tables):
    telemetry = [
        *(control(1, 4, second) for second in (0, 0, 1, None)),
        control(1, 4, 2, 0),
        control(1, 81, 0, None),
    ]
    positions = [
        position(1, 4, 0, 1, 1),
        position(2, 4, 0, 5, 5),
        position(1, 4, 1.1, 1, 1),
        position(1, 4, 2, 1, 1),
    ]
    input_dir = tables(
        car_telemetry=[*telemetry, control(None, 4, 0)], car_location=positions
    )
    assert collect_sorted_rows(queries.feed_match_rates(spark, input_dir)) == [
        (1, 4, 5, 4, 2, 4, 0.5),
        (1, 81, 1, 0, 0, 0, None),
    ]


def test_feed_gaps_reports_gaps_over_five_seconds_per_feed_and_car(spark, tables):
    telemetry = [control(1, 4, second) for second in (4000, 0, 5, 5, 10.5, None)] + [
        control(1, 81, 100)
    ]
    input_dir = tables(
        car_telemetry=telemetry,
        car_location=[position(1, 4, second, None, 0) for second in (2, 8)],
    )
    assert collect_sorted_rows(queries.feed_gaps(spark, input_dir)) == [
        ("car_location", 1, 4, timestamp_at(2), timestamp_at(8), 6),
        ("car_telemetry", 1, 4, timestamp_at(5), timestamp_at(10.5), 5.5),
        ("car_telemetry", 1, 4, timestamp_at(10.5), timestamp_at(4000), 3989.5),
    ]


def test_load_delay_is_measured_from_session_end_to_first_load(spark, tables):
    laps = [
        lap(1, 4, 1, 80.0, time_loaded=load_time)
        for load_time in (LOAD_TIME, LOAD_TIME, RELOAD_TIME, None)
    ] + [lap(2, 4, 1, 80.0)]
    assert collect_sorted_rows(
        queries.load_delays(spark, tables(sessions=[session(1)], laps=laps))
    ) == [
        ("laps", 1, 2, LOAD_TIME, RELOAD_TIME, 2, 1, 164.5),
        ("laps", 2, 1, LOAD_TIME, LOAD_TIME, 1, 0, None),
        ("sessions", 1, 1, LOAD_TIME, LOAD_TIME, 1, 0, 164.5),
    ]


def test_official_times_match_to_within_half_a_millisecond(spark, tables):
    results = [
        result(1, car, car, duration_q1=81.0, duration_q2=80.0, duration_q3=0.0)
        for car in (1, 2, 3, 4)
    ]
    laps = [
        lap(1, car, 1, time, time_loaded=RELOAD_TIME)
        for car, time in enumerate((80.0004, 79.999, 80.001, 0.0), 1)
    ]
    input_dir = tables(
        session_result=[*results, result(1, 5, 5)], laps=[*laps, lap(1, 1, 1, 60.0)]
    )
    verdicts = collect_sorted_rows(
        queries.official_time_check(spark, input_dir),
        "driver_number",
        "official_time",
        "verdict",
    )
    assert verdicts == [
        (1, 80, "match"),
        (2, 80, "lap_quicker"),
        (3, 80, "official_quicker"),
        (4, 80, "no_laps"),
    ]
