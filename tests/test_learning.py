import math
from collections import Counter
from itertools import permutations, product
from random import Random

import numpy as np
import pytest

from kerbline.learning import queries, sql
from kerbline.learning.ratings import MAX_COMPONENT_CELLS, TOLERANCE, fit_ratings
from kerbline.learning.styles import cluster_styles
from tests.building import (
    control,
    lap,
    position,
    result,
    collect_sorted_rows,
    session,
    stint,
)
from tests.comparing import assert_matches_sql, run_sql

LAST_YEAR_OFFSET_SECONDS = -365 * 86_400
STYLE_POINT_SCHEMA = "throttle_diff double, brake_diff double"


def assert_ratings_fit(ratings_df, duels):
    """Assert that the ratings match a fixed-point Bradley-Terry fit of the (winner, loser) pairs."""
    drivers = sorted({driver for duel in duels for driver in duel})
    counts = Counter(duels)
    win_matrix = np.array(
        [[counts[winner, loser] for loser in drivers] for winner in drivers]
    )
    duel_matrix, wins, rating = (
        win_matrix + win_matrix.T,
        win_matrix.sum(axis=1),
        np.ones(len(drivers)),
    )
    for _ in range(30_000):
        rating = (wins + 1) / (
            2 / (rating + 1) + (duel_matrix / (rating[:, None] + rating)).sum(axis=1)
        )
    expected = zip(
        drivers,
        duel_matrix.sum(axis=1),
        wins,
        (pytest.approx(value, rel=0.005) for value in rating),
    )
    assert collect_sorted_rows(ratings_df) == list(expected)


def test_ratings_match_reference_fit_on_sample_data(spark, data_dir):
    duels = list(zip(*run_sql(sql.DUELS, data_dir).to_pydict().values()))
    assert_ratings_fit(queries.driver_ratings(spark, data_dir), duels)


@pytest.mark.parametrize("max_league_cells", [100, 10**6])
def test_ratings_match_reference_fit_for_small_and_large_components(
    spark, max_league_cells
):
    rng = Random(2)
    lineups = [rng.choices(range(8), k=6) for _ in range(12)]
    entries = [
        (key, f"P{n}", n // 3 + rng.randint(1, 4))
        for key, lineup in enumerate(lineups)
        for n in lineup
    ]
    entries += [
        (20, "UNBEATEN", 1),
        (20, "BEATEN", 2),
        (21, "ALONE", 1),
        (22, "LEVEL", 3),
        (22, "EQUAL", 3),
    ]
    duels = [
        (a[1], b[1])
        for a, b in permutations(entries, 2)
        if a[0] == b[0] and a[1] != b[1] and a[2] < b[2]
    ]
    entries_df = spark.createDataFrame(
        entries, "session_id long, person string, position long"
    )
    assert_ratings_fit(fit_ratings(entries_df, max_league_cells), duels)


def test_ratings_are_within_tolerance_when_component_exceeds_single_task_limit(spark):
    rng, num_drivers = np.random.default_rng(5), 500
    skill = rng.normal(size=num_drivers)
    win_matrix = np.zeros((num_drivers, num_drivers))
    entries = []
    for key, size in enumerate([num_drivers, *[12] * 300]):
        lineup = rng.choice(num_drivers, size, replace=False)
        order = lineup[np.argsort(-skill[lineup] - rng.gumbel(size=size))]
        win_matrix[np.ix_(order, order)] += np.triu(np.ones((size, size)), 1)
        entries += [
            (key, f"P{driver:03d}", rank) for rank, driver in enumerate(order, 1)
        ]
    assert num_drivers * len(entries) > MAX_COMPONENT_CELLS

    duel_matrix = win_matrix + win_matrix.T
    rating = np.ones(num_drivers)
    for _ in range(30):
        win_prob = rating[:, None] / (rating[:, None] + rating)
        prior_prob = rating / (rating + 1)
        weights = duel_matrix * win_prob * (1 - win_prob)
        hessian = (
            np.diag(weights.sum(axis=1) + 2 * prior_prob * (1 - prior_prob)) - weights
        )
        rating *= np.exp(
            np.linalg.solve(
                hessian,
                (win_matrix - duel_matrix * win_prob).sum(axis=1) + 1 - 2 * prior_prob,
            )
        )
    ratings_df = fit_ratings(
        spark.createDataFrame(entries, "session_id long, person string, position long")
    )
    assert [
        value for _, value in collect_sorted_rows(ratings_df, "person", "rating")
    ] == pytest.approx(rating, rel=TOLERANCE)


def test_ratings_converge_when_finishing_order_is_constant(spark):
    entries = [
        (key, f"P{rank:02d}", rank) for key in range(300) for rank in range(1, 21)
    ]
    ratings_df = fit_ratings(
        spark.createDataFrame(entries, "session_id long, person string, position long")
    )
    wins, rating = np.array(collect_sorted_rows(ratings_df, "wins", "rating")).T
    expected = 2 * rating / (rating + 1) + 300 * (
        (rating[:, None] / (rating[:, None] + rating)).sum(axis=1) - 0.5
    )
    assert expected == pytest.approx(wins + 1)


def test_tyre_degradation_fits_within_stints_and_excludes_slow_laps(spark, tables):
    laps = [
        lap(1, car, n, base + 0.25 * n + 30 * (n == 4))
        for car, base in ((4, 80), (81, 95))
        for n in range(1, 13)
    ]
    stints = [
        stint(1, 4, 1, 7),
        stint(1, 81, 5, 12, compound="soft"),
        stint(1, 4, 8, 10, stint_number=2),
    ]
    degradation_df = queries.tyre_degradation(
        spark, tables(sessions=[session(1)], laps=laps, stint=stints)
    )
    assert collect_sorted_rows(degradation_df) == [
        (7, "SOFT", 2, 10, pytest.approx(0.25))
    ]


def test_qualifying_forecast_beats_practice_baseline_on_held_out_seasons(
    spark, data_dir
):
    forecast_df = queries.predict_qualifying_time(spark, data_dir)
    assert_matches_sql(
        forecast_df.drop("predicted_time"), sql.TIMES_TO_PREDICT, data_dir
    )
    error_exprs = (
        f"median(abs({column} - qualifying_time))"
        for column in ("predicted_time", "practice_time")
    )
    model_error, baseline_error = forecast_df.selectExpr(*error_exprs).first()
    assert model_error < 0.5 * baseline_error


@pytest.mark.parametrize("first_year, expected", [(2024, 90.0), (None, 100.0)])
def test_qualifying_forecast_trains_only_on_earlier_seasons(
    spark, tables, first_year, expected
):
    meetings = [
        (1, first_year, 80.0, 72.0),
        (2, 2025, 100.0, 5.0),
        (3, 2025, -1.0, 70.0),
        (4, 2024, 80.0, None),
    ]
    input_dir = tables(
        sessions=[
            session(key, meeting_key=key, year=year) for key, year, _, _ in meetings
        ],
        fp3_result=[
            {"meeting_key": key, "driver_number": 4, "duration": time}
            for key, _, time, _ in meetings
        ],
        session_result=[
            result(key, 4, 1, meeting_key=key, duration_q1=time)
            for key, _, _, time in meetings
        ],
    )
    forecast_df = queries.predict_qualifying_time(spark, input_dir)
    assert collect_sorted_rows(forecast_df, "meeting_id", "predicted_time") == [
        (2, pytest.approx(expected))
    ]


def test_gear_inference_beats_speed_only_baseline_on_held_out_seasons(spark, data_dir):
    predictions_df = queries.infer_gear(spark, data_dir)
    assert_matches_sql(
        predictions_df.drop("predicted_gear"), sql.GEARS_TO_PREDICT, data_dir
    )
    (accuracy,) = (
        predictions_df.filter("n_gear BETWEEN 1 AND 8")
        .selectExpr("avg(int(n_gear <=> predicted_gear))")
        .first()
    )
    assert accuracy > max(
        0.95, run_sql(sql.SPEED_ONLY_GEAR_ACCURACY, data_dir)["accuracy"][0].as_py()
    )


def test_predicted_gear_is_null_only_without_training_data(spark, tables):
    train_values = [
        (100, 10_000, 3),
        (100, 5_000, 6),
        (101, 5_000, 6),
        (100, 10_000, 47),
        (100, 10_000, 47),
    ]
    train_rows = [
        control(1, 4, LAST_YEAR_OFFSET_SECONDS + n, speed, rpm=rpm, n_gear=gear)
        for n, (speed, rpm, gear) in enumerate(train_values)
    ]
    test_values = [(100, 10_000), (50, 5_000), (2**62, 1), (100, -1)]
    test_rows = [
        control(2, 4, n, speed, rpm=rpm, n_gear=None)
        for n, (speed, rpm) in enumerate(test_values)
    ]
    for samples, expected in (
        (train_rows + test_rows, [3, 3, 6]),
        (test_rows, [None] * 3),
    ):
        predictions = collect_sorted_rows(
            queries.infer_gear(spark, tables(car_telemetry=samples)),
            "time",
            "predicted_gear",
        )
        assert [gear for _, gear in predictions] == expected


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        np.square(points[labels == label] - points[labels == label].mean(axis=0)).sum()
        for label in set(labels)
    )


def test_style_clusters_are_deterministic_and_ordered_by_braking(spark, data_dir):
    styles_df = queries.driving_style_clusters(spark, data_dir)
    assert_matches_sql(styles_df.drop("cluster"), sql.STYLE_POINTS, data_dir)
    rows = np.array(
        collect_sorted_rows(styles_df, "throttle_diff", "brake_diff", "cluster")
    )
    points, labels = rows[:, :2], rows[:, 2]
    centroids = np.array([points[labels == label].mean(axis=0) for label in (1, 2, 3)])
    assert list(centroids[:, 1]) == sorted(centroids[:, 1])
    assert (
        np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1) + 1 == labels
    ).mean() > 0.99
    assert collect_sorted_rows(
        cluster_styles(styles_df.drop("cluster").repartition(5), 3)
    ) == collect_sorted_rows(styles_df)


def test_style_clusters_match_brute_force_optimum(spark):
    points = np.random.default_rng(1).normal(0, 0.05, (8, 2))
    rows = np.array(
        collect_sorted_rows(
            cluster_styles(
                spark.createDataFrame(points.tolist(), STYLE_POINT_SCHEMA), 3
            )
        )
    )
    min_inertia = min(
        within_cluster_sum_of_squares(points, np.array(labels))
        for labels in product(range(3), repeat=len(points))
    )
    assert within_cluster_sum_of_squares(rows[:, :2], rows[:, 2]) == pytest.approx(
        min_inertia
    )


@pytest.mark.parametrize(
    "brakes, clusters",
    [
        ([], []),
        ([0.0, 0.0], [1, 1]),
        ([-0.5, 0.5, 0.5], [1, 2, 2]),
        ([-1 / 3, 1 / 3], [1, 2]),
        ([0.3, 0.30001, 0.5], [1, 2, 3]),
    ],
)
def test_style_cluster_count_is_capped_by_distinct_point_count(spark, brakes, clusters):
    points_df = spark.createDataFrame(
        [(0.0, brake) for brake in brakes], STYLE_POINT_SCHEMA
    )
    assert collect_sorted_rows(
        cluster_styles(points_df, 3), "brake_diff", "cluster"
    ) == list(zip(brakes, clusters))


def simulate_lap(rng, session_key, car, cause=None, start=0) -> tuple[list, list]:
    """Generate telemetry and position samples for an 80-second lap, injecting the anomaly named by `cause`, if any."""
    telemetry, positions = [], []
    for second in range(80):
        angle = second * math.tau / 80
        in_fault_window = 30 <= second < 40
        sample_key = (session_key, car, start + second)
        speed = 200 + 60 * math.sin(3 * angle) + rng.gauss(0, 4)
        speed *= (
            0.6
            if cause == "pace" or (cause == "traffic_or_mistake" and in_fault_window)
            else 1
        )
        radius = 0 if cause == "position_fault" and in_fault_window else 7000
        if cause != "feed_outage" or second % 3 == 0:
            telemetry.append(
                control(
                    *sample_key,
                    int(speed),
                    n_gear=47 if cause == "sensor_fault" and in_fault_window else 5,
                )
            )
        positions.append(
            position(
                *sample_key,
                int(radius * math.cos(angle)),
                int(radius * math.sin(angle)),
            )
        )
    return telemetry, positions


def make_feed_tables(simulated_laps) -> dict[str, list]:
    telemetry, positions = (sum(feed, []) for feed in zip(*simulated_laps))
    return {"car_telemetry": telemetry, "car_location": positions}


def test_anomalous_laps_flags_only_injected_anomalies_with_their_cause(spark, tables):
    rng = Random(4)
    causes = {
        1: "pace",
        2: "traffic_or_mistake",
        3: "feed_outage",
        4: "sensor_fault",
        5: "position_fault",
    }
    simulated_laps = [simulate_lap(rng, 1, car, causes.get(car)) for car in range(29)]
    lap_without_positions = simulate_lap(rng, 1, 29)[0] * 2 + [control(None, 1, 0)], []
    laps = [lap(1, car, 1, 80.0) for car in range(31)] + [lap(1, 6, 2, None)]
    input_dir = tables(
        sessions=[session(1)],
        laps=laps,
        **make_feed_tables([*simulated_laps, lap_without_positions]),
    )
    assert collect_sorted_rows(
        queries.anomalous_laps(spark, input_dir), "driver_number", "cause"
    ) == list(causes.items())


def test_anomalous_laps_flags_faults_on_circuits_with_few_laps_and_ignores_slow_circuits(
    spark, tables
):
    rng = Random(4)
    cases = [(1, car, None) for car in range(30)] + [
        (2, car, "pace") for car in range(3)
    ]
    cases += [
        (3, car, {0: "sensor_fault", 1: "traffic_or_mistake"}.get(car))
        for car in range(9)
    ]
    cases += [(4, 0, "feed_outage"), (5, 0, "sensor_fault")]
    input_dir = tables(
        sessions=[session(key, circuit_key=key) for key in (1, 2, 3, 4)],
        laps=[lap(key, car, 1, 80.0) for key, car, _ in cases],
        **make_feed_tables(simulate_lap(rng, *case) for case in cases),
    )
    anomalies = collect_sorted_rows(
        queries.anomalous_laps(spark, input_dir), "session_id", "driver_number", "cause"
    )
    assert anomalies == [case for case in cases if case[2] not in (None, "pace")]


def test_anomalous_laps_flags_feed_dropouts_and_ignores_out_of_session_samples(
    spark, tables
):
    rng = Random(4)
    simulated_laps = {
        (car, number): simulate_lap(rng, 1, car, start=100 * number)
        for car in (4, 81)
        for number in (1, 2, 3)
    }
    simulated_laps[4, 2][0].clear()
    simulated_laps[81, 2][1].clear()
    laps = [
        lap(1, car, number, 80.0, start=100 * number) for car, number in simulated_laps
    ]
    laps += [lap(1, 44, number, 80.0, start=100 * number) for number in range(9)]
    feeds = make_feed_tables(
        [
            *simulated_laps.values(),
            ([], [position(1, 44, LAST_YEAR_OFFSET_SECONDS, 5, 5)]),
        ]
    )
    anomalies_df = queries.anomalous_laps(
        spark, tables(sessions=[session(1)], laps=laps, **feeds)
    )
    actual = collect_sorted_rows(anomalies_df, "driver_number", "lap_number", "cause")
    assert actual == [(4, 2, "feed_outage"), (81, 2, "position_fault")]
