import math
from fractions import Fraction
from functools import cache
from itertools import combinations
from random import Random

import pytest

from kerbline.analysis import queries, sql
from tests.building import (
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
def paths():
    """Return random-walk laps plus degenerate cases. The coarse grid makes ties and duplicate points common."""
    rng = Random(3)

    def generate_random_walk(length):
        x = y = 0
        for _ in range(length):
            x = x + 40 * rng.randint(-1, 2)
            y = y + 50 * rng.randint(-1, 1)
            yield x, (None if rng.random() < 0.05 else y), rng.randint(60, 320)

    return {
        **{
            (key, car): list(generate_random_walk(rng.randint(5, 60)))
            for key in (1, 2)
            for car in range(6)
        },
        (2, 7): [(5, 5, 100)],
        (2, 8): [(5, 5, 100)] * 3,
        (2, 9): [
            (0, 0, 90),
            (500, 0, 90),
            (0, 500, 90),
            (-900, 0, 90),
            (0, 0, 90),
            (0, 0, 90),
        ],
        (3, 1): [(None, None, 100)],
    }


def squared_distance(point, start, end) -> Fraction:
    (px, py), (dx, dy) = ((x - start[1], y - start[2]) for _, x, y in (point, end))
    projection = (
        min(max(Fraction(px * dx + py * dy, dx * dx + dy * dy), 0), 1)
        if dx or dy
        else 0
    )
    return (px - projection * dx) ** 2 + (py - projection * dy) ** 2


def simplify_path(points) -> list:
    if len(points) < 3:
        return points
    distances = [squared_distance(point, points[0], points[-1]) for point in points]
    split_index = distances.index(max(distances))
    if distances[split_index] <= 50**2:
        return [points[0], points[-1]]
    return simplify_path(points[: split_index + 1])[:-1] + simplify_path(
        points[split_index:]
    )


def dtw_distance(path_a, path_b) -> int:
    @cache
    def cost(i, j):
        previous_costs = [
            cost(a, b)
            for a, b in ((i - 1, j), (i, j - 1), (i - 1, j - 1))
            if a >= 0 and b >= 0
        ]
        return abs(path_a[i][2] - path_b[j][2]) + min(previous_costs, default=0)

    return cost(len(path_a) - 1, len(path_b) - 1)


def test_simplified_outline_matches_recursive_douglas_peucker(spark, tables, paths):
    expected = [
        (*lap_key, *point)
        for lap_key, path in sorted(paths.items())
        for point in simplify_path(
            [(index, x, y) for index, (x, y, _) in enumerate(path) if y is not None]
        )
    ]
    assert (
        collect_sorted_rows(
            queries.simplified_outline(spark, tables(**make_traced_lap_tables(paths)))
        )
        == expected
    )


def test_lap_warp_distance_matches_reference_dtw(spark, tables, paths):
    expected = [
        (*a, b[1], len(paths[a]), len(paths[b]), dtw_distance(paths[a], paths[b]))
        for a, b in combinations(sorted(paths), 2)
        if a[0] == b[0]
    ]
    assert (
        collect_sorted_rows(
            queries.lap_warp_distance(spark, tables(**make_traced_lap_tables(paths)))
        )
        == expected
    )


def test_time_delta_interpolates_and_adds_stationary_time_after_stop_position(
    spark, tables
):
    steady_path = [(0, 0, 99), (100, 0, 99)]
    path_with_stop = [(0, 0, 99), (50, 0, 99), (50, 0, 99), (100, 0, 99)]
    input_dir = tables(
        **make_traced_lap_tables(
            {(1, 81): steady_path, (1, 4): path_with_stop, (2, 81): steady_path}
        )
    )
    deltas = collect_sorted_rows(
        queries.lap_time_delta(spark, input_dir, steps=4),
        "step",
        "elapsed_81",
        "elapsed_4",
        "delta_seconds",
    )
    assert deltas == [
        (0, 0, 0, 0),
        (1, 0.25, 0.5, 0.25),
        (2, 0.5, 1, 0.5),
        (3, 0.75, 2.5, 1.75),
        (4, 1, 3, 2),
    ]


def test_speed_quantiles_are_within_rank_error_tolerance(spark, data_dir, tables):
    edge_cases = [
        control(1, 4, 0, 80),
        control(1, 4, 1, 0),
        control(None, 4, 0),
        control(2, 4, 0, None),
    ]
    for input_dir in (
        data_dir,
        tables(
            car_telemetry=edge_cases
            + [control(3, 4, 0, speed) for speed in (90, 90, 300)]
        ),
    ):
        speeds_by_key = dict(
            zip(*run_sql(sql.SORTED_SPEEDS, input_dir).to_pydict().values())
        )
        estimates = collect_sorted_rows(queries.speed_quantiles(spark, input_dir))
        assert [row[:2] for row in estimates] == sorted(
            (key, len(speeds)) for key, speeds in speeds_by_key.items()
        )
        for key, count, *quantiles in estimates:
            for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
                min_rank = math.floor((probability - 0.005) * count)
                max_rank = math.ceil((probability + 0.005) * count)
                assert estimate in speeds_by_key[key][max(min_rank - 1, 0) : max_rank]


def test_slow_cells_connect_diagonally_but_not_across_fast_cells(spark, tables):
    cells = [(-1, -1, 100), (0, 0, 120), (500, -1, 80), (1000, 0, 140), (1500, 0, 60)]
    input_dir = tables(
        car_telemetry=[
            control(1, 4, second, speed) for second, (_, _, speed) in enumerate(cells)
        ],
        car_location=[
            position(1, 4, second, x, y) for second, (x, y, _) in enumerate(cells)
        ],
    )
    assert collect_sorted_rows(queries.slow_corner_regions(spark, input_dir)) == [
        (1, -1, -1, 3, 3, 100, 80),
        (1, 3, 0, 1, 1, 60, 60),
    ]


def test_circuit_record_progression_ignores_ties(spark, tables):
    lap_times = [90.0, 91.0, 90.0, 0.0, 89.0, None, 88.5]
    laps = [
        lap(1 + number % 2, 4, number, time, start=100 * number)
        for number, time in enumerate(lap_times)
    ]
    records_df = queries.circuit_record_progression(
        spark, tables(sessions=[session(1), session(2, "Race")], laps=laps)
    )
    assert collect_sorted_rows(
        records_df, "record_number", "lap_number", "previous_record"
    ) == [(1, 0, None), (2, 4, 90), (3, 6, 89)]


def test_untimed_race_lap_ends_at_next_lap_start(spark, tables):
    laps = [
        lap(1, 4, 1, 90.0),
        lap(1, 81, 1, None),
        lap(1, 81, 2, 0.0, start=88.5),
        lap(1, 81, 4, 90.0, start=300),
    ]
    chart_df = queries.race_lap_chart(
        spark, tables(sessions=[session(1, "Race")], laps=laps)
    )
    assert collect_sorted_rows(chart_df) == [
        (1, 1, 4, timestamp_at(90), 2, 1.5),
        (1, 1, 81, timestamp_at(88.5), 1, 0),
        (1, 4, 81, timestamp_at(390), 1, 0),
    ]


def test_teammates_are_matched_on_normalized_team_name(spark, tables):
    teams = ["Weiß ", "WEISS", " weiss", " ", "", None]
    input_dir = tables(
        sessions=[session(1)],
        drivers=[driver(1, car, team_name=team) for car, team in enumerate(teams, 1)],
        laps=[
            lap(1, car, 1, time)
            for car, time in enumerate([80.0, 80.25, 80.0, 81.0, 82.0, 83.0], 1)
        ],
    )
    gaps = collect_sorted_rows(
        queries.teammate_gaps(spark, input_dir),
        "driver_a",
        "driver_b",
        "gap_seconds",
        "quicker_driver",
    )
    assert gaps == [(1, 2, 0.25, 1), (1, 3, 0, None), (2, 3, -0.25, 3)]


def test_ideal_lap_includes_sectors_from_untimed_laps(spark, tables):
    laps = [
        lap(1, 4, 1, 90.0, sectors=(30.0, 31.0, 29.0)),
        lap(1, 4, 2, None, sectors=(0.0, 30.25, None)),
        lap(1, 4, 2, 10.0, time_loaded=None),
        lap(1, 81, 1, 88.0, sectors=(30.0, -1.0, 29.0)),
        lap(1, 44, 1, 0.0),
    ]
    ideal_laps = collect_sorted_rows(queries.ideal_laps(spark, tables(laps=laps)))
    assert ideal_laps == [
        (1, 4, 90, 30, 30.25, 29, 89.25, 0.75),
        (1, 81, 88, 30, None, 29, None, None),
    ]


def test_practice_to_qualifying_ranks_only_drivers_with_both_times(spark, tables):
    practice_times = [(1, 80.0), (1, 0.0), (2, 80.0), (2, 85.0), (3, 81.0), (4, 70.0)]
    qualifying_results = [
        result(1, car, car, duration_q1=82.0, duration_q3=q3)
        for car, q3 in ((1, 79.5), (2, None), (3, 78.0))
    ]
    input_dir = tables(
        sessions=[session(1, "qualifying"), session(2, "Sprint Qualifying")],
        fp3_result=[
            {"meeting_key": 1, "driver_number": car, "duration": time}
            for car, time in practice_times
        ],
        session_result=[*qualifying_results, result(2, 4, 1, duration_q1=60.0)],
    )
    changes = collect_sorted_rows(queries.practice_to_qualifying(spark, input_dir))
    assert changes == [
        (1, 1, 80, 79.5, 0.5, 1, 2),
        (1, 2, 80, 82, -2, 1, 3),
        (1, 3, 81, 78, 3, 3, 1),
    ]


def test_sample_on_lap_boundary_is_included_in_both_laps(spark, tables):
    telemetry = [
        control(1, 4, 0, 999),
        control(1, 4, 0, 100, time_loaded=RELOAD_TIME),
        control(1, 4, 30, 0),
        control(1, 4, 60, 200, throttle=104, brake=1),
        control(1, 4, 125.5, 300, throttle=None, brake=100),
        control(1, 4, 125.500001, 400),
    ]
    laps = [
        lap(1, 4, 1, 60.0),
        lap(1, 4, 2, 65.5, start=60),
        lap(1, 4, 3, 0.0),
        lap(1, 4, 4, 60.0, start=None),
    ]
    stats_df = queries.lap_telemetry_stats(
        spark, tables(laps=laps, car_telemetry=telemetry)
    )
    assert collect_sorted_rows(stats_df) == [
        (1, 4, 1, 2, 150, 200, 0.5, 0.5),
        (1, 4, 2, 2, 250, 300, 0, 0.5),
    ]


def test_braking_zone_ends_at_non_braking_sample_or_gap_over_three_seconds(
    spark, tables
):
    samples = [(0, 300, 1), (3, 100, 1), (4, 120, 1), (7.5, 90, 1), (8, 80, None)]
    samples += [(9, 70, 1), (10, 0, 1), (11, 60, 100)]
    input_dir = tables(
        car_telemetry=[
            control(1, 4, second, speed, brake=brake)
            for second, speed, brake in samples * 2
        ]
    )
    assert collect_sorted_rows(
        queries.braking_zones(spark, input_dir).drop("session_id", "driver_number")
    ) == [
        (timestamp_at(0), timestamp_at(4), 3, 300, 120, 100),
        (timestamp_at(7.5), timestamp_at(7.5), 1, 90, 90, 90),
        (timestamp_at(9), timestamp_at(9), 1, 70, 70, 70),
    ]


def test_speed_map_aggregates_sessions_by_circuit(spark, tables):
    samples = [
        (1, 0, 100, 1),
        (1, 249, 200, None),
        (2, 5, 300, 0),
        (2, -1, 50, 1),
        (2, None, 9, 0),
        (3, 0, 9, 0),
    ]
    input_dir = tables(
        sessions=[session(1), session(2), session(3, circuit_key=None)],
        car_telemetry=[
            control(key, 4, n, speed, brake=brake)
            for n, (key, _, speed, brake) in enumerate(samples)
        ],
        car_location=[
            position(key, 4, n, x, 250) for n, (key, x, *_) in enumerate(samples)
        ],
    )
    cells = collect_sorted_rows(queries.track_speed_map(spark, input_dir))
    assert cells == [(7, -1, 1, 1, 1, 50, 50, 1), (7, 0, 1, 3, 2, 200, 300, 1 / 3)]


def test_mini_sector_ties_are_broken_by_lowest_driver_number(spark, tables):
    paths = {
        (1, 81): [(0, 0, 100), (4, 0, 200), (10, 0, 300)],
        (1, 4): [(0, 0, 150), (5, 0, 90), (10, 0, 110)],
        (1, 44): [(0, 0, 80), (10, 0, 120)],
        (1, 9): [(0, 0, 999)],
        (2, 4): [(0, 0, 60), (10, 0, 70)],
    }
    assert collect_sorted_rows(
        queries.mini_sector_leaders(
            spark, tables(**make_traced_lap_tables(paths)), mini_sectors=2
        )
    ) == [
        (1, 1, 3, 4, 150, 81, 150),
        (1, 2, 3, 81, 300, 44, 120),
        (2, 1, 1, 4, 60, None, None),
        (2, 2, 1, 4, 70, None, None),
    ]


def test_similar_laps_require_same_circuit_and_complete_speed_profile(spark, tables):
    def make_path(initial_speed):
        return [(x, 0, 200 if x else initial_speed) for x in range(10)]

    paths = {
        (1, 4): make_path(100),
        (1, 81): make_path(103),
        (2, 4): make_path(97),
        (2, 9): make_path(100)[::2],
        (3, 4): make_path(100),
    }
    rows_by_table = make_traced_lap_tables(paths) | {
        "sessions": [session(1), session(2), session(3), session(3, circuit_key=8)]
    }
    assert collect_sorted_rows(
        queries.similar_laps(spark, tables(**rows_by_table))
    ) == [
        *[(1, 4, 1, 1, 81, 3), (1, 4, 2, 2, 4, 3)],
        *[(1, 81, 1, 1, 4, 3), (1, 81, 2, 2, 4, 6)],
        *[(2, 4, 1, 1, 4, 3), (2, 4, 2, 1, 81, 6)],
    ]


def test_pit_stop_loss_is_in_and_out_lap_time_above_median(spark, tables):
    def make_race_laps(car, lap_times):
        return [
            lap(1, car, index + 1, time, start=sum(lap_times[:index]))
            for index, time in enumerate(lap_times)
        ]

    stints = [(1, 1, 2, "SOFT"), (2, 3, 5, "HARD"), (4, 7, 9, None)]
    input_dir = tables(
        sessions=[session(1, "Race"), session(2)],
        laps=make_race_laps(4, [80.0, 85.0, 101.5, 82.0, 99.0])
        + make_race_laps(81, [81.0] * 4),
        stint=[
            stint(key, 4, start, end, stint_number=n, compound=tyre)
            for n, start, end, tyre in stints
            for key in (1, 2)
        ],
    )
    pit_stops = collect_sorted_rows(queries.pit_stops(spark, input_dir))
    assert pit_stops == [
        (1, 4, 1, 2, 3, "SOFT", "HARD", 24.5, 1, 2),
        (1, 4, 2, 5, 7, "HARD", None, None, 2, None),
    ]


def test_traffic_requires_nearby_car_on_a_lap_within_previous_three_seconds(
    spark, tables
):
    leading_samples = [
        (10, 1900, 1900),
        (20, 5000, 0),
        (30, 9000, 0),
        (40, 0, 0),
        (50, 7000, 7000),
    ]
    trailing_samples = [
        (13, 2200, 2300),
        (23.001, 5000, 0),
        (31, 9501, 0),
        (41, 1, 1),
        (50, 7000, 7001),
        (70, 3000, 3000),
    ]
    input_dir = tables(
        laps=[lap(1, 4, 1, 60.0), lap(1, 81, 1, 100.0)],
        car_location=[
            position(1, 4, *sample)
            for sample in [*leading_samples, trailing_samples[-1]]
        ]
        + [position(1, 81, *sample) for sample in trailing_samples],
    )
    assert collect_sorted_rows(queries.laps_in_traffic(spark, input_dir)) == [
        (1, 4, 1, 4, 1, 0.25),
        (1, 81, 1, 6, 2, 1 / 3),
    ]


def test_traffic_is_detected_across_cell_time_bucket_and_lap_boundaries(spark, tables):
    rng = Random(3)

    def sample_near_boundary():
        return 4000 * rng.randint(-1, 0) + 100 * rng.randint(-6, 6)

    seconds = [
        boundary + step / 2
        for boundary in (-1800, 0, 60, 1800)
        for step in range(-8, 9)
    ]
    samples = [
        (key, car, t, sample_near_boundary(), sample_near_boundary())
        for key in (1, 2)
        for car in (1, 4, 81)
        for t in seconds
    ]
    lap_intervals = {1: (-2000, 0), 2: (0, 2000), 3: (58, 61)}
    laps = [
        lap(key, car, n, float(end - start), start)
        for key in (1, 2)
        for car in (1, 4, 81)
        for n, (start, end) in lap_intervals.items()
    ]
    valid_samples = [sample for sample in samples if sample[3:] != (0, 0)]

    def compute_expected_row(key, car, lap_number):
        start, end = lap_intervals[lap_number]
        other_samples = [
            (t, point)
            for k, sample_car, t, *point in valid_samples
            if k == key and sample_car != car
        ]
        lap_samples = [
            (t, point)
            for k, sample_car, t, *point in valid_samples
            if (k, sample_car) == (key, car) and start <= t <= end
        ]
        traffic_count = sum(
            any(
                0 <= t - other_t <= 3 and math.dist(point, other_point) <= 500
                for other_t, other_point in other_samples
            )
            for t, point in lap_samples
        )
        return (
            key,
            car,
            lap_number,
            len(lap_samples),
            traffic_count,
            traffic_count / len(lap_samples),
        )

    traffic_df = queries.laps_in_traffic(
        spark, tables(laps=laps, car_location=[position(*sample) for sample in samples])
    )
    assert collect_sorted_rows(traffic_df) == [
        compute_expected_row(key, car, lap_number)
        for key in (1, 2)
        for car in (1, 4, 81)
        for lap_number in lap_intervals
    ]


def test_traffic_excludes_duplicate_superseded_and_incomplete_rows(spark, tables):
    driver_keys = [(1, 4), (1, 81), (1, None), (None, 4), (None, 81)]
    laps = [lap(*key, 1, 60.0) for key in driver_keys] + [
        lap(1, 4, None, 60.0),
        lap(1, 4, 2, None),
        lap(1, 4, 3, 60.0, None),
    ]
    locations = [
        position(*key, second, 10, 10)
        for key in driver_keys
        for second in (10, 20, None)
    ]
    locations += [position(1, 81, 20, None, 10, time_loaded=RELOAD_TIME)]
    traffic_df = queries.laps_in_traffic(
        spark, tables(laps=laps * 2, car_location=locations * 2)
    )
    assert collect_sorted_rows(traffic_df) == [
        (1, 4, 1, 2, 1, 0.5),
        (1, 81, 1, 1, 1, 1.0),
    ]
    assert (
        collect_sorted_rows(
            queries.laps_in_traffic(spark, tables(car_location=locations))
        )
        == []
    )
    assert collect_sorted_rows(queries.laps_in_traffic(spark, tables(laps=laps))) == []
