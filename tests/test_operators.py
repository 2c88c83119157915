"""Compare each operator with a naive reference implementation on random data skewed towards one hot key."""

import math
from itertools import combinations, groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbline.functions.keys import ascending
from kerbline.operators.components import connected_components
from kerbline.operators.joins import interval_join, lookup_join, pair_join
from kerbline.operators.nearest import join_nearest_by_fraction, join_nearest_by_time
from kerbline.operators.neighbours import find_nearest_neighbours
from kerbline.operators.numbering import with_row_number
from kerbline.operators.rows import latest_per_key
from kerbline.operators.spans import find_activity_spans, find_flagged_spans
from tests.building import timestamp_at, collect_sorted_rows, has_same_rows


@pytest.fixture
def random():
    return Random(5)


def hot_key(rng) -> int:
    return rng.choice([0, 0, 0, 1, 2, 3])


def test_latest_per_key_keeps_entire_latest_row_and_drops_null_keys(spark):
    versions = [
        (1, 9, 1),
        (1, None, 2),
        (2, 5, None),
        (2, 4, 1),
        (3, 1, 1),
        (3, 2, 1),
        (3, 2, 1),
        (None, 1, 1),
    ]
    df = spark.createDataFrame(versions, "key long, value long, time_loaded long")
    assert collect_sorted_rows(latest_per_key(df, ["key"])) == [
        (1, None, 2),
        (2, 4, 1),
        (3, 2, 1),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, nothing_is_small, random, how):
    rows = [(hot_key(random), number) for number in range(60)] + [
        (None, None),
        (0, None),
    ]
    facts_df = spark.createDataFrame(rows, "k long, n long")
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (1, "c"), (None, "d")], "k long, label string"
    )
    assert collect_sorted_rows(
        lookup_join(facts_df, lookup_df, ["k"], salt_by=["n"], how=how)
    ) == collect_sorted_rows(facts_df.join(lookup_df, "k", how))


def test_interval_join_returns_each_match_once_for_any_interval_length(spark, random):
    points = [(hot_key(random), random.randint(-200, 200)) for _ in range(300)] + [
        (0, 2**62)
    ]
    starts = [(hot_key(random), random.randint(-200, 200)) for _ in range(80)]
    intervals = [
        (key, low, low + random.choice([-3, 0, 1, 7, 40, 700, 10**9]))
        for key, low in starts
    ]
    intervals.append((0, -(2**63), 2**63 - 1))
    joined_df = interval_join(
        spark.createDataFrame([*points, (0, None), (None, 1)], "k long, p long"),
        spark.createDataFrame(
            [*intervals, (0, None, 5), (None, 0, 5)], "k long, low long, high long"
        ),
        ["k"],
        at="p",
        between=("low", "high"),
        bucket_width=4,
    )
    expected = [
        (k, p, low, high)
        for k, p in points
        for key, low, high in intervals
        if k == key and low <= p <= high
    ]
    assert has_same_rows(joined_df, expected)


def test_pair_join_returns_all_pairs_across_tiles(spark, random):
    members = [(hot_key(random), member_id) for member_id in range(40)]
    pairs_df = pair_join(
        spark.createDataFrame(members, "k long, m long"), ["k"], "m", tile_side=3
    )
    assert has_same_rows(
        pairs_df.select("a.m", "b.m"),
        [(a, b) for (j, a), (k, b) in combinations(members, 2) if j == k],
    )


@pytest.mark.parametrize("keys, max_rows", [(["k"], 1000), (["k"], 10), ([], 10)])
def test_row_numbers_are_consecutive_with_duplicate_rows(spark, random, keys, max_rows):
    values = [
        (random.choice([0, 0, 1, None]), random.choice([5, 5, 5, 1, 9, None]))
        for _ in range(400)
    ]
    df = spark.createDataFrame(values, "k long, v long").select(*keys, "v")
    groups = groupby(collect_sorted_rows(df), lambda row: row[:-1])
    expected = [
        (*row, row_number)
        for _, group in groups
        for row_number, row in enumerate(group, 1)
    ]
    assert has_same_rows(
        with_row_number(df, keys, ascending("v"), "n", max_rows), expected
    )


def test_join_nearest_by_time_matches_across_bucket_boundaries(spark, random):
    def generate_series():
        return {
            (hot_key(random), 600 * random.randrange(6) + random.randint(-12, 12) / 4)
            for _ in range(150)
        }

    def find_nearest(key, second):
        within_tolerance = [
            other for k, other in candidates if k == key and abs(other - second) <= 0.5
        ]
        return min(
            within_tolerance,
            key=lambda other: (abs(other - second), -other),
            default=None,
        )

    probes = generate_series()
    candidates = generate_series()
    input_dfs = [
        make_samples_df(spark, [(*row, True) for row in rows])
        for rows in (probes, candidates)
    ]
    matched_df = join_nearest_by_time(*input_dfs, ["k"], "t", 0.5).select(
        "k", "t", "nearest.t"
    )
    assert has_same_rows(
        matched_df,
        [
            (key, timestamp_at(second), timestamp_at(find_nearest(key, second)))
            for key, second in probes
        ],
    )


def test_join_nearest_by_time_keeps_null_keys_and_null_values(spark):
    schema = "k long, t timestamp_ntz, v long"
    probes_df = spark.createDataFrame(
        [
            (1, timestamp_at(0), None),
            (1, timestamp_at(5), 1),
            (None, timestamp_at(0), 2),
            (1, None, 3),
        ],
        schema,
    )
    candidates_df = spark.createDataFrame(
        [
            (1, timestamp_at(0.25), None),
            (1, timestamp_at(0.5), 7),
            (None, timestamp_at(0.5), 8),
            (1, None, 9),
        ],
        schema,
    )
    assert has_same_rows(
        join_nearest_by_time(probes_df, candidates_df, ["k"], "t", 0.5),
        [
            (1, timestamp_at(0), None, (timestamp_at(0.25), None)),
            (1, timestamp_at(5), 1, None),
            (None, timestamp_at(0), 2, (timestamp_at(0.5), 8)),
        ],
    )
    assert (
        collect_sorted_rows(
            join_nearest_by_time(probes_df, candidates_df.limit(0), ["k"], "t", 0.5),
            "nearest",
        )
        == [(None,)] * 3
    )
    assert (
        collect_sorted_rows(
            join_nearest_by_time(probes_df.limit(0), candidates_df, ["k"], "t", 0.5)
        )
        == []
    )


def test_join_nearest_by_fraction_breaks_ties_by_earliest_point(spark, random):
    path = list(
        enumerate(
            sorted(
                [0.0, 0.0, 1.0, 1.0, *(random.randrange(32) / 32 for _ in range(20))]
            )
        )
    )
    fractions = [step / 64 for step in range(-4, 70)]
    probes = [(0, fraction) for fraction in (*fractions, None, math.nan, math.inf)] + [
        (1, 0.5),
        (2, 0.5),
    ]
    points_df = spark.createDataFrame(
        [(0, *point) for point in path] + [(1, 0, None)], "k long, i long, share double"
    )
    matched_df = join_nearest_by_fraction(
        spark.createDataFrame(probes, "k long, share double"),
        points_df,
        ["k"],
        "share",
        "i",
    )
    expected = [
        (fraction, min(path, key=lambda point: abs(point[1] - fraction))[0])
        for fraction in fractions
    ]
    assert collect_sorted_rows(matched_df, "share", "nearest.i") == expected


def find_flagged_runs(samples, max_gap_seconds):
    """Return (key, start, end, count) for each run of consecutive flagged (key, second, flag) samples."""
    runs, previous = [], (None, None, False)
    for key, second, flag in sorted(samples, key=lambda sample: sample[:2]):
        if (
            flag
            and previous[2]
            and previous[0] == key
            and second - previous[1] <= max_gap_seconds
        ):
            runs[-1] = (key, runs[-1][1], timestamp_at(second), runs[-1][3] + 1)
        elif flag:
            runs.append((key, timestamp_at(second), timestamp_at(second), 1))
        previous = (key, second, flag)
    return runs


def make_samples_df(spark, samples):
    rows = [(key, timestamp_at(second), flag, 1) for key, second, flag in samples]
    return spark.createDataFrame(rows, "k long, t timestamp_ntz, flag boolean, n long")


def test_activity_spans_merge_across_bucket_boundaries(spark, random):
    samples = [(hot_key(random), 30 * random.randrange(300), True) for _ in range(900)]
    samples += [(9, second, True) for second in range(0, 9000, 60)]
    spans_df = find_activity_spans(
        make_samples_df(spark, samples), ["k"], "t", 60, ["sum(n) AS n"]
    )
    assert has_same_rows(spans_df, find_flagged_runs(samples, 60))


def test_flagged_spans_merge_across_bucket_boundaries(spark, random):
    sample_keys = {
        (hot_key(random), 1800 * random.randrange(20) + random.randint(-6, 6))
        for _ in range(700)
    }
    samples = [
        (key, second, random.choice([True, True, True, False, None]))
        for key, second in sample_keys
    ]
    samples += [(9, second, True) for second in range(0, 6000, 3)]
    spans_df = find_flagged_spans(
        make_samples_df(spark, samples), ["k"], "t", F.col("flag"), 3, ["sum(n) AS n"]
    )
    assert has_same_rows(spans_df, find_flagged_runs(samples, 3))


@pytest.mark.parametrize("max_edges_per_task", [60, 1000])
def test_connected_components_of_chain_star_and_ring_graphs(
    spark, random, max_edges_per_task
):
    node_ids = random.sample(range(10**6), 200)
    chain = node_ids[:120]
    star = node_ids[120:190]
    ring = node_ids[190:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(ring, ring[1:] + ring[:1]),
        (-1, -1),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "a long, b long"), max_edges_per_task
    )
    groups = groupby(
        collect_sorted_rows(components_df, "component", "node"), lambda row: row[0]
    )
    assert sorted([node for _, node in group] for _, group in groups) == sorted(
        map(sorted, (chain, star, ring))
    )


def test_component_ids_do_not_depend_on_row_order(spark):
    edges = [(node, node + 1) for node in range(50)]
    forward_df, reversed_df = (
        spark.createDataFrame(rows, "a long, b long").coalesce(1)
        for rows in (edges, edges[::-1])
    )
    assert collect_sorted_rows(connected_components(forward_df)) == collect_sorted_rows(
        connected_components(reversed_df)
    )


@pytest.mark.parametrize("max_points_per_cell", [25, 1000])
def test_nearest_neighbours_are_exact_without_slack(spark, random, max_points_per_cell):
    vectors = [
        (hot_key(random), [float(random.randrange(9)), random.gauss(0, 3), 7.0])
        for _ in range(250)
    ]
    vectors += (
        [(0, [1.0, 1.0, 1.0])] * 40
        + [(8, [0.0, 0.0, 0.0])]
        + [(9, [0.0, 0.0, 1.0])] * 2
    )
    vectors += [(7, [float(x), float(y), 0.0]) for x in range(7) for y in range(7)] + [
        (7, [1e6, 0.0, 0.0])
    ]
    vectors += [(-group, [4.0, 0.0, 7.0]) for group in range(1, 30)]
    rows = [
        (point_id, group, vector) for point_id, (group, vector) in enumerate(vectors)
    ]
    expected = [
        (point_id, rank, neighbour_id)
        for point_id, group, vector in rows
        for neighbours in [
            sorted(
                (math.dist(vector, v), n)
                for n, g, v in rows
                if g == group and n != point_id
            )
        ]
        for rank, (_, neighbour_id) in enumerate(neighbours[:3], 1)
    ]
    points_df = spark.createDataFrame(rows, "id long, group long, vector array<double>")
    assert (
        collect_sorted_rows(
            find_nearest_neighbours(points_df, 3, max_points_per_cell, slack=1),
            "id",
            "rank",
            "neighbour",
        )
        == expected
    )


def test_approximate_nearest_neighbours_have_high_recall_on_random_vectors(spark):
    vectors = np.random.default_rng(1).normal(200, 10, (3000, 10))
    rows = [(point_id, 0, vector) for point_id, vector in enumerate(vectors.tolist())]
    neighbours_df = find_nearest_neighbours(
        spark.createDataFrame(rows, "id long, group long, vector array<double>"), 5
    )
    distances = np.array(collect_sorted_rows(neighbours_df, "id", "rank", "distance"))[
        :, 2
    ].reshape(len(vectors), 5)
    exact_distances = np.array(
        [np.sort(np.linalg.norm(vectors - vector, axis=1))[1:6] for vector in vectors]
    )
    assert (distances <= exact_distances[:, -1:] + 1e-9).mean() > 0.95
    assert (distances <= 2 * exact_distances).all()
