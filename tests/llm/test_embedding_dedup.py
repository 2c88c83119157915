import math

import numpy as np
import pytest

from kerbline.llm import queries
from kerbline.llm.binary_codes import fit_index, learn_rotation, normalize_rows
from kerbline.llm.embedding_dedup import (
    EmbeddingSearchSettings,
    find_near_duplicate_vectors,
)
from tests.building import collect_sorted_rows
from tests.llm.graphs import min_reachable_ids
from tests.llm.inventing import read_sample_rows, with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def rotate_vectors(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def reference_groups(ids: list[int], vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    rows = zip(ids, adjacency.sum(axis=1) - 1, min_reachable_ids(ids, adjacency))
    return sorted(
        (vec_id, degree, group_id, vec_id == group_id)
        for vec_id, degree, group_id in rows
    )


def test_learned_rotation_is_orthogonal_and_reduces_quantization_error():
    points = np.random.default_rng(0).normal(size=(500, 12)) * np.linspace(0.2, 3, 12)
    initial, learned = (
        learn_rotation(points, np.random.default_rng(1), steps) for steps in (0, 20)
    )
    assert learned @ learned.T == pytest.approx(np.eye(12), abs=1e-9)
    assert np.abs(points @ learned).sum() > 1.03 * np.abs(points @ initial).sum()


@pytest.mark.parametrize(
    "dimensions, shift, population",
    [(64, 0, 10**4), (64, 0, 10**9), (64, 1, 10**5), (4, 0, 10**3), (300, 0, 10**5)],
)
def test_codes_are_balanced_and_match_held_out_pairs_at_threshold(
    dimensions, shift, population
):
    rng = np.random.default_rng(2)
    sample, held_out = (
        normalize_rows(rng.normal(shift, size=(1500, dimensions))) for _ in range(2)
    )
    index = fit_index(sample, population, 0.95, 0.99)
    (keys, sketches), (neighbor_keys, neighbor_sketches) = map(
        index.encode, (held_out, rotate_vectors(held_out, 0.95, rng))
    )
    within_radius = (
        np.bitwise_count((sketches ^ neighbor_sketches).view(np.uint64)) <= index.radius
    )
    assert ((keys == neighbor_keys).any(axis=1) & within_radius).mean() > 0.97
    assert np.abs(index.bits(held_out).mean(axis=0) - 0.5).max() < 0.15


def test_search_has_high_recall_and_no_false_positives(spark):
    rng = np.random.default_rng(3)
    base = normalize_rows(rng.normal(size=(900, 64)))
    vectors = np.concatenate(
        [
            base,
            3 * rotate_vectors(base[:500], 0.9501, rng),
            rotate_vectors(base[500:], 0.9499, rng),
        ]
    )
    actual = collect_sorted_rows(
        find_near_duplicate_vectors(
            spark.createDataFrame(enumerate(vectors.tolist()), VECTOR_SCHEMA)
        )
    )
    expected = reference_groups(list(range(len(vectors))), vectors)
    assert all(
        row[1] <= expected_row[1]
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert sum(row[1] for row in actual) >= 0.97 * sum(
        expected_row[1] for expected_row in expected
    )


@pytest.fixture
def batches_cut_through_tiles(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_skewed_group_counts_are_exact_across_cores_and_tiles(
    spark, nothing_is_small, batches_cut_through_tiles
):
    rng = np.random.default_rng(4)
    base = normalize_rows(rng.normal(size=(300, 32)))
    skewed_group = [
        rotate_vectors(base[[0] * count], cosine, rng)
        for count, cosine in ((200, 0.999), (40, 0.98), (10, 0.9))
    ]
    chain = [base[[1]]]
    for _ in range(8):
        chain.append(rotate_vectors(chain[-1], 0.97, rng))
    vectors = rng.permutation(
        np.concatenate([base, *skewed_group, *skewed_group[1:], *chain, base[[2] * 50]])
    )
    vectors_df = spark.createDataFrame(enumerate(vectors.tolist()), VECTOR_SCHEMA)
    result_df = find_near_duplicate_vectors(
        vectors_df, EmbeddingSearchSettings(recall=0.999999, strip_vectors=32)
    )
    assert collect_sorted_rows(result_df) == reference_groups(
        list(range(len(vectors))), vectors
    )


def test_edges_between_adjacent_cores_and_border_vectors_are_counted_once(spark):
    rng = np.random.default_rng(5)
    base = normalize_rows(rng.normal(size=(100, 32)))
    centers = [
        base[[0]],
        rotate_vectors(base[[0]], 0.955, rng),
        rotate_vectors(base[[0]], 0.945, rng),
    ]
    groups = [rotate_vectors(center[[0] * 80], 0.993, rng) for center in centers] + [
        rotate_vectors(base[[0] * 20], 0.955, rng)
    ]
    vectors = rng.permutation(np.concatenate([base, *groups]))
    core_ids, probes = fit_index(vectors, len(vectors), 0.95, 0.99).cores(vectors)
    assert probes[core_ids >= 0].any() and probes[core_ids < 0].any()

    vectors_df = spark.createDataFrame(enumerate(vectors.tolist()), VECTOR_SCHEMA)
    result_df = find_near_duplicate_vectors(
        vectors_df, EmbeddingSearchSettings(recall=0.999999, strip_vectors=32)
    )
    assert collect_sorted_rows(result_df) == reference_groups(
        list(range(len(vectors))), vectors
    )


def test_sample_groups_match_brute_force(spark, small_data_dir):
    rows = read_sample_rows(small_data_dir, "embeddings")
    expected = reference_groups(
        [row["vec_id"] for row in rows], np.array([row["embedding"] for row in rows])
    )
    assert (
        collect_sorted_rows(queries.embedding_groups(spark, small_data_dir)) == expected
    )


def test_handles_edge_case_vectors_ids_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    rows += [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (None, [1.0, 1.0]),
        (22, [-1.0, -1.0]),
    ]
    rows += [
        (30, [0.0, 1.0]),
        (30, [0.0, 1.0]),
        (40, [1.0, 1.0, 0.0]),
        (41, [2.0, 2.0, 0.0]),
    ]
    assert collect_sorted_rows(
        find_near_duplicate_vectors(
            with_conflicting_columns(spark.createDataFrame(rows, VECTOR_SCHEMA))
        )
    ) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(14)),
        *[
            (20, 2, 20, True),
            (21, 2, 20, False),
            (22, 0, 22, True),
            (30, 1, 30, True),
            (30, 1, 30, True),
        ],
        *[(40, 1, 40, True), (41, 1, 40, False), (None, 2, 20, False)],
    ]


def test_handles_empty_input(spark):
    assert (
        find_near_duplicate_vectors(spark.createDataFrame([], VECTOR_SCHEMA)).collect()
        == []
    )
