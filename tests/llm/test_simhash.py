import string
from collections import Counter

import numpy as np
import pytest
import xxhash

from kerbline.llm import queries
from kerbline.llm.simhash import (
    SimHashConfig,
    find_similar_fingerprints,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from kerbline.llm.vantage_tree import ShardTree, find_pairs_within_radius
from tests.building import collect_sorted_rows
from tests.llm.graphs import min_reachable_ids
from tests.llm.inventing import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)


def reference_fingerprint(text: str | None) -> int:
    words = split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(
    ids: list[int], texts: list[str | None], max_distance: int = 2
) -> list[tuple]:
    fingerprints = np.array([reference_fingerprint(text) for text in texts], np.uint64)
    group_ids = min_reachable_ids(
        ids, np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    )
    return sorted(zip(ids, (f"{value:016x}" for value in fingerprints), group_ids))


def reference_pairs(points: np.ndarray, radius: int) -> set[tuple]:
    a, b = np.nonzero(np.triu(np.bitwise_count(points[:, None] ^ points) <= radius, 1))
    return set(zip(points[a].tolist(), points[b].tolist()))


@pytest.fixture(scope="module")
def points():
    """Return random fingerprints, neighbors of each at Hamming distances 1 to 4, and one dense cluster."""
    rng = np.random.default_rng(3)
    random_walks = [rng.integers(2**64, size=700, dtype=np.uint64)]
    for _ in range(4):
        random_walks.append(
            random_walks[-1]
            ^ np.uint64(1) << rng.integers(64, size=700, dtype=np.uint64)
        )
    return np.unique(
        np.concatenate(
            [
                *random_walks,
                random_walks[0][0] ^ rng.integers(2**11, size=700, dtype=np.uint64),
            ]
        )
    )


@pytest.mark.parametrize("radius", [1, 2, 4])
def test_overlapping_shards_cover_all_pairs_within_radius(points, radius):
    shard_ids, routed_points = map(
        np.concatenate, zip(*ShardTree.fit(points[::9], radius, 60).route(points))
    )
    actual = {
        pair
        for shard_id in np.unique(shard_ids)
        for a, b in find_pairs_within_radius(
            routed_points[shard_ids == shard_id], radius
        )
        for pair in zip(a.tolist(), b.tolist())
    }
    assert actual == reference_pairs(points, radius)
    assert np.bincount(shard_ids).max() < len(points) / 3


def test_pair_search_matches_brute_force(spark, points):
    values = [None, *points.view(np.int64).tolist() * 2]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    pairs = find_similar_fingerprints(
        fingerprints_df, SimHashConfig(shard_fingerprints=600)
    ).collect()
    assert sorted((a % 2**64, b % 2**64) for a, b, _ in pairs) == sorted(
        reference_pairs(points, 2)
    )


def test_sample_groups_match_brute_force(spark, small_data_dir):
    docs = read_sample_rows(small_data_dir, "documents")
    expected = reference_groups(
        [doc["doc_id"] for doc in docs], [doc["text"] for doc in docs]
    )
    assert (
        collect_sorted_rows(queries.simhash_groups(spark, small_data_dir)) == expected
    )


def test_near_duplicates_are_grouped_transitively_across_shards(
    spark, random, nothing_is_small
):
    texts = [
        *EDGE_CASE_TEXTS,
        "TWO words",
        generate_text(random, 70_000),
        *[generate_text(random, 9)] * 80,
    ]
    for _ in range(6):
        words = generate_text(random, 300).split()
        for _ in range(25):
            words[random.randrange(len(words))] = "edited"
            texts.append(" ".join(words))
    random.shuffle(texts)
    expected = reference_groups(list(range(len(texts))), texts)
    assert (
        collect_sorted_rows(
            find_near_duplicate_groups(
                documents(spark, texts), SimHashConfig(shard_fingerprints=40)
            )
        )
        == expected
    )
    assert (
        len({group_id for *_, group_id in expected})
        < len({fingerprint for _, fingerprint, _ in expected}) - 30
    )


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    rows = [
        (5, "a b c d", "x"),
        (5, "a b c d", "x"),
        (5, "a b c d", "y"),
        (7, "A  b c D", "x"),
        (None, "a b c d", "x"),
    ]
    rows += [
        (5, "another text", None),
        (None, "no id at all", "x"),
        (None, "NO id at all", "x"),
        (9, None, "x"),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame([*rows, (10, " ", "x")], DOCUMENT_SCHEMA)
    )
    deduplicated = drop_near_duplicates(docs_df).collect()
    assert all(row[3:] == tuple(CONFLICTING_COLUMNS) for row in deduplicated)
    assert Counter(
        (row.doc_id, row.text and row.text.lower()) for row in deduplicated
    ) == Counter(
        [(5, "a b c d"), (5, "another text"), (None, "no id at all"), (9, None)]
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
