"""Near-duplicate vector detection: retrieve candidates from a Hamming index, then rerank by exact cosine similarity.

Exact duplicates are first collapsed into one weighted vector. The hash tables use learned binary codes and store no
vectors; these are joined back only for candidates with a similar sketch. Large buckets are split into tiles, each of
which returns link counts and a spanning forest rather than pairs. A dense core would skew a bucket in every table,
so it gets a dedicated bucket where its members are compared only with nearby non-members. The cost of a very large
near-duplicate cluster is therefore linear in its size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.binary_codes import (
    MAX_KEY_BITS,
    HammingIndex,
    fit_index,
    normalize_rows,
)
from kerbline.llm.frames import bounded_sample, named, share
from kerbline.llm.groups import find_component_representatives
from kerbline.operators.components import compute_local_components
from kerbline.operators.joins import lookup_join
from kerbline.sources.scratch import materialize

# A tile is identified by vector length, bucket, and the pair of strips being compared.
_TILE_KEY = ("length", "bucket", "low", "high")


@dataclass(frozen=True)
class EmbeddingSearchSettings:
    """Similarity threshold and index settings for near-duplicate search."""

    min_cosine: float = 0.95
    # Target recall for pairs whose similarity is exactly `min_cosine`.
    recall: float = 0.99
    # Maximum number of distinct vectors used to fit the codes; all vectors are indexed.
    max_sample: int = 16_384
    # Approximate number of vectors in each of a tile's two strips. Does not affect results.
    strip_vectors: int = 512


def find_near_duplicate_vectors(
    vectors: DataFrame,
    settings: EmbeddingSearchSettings = EmbeddingSearchSettings(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` (lowest id in the connected component) and `kept` per input row.

    Pairs below `min_cosine` are never linked. Vectors that are null, empty or zero, or that contain a null, NaN or
    infinity, have no links, and vectors of different lengths are never linked. Duplicate rows link to each other.
    A row with a null id can have links but is never kept. Other columns are ignored, and empty input produces
    empty output.
    """
    vector = named(vector_column)
    digest = F.struct(
        F.xxhash64(vector).alias("high"), F.xxhash64(F.lit(1), vector).alias("low")
    )
    rows = vectors.select(
        named(id_column).alias("vec_id"),
        vector.alias("vector"),
        F.when(_is_finite_nonzero(vector), digest).alias("digest"),
    )
    valid_rows = rows.filter("digest IS NOT NULL")
    index = fit_vector_index(valid_rows.select("vector"), settings)
    broadcast_index = share(vectors.sparkSession, index)
    deduplicated = valid_rows.groupBy("digest").agg(
        F.first("vector").alias("vector"),
        F.count("*").alias("copies"),
        F.min("vec_id").alias("first"),
    )
    encoded = deduplicated.select(
        "*",
        F.monotonically_increasing_id().alias("node"),
        _encode_vector(broadcast_index).alias("code"),
    )
    nodes = materialize(
        encoded.select(*deduplicated.columns, "node", "code.*"), "codes"
    )

    links = _rerank(
        _find_candidates(nodes, index.radius, settings.strip_vectors),
        nodes,
        broadcast_index,
        settings.min_cosine,
    )
    links = materialize(links.unionByName(_compute_core_links(nodes)), "links")
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    representatives = find_component_representatives(
        nodes, links.selectExpr("node AS a", "root AS b")
    )
    link_totals = (
        nodes.join(degrees.join(representatives, "node", "left"), "node", "left")
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(leader, first) AS leader",
        )
        .filter("n_links > 0")
    )
    joined = lookup_join(
        rows.drop("vector"),
        link_totals,
        ["digest"],
        salt_by=["vec_id"],
        how="left",
        salts=2,
    )
    return joined.selectExpr(
        "vec_id",
        "coalesce(n_links, 0L) AS n_links",
        "coalesce(leader, vec_id) AS component_id",
        "coalesce(vec_id = coalesce(leader, vec_id), false) AS kept",
    )


def fit_vector_index(
    vectors: DataFrame, settings: EmbeddingSearchSettings = EmbeddingSearchSettings()
) -> HammingIndex:
    """Fit the index on a bounded sample of column `vector`, using only vectors of the sample's most common length."""
    sample = bounded_sample(vectors, settings.max_sample, "vector").toArrow()["vector"]
    lengths = pc.list_value_length(sample)
    unit_vectors = (
        _to_unit_vectors(sample.filter(pc.equal(lengths, pc.mode(lengths)[0]["mode"])))
        if len(sample)
        else np.eye(2)
    )
    return fit_index(
        unit_vectors, vectors.count(), settings.min_cosine, settings.recall
    )


def _is_finite_nonzero(vector: Column) -> Column:
    """Check that a vector is null-free, finite and nonzero. NaN sorts above infinity, so checking min and max suffices."""
    min_value = F.array_min(vector)
    max_value = F.array_max(vector)
    has_no_nulls = F.array_size(F.array_compact(vector)) == F.array_size(vector)
    return (
        has_no_nulls
        & (min_value > -np.inf)
        & (max_value < np.inf)
        & ((min_value != 0) | (max_value != 0))
    )


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return normalize_rows(pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1))


def _encode_vector(broadcast_index: Broadcast) -> Column:
    """Encode column `vector` as a struct of `sketch`, `core` (-1 if none) and `buckets` (negative ids for cores)."""

    def encode_same_length(index: HammingIndex, unit_vectors: np.ndarray) -> pa.Array:
        (keys, sketches), (core, near_core) = index.encode(unit_vectors), index.cores(
            unit_vectors
        )
        core_ids = np.broadcast_to(np.arange(near_core.shape[1]), near_core.shape)
        bucket_mask = np.hstack(
            [
                np.broadcast_to(core[:, None] < 0, keys.shape),
                near_core | (core_ids == core[:, None]),
            ]
        )
        offsets = np.append(0, bucket_mask.sum(axis=1).cumsum()).astype(np.int32)
        buckets = pa.ListArray.from_arrays(
            offsets, np.hstack([keys, ~core_ids])[bucket_mask]
        )
        return pa.StructArray.from_arrays(
            [sketches, core, buckets], ["sketch", "core", "buckets"]
        )

    def encode(vectors: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(vectors).to_numpy()
        parts = [
            encode_same_length(
                broadcast_index.value,
                _to_unit_vectors(vectors.filter(lengths == length)),
            )
            for length in np.unique(lengths)
        ]
        return pa.concat_arrays(parts).take(lengths.argsort(kind="stable").argsort())

    return F.arrow_udf(encode, "sketch bigint, core bigint, buckets array<bigint>")(
        "vector"
    )


def _find_candidates(nodes: DataFrame, radius: int, strip_vectors: int) -> DataFrame:
    """Return entries that may have a link in their bucket, with their `strip` and the strip range to compare (`meets`).

    Near duplicates collide in most tables, so unsplit buckets are deduplicated by candidate set, keeping the first.
    """
    entries = nodes.select(
        "node", "sketch", "core", F.explode("buckets").alias("bucket")
    )
    entries = entries.withColumn("at_home", F.expr("bucket < 0 AND bucket = ~core"))
    strip_counts = entries.groupBy("bucket").agg(
        F.expr(f"ceil(count_if(NOT at_home) / {strip_vectors}) AS strips"),
        F.expr(f"ceil(count_if(at_home) / {strip_vectors}) AS home_strips"),
    )
    strip_counts = materialize(
        strip_counts.filter("strips > 1 OR bucket < 0"), "divided"
    )
    assignments = lookup_join(
        entries, strip_counts, ["bucket"], salt_by=["node"], how="left"
    ).selectExpr(
        "bucket",
        "struct(node, sketch) AS member",
        "strips IS NOT NULL AS divided",
        "if(at_home, strips + pmod(xxhash64(node), home_strips), coalesce(pmod(xxhash64(node), strips), 0)) AS strip",
        """if(bucket < 0 AND NOT at_home, struct(strips AS first, strips + home_strips - 1 AS last),
              struct(0L AS first, coalesce(strips - 1, 0) AS last)) AS meets""",
    )

    members = F.collect_list("member").alias("members")
    strips = (
        assignments.filter("meets.first <= meets.last")
        .groupBy("bucket", "divided", "strip", "meets")
        .agg(members)
    )
    has_neighbour = f"exists(members, b -> a.node != b.node AND bit_count(a.sketch ^ b.sketch) <= {radius})"
    candidates_expr = (
        f"sort_array(filter(members, a -> divided OR {has_neighbour}).node) AS nodes"
    )
    candidate_sets = strips.selectExpr(
        "*", candidates_expr, "if(divided, bucket, NULL) AS part_of"
    ).filter("size(nodes) > 0")
    distinct_sets = candidate_sets.groupBy("nodes", "part_of", "strip", "meets").agg(
        F.min("bucket").alias("bucket")
    )
    return distinct_sets.selectExpr(
        "bucket", "strip", "meets", "explode(nodes) AS node"
    )


def _rerank(
    candidates: DataFrame,
    nodes: DataFrame,
    broadcast_index: Broadcast,
    min_cosine: float,
) -> DataFrame:
    """Verify candidates and return, per tile and linked `node`, its linked row count (`links`) and component `root`."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _verify_tile_pairs(tiles, broadcast_index.value, min_cosine)
            for tiles in _rebatch_by_tile(batches)
        )

    tiled = (
        candidates.join(nodes.select("node", "vector", "copies", "sketch"), "node")
        .withColumn("other", F.expr("explode(sequence(meets.first, meets.last))"))
        .selectExpr(
            "*",
            "least(strip, other) AS low",
            "greatest(strip, other) AS high",
            "size(vector) AS length",
        )
        .drop("meets", "other")
    )
    sorted_tiles = tiled.repartition(*_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, "strip"
    )
    return sorted_tiles.mapInArrow(
        verify_batches, "node bigint, links bigint, root bigint"
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches of complete tiles of one vector length. Most tiles are tiny, so per-tile call overhead would dominate."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_tile_start = _find_group_boundaries(rows, *_TILE_KEY)[-2]
        pending = [rows[last_tile_start:]]
        if last_tile_start:
            yield from (
                rows[start:end]
                for start, end in pairwise(
                    _find_group_boundaries(rows[:last_tile_start], "length")
                )
            )
    yield from pending


def _find_group_boundaries(rows: pa.RecordBatch, *key_columns: str) -> list[int]:
    key_changed = np.any(
        [np.diff(rows[name].to_numpy()) for name in key_columns], axis=0
    )
    return [0, *(np.flatnonzero(key_changed) + 1).tolist(), len(rows)]


def _verify_tile_pairs(
    tiles: pa.RecordBatch, index: HammingIndex, min_cosine: float
) -> pa.RecordBatch:
    node, copies, sketch, strip, low, high, bucket = (
        tiles[name].to_numpy()
        for name in ("node", "copies", "sketch", "strip", "low", "high", "bucket")
    )
    unit_vectors = _to_unit_vectors(tiles["vector"])
    pairs = []
    for start, end in pairwise(_find_group_boundaries(tiles, *_TILE_KEY)):
        left, right = (
            start + np.flatnonzero(strip[start:end] == side[start])
            for side in (low, high)
        )
        i, j = np.nonzero(unit_vectors[left] @ unit_vectors[right].T >= min_cosine)
        pairs.append((left[i], right[j]))
    a, b = np.concatenate(pairs, axis=1)
    pair_mask = (a < b) & (
        np.bitwise_count((sketch[a] ^ sketch[b]).view(np.uint64)) <= index.radius
    )
    a, b = a[pair_mask], b[pair_mask]

    # Count each pair only in the first table where it collides. With many tables the keys are larger than the
    # vector, so they are recomputed rather than shuffled.
    keys = index.encode(unit_vectors)[0]
    bucket_table = bucket >> MAX_KEY_BITS
    for table in range(bucket_table.max()):
        is_first_collision = (bucket_table[a] <= table) | (
            keys[a, table] != keys[b, table]
        )
        a = a[is_first_collision]
        b = b[is_first_collision]
    link_counts = np.bincount(
        np.append(a, b), np.append(copies[b], copies[a]), len(node)
    ).astype(np.int64)
    linked, root = compute_local_components(a, b)
    return pa.record_batch(
        {"node": node[linked], "links": link_counts[linked], "root": node[root]}
    )


def _compute_core_links(nodes: DataFrame) -> DataFrame:
    """Derive the links within each core from row counts. The index bounds the number of cores, so broadcasting is safe."""
    members = nodes.filter("core >= 0").select("core", "node", "copies")
    cores = members.groupBy("core").agg(
        F.sum("copies").alias("size"), F.min("node").alias("root")
    )
    return members.join(F.broadcast(cores), "core").selectExpr(
        "node", "size - copies AS links", "root"
    )
