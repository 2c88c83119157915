"""Detect near-duplicate documents with SimHash (Charikar, 2002) and an exact vantage-point tree search.

Fingerprints are deduplicated before the search, so its cost does not depend on the number of exact duplicates. The
top of the tree is fitted on a small sample and partitions the distinct fingerprints into overlapping shards. Each
task then builds the rest of the tree for its shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.blocks import TextBlock, map_texts
from kerbline.llm.frames import bounded_sample, named, row_key, share
from kerbline.llm.groups import find_component_representatives
from kerbline.llm.vantage_tree import ShardTree, find_pairs_within_radius
from kerbline.operators.components import compute_local_components
from kerbline.operators.joins import lookup_join
from kerbline.operators.rows import first_per_key
from kerbline.sources.scratch import materialize

SEED = 42
SAMPLES_PER_SHARD = 32
SHINGLES_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class SimHashConfig:
    """Similarity and sharding settings. `shard_fingerprints` and `max_sample` do not affect the results."""

    shingle_words: int = 3
    max_distance: int = 2
    shard_fingerprints: int = 8192
    # Once the sample reaches this limit, shard size grows instead, at eight bytes per fingerprint.
    max_sample: int = 200_000


def fingerprint(
    text: Column | str, shingle_words: int = SimHashConfig.shingle_words
) -> Column:
    """Compute a signed 64-bit SimHash, setting each bit that is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle counts. Text shorter
    than one shingle is treated as a single shingle, and text with no words has fingerprint 0.
    """

    def hash_text(text: bytes) -> int:
        words = text.lower().split()
        width = min(shingle_words, len(words))
        num_shingles = len(words) - width + 1 if words else 0
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, num_shingles, SHINGLES_PER_BATCH):
            columns = (
                words[start + shift : start + shift + SHINGLES_PER_BATCH]
                for shift in range(width)
            )
            hashes = np.fromiter(
                map(
                    xxhash.xxh64_intdigest, map(b" ".join, zip(*columns)), repeat(SEED)
                ),
                np.uint64,
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
        return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])

    def hash_block(block: TextBlock) -> pa.Array:
        return pa.array([hash_text(text) for text in block.texts()], pa.int64())

    return map_texts(text, hash_block, "bigint")


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, hex `fingerprint`, and `component_id` (the lowest id in its connected component).

    Texts are not truncated. Null and blank texts have fingerprint 0 and are matched like any other. Rows with null or
    duplicate ids are grouped by their own text; `component_id` is null only if every id in the group is null.
    Other columns are ignored, and empty input returns no rows.
    """
    return _with_representatives(docs, config, id_column, text_column).select(
        F.col("key.id").alias("doc_id"),
        F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row per group: the lowest id, nulls last, with ties broken by a hash of the text."""
    keep_keys = (
        _with_representatives(docs, config, id_column, text_column)
        .filter("key = leader")
        .select("key")
        .distinct()
    )
    # Cast to the materialized key's exact type so the window and the join share a single shuffle of the texts.
    key = row_key(named(id_column), named(text_column)).cast(
        keep_keys.schema["key"].dataType
    )
    keyed_docs = docs.select(key.alias("key"), F.struct("*").alias("document"))
    tiebreaker = F.xxhash64(F.col("document").cast("string"))
    return (
        first_per_key(keyed_docs, ["key"], [tiebreaker])
        .join(keep_keys, "key", "left_semi")
        .select("document.*")
    )


def find_similar_fingerprints(
    fingerprints: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    column: str = "fingerprint",
) -> DataFrame:
    """Return each pair of distinct non-null fingerprints within `max_distance` once, as `a`, `b` and `distance`."""

    def find_pairs(shard: pa.Table) -> pa.Table:
        return _build_edge_table(
            list(
                find_pairs_within_radius(_to_uint64(shard["node"]), config.max_distance)
            )
        )

    nodes = materialize(
        fingerprints.select(named(column).alias("node")).dropna().distinct(),
        "fingerprints",
    )
    pairs = (
        _assign_shards(nodes, config)
        .groupBy("shard")
        .applyInArrow(find_pairs, "a bigint, b bigint")
    )
    return pairs.distinct().withColumn("distance", F.expr("bit_count(a ^ b)"))


def _with_representatives(
    docs: DataFrame, config: SimHashConfig, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's `key`, its fingerprint as `node`, and the key of its group's representative as `leader`."""

    def find_spanning_edges(shard: pa.Table) -> pa.Table:
        """Reduce the shard's pairs to a spanning forest: the same components, with fewer edges than fingerprints."""
        forests = [
            compute_local_components(a, b)
            for a, b in find_pairs_within_radius(
                _to_uint64(shard["node"]), config.max_distance
            )
        ]
        return _build_edge_table(
            [compute_local_components(*map(np.concatenate, zip(*forests)))]
            if forests
            else []
        )

    text = named(text_column)
    keyed = docs.select(
        row_key(named(id_column), text).alias("key"),
        fingerprint(text, config.shingle_words),
    )
    fingerprints = materialize(keyed.toDF("key", "node"), "fingerprints")
    min_key = F.min(F.struct(F.col("key.id").isNull().alias("unnamed"), "key")).alias(
        "first"
    )
    nodes = materialize(
        fingerprints.groupBy("node").agg(min_key, F.count("*").alias("copies")),
        "classes",
    )

    edges = (
        _assign_shards(nodes.select("node"), config)
        .groupBy("shard")
        .applyInArrow(find_spanning_edges, "a long, b long")
    )
    # Materialize the edges, or each task would need a second Python worker to merge them as they are produced.
    edges = materialize(edges, "links")
    duplicates = nodes.join(
        find_component_representatives(nodes, edges), "node", "left"
    ).filter("copies > 1 OR leader IS NOT NULL")
    representatives = duplicates.selectExpr(
        "node", "coalesce(leader, first).key AS leader"
    )
    joined = lookup_join(
        fingerprints, representatives, ["node"], salt_by=["key"], how="left", salts=2
    )
    return joined.withColumn("leader", F.coalesce("leader", "key"))


def _assign_shards(nodes: DataFrame, config: SimHashConfig) -> DataFrame:
    sample_size = min(
        nodes.count() * SAMPLES_PER_SHARD // config.shard_fingerprints,
        config.max_sample,
    )
    sample = _to_uint64(bounded_sample(nodes, sample_size, "node").toArrow()["node"])
    broadcast_tree = share(
        nodes.sparkSession,
        ShardTree.fit(sample, config.max_distance, SAMPLES_PER_SHARD),
    )

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, points in broadcast_tree.value.route(_to_uint64(batch["node"])):
                yield pa.record_batch({"shard": shard, "node": points.view(np.int64)})

    return nodes.mapInArrow(route_to_shards, "shard bigint, node bigint")


def _to_uint64(fingerprints: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return fingerprints.to_numpy().view(np.uint64)


def _build_edge_table(batches: list[tuple[np.ndarray, np.ndarray]]) -> pa.Table:
    a, b = np.concatenate([np.empty((2, 0), np.uint64), *batches], axis=1).view(
        np.int64
    )
    return pa.table({"a": a, "b": b})
