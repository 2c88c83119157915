"""Connected components by local union-find and randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.operators.joins import lookup_join
from kerbline.sources.scratch import materialize

MAX_EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame,
    max_edges_per_task: int = MAX_EDGES_PER_TASK,
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute `(node, component)` from undirected edges `(a, b)`, using one of each component's nodes as its ID.

    Nodes without an edge to another node are excluded. Each task first runs union-find on its own edges, which
    resolves every component contained in a single task; `within` lists columns to repartition by so that related
    edges are co-located. The remaining graph of local components is then contracted iteratively: each node maps
    to the node with the lowest hash among itself and its neighbours. Reseeding the hash on every iteration shrinks
    any graph, including long chains, by a constant factor on average, so the iteration count is logarithmic and
    the edge count never grows. Once at most `max_edges_per_task` edges remain, a single task resolves them.
    """
    if within:
        edges = edges.repartition(*within).sortWithinPartitions(*within)
    local_labels = _label_per_partition(
        edges.filter("a != b").select("a", "b"), max_edges_per_task
    )
    window = Window.partitionBy("node").orderBy("component")
    ranked = local_labels.withColumns(
        {
            "lowest": F.first("component").over(window),
            "place": F.row_number().over(window),
        }
    )
    ranked = materialize(ranked, "pieces")

    mappings = [ranked.filter("place = 1").select("node", "component")]
    remaining = ranked.selectExpr("lowest AS a", "component AS b").filter("a != b")
    while (edge_count := remaining.count()) > max_edges_per_task:
        mapping = materialize(
            _find_min_neighbours(remaining, seed=len(mappings)), "moves"
        )
        mappings.append(mapping)
        remaining = _normalize_edges(
            _relabel_nodes(
                _relabel_nodes(remaining, mapping, "a", "b"), mapping, "b", "a"
            )
        )
    if edge_count:
        mappings.append(
            materialize(
                _label_per_partition(remaining.repartition(1), max_edges_per_task),
                "moves",
            )
        )

    labels = mappings.pop()
    while mappings:
        labels = _relabel_nodes(mappings.pop(), labels, "component", "node")
    return labels.select("node", "component")


def compute_local_components(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory graph and the smallest node reachable from each.

    Uses vectorised union-find: repeatedly link each root to the smallest adjacent root, then compress paths.
    """
    nodes, endpoints = np.unique(np.append(a, b), return_inverse=True)
    a, b = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]


def _label_per_partition(edges: DataFrame, max_edges: int) -> DataFrame:
    """Label components within each partition, in chunks of about `max_edges`. A node may get multiple labels."""

    def label_chunk(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b = pa.Table.from_batches(buffer).columns
        return pa.record_batch(
            [
                pa.array(ids, a.type)
                for ids in compute_local_components(a.to_numpy(), b.to_numpy())
            ],
            schema.names,
        )

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= max_edges:
                yield label_chunk(buffer)
                buffer = []
        if buffer:
            yield label_chunk(buffer)

    schema = edges.toDF("node", "component").schema
    return edges.mapInArrow(label_partition, schema)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct(),
        "edges",
    )


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = ", ".join(
        f"struct(xxhash64({seed}, {column}) AS hash, {column} AS node)"
        for column in ("a", "b")
    )
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({endpoints}) AS offer"
    )
    return candidates.groupBy("node").agg(F.expr("min(offer).node AS component"))


def _relabel_nodes(
    df: DataFrame, mapping: DataFrame, node_col: str, salt_col: str
) -> DataFrame:
    """Relabel the nodes in `node_col` using `mapping`, salting by `salt_col` to reduce skew from high-degree nodes."""
    targets = mapping.selectExpr(f"node AS {node_col}", "component AS _target")
    joined = lookup_join(
        df, targets, [node_col], salt_by=[salt_col], how="left", salts=2
    )
    return joined.withColumn(node_col, F.coalesce("_target", node_col)).drop("_target")
