"""Approximate nearest-neighbour search over vectors using a k-d tree (Arya and Mount, 1993).

Each group's space is recursively split at the median until no cell exceeds a fixed number of points. Each point
first searches its own cell to bound its search radius, and then only the cells well within that radius. The number
of cells visited depends on the dimensionality but barely on the number of points, so the cost is nearly linear.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.operators.joins import lookup_join
from kerbline.operators.rows import first_per_key, spread, union_by_name
from kerbline.sources.scratch import materialize

MAX_POINTS_PER_CELL = 512
PROBES_PER_BLOCK = 32

# On random ten-dimensional data, this gives about 97% recall while searching a sixth of the cells.
APPROXIMATION_FACTOR = 2.0

_UNBOUNDED_RADIUS = "double('infinity')"


def find_nearest_neighbours(
    df: DataFrame,
    k: int,
    max_points_per_cell: int = MAX_POINTS_PER_CELL,
    slack: float = APPROXIMATION_FACTOR,
) -> DataFrame:
    """Find the `k` nearest neighbours of each `(id, group, vector)` row within its group.

    Returns `(id, rank, neighbour, distance)` with exact Euclidean distances; ties go to the lowest id. If the group
    has fewer than `k` other rows, all are returned. `slack` is the approximation factor: each result is at most
    `slack` times as far away as the true neighbour of the same rank, so a value of 1 makes the search exact.
    """
    # Deduplicate vectors so each is searched once. Only the first k + 1 ids per vector can be returned as neighbours.
    wanted = k + 1
    vectors = materialize(
        df.selectExpr("id", "group", "vector", "'' AS cell"), "vectors"
    )
    points = (
        first_per_key(vectors, ["group", "vector"], ["id"], wanted)
        .groupBy("group", "vector", "cell")
        .agg(F.collect_list("id").alias("ids"))
    )
    points, splits = _partition_into_cells(points, max_points_per_cell)

    matches = _search(
        points.selectExpr("group", "vector", "cell", f"{_UNBOUNDED_RADIUS} AS reach"),
        points,
        wanted,
    )
    if splits:
        matches = materialize(matches, "own-cell")
        matches = matches.unionByName(
            _search(
                _find_candidate_cells(matches, splits, wanted, slack), points, wanted
            )
        )

    nearest = (
        first_per_key(
            matches.withColumn("id", F.explode("ids")),
            ["group", "vector"],
            ["distance", "id"],
            wanted,
        )
        .groupBy("group", "vector")
        .agg(F.expr("sort_array(collect_list(struct(distance, id))) AS nearest"))
    )
    top_k_expr = f"posexplode(slice(filter(nearest, other -> other.id != id), 1, {k})) AS (place, other)"
    ranked = lookup_join(
        vectors, nearest, ["group", "vector"], salt_by=["id"], salts=2
    ).selectExpr("id", top_k_expr)
    return ranked.selectExpr(
        "id", "place + 1L AS rank", "other.id AS neighbour", "other.distance"
    )


def _partition_into_cells(
    points: DataFrame, max_points: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points assigned to leaf cells and the splits at each level. A cell's ID is its path from the root."""
    splits = []
    while (
        not points.groupBy("group", "cell")
        .count()
        .filter(F.col("count") > max_points)
        .isEmpty()
    ):
        splits.append(materialize(_compute_median_splits(points, max_points), "cuts"))
        reassigned = _with_split_offsets(points, splits[-1]).withColumn(
            "cell", F.coalesce("near_cell", "cell")
        )
        points = materialize(reassigned.select(*points.columns), "cells")
    return points, splits


def _compute_median_splits(points: DataFrame, max_points: int) -> DataFrame:
    """Choose a split on each oversized cell's highest-variance axis, below the maximum so neither child is empty."""
    by_axis = points.selectExpr(
        "group", "cell", "posexplode(vector) AS (axis, value)"
    ).groupBy("group", "cell", "axis")
    agg_exprs = (
        "count(*) AS size",
        "var_pop(value) AS width",
        "min(value) AS low",
        "max(value) AS high",
    )
    stats = by_axis.agg(
        *map(F.expr, agg_exprs), F.percentile_approx("value", 0.5, 100).alias("median")
    )
    split_axes = first_per_key(
        stats.filter(f"size > {max_points} AND low < high"),
        ["group", "cell"],
        [F.desc("width")],
    )
    split_expr = (
        "filter(array(median, (low + high) / 2, low), cut -> cut < high)[0] AS cut"
    )
    return split_axes.selectExpr("group", "cell", "axis", split_expr)


def _with_split_offsets(df: DataFrame, splits: DataFrame) -> DataFrame:
    """Add each row's `offset` from its cell's splitting plane and its near and far child cells; all null for leaves."""
    joined = lookup_join(df, splits, ["group", "cell"], salt_by=["vector"], how="left")
    child_cells = (
        "cell || int(offset > 0) AS near_cell",
        "cell || int(offset <= 0) AS far_cell",
    )
    return joined.selectExpr("*", "vector[axis] - cut AS offset", *child_cells)


def _find_candidate_cells(
    matches: DataFrame, splits: Sequence[DataFrame], wanted: int, slack: float
) -> DataFrame:
    """Pair each point with every other cell that could hold a match `slack` times closer than its search radius."""
    radius = F.expr(
        f"if(sum(size(ids)) >= {wanted}, max(distance), {_UNBOUNDED_RADIUS}) AS reach"
    )
    probes = matches.groupBy("group", "vector", F.col("cell").alias("own_cell")).agg(
        radius
    )
    # `gaps` holds, per axis, how far the point lies outside the cell.
    probes = probes.selectExpr(
        "*", "'' AS cell", "array_repeat(0D, size(vector)) AS gaps"
    )

    def descend(probes: DataFrame, level_splits: DataFrame) -> DataFrame:
        far_gaps = "transform(gaps, (gap, place) -> if(place = axis, offset, gap))"
        near = "coalesce(near_cell, cell) AS cell, gaps"
        far = f"far_cell AS cell, {far_gaps} AS gaps"
        child_cells = f"inline(array(struct({near}), struct({far})))"
        children = _with_split_offsets(probes, level_splits).selectExpr(
            "group", "vector", "own_cell", "reach", child_cells
        )
        cell_distance = F.expr(
            "sqrt(aggregate(gaps, 0D, (sum, gap) -> sum + gap * gap))"
        )
        return children.filter(
            F.col("cell").isNotNull() & (cell_distance * slack <= F.col("reach"))
        )

    return (
        reduce(descend, splits, probes)
        .filter("cell != own_cell")
        .select("group", "vector", "cell", "reach")
    )


def _search(probes: DataFrame, points: DataFrame, wanted: int) -> DataFrame:
    """Return the `ids` and `distance` of the nearest points in each probe's cell, within its search radius."""
    combined = spread(
        union_by_name([probes, points]), "group", "cell"
    ).sortWithinPartitions("group", "cell", "reach")
    schema = combined.withColumnRenamed("reach", "distance").schema.toNullable()
    return combined.mapInArrow(partial(_search_cells, wanted), schema)


def _search_cells(
    wanted: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search each cell, buffering only its points (null `reach`, sorted first) and streaming its probes."""
    points = None
    for batch in batches:
        is_point = batch["reach"].is_null().to_numpy(zero_copy_only=False)
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(is_point)) + 1, len(batch)]
        ):
            chunk = batch[start:end]
            if is_point[start]:
                points = _filter_to_last_cell(
                    chunk if points is None else pa.concat_batches([points, chunk])
                )
            else:
                yield _find_nearest_points(chunk, points, wanted)


def _filter_to_last_cell(points: pa.RecordBatch) -> pa.RecordBatch:
    return points.filter(
        pc.and_(
            *(pc.equal(points[name], points[name][-1]) for name in ("group", "cell"))
        )
    )


def _find_nearest_points(
    probes: pa.RecordBatch, points: pa.RecordBatch, wanted: int
) -> pa.RecordBatch:
    probe_vecs, point_vecs = (
        batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
        for batch in (probes, points)
    )
    radii = probes["reach"].to_numpy()
    probe_idx, point_idx = np.divmod(
        _select_candidate_pairs(
            probe_vecs - point_vecs[0], point_vecs - point_vecs[0], radii, wanted
        ),
        len(point_vecs),
    )
    distance = np.sqrt(
        np.square(probe_vecs[probe_idx] - point_vecs[point_idx]).cumsum(axis=1)[:, -1]
    )

    pairs = {name: probes[name].take(probe_idx) for name in ("group", "vector", "cell")}
    pairs |= {"distance": distance, "ids": points["ids"].take(point_idx)}
    return pa.record_batch(pairs).filter(distance <= radii[probe_idx])


def _select_candidate_pairs(
    probes: np.ndarray, points: np.ndarray, radii: np.ndarray, wanted: int
) -> np.ndarray:
    """Return flat indexes of pairs that need exact distances, prefiltered by matrix product with a rounding margin."""
    probe_sq_norms, point_sq_norms = (
        np.square(vectors).sum(axis=1) for vectors in (probes, points)
    )
    margin = 1e-12 * (probe_sq_norms + point_sq_norms.max())
    kth = min(wanted, len(points)) - 1
    max_scores = radii**2 - probe_sq_norms
    scaled_points = -2 * points.T
    pair_indexes = []
    for start in range(0, len(probes), PROBES_PER_BLOCK):
        block = slice(start, start + PROBES_PER_BLOCK)
        scores = probes[block] @ scaled_points
        scores += point_sq_norms
        is_candidate = scores <= (max_scores[block] + margin[block])[:, None]
        if np.count_nonzero(is_candidate) > wanted * len(scores):
            is_candidate &= (
                scores
                <= (np.partition(scores, kth, axis=1)[:, kth] + margin[block])[:, None]
            )
        pair_indexes.append(np.flatnonzero(is_candidate) + start * len(points))
    return np.concatenate(pair_indexes)
