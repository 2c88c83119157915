"""Spatial track analysis from samples with coordinates. Lengths are in the source unit, a tenth of a metre."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.geometry import grid_cell, point
from kerbline.functions.keys import CAR_KEY, all_not_null
from kerbline.operators.components import connected_components
from kerbline.plans.laps import get_session_circuits
from kerbline.plans.telemetry import BRAKING
from kerbline.sources.scratch import materialize

_CELL_KEY = ("session_id", "cell_x", "cell_y")
_SAMPLE_COUNT = "sum(sample_count) AS sample_count"
_MEAN_SPEED = "sum(speed_sum) / sum(sample_count) AS mean_speed"

# Use four of the eight neighbour offsets, so each pair of adjacent cells produces only one edge.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def build_speed_map(
    telemetry: DataFrame, sessions: DataFrame, cell_size: int
) -> DataFrame:
    """Aggregate speed and braking per circuit and grid cell. `sessions` must hold current rows.

    Samples are pre-aggregated by session and cell before the circuit lookup join.
    """
    cells = _aggregate_session_cells(telemetry, cell_size).join(
        get_session_circuits(sessions), "session_id"
    )
    return cells.groupBy("circuit_id", "cell_x", "cell_y").agg(
        F.expr(_SAMPLE_COUNT),
        F.expr("count(*) AS session_count"),
        F.expr(_MEAN_SPEED),
        F.expr("max(max_speed) AS max_speed"),
        F.expr("sum(brake_count) / sum(sample_count) AS brake_share"),
    )


def find_slow_regions(
    telemetry: DataFrame, cell_size: int, threshold: float
) -> DataFrame:
    """Find each session's connected components of cells with mean speed below `threshold`, keyed by minimum cell."""
    slow_cells = _aggregate_session_cells(telemetry, cell_size).filter(
        F.expr("speed_sum / sample_count") < threshold
    )
    cells = materialize(
        slow_cells.drop("max_speed", "brake_count").withColumn(
            "node", F.concat_ws(" ", *_CELL_KEY)
        ),
        "cells",
    )

    neighbours_sql = ", ".join(
        f"struct(cell_x + {dx} AS cell_x, cell_y + {dy} AS cell_y)"
        for dx, dy in _FORWARD_NEIGHBOUR_OFFSETS
    )
    candidate_edges = cells.selectExpr(
        "node AS a", "session_id", f"inline(array({neighbours_sql}))"
    )
    edges = candidate_edges.join(
        cells.selectExpr("node AS b", *_CELL_KEY), list(_CELL_KEY)
    )
    regions = connected_components(edges, within=["session_id"])
    return (
        cells.join(regions, "node", "left")
        .groupBy("session_id", F.coalesce("component", "node"))
        .agg(
            F.expr("min(struct(cell_x, cell_y)) AS first_cell"),
            F.expr("count(*) AS cell_count"),
            F.expr(_SAMPLE_COUNT),
            F.expr(_MEAN_SPEED),
            F.expr("min(min_speed) AS min_speed"),
        )
        .select(
            "session_id",
            "first_cell.*",
            "cell_count",
            "sample_count",
            "mean_speed",
            "min_speed",
        )
    )


def simplify_paths(traces: DataFrame, tolerance: float) -> DataFrame:
    """Simplify each lap's path to within `tolerance` of its trace using the Douglas-Peucker algorithm."""
    lap_window = Window.partitionBy(*CAR_KEY).orderBy("sample_idx")
    # Ties resolve to the earlier point, so consecutive duplicates can be dropped unless they end the path.
    is_duplicate = (F.lag(point()).over(lap_window) == point()) & F.lead("x").over(
        lap_window
    ).isNotNull()
    paths = (
        traces.filter(all_not_null(["x", "y"]))
        .withColumn("_repeats", is_duplicate)
        .filter("_repeats IS NOT TRUE")
        .groupBy(*CAR_KEY)
        .agg(F.expr("sort_array(collect_list(struct(sample_idx, x, y))) AS path"))
    )

    @F.arrow_udf(paths.schema["path"].dataType)
    def simplify(batch: pa.Array) -> pa.Array:
        return _simplify_batch(batch, tolerance)

    return paths.select(*CAR_KEY, F.inline(simplify("path")))


def _aggregate_session_cells(telemetry: DataFrame, cell_size: int) -> DataFrame:
    valid_samples = telemetry.filter(all_not_null(["session_id", "x", "y"]))
    return valid_samples.groupBy("session_id", *grid_cell(cell_size)).agg(
        F.expr("count(*) AS sample_count"),
        F.expr("sum(double(speed)) AS speed_sum"),
        F.expr("min(speed) AS min_speed"),
        F.expr("max(speed) AS max_speed"),
        F.expr(f"count_if({BRAKING}) AS brake_count"),
    )


def _simplify_batch(paths: pa.ListArray, tolerance: float) -> pa.ListArray:
    """Run vectorized Douglas-Peucker on a batch, splitting segments that exceed `tolerance` at their farthest point."""
    points = paths.flatten()
    offsets = paths.offsets.to_numpy() - paths.offsets[0].as_py()
    coords = points.field("x").to_numpy() + 1j * points.field("y").to_numpy()
    keep_mask = np.zeros(len(points), dtype=bool)
    keep_mask[offsets[:-1]] = keep_mask[offsets[1:] - 1] = True
    while True:
        keep_indices = np.flatnonzero(keep_mask)
        segment_ids = np.cumsum(keep_mask) - 1
        chord = np.diff(coords[keep_indices], append=coords[-1])[segment_ids]
        squared_length = chord.real**2 + chord.imag**2
        # Keep distances squared and scaled by the squared chord length, so they are integer-valued and ties are exact.
        rotated = (coords - coords[keep_indices][segment_ids]) * np.where(
            chord == 0, 1, chord.conj()
        )
        overshoot = rotated.real - np.clip(rotated.real, 0, squared_length)
        distance = overshoot**2 + rotated.imag**2
        is_farthest = (
            distance == np.maximum.reduceat(distance, keep_indices)[segment_ids]
        )
        split_candidates = np.flatnonzero(
            is_farthest & (distance > tolerance**2 * np.maximum(squared_length, 1))
        )
        if not split_candidates.size:
            return pa.ListArray.from_arrays(
                np.searchsorted(keep_indices, offsets),
                points.take(keep_indices),
                paths.type,
            )
        keep_mask[
            split_candidates[
                np.unique(segment_ids[split_candidates], return_index=True)[1]
            ]
        ] = True
