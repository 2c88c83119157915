"""Geometry in a circuit's x-y plane."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def point() -> Column:
    """Combine the `x` and `y` columns into a struct."""
    return F.struct("x", "y")


def euclidean_distance(start: Column, end: Column) -> Column:
    """Return the Euclidean distance between two points, or 0 if either point or any coordinate is null."""
    dx, dy = (
        end[axis].cast("double") - start[axis].cast("double") for axis in ("x", "y")
    )
    return F.coalesce(F.sqrt(dx * dx + dy * dy), F.lit(0.0))


def grid_cell(cell_size: int) -> list[Column]:
    """Return `cell_x` and `cell_y` of the position on a square grid. Indices are floored, so -1 is in cell -1."""
    return [
        F.expr(f"floor({axis} / {cell_size}) AS cell_{axis}") for axis in ("x", "y")
    ]


def lap_segment(progress: Column, num_segments: int) -> Column:
    """Bucket `progress` into equal, zero-indexed lap segments. The finish line belongs to the last segment."""
    return F.when(progress >= 1, num_segments - 1).otherwise(
        F.floor(progress * num_segments)
    )
