"""An earth-centred 3D grid for comparing points by bounding box instead of pairwise.

A *box* is a struct with a grid ``cell``, its ``size`` (point count), and the minimum and maximum coordinates of
its points. Two boxes give lower and upper bounds on the distance between their points.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from landfall.functions.codes import literal
from landfall.functions.geo import cartesian_km
from landfall.operators.grouping import summarise, with_columns

AXES = ("x", "y", "z")

# Subdivisions per axis at each refinement level. A power of two keeps the cells exactly nested.
REFINEMENT = 4


def with_cartesian(points_df: DataFrame) -> DataFrame:
    """Add ``x``, ``y`` and ``z`` in kilometres to rows with ``longitude`` and ``latitude``."""
    return with_columns(points_df, **cartesian_km("longitude", "latitude"))


def axis_struct(template: str) -> str:
    """Return SQL for a struct with fields x, y and z, substituting each for ``{axis}`` in ``template``."""
    return (
        "named_struct("
        + ", ".join(f"'{axis}', {template.format(axis=axis)}" for axis in AXES)
        + ")"
    )


def grid_cell(cell_size_km: float) -> str:
    """Return SQL for the grid cell containing a point, at the given cell size."""
    return axis_struct(f"floor({{axis}} / {literal(cell_size_km)})")


def compute_bounding_boxes(
    df: DataFrame, cell_size_km: float, keys: Sequence[str] = (), **agg_exprs: str
) -> DataFrame:
    """Return the bounding ``box`` of each non-empty cell, with optional extra grouping keys and aggregates."""
    bounds = ", ".join(
        f"'low_{axis}', min({axis}), 'high_{axis}', max({axis})" for axis in AXES
    )
    indexed_df = df.selectExpr("*", f"{grid_cell(cell_size_km)} AS _cell")
    box_expr = f"named_struct('cell', _cell, 'size', count(*), {bounds})"
    return summarise(indexed_df, [*keys, "_cell"], box=box_expr, **agg_exprs).drop(
        "_cell"
    )


def _euclidean_norm(template: str) -> str:
    return (
        "sqrt("
        + " + ".join(f"pow({template.format(axis=axis)}, 2)" for axis in AXES)
        + ")"
    )


def min_box_distance(a: str, b: str) -> str:
    """Return SQL for a lower bound on the Euclidean distance between points in boxes ``a`` and ``b``."""
    return _euclidean_norm(
        f"greatest(0D, {a}.low_{{axis}} - {b}.high_{{axis}}, {b}.low_{{axis}} - {a}.high_{{axis}})"
    )


def max_box_distance(a: str, b: str) -> str:
    """Return SQL for an upper bound on the Euclidean distance between points in boxes ``a`` and ``b``."""
    return _euclidean_norm(
        f"greatest({a}.high_{{axis}} - {b}.low_{{axis}}, {b}.high_{{axis}} - {a}.low_{{axis}})"
    )


def point_distance(a: str, b: str) -> str:
    """Return SQL for the Euclidean distance between two structs with fields x, y and z."""
    return _euclidean_norm(f"{a}.{{axis}} - {b}.{{axis}}")
