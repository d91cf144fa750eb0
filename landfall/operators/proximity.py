"""Distance-based (single-linkage) clustering of geographic points."""

import math

from pyspark.sql import DataFrame

from landfall.functions.codes import literal
from landfall.functions.geo import EARTH_RADIUS_KM, chord_km
from landfall.operators import grid
from landfall.operators.components import connected_components
from landfall.operators.grouping import with_group_totals
from landfall.operators.skew import HotKeys
from landfall.storage.scratch import materialize, materialize_and_measure

# Maximum number of point pairs for which two bounding boxes are compared by brute force.
MAX_DIRECT_COMPARISONS = 256

# Linked points are at most this many cells apart on any axis.
_NEIGHBOUR_RADIUS_CELLS = 2

# A cell's three indices are packed into one bigint.
_BITS_PER_AXIS = 21


def cluster_points(
    points: DataFrame,
    radius_km: float,
    direct_comparisons: int = MAX_DIRECT_COMPARISONS,
) -> DataFrame:
    """Cluster ``id, longitude, latitude`` points and return ``id, cluster_id, cluster_size``.

    Points within a great-circle distance of ``radius_km`` are linked. Each connected component is a cluster,
    identified by its minimum point id.

    Grid cells are small enough that all points in a cell are linked. That leaves only links between neighbouring
    cells, which bounding boxes nearly always resolve, so a dense cell costs no more to compare than a single point.
    """
    max_chord_km = chord_km(radius_km)
    cell_size_km = 0.999 * max_chord_km / math.sqrt(3)
    if not cell_size_km > EARTH_RADIUS_KM / 2 ** (_BITS_PER_AXIS - 1):
        raise ValueError("The radius must be at least 11 metres")

    xyz_points = grid.with_cartesian(points).selectExpr(
        "id", *grid.AXES, f"{_cell_id_expr(cell_size_km)} AS node"
    )
    xyz_points = materialize(xyz_points)
    cells = materialize(
        grid.compute_bounding_boxes(
            xyz_points, cell_size_km, ["node"], least_id="min(id)"
        )
    )
    components = connected_components(
        _find_linked_cells(
            xyz_points, cells, cell_size_km, max_chord_km, direct_comparisons
        )
    )

    cell_components = cells.join(components, "node", "left").selectExpr(
        "node", "coalesce(component, node) AS component", "least_id", "box.size AS size"
    )
    clusters = with_group_totals(
        materialize(cell_components),
        "component",
        "node",
        cluster_id=("min", "least_id"),
        cluster_size=("sum", "size"),
    )
    hot_cells = HotKeys.find(cells, ["node"], "box.size")
    return hot_cells.join(xyz_points, clusters, ["node"], spread_by="id").selectExpr(
        "id", "cluster_id", "cluster_size"
    )


def _cell_id_expr(cell_size_km: float) -> str:
    return " + ".join(
        f"shiftleft(floor({axis} / {literal(cell_size_km)}) + {2 ** (_BITS_PER_AXIS - 1)}, {index * _BITS_PER_AXIS})"
        for index, axis in enumerate(grid.AXES)
    )


def _find_neighbour_cell_pairs(cells: DataFrame) -> DataFrame:
    """Return each candidate pair of neighbouring cells once, as ``a, box_a, b, box_b``.

    The join key is a block of 4 x 4 x 4 cells. A neighbourhood spans two blocks per axis, so each cell probes eight.
    """
    block_width = 2 * _NEIGHBOUR_RADIUS_CELLS
    indexed_cells = cells.selectExpr(
        "node AS b",
        "box AS box_b",
        *(
            f"floor(box.cell.{axis} / {block_width}) AS block_{axis}"
            for axis in grid.AXES
        ),
    )
    probe_cells = cells.selectExpr("node AS a", "box AS box_a")
    for axis in grid.AXES:
        lower_block = (
            f"floor((box_a.cell.{axis} - {_NEIGHBOUR_RADIUS_CELLS}) / {block_width})"
        )
        probe_cells = probe_cells.selectExpr(
            "*", f"explode(array({lower_block}, {lower_block} + 1)) AS block_{axis}"
        )
    joined = probe_cells.join(indexed_cells, [f"block_{axis}" for axis in grid.AXES])
    return joined.where("a < b").selectExpr("a", "box_a", "b", "box_b")


def _find_linked_cells(
    points: DataFrame,
    cells: DataFrame,
    cell_size_km: float,
    max_chord_km: float,
    max_comparisons: int,
) -> DataFrame:
    """Return the linked cell pairs ``a, b``, subdividing dense boxes whose distance bounds are inconclusive."""
    verdict_expr = f"""
        CASE WHEN {grid.max_box_distance("box_a", "box_b")} <= {literal(max_chord_km)} THEN 'linked'
             WHEN double(box_a.size) * box_b.size <= {max_comparisons:d} THEN 'sparse'
             ELSE 'crowded' END AS verdict"""
    boxes = cells
    pairs = _find_neighbour_cell_pairs(cells)
    links = None
    while True:
        candidates = pairs.where(
            f"{grid.min_box_distance('box_a', 'box_b')} <= {literal(max_chord_km)}"
        )
        pairs, metrics = materialize_and_measure(
            candidates.selectExpr("*", verdict_expr),
            crowded="count_if(verdict = 'crowded')",
        )
        pairs = pairs.selectExpr(
            "a", "b", "box_a.cell AS cell_a", "box_b.cell AS cell_b", "verdict"
        )
        cell_points = points.selectExpr(
            "id", *grid.AXES, f"{grid.grid_cell(cell_size_km)} AS cell"
        )

        # Hot cells never appear in a sparse pair, so exclude their points from the point-level join.
        hot_cells = HotKeys.find(
            boxes.where(f"box.size > {max_comparisons:d}"), ["box.cell"], "box.size"
        )
        non_hot_points = cell_points.where(
            f"{hot_cells.parts(['cell'])} = 1"
        ).selectExpr("cell", "struct(x, y, z) AS point")
        point_pairs = _expand_cell_pairs(
            pairs.where("verdict = 'sparse'"), non_hot_points, "point"
        )
        close_pairs = point_pairs.where(
            f"{grid.point_distance('point_a', 'point_b')} <= {literal(max_chord_km)}"
        )
        linked_pairs = (
            pairs.where("verdict = 'linked'")
            .selectExpr("a", "b")
            .union(close_pairs.selectExpr("a", "b"))
        )
        new_links = materialize(linked_pairs.distinct())
        links = new_links if links is None else links.union(new_links)
        if not metrics["crowded"]:
            return links

        unresolved_pairs = pairs.where("verdict = 'crowded'").join(
            links, ["a", "b"], "left_anti"
        )
        cells_to_refine = unresolved_pairs.selectExpr(
            "explode(array(cell_a, cell_b)) AS cell"
        ).distinct()
        points = materialize(
            hot_cells.join(cell_points, cells_to_refine, ["cell"], spread_by="id")
        )
        cell_size_km /= grid.REFINEMENT
        boxes = materialize(grid.compute_bounding_boxes(points, cell_size_km, ["cell"]))
        pairs = _expand_cell_pairs(unresolved_pairs, boxes, "box")


def _expand_cell_pairs(
    pairs: DataFrame, cell_items: DataFrame, item_col: str
) -> DataFrame:
    """Expand each cell pair into the cross product of its items: a few points or up to 64 sub-boxes per cell."""
    for side in ("a", "b"):
        pairs = pairs.join(
            cell_items.selectExpr(
                f"cell AS cell_{side}", f"{item_col} AS {item_col}_{side}"
            ),
            f"cell_{side}",
        )
    return pairs.selectExpr("a", f"{item_col}_a", "b", f"{item_col}_b")
