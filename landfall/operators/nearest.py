"""Exact nearest-neighbour join with no distance limit."""

from functools import partial, reduce

from pyspark.sql import DataFrame

from landfall.functions.codes import literal
from landfall.functions.geo import great_circle_km
from landfall.operators import grid
from landfall.operators.grouping import summarise
from landfall.operators.skew import HotKeys
from landfall.session import run_concurrently
from landfall.storage.scratch import materialize, materialize_and_measure

# Compare a cell's points directly with its candidate targets once it has at most this many candidates.
MAX_DIRECT_CANDIDATES = 64

# Distances in kilometres that match to this many decimal places are treated as ties.
_TIE_DECIMALS = 6
_TIE_TOLERANCE_KM = 2 * 10**-_TIE_DECIMALS

# The search starts from a root cell enclosing the earth, whose surface intersects about 200 first-level cells.
_INITIAL_CELL_SIDE_KM = 2048.0
_ROOT_CELL = grid.axis_struct("floor({axis} / 16384D + 0.5D)")


def nearest_target(
    points_df: DataFrame,
    targets_df: DataFrame,
    max_candidates: int = MAX_DIRECT_CANDIDATES,
) -> DataFrame:
    """Add ``target`` (the nearest target row as a struct) and ``distance_km``. Both are null if there are no targets.

    Both inputs must have ``longitude``, ``latitude`` and a unique ``id``. Distance ties are broken by the lowest
    target id.

    For each point cell, target cells that cannot contain a nearest neighbour are pruned. Cells with few remaining
    candidates are resolved with an equi-join; the rest are subdivided, along with their candidate cells. Each point
    is therefore compared with only a few targets, and neither input has to be small.
    """
    columns = points_df.columns
    target_fields = ", ".join(
        ["id", *(name for name in targets_df.columns if name != "id")]
    )
    places = summarise(
        targets_df, ["longitude", "latitude"], target=f"min(struct({target_fields}))"
    )
    points_df, (places, target_metrics) = run_concurrently(
        points_df.sparkSession,
        partial(materialize, grid.with_cartesian(points_df)),
        partial(
            materialize_and_measure, grid.with_cartesian(places), places="count(*)"
        ),
    )
    if not target_metrics["places"]:
        target_type = places.schema["target"].dataType.simpleString()
        return points_df.selectExpr(
            *columns,
            f"CAST(NULL AS {target_type}) AS target",
            "double(NULL) AS distance_km",
        )

    parent_cell = _ROOT_CELL
    cell_size_km = _INITIAL_CELL_SIDE_KM
    pending_df = None
    candidate_dfs = []
    while True:
        pairs_df = _find_candidate_cells(
            points_df, places, pending_df, parent_cell, cell_size_km
        )
        done_expr = (
            "true"
            if cell_size_km < _TIE_TOLERANCE_KM
            else f"candidates <= {max_candidates:d}"
        )
        pairs_df, pair_metrics = materialize_and_measure(
            pairs_df.selectExpr("*", f"{done_expr} AS done"),
            open="count_if(NOT done)",
            fullest="coalesce(max(points), 0)",
        )
        hot_keys = HotKeys.find(
            pairs_df.where("done"), ["point_cell"], "points", pair_metrics["fullest"]
        )
        candidate_dfs.append(
            _join_candidate_targets(
                points_df, places, pairs_df.where("done"), cell_size_km, hot_keys
            )
        )
        if not pair_metrics["open"]:
            break
        pending_df = pairs_df.where("NOT done").selectExpr(
            "point_cell AS point_parent", "target_cell AS target_parent"
        )
        parent_cell = grid.grid_cell(cell_size_km)
        cell_size_km = cell_size_km / grid.REFINEMENT

    distance_expr = great_circle_km(
        "longitude", "latitude", "target.longitude", "target.latitude"
    )
    scored_df = reduce(DataFrame.unionByName, candidate_dfs).selectExpr(
        "*", f"{distance_expr} AS distance_km"
    )
    rounded_dist = f"floor(distance_km * 1e{_TIE_DECIMALS} + 0.5D)"
    nearest_df = summarise(
        scored_df,
        columns,
        best=f"min(struct({rounded_dist} AS closeness, target, distance_km))",
    )
    return nearest_df.selectExpr(
        *columns, "best.target AS target", "best.distance_km AS distance_km"
    )


def _find_candidate_cells(
    points_df: DataFrame,
    places: DataFrame,
    pending_df: DataFrame | None,
    parent_cell: str,
    cell_size_km: float,
) -> DataFrame:
    """Refine unresolved parent pairs into ``point_cell, target_cell`` pairs, counting ``candidates`` per point cell."""

    def compute_boxes(df: DataFrame, role: str) -> DataFrame:
        keyed_df = df.selectExpr("*", f"{parent_cell} AS {role}_parent")
        return grid.compute_bounding_boxes(
            keyed_df, cell_size_km, [f"{role}_parent"]
        ).withColumnRenamed("box", f"{role}_box")

    point_boxes_df = compute_boxes(points_df, "point")
    if pending_df is None:
        point_boxes_df = point_boxes_df.selectExpr("*", "point_parent AS target_parent")
    else:
        point_boxes_df = point_boxes_df.join(pending_df, "point_parent")
    pairs_df = point_boxes_df.join(
        compute_boxes(places, "target"), "target_parent"
    ).selectExpr(
        "point_box.cell AS point_cell",
        "target_box.cell AS target_cell",
        "point_box.size AS points",
        "target_box.size AS targets",
        f"{grid.min_box_distance('point_box', 'target_box')} AS at_least",
        f"{grid.max_box_distance('point_box', 'target_box')} AS at_most",
    )
    bounded_df = pairs_df.selectExpr(
        "*", "min(at_most) OVER (PARTITION BY point_cell) AS nearest_within"
    )
    return bounded_df.where(
        f"at_least <= nearest_within + {literal(_TIE_TOLERANCE_KM)}"
    ).selectExpr(
        "point_cell",
        "target_cell",
        "points",
        "sum(targets) OVER (PARTITION BY point_cell) AS candidates",
    )


def _join_candidate_targets(
    points_df: DataFrame,
    places: DataFrame,
    pairs_df: DataFrame,
    cell_size_km: float,
    hot_keys: HotKeys,
) -> DataFrame:
    cell_expr = grid.grid_cell(cell_size_km)
    candidates_df = pairs_df.join(
        places.selectExpr(f"{cell_expr} AS target_cell", "target"), "target_cell"
    )
    keyed_df = points_df.selectExpr("*", f"{cell_expr} AS point_cell")
    return hot_keys.join(
        keyed_df,
        candidates_df.selectExpr("point_cell", "target"),
        ["point_cell"],
        spread_by="id",
    )
