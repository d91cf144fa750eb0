"""PageRank on a weighted graph."""

import math

from pyspark.sql import DataFrame

from landfall.functions.codes import literal
from landfall.operators.grouping import summarise, with_group_totals
from landfall.operators.joins import broadcast_if_small
from landfall.storage.scratch import materialize, materialize_and_measure, release

# Materialize the scores and check for convergence after this many iterations.
_STEPS_PER_CHECK = 8

# Self-loop probability of the virtual teleport node. Keeps the chain aperiodic so that scores do not oscillate.
_SELF_LOOP_PROBABILITY = 0.5


def pagerank(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
) -> DataFrame:
    """Return ``node, score``, the stationary distribution of a random walk on the graph.

    ``edges_df`` is a materialized ``source, target, weight`` table over the non-null nodes in ``nodes_df``. With
    probability ``damping`` the walk follows an edge chosen by weight; otherwise, or from a dangling node, it
    teleports to a random node.

    Teleports pass through a virtual node that is excluded from the final scores. Each iteration therefore needs only
    a join and a sum, with no global aggregate, so several iterations run as one Spark job. Iteration stops once the
    total absolute change in scores over such a job is at most ``tolerance``.
    """
    node_count = nodes_df.count()
    if not node_count:
        return nodes_df.selectExpr("node", "0D AS score")
    transitions_df = materialize(
        _build_transition_probabilities(nodes_df, edges_df, damping, node_count)
    )
    hinted_df = broadcast_if_small(transitions_df)
    scores_df = (
        transitions_df.selectExpr("place")
        .distinct()
        .selectExpr("place", f"{literal(1 / (node_count + 1))} AS score")
    )
    metrics = {"change": math.inf}
    while metrics["change"] > tolerance:
        updated_df = scores_df
        for _ in range(_STEPS_PER_CHECK):
            updated_df = summarise(
                updated_df.join(hinted_df, "place"),
                ["next_place AS place"],
                score="sum(score * chance)",
            )
        comparison_df = updated_df.join(
            scores_df.selectExpr("place", "score AS before"), "place"
        )
        updated_df, metrics = materialize_and_measure(
            comparison_df,
            change="sum(abs(score - before))",
            landed="sum(if(place.node IS NULL, 0, score))",
        )
        release(scores_df)
        scores_df = updated_df
    release(transitions_df)
    normalized_df = scores_df.selectExpr(
        "place.node", f"score / {literal(metrics['landed'])} AS score"
    )
    return normalized_df.where("node IS NOT NULL")


def _build_transition_probabilities(
    nodes_df: DataFrame, edges_df: DataFrame, damping: float, node_count: int
) -> DataFrame:
    """Return transitions as ``place, next_place, chance``. Endpoints are structs; a null ``node`` marks teleports."""
    weighted_df = with_group_totals(
        edges_df, "source", "target", outgoing=("sum", "weight")
    )
    flagged_df = nodes_df.join(
        edges_df.selectExpr("source AS node", "true AS has_edge").distinct(),
        "node",
        "left",
    )
    links_df = weighted_df.selectExpr(
        "source", "target", f"{literal(damping)} * weight / outgoing AS chance"
    )
    to_teleport_df = flagged_df.selectExpr(
        "node", "NULL", f"if(has_edge, {literal(1 - damping)}, 1D)"
    )
    from_teleport_df = nodes_df.selectExpr(
        "NULL", "node", literal((1 - _SELF_LOOP_PROBABILITY) / node_count)
    )
    self_loop_df = nodes_df.sparkSession.sql(
        f"SELECT NULL, NULL, {literal(_SELF_LOOP_PROBABILITY)}"
    )
    endpoints = [
        "named_struct('node', source) AS place",
        "named_struct('node', target) AS next_place",
    ]
    return (
        links_df.union(to_teleport_df)
        .union(from_teleport_df)
        .union(self_loop_df)
        .selectExpr(*endpoints, "chance")
    )
