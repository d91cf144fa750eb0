"""Connected components for graphs of any size, diameter or degree."""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from landfall.operators.grouping import summarise
from landfall.operators.hashing import mix64
from landfall.operators.skew import HotKeys
from landfall.session import ship_package
from landfall.storage.scratch import materialize_and_measure, release

EDGES_PER_TASK = 250_000


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node, component`` for every node in an undirected edge list with bigint columns ``a`` and ``b``.

    Each component is labelled with one of its node ids. ``edges_df`` is read twice.

    Applies randomised contraction (Boegeholz, Brand and Todor, "In-database connected component analysis",
    2020) until no edges remain. Each step labels every node with the lowest-hash node reachable from it within any
    one batch of ``edges_per_task`` edges, then merges nodes with the same label. This removes at least a constant
    fraction of the nodes, even on a long path, so the number of steps is logarithmic and each is cheaper than the
    last. Neighbours are aggregated without building adjacency lists, and hot keys are salted in the joins.
    """
    ship_package(edges_df.sparkSession)
    steps = []
    edges_df = partitioned_df = edges_df.select("a", "b")
    while True:
        labels_df, label_metrics = materialize_and_measure(
            _find_local_components(partitioned_df, len(steps), edges_per_task),
            load="coalesce(max(load), 0)",
        )
        hot_keys = HotKeys.find(labels_df, ["node"], "load", label_metrics["load"])
        steps.append((labels_df.drop("load"), hot_keys))
        contracted_df, edge_metrics = materialize_and_measure(
            _relabel_edges(edges_df, labels_df, hot_keys), edges="count(*)"
        )
        release(edges_df)
        edges_df = contracted_df
        if not edge_metrics["edges"]:
            break
        partitioned_df = edges_df.coalesce(
            math.ceil(edge_metrics["edges"] / edges_per_task)
        )
    release(edges_df)

    components_df, _ = steps.pop()
    for labels_df, hot_keys in reversed(steps):
        final_labels_df = components_df.selectExpr(
            "node AS component", "component AS final"
        )
        relabelled_df = hot_keys.join(
            labels_df, final_labels_df, ["component"], spread_by="node", how="left"
        )
        components_df = relabelled_df.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components_df


def _find_local_components(
    edges_df: DataFrame, step: int, batch_size: int
) -> DataFrame:
    candidate_labels_df = edges_df.mapInArrow(
        partial(_propose_labels, step=step, batch_size=batch_size),
        "node long, offer long, rank long, load long",
    )
    return summarise(
        candidate_labels_df, ["node"], component="min_by(offer, rank)", load="sum(load)"
    )


def _relabel_edges(df: DataFrame, labels_df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    for key in ("a", "b"):
        df = hot_keys.join(
            df,
            labels_df.selectExpr(f"node AS {key}", f"component AS new_{key}"),
            [key],
            spread_by="a, b",
        )
    cross_component_df = df.where("new_a != new_b")
    return cross_component_df.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()


def _propose_labels(
    batches: Iterable[pa.RecordBatch], step: int, batch_size: int
) -> Iterator[pa.RecordBatch]:
    for edges in _rebatch_edges(batches, batch_size):
        hashes = mix64(mix64(edges.view(np.uint64)) + np.uint64(step)).view(np.int64)
        ranks, indices, inverse, degrees = np.unique(
            hashes, return_index=True, return_inverse=True, return_counts=True
        )
        nodes = edges.ravel()[indices]
        roots = _min_connected_node(inverse.reshape(2, -1), len(ranks))
        # A node is the join key for its own edges and, later, for every node labelled with its id.
        key_counts = degrees + np.bincount(roots, minlength=len(nodes))
        yield pa.record_batch(
            {
                "node": nodes,
                "offer": nodes[roots],
                "rank": ranks[roots],
                "load": key_counts,
            }
        )


def _rebatch_edges(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[np.ndarray]:
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [batch["a"].to_numpy(), batch["b"].to_numpy()]])
        while buffer.shape[1] >= batch_size:
            yield buffer[:, :batch_size].copy()
            buffer = buffer[:, batch_size:]
    if buffer.size:
        yield buffer


def _min_connected_node(edges: np.ndarray, node_count: int) -> np.ndarray:
    """Return the lowest zero-based node index in each node's component, using hooking and pointer jumping."""
    roots = np.arange(node_count)
    while np.any(roots[edges[0]] != roots[edges[1]]):
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while np.any(roots != roots[roots]):
            roots = roots[roots]
    return roots
