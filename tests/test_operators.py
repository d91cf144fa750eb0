"""Compare operators with brute-force references, using inputs that exercise rarely reached code paths."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import pairwise, product

import pyarrow as pa
import pytest

from landfall.operators import joins
from landfall.operators.allocation import allocate_partial_counts
from landfall.operators.clustering import k_means
from landfall.operators.components import EDGES_PER_TASK, connected_components
from landfall.operators.grouping import upsert, with_group_totals
from landfall.operators.nearest import nearest_target
from landfall.operators.pagerank import pagerank
from landfall.operators.patterns import find_frequent_patterns
from landfall.operators.proximity import cluster_points
from landfall.operators.ranking import with_descending_rank
from landfall.operators.sampling import stratified_sample
from landfall.operators.similarity import (
    find_nearest_neighbours,
    filter_neighbour_candidates,
)
from landfall.storage.scratch import materialize
from tests import brute_force
from tests.comparing import sorted_tuples


@pytest.fixture(autouse=True)
def salting_from_few_rows(monkeypatch):
    monkeypatch.setattr("landfall.operators.skew.ROWS_PER_SALT", 5)


@pytest.fixture
def frame(spark):
    return lambda columns, rows: spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=columns.split())
    )


@pytest.fixture
def places(frame):
    return lambda positions: frame(
        "id longitude latitude", [(name, *coords) for name, coords in positions.items()]
    )


def random_points(
    prefix: str, count: int, longitude: float, latitude: float, span_degrees: float
) -> dict:
    rng = random.Random(prefix)
    return {
        f"{prefix}{i}": (
            longitude + rng.uniform(0, span_degrees),
            latitude + rng.uniform(0, span_degrees),
        )
        for i in range(count)
    }


def test_broadcast_hint_applies_only_below_size_limit(spark, monkeypatch):
    materialized_df = materialize(spark.range(1000))
    unknown_size_df = spark.range(1000)
    assert joins.broadcast_if_small(materialized_df) is not materialized_df
    assert joins.broadcast_if_small(unknown_size_df) is unknown_size_df
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 100)
    assert joins.broadcast_if_small(materialized_df) is materialized_df


def test_group_totals_match_window_aggregates_on_skewed_key(spark):
    df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, -1, id DIV 10) AS key")
    salted_df = with_group_totals(
        df, "key", "id", size=("sum", "1"), least=("min", "id")
    )
    windowed_df = df.selectExpr(
        "key",
        "id",
        "count(*) OVER (PARTITION BY key)",
        "min(id) OVER (PARTITION BY key)",
    )
    assert sorted_tuples(salted_df) == sorted_tuples(windowed_df)


def test_upsert_handles_null_keys_and_values(frame):
    target_df = frame("key value", [(None, 1), ("a", 2), ("b", 3)])
    updates_df = frame("key value", [(None, 10), ("a", None), ("c", 4)])
    assert dict(sorted_tuples(upsert(target_df, updates_df, ["key"]))) == {
        None: 10,
        "a": None,
        "b": 3,
        "c": 4,
    }


def test_binned_ranks_match_brute_force(frame):
    rng = random.Random(0)
    values = [None, 0, -1, 1, 2**63 - 1, 2**63 - 2, -(2**63)] + [
        10**7 + rng.randrange(30_000) for _ in range(200)
    ]
    rows = [(rng.choice("aab"), rng.choice(values)) for _ in range(900)]
    expected = [
        (
            key,
            value,
            (
                None
                if value is None
                else 1 + sum(k == key and v is not None and v > value for k, v in rows)
            ),
        )
        for key, value in rows
    ]
    df = frame("id key value", [(i, *row) for i, row in enumerate(rows)])
    ranked_df = with_descending_rank(df, "key", "value", "rank", spread_by="id")
    assert Counter(sorted_tuples(ranked_df.drop("id"))) == Counter(expected)


@pytest.mark.parametrize("edges_per_task", [5, EDGES_PER_TASK])
def test_connected_components_handles_paths_stars_and_cycles(frame, edges_per_task):
    chain = random.Random(0).sample(range(1000), 300)
    edges = [
        *pairwise(chain),
        *((5000, leaf) for leaf in range(2000, 2300)),
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (-2, -1),
    ]
    edges += [(2**63 - 1, -(2**63)), (7000, 7000)]
    labels = sorted_tuples(connected_components(frame("a b", edges), edges_per_task))
    actual = [
        sorted(node for node, label in labels if label == name)
        for name in {label for _, label in labels}
    ]
    assert sorted(actual) == sorted(map(sorted, brute_force.components([], edges)))


def test_clusters_span_antimeridian_and_poles(places):
    positions = {
        f"chain{step:03d}": ((179.8 + step * 0.004 + 180) % 360 - 180, 0.0)
        for step in range(100)
    }
    positions |= {
        "pole a": (10.0, 89.998),
        "pole b": (-170.0, 89.998),
        "off the pole": (100.0, 89.99),
    }
    positions |= {f"pile{i}": (5.0, 5.0) for i in range(150)} | random_points(
        "spread", 200, 20, 45, 0.1
    )
    assert sorted(
        sorted_tuples(cluster_points(places(positions), 0.5))
    ) == brute_force.clusters(positions, 0.5)


@pytest.mark.parametrize("gap_km", [0.4995, 0.5005], ids=["just linked", "just apart"])
def test_dense_cell_refinement_is_exact_near_distance_threshold(places, gap_km):
    shift = math.degrees(gap_km / 6371) / math.sqrt(2)
    diagonal = [(1 + step * 1e-5, -step * 1e-5) for step in range(120)]
    positions = {f"a{n}": coords for n, coords in enumerate(diagonal)}
    positions |= {
        f"b{n}": (longitude + shift, latitude + shift)
        for n, (longitude, latitude) in enumerate(diagonal)
    }
    expected = brute_force.clusters(positions, 0.5)
    assert expected[0][2] == (240 if gap_km < 0.5 else 120)
    assert (
        sorted(
            sorted_tuples(cluster_points(places(positions), 0.5, direct_comparisons=64))
        )
        == expected
    )


def test_nearest_target_matches_brute_force_with_many_targets(places):
    targets = random_points("dense", 1100, 10, 50, 1) | random_points(
        "wide", 60, -180, -90, 180
    )
    targets |= {
        "twin b": (100.0, 1.0),
        "twin a": (100.0, -1.0),
        "same b": (179.9, 0.0),
        "same a": (179.9, 0.0),
    }
    points = random_points("inside", 60, 10, 50, 1) | random_points(
        "far", 60, 0, -90, 180
    )
    points |= {
        "between twins": (100.0, 0.0),
        "over the line": (-179.99, 0.0),
        "pole": (0.0, 90.0),
    }

    actual = {
        row.id: row for row in nearest_target(places(points), places(targets)).collect()
    }
    assert actual.keys() == points.keys()
    for src_id, src in points.items():
        distance, target = min(
            (round(brute_force.distance_km(src, dst), 6), dst_id)
            for dst_id, dst in targets.items()
        )
        assert (actual[src_id].target.id, actual[src_id].distance_km) == (
            target,
            pytest.approx(distance, abs=1e-6),
        )


def test_similarity_handles_ties_and_many_single_entry_vectors(frame):
    rng = random.Random(0)
    vectors = {
        key: {rng.randrange(25): rng.randrange(1, 4) for _ in range(3)}
        for key in range(30)
    }
    vectors |= {
        100: vectors[0],
        101: {dim: 7 * weight for dim, weight in vectors[0].items()},
        102: {99: 1},
    }
    vectors |= {key: {(0, 1, 98)[key % 3]: key} for key in range(200, 240)}
    expected = {}
    for key, vector in vectors.items():
        cosines = {
            other: sum(
                weight * other_vector.get(dim, 0) for dim, weight in vector.items()
            )
            / (math.hypot(*vector.values()) * math.hypot(*other_vector.values()))
            for other, other_vector in vectors.items()
            if other != key and vector.keys() & other_vector.keys()
        }
        top_k = sorted(cosines, key=lambda other: (-round(cosines[other], 9), other))[
            :3
        ]
        expected |= {
            (key, rank, other): cosines[other]
            for rank, other in enumerate(top_k, start=1)
        }

    df = frame(
        "id place weight",
        [(key, *entry) for key, vector in vectors.items() for entry in vector.items()],
    )
    actual = sorted_tuples(find_nearest_neighbours(df, ["place"], 3))
    assert {row[:3]: row[3] for row in actual} == pytest.approx(expected)


def test_single_entry_candidates_are_capped_per_dimension(spark):
    single_entry_df = spark.range(5000).selectExpr(
        "id", "id % 2 AS place", "1 AS places"
    )
    assert filter_neighbour_candidates(single_entry_df, 5).count() == 12


def test_frequent_patterns_support_threshold_is_inclusive(frame):
    rows = (
        [("a", "x", "p")] * 2
        + [("a", None, "q")] * 3
        + [(f"rare{i}", "x", "p") for i in range(15)]
    )
    support = Counter(
        pattern
        for row in rows
        for pattern in product(*({value, None} for value in row))
        if any(pattern)
    )
    df = find_frequent_patterns(
        frame("u v w", rows), ["u", "v"], ["w"], Fraction(1, 10)
    )
    assert {row[:3]: row[3] for row in sorted_tuples(df)} == {
        pattern: n for pattern, n in support.items() if n >= 2
    }


def test_stratified_sample_meets_quotas_and_ignores_order_and_duplicates(spark):
    sizes = {0: 1, 1: 99, 2: 100, 3: 101, 4: 60_000}
    stratum_expr = "CASE WHEN id < 1 THEN 0 WHEN id < 100 THEN 1 WHEN id < 200 THEN 2 WHEN id < 301 THEN 3 ELSE 4 END"
    df = spark.range(sum(sizes.values())).selectExpr(f"{stratum_expr} AS stratum", "id")

    sample = sorted_tuples(stratified_sample(df, ["stratum"], ["id"], 100, seed=1))
    assert Counter((stratum, size, weight) for stratum, _, size, weight in sample) == {
        (stratum, size, size / math.ceil(size / 100)): math.ceil(size / 100)
        for stratum, size in sizes.items()
    }
    assert sum(row[1] < 30_000 for row in sample) / len(sample) == pytest.approx(
        0.5, abs=2.5 / math.sqrt(len(sample))
    )
    assert (
        sorted_tuples(
            stratified_sample(
                df.union(df).repartition(5), ["stratum"], ["id"], 100, seed=1
            )
        )
        == sample
    )
    assert (
        sorted_tuples(stratified_sample(df, ["stratum"], ["id"], 100, seed=2)) != sample
    )


def test_pagerank_handles_dangling_nodes_rank_sinks_and_isolated_nodes(frame):
    nodes = list("abcdefg")
    weights = {
        ("a", "b"): 3,
        ("a", "c"): 1,
        ("b", "a"): 1,
        ("c", "d"): 2,
        ("b", "f"): 1,
        ("f", "g"): 1,
        ("g", "f"): 5,
    }
    edges_df = materialize(
        frame(
            "source target weight",
            [(*edge, weight) for edge, weight in weights.items()],
        )
    )
    scores_df = pagerank(frame("node", nodes), edges_df)
    assert dict(sorted_tuples(scores_df)) == pytest.approx(
        brute_force.pagerank(nodes, weights, 0.85), abs=1e-11
    )


@pytest.mark.parametrize("iterations", [3, 1000])
def test_allocation_stops_at_max_iterations_or_convergence(frame, iterations):
    counts = {
        (1, "a"): 5,
        (1, "b"): 1,
        (2, "a"): 2,
        (1, None): 6,
        (None, "a"): 9,
        (3, None): 4,
        (None, None): 8,
    }
    counts_df = frame(
        "origin state observed", [(*cell, n) for cell, n in counts.items()]
    )
    actual_df = allocate_partial_counts(
        counts_df, "origin", "state", max_iterations=iterations
    )
    expected = brute_force.allocation(counts, iterations)
    assert {row[:2]: row[3] for row in sorted_tuples(actual_df)} == pytest.approx(
        expected, rel=1e-9
    )


def test_k_means_assigns_outliers_to_separate_clusters(frame):
    df = frame(
        "x y",
        [(0.0, 0.0)] * 200 + [(1e-3, 0.0), (0.0, 1.0), (50.0, 0.0), (9000.0, 0.0)],
    )
    actual = k_means(materialize(df), ["x", "y"], 5).collect()
    assert {row.cluster for row in actual} == set(range(5))
    assert max(row.distance for row in actual) < 1e-9
