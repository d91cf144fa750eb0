"""Nearest-neighbour search over sparse vectors using cosine similarity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from landfall.operators.grouping import summarise
from landfall.operators.joins import broadcast_if_small
from landfall.operators.partitioning import repartition_by_hash
from landfall.operators.ranking import top_n_per_group
from landfall.storage.scratch import materialize

# Similarities that match when rounded to this many decimal places are treated as ties.
_TIE_DECIMALS = 9


def find_nearest_neighbours(
    entries: DataFrame, dimension_cols: Sequence[str], k: int
) -> DataFrame:
    """Return each vector's exact ``k`` nearest neighbours as ``id, position, other_id, similarity, shared``.

    ``entries`` has one row per vector ``id`` and dimension, with a positive ``weight``. Vectors without a
    ``shared`` dimension are never paired, and ties are broken by ascending ``other_id``.

    Entries are self-joined on dimension, and each task partially aggregates the dot products before the shuffle.
    The cost of a sparse vector therefore depends only on its non-zero dimensions.
    """
    entries = materialize(
        entries.selectExpr(
            "id",
            f"struct({', '.join(dimension_cols)}) AS place",
            "double(weight) weight",
        )
    )
    norms = materialize(
        summarise(
            entries, ["id"], length="sqrt(sum(weight * weight))", places="count(*)"
        )
    )
    normalized = entries.join(broadcast_if_small(norms), "id").selectExpr(
        "*", "weight / length AS part"
    )

    candidates = filter_neighbour_candidates(normalized, k).selectExpr(
        "place", "id AS other_id", "part AS other_part"
    )
    joined = (
        repartition_by_hash(normalized, "place")
        .join(candidates, "place")
        .where("id != other_id")
    )
    pairs = summarise(
        joined,
        ["id", "other_id"],
        similarity="least(sum(part * other_part), 1D)",
        shared="count(*)",
    )
    ranked = top_n_per_group(
        pairs, ["id"], f"round(similarity, {_TIE_DECIMALS}) DESC, other_id", k
    )
    return ranked.selectExpr("id", "position", "other_id", "similarity", "shared")


def filter_neighbour_candidates(entries: DataFrame, k: int) -> DataFrame:
    """Keep the entries of vectors that could be among another vector's ``k`` nearest neighbours.

    Vectors with the same single non-zero dimension tie on every similarity. Keeping only the ``k + 1`` lowest ids
    per dimension preserves the result and avoids a quadratic self-join of single-entry vectors.
    """
    single_entry_candidates = top_n_per_group(
        entries.where("places = 1"), ["place"], "id", k + 1
    ).drop("position")
    return entries.where("places > 1").unionByName(single_entry_candidates)
