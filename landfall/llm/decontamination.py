"""Detect documents that contain benchmark items, even reordered or edited, using greedy string tiling.

Tokens are lowercased runs of letters and digits, compared by 64-bit hash. The texts are read once and never
shuffled:

1. A *seed* is an n-gram of ``min_match`` tokens. The seeds of all items are added to a bounded-size Bloom filter.
2. Each document is reduced to an *excerpt*: the tokens covered by seeds that pass the filter. Every possible tile
   lies within the excerpt. Excerpts are deduplicated, so each distinct one is scored only once.
3. Excerpts and items are joined on seed, and pairs that share too few seeds to reach the threshold are pruned.
4. The remaining candidate pairs are tiled, and the fraction of the item covered is compared with the threshold.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from landfall.llm.bloom import BloomFilter
from landfall.llm.corpus import (
    BROADCAST_ROWS,
    get_hot_join_keys,
    select_id_and_text,
    map_batches,
    map_texts,
    exclude_documents,
)
from landfall.llm.tiling import greedy_string_tiling
from landfall.llm.words import RollingHash, Words, lengths_to_offsets, coverage_mask
from landfall.operators.grouping import summarise, with_group_totals
from landfall.storage.scratch import materialize, materialize_and_measure, release

MIN_MATCH = 4
MIN_COVERAGE = 0.5

# Sentinel that replaces the tokens omitted from an excerpt, so that no tile spans the gap.
_GAP_TOKEN = 0

_EXCERPT_SCHEMA = "id long, digest binary, tokens array<long>, seeds array<long>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return ``doc_id, contaminated, n_items, item_id, coverage, n_tiles`` for every row of ``docs``.

    A document matches an item of ``benchmark`` (``item_id, text``) if tiles of at least ``min_match`` tokens cover at
    least ``min_coverage`` of the item. ``n_items`` counts the matched items. The last three columns describe the
    match with the highest coverage, with ties broken by smallest id; they are null, 0 and 0 for a clean document.

    Null and empty texts are clean, as are all documents when the benchmark is empty. Items with fewer than
    ``min_match`` tokens cannot be tiled and never match. Items with identical tokens are deduplicated, keeping the
    smallest id. Each row is scored independently, so ids may be null or duplicated in either input.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be at least 1, and min_coverage above 0 and at most 1"
        )
    extract = partial(_extract_excerpts, min_match=min_match)
    item_excerpts = map_texts(
        benchmark.selectExpr("bigint(item_id)", "string(text) AS text"),
        extract,
        _EXCERPT_SCHEMA,
    )
    items, metrics = materialize_and_measure(
        _deduplicate_excerpts(item_excerpts),
        token_count="coalesce(sum(size(tokens)), 0)",
    )
    bloom = BloomFilter.of(
        items.selectExpr("explode(seeds) AS seed"), "seed", metrics["token_count"]
    )
    bloom_bc = docs.sparkSession.sparkContext.broadcast(bloom)

    excerpts = materialize(
        map_texts(
            select_id_and_text(docs),
            lambda batch: extract(batch, wanted=bloom_bc.value),
            _EXCERPT_SCHEMA,
        )
    )
    unique_excerpts = materialize(_deduplicate_excerpts(excerpts))
    join_hint = "broadcast" if metrics["token_count"] <= BROADCAST_ROWS else "merge"
    pairs = _find_candidate_pairs(
        unique_excerpts, items, min_match, min_coverage, join_hint
    )
    scores = map_batches(
        pairs,
        partial(_tile_pairs, min_match=min_match),
        "digest binary, item_id long, coverage double, n_tiles int",
    )
    best_match = "min(struct(-coverage, item_id, coverage, n_tiles))"
    matches = materialize(
        summarise(
            scores.where(scores.coverage >= min_coverage),
            ["digest"],
            n="count(*)",
            best=best_match,
        )
    )
    hot_keys = get_hot_join_keys(unique_excerpts, ["digest"], "copies")
    release(items, unique_excerpts)

    doc_digests = excerpts.select("id", "digest")
    joined = hot_keys.join(
        doc_digests.where("digest IS NOT NULL"),
        matches,
        ["digest"],
        spread_by="id",
        how="left",
    )
    return joined.unionByName(
        doc_digests.where("digest IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "id AS doc_id",
        "n IS NOT NULL AS contaminated",
        "coalesce(n, 0) AS n_items",
        "best.item_id",
        "coalesce(best.coverage, 0) AS coverage",
        "coalesce(best.n_tiles, 0) AS n_tiles",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Drop contaminated documents, preserving all columns. Rows sharing an id (including null) are dropped together."""
    return exclude_documents(
        docs,
        find_contamination(docs, benchmark, min_match, min_coverage).where(
            "contaminated"
        ),
    )


def _deduplicate_excerpts(excerpts: DataFrame) -> DataFrame:
    aggregations = {
        "id": "min(id)",
        "copies": "count(*)",
        "tokens": "first(tokens)",
        "seeds": "first(seeds)",
    }
    return summarise(excerpts.where("digest IS NOT NULL"), ["digest"], **aggregations)


def _find_candidate_pairs(
    excerpts: DataFrame,
    items: DataFrame,
    min_match: int,
    min_coverage: float,
    join_hint: str,
) -> DataFrame:
    """Return the excerpt-item pairs, with their tokens, whose shared seeds could reach ``min_coverage``."""
    excerpt_seeds = excerpts.selectExpr(
        "digest", "explode(array_distinct(seeds)) AS seed"
    )
    hits = excerpt_seeds.join(
        _build_seed_index(items, min_match, min_coverage).hint(join_hint), "seed"
    )
    pairs = summarise(hits, ["digest", "item", "missing"], hits="count(*)").where(
        f"hits * {min_match} >= missing"
    )
    item_tokens = items.selectExpr(
        "digest AS item", "id AS item_id", "tokens AS item_tokens"
    ).hint(join_hint)
    pairs_with_tokens = pairs.join(excerpts.select("digest", "tokens"), "digest").join(
        item_tokens, "item"
    )
    return pairs_with_tokens.select("digest", "item_id", "item_tokens", "tokens")


def _build_seed_index(
    items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Build an inverted index from seeds to items, with columns ``seed, item, missing``.

    A phrase shared by many items would pair all of them with every document that contains it. To avoid this, each
    item omits as many of its most frequent seeds as cannot reach the coverage threshold on their own. A matching
    document must then cover ``missing`` more tokens with the indexed seeds.
    """
    seed_positions = items.selectExpr(
        "digest AS item", "posexplode(seeds) AS (place, seed)"
    )
    seed_counts = with_group_totals(seed_positions, "seed", "item", uses=("sum", "1"))
    seeds_by_item = summarise(
        seed_counts,
        ["item"],
        seeds="sort_array(collect_list(struct(place, seed, uses)))",
    )
    token_count = f"size(seeds) + {min_match - 1}"
    covering_seeds = (
        f"slice(seeds, greatest(token - {min_match - 1}, 1), least(token, {min_match}))"
    )
    max_frequency_per_token = f"transform(sequence(1, {token_count}), token -> array_max({covering_seeds}.uses))"
    item_stats = seeds_by_item.selectExpr(
        "*",
        f"sort_array({max_frequency_per_token}, false) AS uses",
        f"greatest(int(floor(({token_count}) * double({min_coverage}))), 1) AS needed",
    )
    with_cutoff = item_stats.selectExpr("*", "element_at(uses, needed) AS most_uses")
    return with_cutoff.selectExpr(
        "item",
        "needed + 1 - array_position(uses, most_uses) AS missing",
        "filter(seeds, seed -> seed.uses <= most_uses).seed AS seeds",
    ).selectExpr("explode_outer(seeds) AS seed", "item", "missing")


def _extract_excerpts(
    batch: pa.RecordBatch, min_match: int, wanted: BloomFilter | None = None
) -> list:
    """Extract each text's seeds (filtered by ``wanted``), the tokens they cover, and a token digest (null if empty)."""
    tokens = Words.of(batch["text"]).tokens().normalised(r"[^\pL\pM\pN]+")
    hashes = tokens.hashes()
    starts = tokens.window_starts(min_match)
    seeds = RollingHash(hashes).at(starts, min_match)
    if wanted:
        passes_filter = wanted.may_hold(seeds)
        starts = starts[passes_filter]
        seeds = seeds[passes_filter]

    is_covered = coverage_mask(starts, starts + min_match, len(hashes))
    keep_mask = is_covered.copy()
    keep_mask[starts[1:][np.diff(tokens.owners[starts]) == 0] - 1] = True
    values = np.where(
        is_covered[keep_mask], hashes[keep_mask].view(np.int64), _GAP_TOKEN
    )
    offsets = lengths_to_offsets(keep_mask)[tokens.bounds]
    digests = [
        xxh3_128_digest(excerpt) if len(excerpt) else None
        for excerpt in np.split(values, offsets[1:-1])
    ]
    seed_lists = pa.LargeListArray.from_arrays(
        np.searchsorted(starts, tokens.bounds), seeds.view(np.int64)
    )
    return [
        batch[0],
        digests,
        pa.LargeListArray.from_arrays(offsets, values),
        seed_lists,
    ]


def _tile_pairs(batches: Iterable[pa.RecordBatch], min_match: int) -> Iterator[list]:
    for batch in batches:
        coverages, tile_counts = [], []
        for pair in zip(batch["item_tokens"], batch["tokens"], strict=True):
            item, excerpt = (
                tokens.values.to_numpy().view(np.uint64) for tokens in pair
            )
            tiles = greedy_string_tiling(item, excerpt, min_match)
            coverages.append(sum(tile.length for tile in tiles) / len(item))
            tile_counts.append(len(tiles))
        yield [batch["digest"], batch["item_id"], coverages, tile_counts]
