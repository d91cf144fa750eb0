"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

See Charikar, "Similarity estimation techniques from rounding algorithms", 2002, and Manku, Jain and Das Sarma,
"Detecting near-duplicates for web crawling", 2007.
"""

from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from landfall.llm.corpus import (
    SMALL_SLICE_BYTES,
    get_hot_join_keys,
    select_id_and_text,
    map_texts,
    exclude_documents,
)
from landfall.llm.words import Words, concat_ranges, hash_strings
from landfall.operators.components import connected_components
from landfall.operators.grouping import summarise
from landfall.storage.scratch import materialize, materialize_and_measure, release

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
BUCKET_LIMIT = 1024

# Similar fingerprints share at least this many blocks. Three of five give 38-bit keys, enough for 10 ** 11 documents.
_SHARED_BLOCKS = 3

_ALL_BITS = -1
_BUCKET_KEYS = ["free_bits", "shared_bits"]
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id, bits`` per row, where the bigint ``bits`` is the bitwise majority of the shingles' XXH64 hashes.

    Shingles are ASCII-lowercased, space-joined word n-grams, weighted by frequency. A text shorter than
    ``shingle_words`` forms a single shingle. Null texts and texts with no words have fingerprint zero.
    """
    return map_texts(
        select_id_and_text(docs),
        lambda batch: [batch["doc_id"], _compute_simhash(batch["text"], shingle_words)],
        "doc_id long, bits long",
        SMALL_SLICE_BYTES,
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row, with the fingerprint formatted as 16 hex digits.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and ``component_id`` is the smallest id in
    the connected component. Fingerprints are deduplicated before comparison, so exact duplicates add no comparison
    cost. Texts with no words are treated as duplicates of each other.

    Duplicate rows get identical results. Rows with null ids are grouped normally but never supply the group's id,
    so a group containing only such rows has a null ``component_id``.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    distinct_fingerprints = materialize(
        summarise(fingerprints, ["bits"], first_id="min(doc_id)", copies="count(*)")
    )
    edges = find_similar_pairs(distinct_fingerprints, max_distance, bucket_limit)
    components = materialize(
        connected_components(edges)
        .withColumnRenamed("node", "bits")
        .join(distinct_fingerprints, "bits")
    )
    release(edges)

    component_stats = materialize(
        summarise(
            components, ["component"], least_id="min(first_id)", members="count(*)"
        )
    )
    hot_keys = get_hot_join_keys(component_stats, ["component"], "members")
    component_ids = hot_keys.join(
        components, component_stats, ["component"], spread_by="bits"
    ).select("bits", "least_id")
    groups = distinct_fingerprints.join(component_ids, "bits", "left").selectExpr(
        "bits", "coalesce(least_id, first_id) AS component_id"
    )
    members = get_hot_join_keys(distinct_fingerprints, ["bits"], "copies").join(
        fingerprints, groups, ["bits"], spread_by="doc_id"
    )
    return members.selectExpr(
        "doc_id", "lower(lpad(hex(bits), 16, '0')) AS fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Filtering is by id: rows with a null id are always kept, and rows that share an id are kept or dropped together.
    """
    return exclude_documents(
        docs,
        find_near_duplicate_groups(docs, shingle_words, max_distance).where(
            "doc_id != component_id"
        ),
    )


def find_similar_pairs(
    distinct_fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return ``a, b`` for every pair of distinct ``bits`` values within Hamming distance ``max_distance``.

    The bits are split into blocks. A similar pair differs in at most ``max_distance`` blocks, so it shares a bucket
    keyed on the remaining blocks, where its distance is verified. Buckets with more than ``bucket_limit`` members
    are recursively split on their non-key bits before the self-join. No pair is missed, and no value is compared
    with more than ``bucket_limit`` others in any bucket.
    """
    if not 0 <= max_distance < bucket_limit.bit_length():
        raise ValueError(
            "max_distance must be at least 0, and bucket_limit at least 2 ** max_distance"
        )
    oversized = distinct_fingerprints.selectExpr("bits", f"{_ALL_BITS}L AS free_bits")
    oversized_masks = [_ALL_BITS]
    pair_dfs = []
    materialized_dfs = []
    while oversized_masks:
        bucketed = _assign_buckets(oversized, oversized_masks, max_distance)
        sizes, metrics = materialize_and_measure(
            summarise(bucketed, _BUCKET_KEYS, members="count(*)").where("members > 1"),
            crowded=f"collect_set(if(members > {bucket_limit}, free_bits, NULL))",
        )
        candidates = materialize(
            get_hot_join_keys(sizes, _BUCKET_KEYS, "members").join(
                bucketed, sizes, _BUCKET_KEYS, spread_by="bits"
            )
        )
        pair_dfs.append(
            _verify_candidate_pairs(
                candidates.where(f"members <= {bucket_limit}"), max_distance
            )
        )
        oversized = candidates.where(f"members > {bucket_limit}")
        oversized_masks = list(metrics["crowded"])
        materialized_dfs += [sizes, candidates]
    pairs = materialize(reduce(DataFrame.union, pair_dfs).distinct())
    release(*materialized_dfs)
    return pairs


def _assign_buckets(
    fingerprints: DataFrame, masks: list[int], max_distance: int
) -> DataFrame:
    map_entries = ", ".join(
        f"{mask}L, array({', '.join(f'{submask}L' for submask in _split_mask(mask, max_distance))})"
        for mask in masks
    )
    exploded = fingerprints.selectExpr(
        "bits", f"explode(map({map_entries})[free_bits]) AS free_bits"
    )
    if len(masks) > 1:
        exploded = exploded.distinct()
    return exploded.selectExpr("bits", "free_bits", "bits & ~free_bits AS shared_bits")


def _split_mask(mask: int, max_distance: int) -> list[int]:
    """Split a signed bitmask into blocks and return a mask for each combination of ``max_distance`` blocks."""
    bits = [
        1 << position if position < 63 else -(1 << 63)
        for position in range(64)
        if mask >> position & 1
    ]
    n_blocks = min(max_distance + _SHARED_BLOCKS, len(bits))
    blocks = [
        sum(bits[i * len(bits) // n_blocks : (i + 1) * len(bits) // n_blocks])
        for i in range(n_blocks)
    ]
    return [sum(combination) for combination in combinations(blocks, max_distance)]


def _verify_candidate_pairs(members: DataFrame, max_distance: int) -> DataFrame:
    pairs = members.selectExpr(*_BUCKET_KEYS, "bits AS a").join(
        members.selectExpr(*_BUCKET_KEYS, "bits AS b"), _BUCKET_KEYS
    )
    return pairs.where(f"a < b AND bit_count(a ^ b) <= {max_distance:d}").select(
        "a", "b"
    )


def _compute_simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words.of(pc.ascii_lower(texts))
    lengths = np.minimum(words.counts, shingle_words)
    counts = np.where(words.counts > 0, words.counts - lengths + 1, 0)
    shingles = words.spans(
        concat_ranges(words.bounds[:-1], counts), np.repeat(lengths, counts)
    ).joined()
    hashes = hash_strings(shingles, partial(xxh64_intdigest, seed=HASH_SEED)).astype(
        "<u8"
    )

    # A 256-bin histogram of byte values needs one pass over the hashes per byte instead of one per bit.
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > counts[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )
