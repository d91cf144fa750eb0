import random
from itertools import combinations

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from landfall.llm import jobs
from landfall.llm.simhash import (
    find_similar_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests import brute_force
from tests.comparing import sorted_tuples
from tests.llm.made_up import EDGE_CASE_TEXTS, random_text, split_words
from tests.made_up import read_rows


def reference_simhash(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0"
        + "".join("01"[2 * column.count("1") > len(hashes)] for column in bit_columns),
        2,
    )


def groups(texts: dict[int, str | None]) -> list[tuple]:
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    components = brute_force.components(fingerprints, edges)
    return sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", min(group))
        for group in components
        for doc_id in group
    )


def test_transitive_matches_duplicates_and_edge_cases_match_brute_force(documents):
    variants = [
        random_text("base", 1500) + " " + random_text("tail", length)
        for length in range(0, 120, 3)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *variants,
        *[random_text("copy", 30)] * 20,
        random_text("copy", 30).upper(),
    ]
    expected = groups(dict(enumerate(texts)))
    assert len({row[1] for row in expected}) > len({row[2] for row in expected})
    assert (
        sorted(sorted_tuples(find_near_duplicate_groups(documents(texts)))) == expected
    )


def test_sample_documents_match_brute_force(spark, sample_tables):
    texts = {
        row["doc_id"]: row["text"] for row in read_rows(sample_tables, "documents")
    }
    assert sorted(
        sorted_tuples(jobs.group_near_duplicates(spark, sample_tables))
    ) == groups(texts)


@pytest.mark.parametrize(("max_distance", "bucket_limit"), [(0, 1), (2, 8), (3, 64)])
def test_splitting_oversized_buckets_preserves_all_pairs(
    spark, max_distance, bucket_limit
):
    rng = random.Random(1)
    sparse_hashes = {
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(150)
    }
    values = sorted(
        (value + 2**63) % 2**64 - 2**63
        for value in {*sparse_hashes, *range(64), 2**63, 2**63 + 1}
    )
    pairs_df = find_similar_pairs(
        spark.createDataFrame(pa.table({"bits": values})), max_distance, bucket_limit
    )
    expected = [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    assert sorted(sorted_tuples(pairs_df)) == expected


def test_deduplication_keeps_lowest_id_per_group_and_preserves_columns(documents):
    docs = documents(
        [random_text(1, 40)] * 4 + [random_text(2, 40), None, ""],
        [9, 4, 4, None, None, 6, 5],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted_tuples(deduplicated_df) == sorted_tuples(
        docs.where("doc_id IS NULL OR doc_id IN (4, 5)")
    )


def test_null_ids_are_ignored_when_assigning_component_ids(documents):
    groups_df = find_near_duplicate_groups(
        documents(["a b c", "a b c", "d e f"], [None, 3, None])
    )
    assert sorted_tuples(groups_df.select("doc_id", "component_id")) == [
        (3, 3),
        (None, 3),
        (None, None),
    ]


def test_handles_empty_input(documents):
    assert find_near_duplicate_groups(documents([])).count() == 0
