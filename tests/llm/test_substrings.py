import random

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from landfall.llm import jobs, substrings
from landfall.llm.plain_sql import REPEAT_REMOVAL_SUMMARY
from landfall.llm.substrings import find_repeats, remove_repeats
from landfall.llm.suffix_tree import Subtree
from tests.comparing import assert_tables_equal, sorted_tuples
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    run_documents_sql,
    random_text,
    split_words,
)


def reference_substring_dedup(
    rows: list[tuple[int | None, str | None]], length: int
) -> list[tuple]:
    def get_ngrams(text: str | None) -> list[tuple]:
        return list(zip(*(split_words(text)[offset:] for offset in range(length))))

    min_doc_id, results = {}, []
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_id |= dict.fromkeys(get_ngrams(text), doc_id)
    for doc_id, text in rows:
        repeat_starts = [
            i
            for i, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and min_doc_id[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in repeat_starts for offset in range(length)
        }
        remaining_words = [
            word
            for position, word in enumerate(split_words(text))
            if position not in removed_positions
        ]
        results.append(
            (
                doc_id,
                len(split_words(text)),
                len(removed_positions),
                " ".join(remaining_words),
            )
        )
    return sorted(results, key=repr)


def test_subtree_branches_where_suffixes_diverge():
    tree = Subtree.of(
        np.array([[1, 2, 3], [1, 2, 4], [5, 2, 3], [1, 2, 3], [1, 0, 0]], np.int32)
    )
    assert tree.leaves.tolist() == [4, 0, 3, 1, 2]
    assert tree.branch_depths.tolist() == [0, 1, 3, 2, 0]
    assert tree.nodes_at(2).counts.tolist() == [1, 3, 1]
    assert tree.leftmost_relatives(3).tolist() == [0, 1, 2, 0, 4]


@pytest.mark.parametrize(
    ("length", "group_suffixes"), [(1, 100_000), (5, 40), (13, 60)]
)
def test_matches_brute_force_across_group_sizes(documents, length, group_suffixes):
    rng = random.Random(length)
    shared_text = random_text("common", 20)
    texts = [" ".join(rng.choices("aaab", k=rng.randint(0, 40))) for _ in range(40)]
    texts += [
        f"{random_text(n, n % 5)}\n{shared_text}\t{random_text(-n, n % 17)}"
        for n in range(70)
    ]
    texts += [*EDGE_CASE_TEXTS, "again " * 20, shared_text.upper()]
    ids = rng.sample(range(-500, 500), len(texts))
    result_df = remove_repeats(documents(texts, ids), length, group_suffixes)
    assert sorted(sorted_tuples(result_df), key=repr) == reference_substring_dedup(
        list(zip(ids, texts)), length
    )


def test_repeats_are_maximal_and_include_source_location(documents):
    passage = random_text("passage", 60)
    texts = [
        f"{random_text(1, 7)} {passage} {random_text(2, 5)}",
        f"{random_text(3, 20)} {passage} {random_text(4, 3)} {random_text('passage', 13)}",
    ]
    repeats_df = find_repeats(documents([*texts, random_text("passage", 12)]))
    assert sorted(sorted_tuples(repeats_df)) == [(1, 20, 60, 0, 7), (1, 83, 13, 0, 7)]


def test_passage_shared_by_all_documents_does_not_skew_groups(documents, monkeypatch):
    group_sizes, original = [], substrings._in_groups

    def record_group_sizes(*args):
        blocks = original(*args)
        for _, position_blocks in (
            blocks.groupBy("group").agg({"places": "collect_list"}).collect()
        ):
            group_sizes.append(
                sum(len(zstandard.decompress(block)) for block in position_blocks) // 16
            )
        return blocks

    monkeypatch.setattr(substrings, "_in_groups", record_group_sizes)
    result_df = remove_repeats(
        documents([random_text("hot", 14)] * 3000), group_suffixes=200
    )
    assert result_df.where("n_removed = 14").count() == 2999
    assert sum(group_sizes) == 6000 and max(group_sizes) < 300


def test_many_groups_share_few_partitions(documents, monkeypatch, settings):
    counts, original = [], substrings._in_groups

    def record_counts(*args):
        blocks = original(*args)
        assignments_df = blocks.selectExpr("group", "spark_partition_id() AS task")
        counts.append(
            assignments_df.selectExpr(
                "count(DISTINCT group)", "count(DISTINCT task)"
            ).first()
        )
        return blocks

    monkeypatch.setattr(substrings, "_in_groups", record_counts)
    settings({"spark.sql.shuffle.partitions": "1"})
    texts = [random_text(i % 30, 40) for i in range(60)]
    result_df = remove_repeats(documents(texts), group_suffixes=20)
    assert sorted(sorted_tuples(result_df), key=repr) == reference_substring_dedup(
        list(enumerate(texts)), 13
    )
    ((num_groups, num_partitions),) = counts
    assert num_groups > 50 and num_partitions == 8


@pytest.mark.parametrize(("limit", "blocks_per_group"), [(10**9, 1), (100_000, 3)])
def test_blocks_accumulate_suffixes_across_batches(limit, blocks_per_group):
    texts = [
        [f"é{doc_id:02d}w{position:03d}" for position in range(150)]
        for doc_id in range(50)
    ]
    batches = [
        pa.record_batch(
            {
                "doc_id": [doc_id],
                "variant": [0],
                "start": [0],
                "text": [" ".join(words)],
            }
        )
        for doc_id, words in enumerate(texts)
    ]
    partitioned = substrings._partition_suffixes(
        batches, substrings._PrefixPartitioner(depth=13, groups=40), limit
    )
    blocks = [block for columns in partitioned for block in zip(*columns)]
    actual = []
    for _, positions, paths in blocks:
        ngrams = np.reshape(
            zstandard.decompress(paths).decode().split(), (-1, 13)
        ).tolist()
        actual += zip(
            np.frombuffer(
                zstandard.decompress(positions), substrings._POSITION_DTYPE
            ).tolist(),
            ngrams,
            strict=True,
        )
    assert len(blocks) == 40 * blocks_per_group
    assert sorted(actual) == [
        ((n, 0, i), words[i : i + 13])
        for n, words in enumerate(texts)
        for i in range(138)
    ]


def test_handles_null_and_duplicate_ids(documents):
    first, second, third = (random_text(seed, 15) for seed in range(3))
    rows = [
        (None, first),
        (None, first),
        (1, first),
        (1, first),
        (1, second),
        (2, first),
        (2, first),
        (2, third),
    ]
    ids, texts = zip(*rows)
    assert sorted(
        sorted_tuples(remove_repeats(documents(texts, ids))), key=repr
    ) == reference_substring_dedup(rows, 13)


@pytest.mark.parametrize(
    "texts",
    [[], [None], [random_text(1, 50), random_text(2, 50)]],
    ids=["empty", "null", "no repeat"],
)
def test_handles_input_without_repeats(documents, texts):
    assert sorted(
        sorted_tuples(remove_repeats(documents(texts)))
    ) == reference_substring_dedup(list(enumerate(texts)), 13)


def test_sample_documents_match_reference_sql(spark, sample_tables):
    expected = run_documents_sql(sample_tables, REPEAT_REMOVAL_SUMMARY)
    assert_tables_equal(jobs.summarise_repeat_removal(spark, sample_tables), expected)
