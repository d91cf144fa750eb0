import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm import jobs
from landfall.llm.decontamination import drop_contaminated, find_contamination
from landfall.llm.tiling import greedy_string_tiling
from tests.comparing import sorted_tuples
from tests.llm.made_up import EDGE_CASE_TEXTS, random_text
from tests.made_up import read_rows

UNCONTAMINATED_RESULT = (False, 0, None, 0.0, 0)


def reference_greedy_tiling(
    item: list, text: list, min_match: int
) -> list[tuple[int, int, int]]:
    item, text, tiles = list(item), list(text), []

    def match_length(item_start: int, text_start: int) -> int:
        pairs = [*zip(item[item_start:], text[text_start:]), (None, None)]
        return next(
            offset for offset, (a, b) in enumerate(pairs) if a is None or a != b
        )

    while True:
        matches = [
            (-match_length(i, j), i, j)
            for i, a in enumerate(item)
            for j, b in enumerate(text)
            if a == b
        ]
        neg_length, item_start, text_start = min(matches, default=(0, 0, 0))
        if -neg_length < min_match:
            return tiles
        tiles.append((item_start, text_start, -neg_length))
        item[item_start : item_start - neg_length] = text[
            text_start : text_start - neg_length
        ] = [None] * -neg_length


@pytest.fixture
def benchmark(table):
    return lambda texts, ids=None: table("item_id", ids, text=texts)


@settings(database=None, deadline=None, max_examples=200)
@given(
    st.lists(st.integers(1, 3), max_size=45),
    st.lists(st.integers(1, 3), max_size=45),
    st.integers(1, 4),
)
def test_greedy_string_tiling_matches_reference(item, text, min_match):
    for candidate in (text, text[:9] + item[5:] + item[:9]):
        actual = greedy_string_tiling(
            np.array(item, np.uint64), np.array(candidate, np.uint64), min_match
        )
        assert actual == reference_greedy_tiling(item, candidate, min_match)


def test_detects_reordered_and_edited_items_but_not_fragments(documents, benchmark):
    item = random_text("item", 40).split()
    texts = [
        " ".join([random_text(1, 20_000), *item]),
        " ".join([*item[30:], random_text(2, 9), *item[10:30], *item[:10]]),
        ", ".join(
            "changed" if i % 10 == 9 else word.upper() for i, word in enumerate(item)
        ),
        " ".join(item[:20]),
        " ".join(item[:19] * 5),
        " ".join(reversed(item)),
    ]
    actual = sorted(
        sorted_tuples(
            find_contamination(documents(texts), benchmark([" ".join(item)], [7]))
        )
    )
    expected_hits = [
        (True, 1, 7, coverage, tiles)
        for coverage, tiles in [(1.0, 1), (1.0, 3), (0.9, 4), (0.5, 1)]
    ]
    assert [row[1:] for row in actual] == [
        *expected_hits,
        UNCONTAMINATED_RESULT,
        UNCONTAMINATED_RESULT,
    ]


@pytest.mark.parametrize("broadcast_rows", [0, 10_000], ids=["shuffled", "broadcast"])
def test_find_contamination_matches_brute_force(
    documents, benchmark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("landfall.llm.decontamination.BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(broadcast_rows)
    phrases = [random_text(seed, rng.randint(1, 7)).split() for seed in range(14)]
    items = [sum(rng.sample(phrases, 4), []) for _ in range(15)]
    texts = [sum(rng.choices(phrases, k=rng.randint(1, 4)), []) for _ in range(60)]
    expected = []
    for text in texts:
        tilings = [
            (item_id, reference_greedy_tiling(item, text, 3))
            for item_id, item in enumerate(items)
        ]
        scored = [
            (i, sum(tile[2] for tile in tiles) / len(items[i]), len(tiles))
            for i, tiles in tilings
        ]
        hits = [row for row in scored if row[1] >= 0.6]
        expected.append(
            (True, len(hits), *max(hits, key=lambda row: row[1]))
            if hits
            else UNCONTAMINATED_RESULT
        )
    assert 10 < expected.count(UNCONTAMINATED_RESULT) < 50

    actual = find_contamination(
        documents(list(map(" ".join, texts))),
        benchmark(list(map(" ".join, items))),
        3,
        0.6,
    )
    assert [row[1:] for row in sorted(sorted_tuples(actual))] == expected


def test_handles_edge_cases_in_documents_and_benchmark(documents, benchmark):
    leaked = random_text("leak", 12)
    items = benchmark(
        [None, "", "Two WORDS", leaked, leaked + "!", "again " * 50],
        [1, 2, 3, 9, 8, None],
    )
    docs = documents(
        [*EDGE_CASE_TEXTS, *[leaked] * 12],
        [*range(len(EDGE_CASE_TEXTS)), None, 100, *range(100, 110)],
    )
    actual = sorted_tuples(find_contamination(docs, items))
    assert len(actual) == docs.count()
    assert {row for row in actual if row[1]} == {
        (len(EDGE_CASE_TEXTS) - 1, True, 1, None, 1.0, 1),
        *((doc_id, True, 1, 8, 1.0, 1) for doc_id in [None, *range(100, 110)]),
    }
    assert sorted_tuples(drop_contaminated(docs, items)) == sorted_tuples(
        docs.where(docs.doc_id < len(EDGE_CASE_TEXTS) - 1)
    )


def test_empty_tables(documents, benchmark):
    assert sorted_tuples(
        find_contamination(documents([random_text(1, 9)]), benchmark([]))
    ) == [(0, *UNCONTAMINATED_RESULT)]
    assert (
        find_contamination(documents([]), benchmark([random_text(1, 9)])).count() == 0
    )


def test_flags_sample_documents_containing_benchmark_items(spark, sample_tables):
    def normalise_text(row: dict) -> str:
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = [normalise_text(row) for row in read_rows(sample_tables, "benchmark")]
    texts = {
        row["doc_id"]: normalise_text(row)
        for row in read_rows(sample_tables, "documents")
    }
    exact_matches = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged = {
        row.doc_id
        for row in jobs.flag_benchmark_leaks(spark, sample_tables)
        .where("contaminated")
        .collect()
    }
    assert (
        exact_matches and exact_matches <= flagged and len(flagged - exact_matches) <= 2
    )
