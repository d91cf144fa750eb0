import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm.bloom import BloomFilter
from landfall.llm.corpus import slice_batches, exclude_documents
from landfall.llm.prefix_sums import with_exclusive_prefix_sum
from landfall.llm.words import RollingHash, Words
from tests.comparing import sorted_tuples
from tests.llm.made_up import split_words


@settings(database=None, deadline=None)
@given(st.lists(st.none() | st.text("ab \n\t\x0b\x1c\xa0é😀")), st.integers(0, 2))
def test_words_are_split_on_ascii_whitespace(texts, offset):
    words = Words.of(pa.array(texts, pa.string())[offset:])
    assert words.joined().to_pylist() == [
        " ".join(split_words(text)) for text in texts[offset:]
    ]


def test_normalisation_can_drop_or_split_tokens():
    tokens = (
        Words.of(pa.array(["It's -- OK", None, "--", "ok"]))
        .tokens()
        .normalised("[^a-z]+")
    )
    assert tokens.vocabulary.take(tokens.codes).to_pylist() == ["it", "s", "ok", "ok"]
    assert tokens.counts.tolist() == [3, 0, 0, 1]


def test_rolling_hashes_match_iff_windows_are_equal():
    values = random.Random(0).choices(range(1, 4), k=500)
    hashes = RollingHash(np.array(values, np.uint64)).at(np.arange(497), 4)
    windows = [tuple(values[start : start + 4]) for start in range(497)]
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))


def test_slice_batches_preserves_rows_and_order():
    texts = [None, "a" * 7, "", "b" * 50, "c", *["dd"] * 20]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], 10)
    ]
    assert sum(slices, []) == texts
    assert max(map(len, slices)) == 5


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(40_000).selectExpr("id", "xxhash64(id) AS key")
    bloom_filter = BloomFilter.of(keys.where("id < 20000"), "key", 20_000)
    might_contain = bloom_filter.may_hold(
        keys.toArrow()["key"].to_numpy().view(np.uint64)
    )
    assert might_contain[:20_000].all() and might_contain[20_000:].mean() < 0.001


def test_prefix_sums_accumulate_across_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(300).selectExpr(
        "id", "if(id < 250, NULL, 'small') AS source", "id % 7 AS size"
    )
    actual = dict(
        sorted_tuples(
            with_exclusive_prefix_sum(df, "size", "before", ["id"], "source").select(
                "id", "before"
            )
        )
    )
    for ids in (range(250), range(250, 300)):
        assert [actual[n] for n in ids] == list(
            accumulate((n % 7 for n in ids), initial=0)
        )[:-1]


def test_exclude_documents_gives_same_result_with_and_without_broadcast(
    documents, monkeypatch
):
    docs = documents(list("abcd"), [1, 2, None, 2])
    broadcast_result = sorted_tuples(exclude_documents(docs, docs.where("text = 'b'")))
    monkeypatch.setattr("landfall.llm.corpus.BROADCAST_ROWS", 0)
    assert (
        sorted_tuples(exclude_documents(docs, docs.where("text = 'b'")))
        == broadcast_result
        == sorted_tuples(docs.where("text IN ('a', 'c')"))
    )
