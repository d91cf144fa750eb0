import os
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st
from tokenizers import Tokenizer

from landfall.llm import jobs
from landfall.llm.encoding import Encoder
from landfall.llm.token_files import resolve_filesystem, write_token_files
from tests.comparing import sorted_tuples
from tests.llm.made_up import EDGE_CASE_TEXTS, random_text
from tests.made_up import read_rows

FRAGMENTS = [
    *"as1é漢😀.,!'#<  \n\t\r\x0b\x1c\x85\xa0\u2003\u2029\u3000",
    "'ll",
    "the",
    "<|endoftext|>",
]


def vocabulary_file(name: str = jobs.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def library_and_own(name: str = jobs.TOKENIZER_FILE) -> tuple[Tokenizer, Encoder]:
    return Tokenizer.from_file(vocabulary_file(name)), Encoder(
        Path(vocabulary_file(name)).read_text(encoding="utf-8")
    )


def reference_token_ids(text: str | None, name: str = jobs.TOKENIZER_FILE) -> list[int]:
    return library_and_own(name)[0].encode(text or "", add_special_tokens=False).ids


def assert_encoding_matches_reference(
    texts: list[str | None], name: str = jobs.TOKENIZER_FILE
) -> None:
    ids, offsets = library_and_own(name)[1].encode(
        pa.array(["skipped", *texts], pa.string())[1:]
    )
    assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(text, name) for text in texts
    ]


@trials(database=None, deadline=None, max_examples=500)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
    )
)
def test_piecewise_encoding_matches_full_text_encoding(texts):
    assert_encoding_matches_reference(texts)


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    assert_encoding_matches_reference(
        [*EDGE_CASE_TEXTS[:10], "It's  A.B"], "word_bpe_49k.json"
    )


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("landfall.llm.encoding._MOST_PIECES", 20)
    for seed in range(4):
        assert_encoding_matches_reference([random_text(seed, 50), random_text(0, 50)])


@pytest.mark.parametrize(("end_id", "dtype"), [(2, "<u2"), (70_000, "<u4")])
def test_shards_form_contiguous_stream_ordered_by_doc_id(
    documents, tmp_path, end_id, dtype
):
    texts = [*EDGE_CASE_TEXTS, *(random_text(i, i) for i in range(40))]
    rows = [(None, "first"), *enumerate(texts, start=-3), (99, "twice"), (99, "twice")]
    ids, texts = zip(*reversed(rows))
    out_dir = tmp_path / "token files"
    token_files = write_token_files(
        documents(texts, ids), str(out_dir), vocabulary_file(), end_id, shards=4
    )

    expected = [[*reference_token_ids(text), end_id] for _, text in rows]
    starts = accumulate(map(len, expected), initial=0)
    actual = sorted(sorted_tuples(token_files.read()), key=lambda row: row[1])
    assert actual == [
        (row[0], start, len(tokens), tokens)
        for row, start, tokens in zip(rows, starts, expected)
    ]

    shards = token_files.manifest().orderBy("token_base").collect()
    all_tokens = np.concatenate(
        [np.memmap(out_dir / f"{shard.name}.tokens", dtype, "r") for shard in shards]
    )
    assert len(shards) == 4 and all_tokens.tolist() == sum(expected, [])
    offsets = [
        shard.token_base + np.memmap(out_dir / f"{shard.name}.offsets", "<u8", "r")[:-1]
        for shard in shards
    ]
    assert np.concatenate(offsets).tolist() == [row[1] for row in actual]


def test_ignores_orphaned_shards_and_refuses_to_overwrite_output(documents, tmp_path):
    # Simulate a partially written shard left by a failed task.
    (tmp_path / "shard-000000-lost.tokens").write_bytes(b"\x01")
    token_files = write_token_files(
        documents([None]), str(tmp_path), vocabulary_file(), 2
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents(["other"]), str(tmp_path), vocabulary_file(), 2)
    assert sorted_tuples(token_files.read()) == [(0, 0, 1, [2])]


def test_handles_empty_input(documents, tmp_path):
    assert (
        write_token_files(documents([]), str(tmp_path), vocabulary_file(), 2)
        .checksums()
        .count()
        == 0
    )


def test_sample_document_checksums_match_reference(spark, sample_tables):
    expected, start = [], 0
    for row in sorted(
        read_rows(sample_tables, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array([*reference_token_ids(row["text"]), 2], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(sorted_tuples(jobs.export_token_ids(spark, sample_tables))) == expected
    )


@pytest.mark.parametrize("scheme", ["s3", "s3a", "s3n"])
def test_all_s3_schemes_resolve_to_same_filesystem(scheme, monkeypatch):
    # The bucket is a placeholder. Specifying its region avoids any network requests.
    monkeypatch.setenv("AWS_EC2_METADATA_DISABLED", "true")
    filesystem, path = resolve_filesystem(
        f"{scheme}://example-bucket/tokens?region=eu-west-1"
    )
    assert (filesystem.type_name, path) == ("s3", "example-bucket/tokens")
