from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from landfall.llm.corpus import read_table
from landfall.llm.token_files import TokenFiles
from tests.comparing import sorted_tuples
from tests.llm.made_up import EDGE_CASE_TEXTS, random_text

# Synthetic placeholder for an offensive word.
INSULT = "grobnak"


@pytest.fixture
def corpus(documents, tmp_path):
    def write_corpus(texts: list[str | None], items: list[str]) -> str:
        sources = [("a", "b", None)[i % 3] for i in range(len(texts))]
        ids = pa.array(range(len(texts)), pa.int64())
        toxic = pa.array([int(INSULT in (text or "")) for text in texts], pa.int32())
        tables = {
            "documents": documents(texts, source=sources).toArrow(),
            "labels": pa.table(
                {
                    "doc_id": ids,
                    "quality": pa.nulls(len(texts), pa.int32()),
                    "toxic": toxic,
                }
            )[5:],
            "benchmark": pa.table(
                {"item_id": ids[: len(items)], "text": pa.array(items, pa.string())}
            ),
        }
        for name, arrow_table in tables.items():
            pq.write_table(arrow_table, tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write_corpus


def test_stages_drop_expected_documents_and_match_end_to_end_run(
    spark, corpus, tmp_path
):
    item = random_text("item", 25)
    toxic = [f"{random_text(seed, 30)} {INSULT}" for seed in range(20)]
    clean = [random_text(seed, 30) for seed in range(20, 120)]
    data_dir = corpus(
        [
            *toxic,
            *clean,
            clean[0].upper(),
            f"{random_text('host', 50)} {item}",
            *EDGE_CASE_TEXTS,
        ],
        [item],
    )

    docs = input_df = read_table(spark, data_dir, "documents")
    ids = {"input": Counter(range(docs.count()))}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        ids[name] = Counter(row.doc_id for row in docs.select("doc_id").collect())

    assert set(ids["input"] - ids["toxicity"]) == set(range(20))
    assert set(ids["toxicity"] - ids["near_duplicates"]) == {120, 123, 124}
    assert set(ids["near_duplicates"] - ids["decontamination"]) == {121}
    assert (
        set(ids["mixing"]) < set(ids["decontamination"])
        and max(ids["mixing"].values()) == 3
    )
    assert ids["token_files"] == ids["mixing"]

    assert sorted_tuples(
        corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))
    ) == sorted_tuples(docs)
    assert (
        TokenFiles(spark, str(tmp_path / "out/tokens")).read().count() == docs.count()
    )


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("toxicity", [None, 3, 3]),
        ("near_duplicates", [2, 6]),
        ("decontamination", [4, 4]),
        ("mixing", []),
        ("token_files", []),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, corpus, documents, stage, dropped):
    item = random_text("item", 25)
    data_dir = corpus(
        [f"{random_text(i, 30)} {INSULT * (i < 20)}" for i in range(120)], [item]
    )
    rows = [
        (None, f"{random_text('a', 30)} {INSULT}"),
        (None, random_text("b", 30)),
        (1, None),
        (2, ""),
        *[(3, f"{INSULT} {random_text('c', 30)}")] * 2,
        (4, f"{random_text('long', 100_000)} {item}"),
        (4, random_text("d", 30)),
        *[(5, random_text("b", 30))] * 2,
        (6, random_text("b", 30)),
    ]
    ids, texts = zip(*rows)
    result_df = dict(corpus_pipeline.STAGES)[stage](
        spark, documents(texts, ids, source=[None] * len(rows)), data_dir
    )
    assert Counter(
        row.doc_id for row in result_df.select("doc_id").collect()
    ) == Counter(ids) - Counter(dropped)


def test_handles_empty_corpus(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([], [])).count() == 0
