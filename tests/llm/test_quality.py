import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from landfall.llm import jobs
from landfall.llm.corpus import read_table
from landfall.llm.plain_sql import QUALITY_MEASURES
from landfall.llm.quality import (
    DEFAULT_RULES,
    Rule,
    apply_cascade,
    assess_quality,
    order_by_rejection_per_cost,
    plan_cascade,
)
from tests.comparing import assert_tables_equal, sorted_tuples
from tests.llm.made_up import EDGE_CASE_TEXTS, run_documents_sql, random_text

WORDS = random_text("good", 60).split()

# Synthetic low-quality text for each rule.
LOW_QUALITY_TEXTS = {
    "symbols": " ## ".join(WORDS),
    "word_length": " ".join(word * 4 for word in WORDS),
    "duplicate_lines": " ".join(WORDS) + "\nmenu" * 5,
    "shouting": " ".join(WORDS).upper(),
    "exclamations": "!! ".join(WORDS),
    "numbers": " ".join(str(1000 + i) for i in range(40)),
    "few_distinct_words": " ".join(random.Random(0).choices(WORDS[:6], k=100)),
    "bullet_lines": "\n".join(f"- {word}" for word in WORDS),
    "cut_off_lines": "...\n".join(WORDS),
    "broken_encoding": "\ufffd ".join(WORDS),
    "placeholder": "Lorem ipsum " + " ".join(WORDS),
}


def test_edge_case_metrics_match_reference_sql(documents, tmp_path):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "a ", "a\n", "b ", "\n", " \n", "<😀>\r\n"], k=size))
        for size in range(80)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        f"{random_text(1, 9)} {random_text(2, 42)} {random_text(1, 9)}",
        random_text(3, 20_000),
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    metrics_df = apply_cascade(documents(texts), []).drop("kept", "failed_rule")
    assert_tables_equal(metrics_df, run_documents_sql(str(tmp_path), QUALITY_MEASURES))


def test_each_rule_rejects_matching_text_in_either_order(documents):
    docs = documents([" ".join(WORDS), None, *LOW_QUALITY_TEXTS.values()])
    for rules in (DEFAULT_RULES, DEFAULT_RULES[::-1]):
        actual = sorted(
            sorted_tuples(
                apply_cascade(docs, rules).select("doc_id", "kept", "failed_rule")
            )
        )
        assert [row[1:] for row in actual] == [
            (True, None),
            (False, None),
            *((False, name) for name in LOW_QUALITY_TEXTS),
        ]
    assert list(LOW_QUALITY_TEXTS) == [rule.name for rule in DEFAULT_RULES]


def test_cascade_short_circuits_after_rejection(documents):
    rules = [
        Rule("unsure", "boolean(NULL)"),
        Rule("all", "n_words > 0"),
        Rule("never", "raise_error(text) IS NULL"),
    ]
    result_df = apply_cascade(
        documents([" ".join(WORDS)] * 2 + ["short"], [1, 1, None]), rules
    )
    assert sorted_tuples(result_df.select("doc_id", "failed_rule")) == [
        (1, "all"),
        (1, "all"),
        (None, None),
    ]


def test_redundant_rules_are_ordered_last():
    rules = [Rule(name, "") for name in ("echo", "dear", "broad", "narrow")]
    patterns = {
        (True, True, True, False): 40,
        (False, True, True, False): 10,
        (False, False, False, True): 5,
    }
    ordered = order_by_rejection_per_cost(
        rules, [1, 100, 1, 2], patterns | {(False,) * 4: 45}
    )
    actual = [(estimate.rule.name, estimate.rejected_share) for estimate in ordered]
    assert actual == [("broad", 0.5), ("narrow", 0.1), ("echo", 0), ("dear", 0)]


def test_plan_cascade_measures_cost_and_rejection_rate(documents):
    slow_sql = "size(array_distinct(transform(sequence(1, 300 * n_words), n -> sha2(string(n), 256)))) > 0"
    rules = [
        Rule("idle", "n_words < 0"),
        Rule("slow", f"{slow_sql} AND n_words < 30"),
        Rule("quick", "n_words >= 50"),
    ]
    plan = plan_cascade(
        documents([random_text(size, size) for size in range(60)]), rules
    )
    assert [(step.rule.name, step.rejected_share) for step in plan] == [
        ("quick", 0.25),
        ("slow", 1 / 3),
        ("idle", 0),
    ]
    assert plan[1].nanoseconds > plan[0].nanoseconds


def test_handles_empty_input(documents):
    assert [estimate.rule for estimate in plan_cascade(documents([]))] == list(
        DEFAULT_RULES
    )
    assert assess_quality(documents([])).count() == 0


def test_quality_job_matches_sql_and_labels_without_python_udfs_or_shuffle(
    spark, sample_tables
):
    quality_df = jobs.check_document_quality(spark, sample_tables)
    plan = quality_df.where("kept")._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert_tables_equal(
        quality_df.drop("kept"), run_documents_sql(sample_tables, QUALITY_MEASURES)
    )
    labelled_df = quality_df.where("NOT base_failed").join(
        read_table(spark, sample_tables, "labels"), "doc_id"
    )
    pass_rates = dict(
        sorted_tuples(
            labelled_df.selectExpr("quality", "int(kept) AS kept")
            .groupBy("quality")
            .avg("kept")
        )
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1
