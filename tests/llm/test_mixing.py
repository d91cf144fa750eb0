from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from landfall.llm import jobs
from landfall.llm.mixing import apply_mix, plan_mix
from tests.comparing import sorted_tuples
from tests.llm.made_up import EDGE_CASE_TEXTS, random_text, split_words
from tests.made_up import read_rows


def reference_mixture_targets(sizes: Counter) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda name: (name is None, name or "")), cycle((5, 2, 1))
        )
    )
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        remaining = sizes.total() - sum(capped.values())
        targets = {
            name: Fraction(remaining * weight, sum(uncapped.values()))
            for name, weight in uncapped.items()
        }
        if not (
            newly_capped := {
                name: 3 * sizes[name]
                for name in uncapped
                if targets[name] > 3 * sizes[name]
            }
        ):
            return targets | capped
        capped |= newly_capped


def assert_matches_mixture_targets(
    plan: list, docs: dict[int, tuple[str | None, str | None]]
) -> None:
    sizes = Counter()
    rows_by_source = defaultdict(list)
    assert sorted(row.doc_id for row in plan) == sorted(docs)
    for row in plan:
        text, source = docs[row.doc_id]
        assert row.size == len(split_words(text)) and row.taken == row.copies * row.size
        sizes[source] += row.size
        rows_by_source[source].append(row)
    for source, target in reference_mixture_targets(sizes).items():
        rows, epochs = rows_by_source[source], target // max(sizes[source], 1)
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(float(target)))
            for row in rows
        )
        assert {row.copies for row in rows} <= {epochs, min(epochs + 1, 3)}
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )


def test_redistributes_excess_budget_and_approximates_source_targets(
    documents, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    counts = {"B": 2, "a": 150, "b": 12, "é": 25, "\uff5a": 5, "😀": 30, None: 40}
    rows = [
        (random_text((name, n), 5 + n % 40), name)
        for name, count in counts.items()
        for n in range(count)
    ]
    rows += [(None, ""), *((text, "a") for text in EDGE_CASE_TEXTS)]
    texts, sources = zip(*rows)
    plan = plan_mix(documents(texts, source=sources), (5, 2, 1))
    assert_matches_mixture_targets(plan.collect(), dict(enumerate(rows)))
    assert sorted_tuples(
        plan_mix(documents(texts, source=sources).repartition(5), (5, 2, 1))
    ) == sorted_tuples(plan)


def test_sample_documents_match_mixture_targets(spark, sample_tables):
    docs = {
        row["doc_id"]: (row["text"], row["source"])
        for row in read_rows(sample_tables, "documents")
    }
    assert_matches_mixture_targets(
        jobs.plan_source_mix(spark, sample_tables).collect(), docs
    )


def test_partial_epoch_samples_in_proportion_to_quality(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "'word' AS text", "'only' AS source"
    )
    quality = F.expr("array(1, 4, 0, NULL, -1, double('NaN'))[doc_id % 6]")
    plan = plan_mix(docs, [1], quality, budget_share=0.02)
    sample_counts = Counter(
        row.doc_id % 6 for row in plan.where("copies = 1").collect()
    )
    assert sample_counts.keys() == {0, 1} and sample_counts.total() == 600
    assert sample_counts[1] / 600 == pytest.approx(0.8, abs=0.05)


def test_apply_mix_upsamples_documents_and_preserves_columns(documents):
    docs = documents(
        ["a b", "c d", "c d", "e f g h i j"],
        [None, 1, 1, 2],
        source=[None, "x", "x", "unweighted"],
    )
    mixed_df = apply_mix(docs, plan_mix(docs, {None: 1, "x": 2}))
    assert mixed_df.columns == docs.columns
    assert Counter(row.text for row in mixed_df.collect()) == {"a b": 2, "c d": 4}


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no documents", "no words"])
def test_handles_empty_input(documents, texts):
    plan = plan_mix(documents(texts, source=texts), (5, 2, 1))
    assert sorted_tuples(plan.select("target", "copies")) == [(0.0, 0)] * len(texts)
