import numpy as np
import pytest

from landfall.llm import jobs
from landfall.llm.corpus import read_table
from landfall.llm.logistic import Design
from landfall.llm.toxicity import (
    drop_toxic,
    out_of_fold_probabilities,
    score_toxicity,
    train_chain,
)
from tests.comparing import sorted_tuples
from tests.llm.made_up import EDGE_CASE_TEXTS, random_text

# Synthetic placeholders for offensive words. A text is toxic if it contains either.
INSULT, THREAT = "grobnak", "zerflux"
CATEGORIES = ["insult", "threat", "toxic"]
LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"


@pytest.fixture(scope="module")
def chain(spark, documents):
    flags = [(int(n % 10 == 0), int(n % 14 == 1)) for n in range(300)]
    texts = [
        " ".join([random_text(n, 5 + n % 90), INSULT * insult, THREAT * threat])
        for n, (insult, threat) in enumerate(flags)
    ]
    labels = [
        (n, insult, None if n % 9 == 0 else threat, insult | threat)
        for n, (insult, threat) in enumerate(flags)
    ]
    labels += [
        labels[0],
        (None, 1, 1, 1),
        (300, 1, 1, 1),
        (999, 1, 1, 1),
        (5, None, None, None),
    ]
    return train_chain(
        documents([*texts, None]),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        CATEGORIES,
    )


def test_each_classifier_learns_its_category(documents, chain):
    texts = [
        random_text("a", 40),
        f"{random_text('b', 40)} {INSULT.upper()}!",
        f"{THREAT}, {random_text('c', 40)}",
    ]
    actual = sorted(sorted_tuples(score_toxicity(documents(texts), chain)))
    assert [(row[1], *map(round, row[2:])) for row in actual] == [
        (False, 0, 0, 0),
        (True, 1, 0, 1),
        (True, 0, 1, 1),
    ]


def test_last_classifier_uses_earlier_probabilities(chain):
    assert [len(weights) - len(chain.features) for weights in chain.links] == [2, 3, 4]
    assert all(chain.links[-1][-2:] > 0)


def test_out_of_fold_probabilities_have_no_label_leakage():
    rows = np.arange(0, 300, 10)
    folds = np.arange(300) % 3
    design = Design(rows, np.zeros_like(rows), 1, np.ones((300, 1)))
    labels = np.isin(np.arange(300), rows) * 1.0
    baseline_probs = out_of_fold_probabilities(design, labels, folds)
    flipped_probs = out_of_fold_probabilities(
        design, np.where(folds == 0, 1 - labels, labels), folds
    )
    assert (baseline_probs.round() == labels).all()
    assert (baseline_probs == flipped_probs).tolist() == (folds == 0).tolist()


def test_detects_toxicity_at_end_of_long_text(documents, chain):
    clean_row, toxic_row = score_toxicity(
        documents([random_text(1, 30_000), f"{random_text(1, 30_000)} {INSULT}"]), chain
    ).collect()
    assert (clean_row.toxic, toxic_row.toxic) == (False, True)


def test_handles_edge_case_rows(documents, chain):
    docs = documents(
        [*EDGE_CASE_TEXTS, "fine", INSULT, INSULT, INSULT],
        [*range(len(EDGE_CASE_TEXTS)), None, None, 50, 50],
    )
    actual = sorted_tuples(score_toxicity(docs, chain))
    assert [row[0] for row in actual if row[1]] == [50, 50, None]
    assert {row[2:] for row in actual if row[0] in (0, 1, 2)} == {(0.0, 0.0, 0.0)}
    assert sorted_tuples(drop_toxic(docs, chain)) == sorted_tuples(
        docs.where(~docs.text.eqNullSafe(INSULT))
    )


def test_untrained_chain_predicts_non_toxic(spark, documents):
    untrained = train_chain(
        documents([]), spark.createDataFrame([], LABELS_SCHEMA), CATEGORIES
    )
    assert not score_toxicity(documents([INSULT]), untrained).first().toxic
    assert (
        score_toxicity(documents([]), untrained).count()
        == drop_toxic(documents([]), untrained).count()
        == 0
    )


def test_held_out_precision_and_recall(spark, large_sample_tables):
    docs, labels = (
        read_table(spark, large_sample_tables, name) for name in ("documents", "labels")
    )
    scored_df = score_toxicity(
        docs, jobs.train_toxicity_chain(docs, labels.where("doc_id % 4 != 0"))
    )
    held_out_df = scored_df.join(
        labels.where("doc_id % 4 = 0").selectExpr("doc_id", "toxic = 1 AS truth"),
        "doc_id",
    )
    counts_df = held_out_df.selectExpr(
        "count_if(toxic AND truth)", "count_if(toxic)", "count_if(truth)"
    )
    true_positives, predicted_positives, actual_positives = counts_df.first()
    assert (
        true_positives / predicted_positives > 0.95
        and true_positives / actual_positives > 0.9
    )
