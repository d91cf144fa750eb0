"""Destination state prediction for arrivals."""

from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from landfall.functions.codes import literal
from landfall.models.evaluation import Evaluation, evaluate
from landfall.operators.grouping import summarise, with_columns
from landfall.operators.joins import broadcast_if_small
from landfall.operators.ranking import top_n
from landfall.session import run_concurrently
from landfall.sources import Source
from landfall.star.dataset import Dataset
from landfall.storage.scratch import materialize, materialize_and_measure

FEATURES = ("port_code", "origin_code", "visa_code")

# Feature sets from least to most specific, each mapped to its prior weight: the number of training rows above which
# its own counts outweigh the parent context. Port is a much stronger predictor of destination than origin or visa.
CONTEXTS = {
    ("port_code",): 2,
    ("port_code", "origin_code"): 20,
    ("port_code", "origin_code", "visa_code"): 20,
}


def predict_missing_destination(
    spark: SparkSession, data: str | Source, last_training_file: int = 10
) -> DataFrame:
    """Predict the state for records without a valid state code and for all records in the held-out files."""
    return evaluate_destination_model(
        Dataset(spark, data), last_training_file
    ).predictions.drop("baseline_state_code")


def evaluate_destination_model(
    dataset: Dataset, last_training_file: int = 10
) -> Evaluation:
    """Train the model and compare its accuracy with a baseline that predicts each port's most frequent state.

    The model is a frequency table by context and state, with each context smoothed towards its parent. Training
    aggregates the records once, and model size depends on the number of code combinations, not the record count.
    """
    arrivals_df = dataset.lookups.mark_listed(
        dataset.all_arrivals(), "state_code"
    ).selectExpr(
        "file_month",
        "id",
        *FEATURES,
        "if(state_code_listed, state_code, NULL) AS actual_state_code",
    )
    train_filter = (
        f"actual_state_code IS NOT NULL AND file_month <= {last_training_file:d}"
    )
    fallback, context_dfs = _fit(
        arrivals_df.where(train_filter).distinct(), dataset.lookups.state_codes
    )

    scored_df = with_columns(
        arrivals_df.where(f"NOT ({train_filter})").distinct(),
        predicted_state_code=literal(fallback.state_code),
        confidence=literal(fallback.chance),
    )
    for context, context_df in zip(CONTEXTS, context_dfs):
        # Choose the more probable of this context's top state and the prediction from the parent context.
        scored_df = with_columns(
            scored_df.join(broadcast_if_small(context_df), list(context), "left"),
            predicted_state_code="if(chance >= confidence * carried, best_state, predicted_state_code)",
            confidence="coalesce(greatest(chance, confidence * carried), confidence)",
        ).selectExpr(*scored_df.columns)

    predictions_df = scored_df.join(
        broadcast_if_small(context_dfs[0]), "port_code", "left"
    ).selectExpr(
        *(name for name in scored_df.columns if name not in FEATURES),
        f"coalesce(commonest_state, {literal(fallback.state_code)}) AS baseline_state_code",
    )
    return evaluate(
        predictions_df,
        "Accuracy of the predicted destination",
        model="avg(int(predicted_state_code = actual_state_code))",
        baseline="avg(int(baseline_state_code = actual_state_code))",
    )


def _fit(train_df: DataFrame, state_codes: DataFrame) -> tuple[Row, list[DataFrame]]:
    """Return the global fallback prediction and a materialized prediction table for each of ``CONTEXTS``."""
    counts_df = summarise(
        train_df, [*FEATURES, "actual_state_code AS state_code"], n="count(*)"
    )
    # Add a zero count for every state so that there is a prediction even when the training set is empty.
    counts_df = counts_df.unionByName(
        state_codes.selectExpr("state_code", "0L AS n"), allowMissingColumns=True
    )
    counts_df, metrics = materialize_and_measure(
        counts_df, total="sum(n)", states="count_if(n = 0)"
    )
    if not metrics["states"]:
        raise ValueError(
            "The state lookup is empty, so there is no destination to predict"
        )

    probs_df = summarise(
        counts_df,
        ["state_code"],
        chance=f"(sum(n) + 1) / {metrics['total'] + metrics['states']}",
    )
    actions = [top_n(probs_df, ["-chance", "state_code"], 1).first]
    for context, prior_weight in CONTEXTS.items():
        parent_keys = [*context[:-1], "state_code"]
        freq_df = summarise(counts_df, [*context, "state_code"], hits="sum(n)")
        freq_df = freq_df.join(probs_df.selectExpr(*parent_keys, "chance"), parent_keys)
        weight = (
            f"(sum(hits) OVER (PARTITION BY {', '.join(context)}) + {prior_weight})"
        )
        probs_df = with_columns(
            freq_df,
            chance=f"(hits + {prior_weight} * chance) / {weight}",
            carried=f"{prior_weight} / {weight}",
        )
        top_states_df = summarise(
            probs_df,
            context,
            best_state="min_by(state_code, struct(-chance, state_code))",
            commonest_state="min_by(state_code, struct(-hits, state_code))",
            chance="max(chance)",
            carried="max(carried)",
        )
        actions.append(partial(materialize, top_states_df))
    fallback, *context_dfs = run_concurrently(train_df.sparkSession, *actions)
    return fallback, context_dfs
