"""Model evaluation against a baseline."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from landfall.storage.scratch import materialize_and_measure

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """Predictions with model and naive baseline scores on the holdout set. Scores are None if that set is empty."""

    predictions: DataFrame
    metric: str
    model: float | None
    baseline: float | None


def evaluate(
    predictions_df: DataFrame, metric: str, model: str, baseline: str
) -> Evaluation:
    """Materialize the predictions, compute the model and baseline scores in the same pass, and log both."""
    predictions_df, scores = materialize_and_measure(
        predictions_df, model=model, baseline=baseline
    )
    log.info("%s: model %s, baseline %s", metric, scores["model"], scores["baseline"])
    return Evaluation(predictions_df, metric, **scores)
