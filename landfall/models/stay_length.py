"""Length-of-stay prediction from features available on arrival."""

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.codes import age_band, literal
from landfall.models.evaluation import Evaluation, evaluate
from landfall.operators.grouping import summarise, with_columns
from landfall.operators.joins import broadcast_if_small
from landfall.session import run_concurrently
from landfall.sources import Source
from landfall.star.dataset import Dataset
from landfall.storage.scratch import materialize, materialize_and_measure

# Strongest predictor first: each feature is fitted to the residuals of the preceding ones.
FEATURES = ("visa_code", "mode_code", "age_band", "origin_code", "visatype")

# Pseudocount of zero-residual stays that shrinks each effect towards zero.
_PRIOR_STAYS = 10


def predict_stay_length(
    spark: SparkSession, data: str | Source, last_training_file: int = 10
) -> DataFrame:
    """Predict the length of each completed stay in the held-out files, using a model trained on earlier files."""
    return evaluate_stay_model(Dataset(spark, data), last_training_file).predictions


def evaluate_stay_model(dataset: Dataset, last_training_file: int = 10) -> Evaluation:
    """Train the model and compare its error in ln(1 + days) with a baseline that predicts the median stay.

    The model adds one effect per feature to the mean of ln(1 + days). It is fitted on counts grouped by features
    and stay length, so the records are aggregated only once. Null and unseen values have no effect.
    """
    completed_df = dataset.all_arrivals().where("stay_days IS NOT NULL")
    stays_df = with_columns(completed_df, age_band=age_band("age")).selectExpr(
        "file_month", "id", "stay_days", *FEATURES
    )
    train_df = stays_df.where(f"file_month <= {last_training_file:d}").distinct()
    counts_df, metrics = materialize_and_measure(
        summarise(train_df, [*FEATURES, "stay_days"], n="count(*)"),
        mean="sum(n * log1p(stay_days)) / sum(n)",
    )
    mean = metrics["mean"] or 0.0
    effects_df, (median,) = run_concurrently(
        stays_df.sparkSession,
        lambda: materialize(_fit_effects(counts_df, mean)),
        counts_df.selectExpr("coalesce(percentile(stay_days, 0.5, n), 0D)").first,
    )

    test_df = stays_df.where(f"file_month > {last_training_file:d}").distinct()
    for feature in FEATURES:
        test_df = test_df.join(
            broadcast_if_small(effects_df.selectExpr(feature, f"{feature}_effect")),
            feature,
            "left",
        )
    log_days_expr = " + ".join(
        [literal(mean), *(f"coalesce({feature}_effect, 0)" for feature in FEATURES)]
    )
    predictions_df = test_df.selectExpr(
        "file_month",
        "id",
        "stay_days AS actual_days",
        f"expm1(greatest(0D, {log_days_expr})) AS predicted_days",
    )
    return evaluate(
        predictions_df,
        "Mean absolute error of the predicted ln(1 + days)",
        model="avg(abs(log1p(predicted_days) - log1p(actual_days)))",
        baseline=f"avg(abs(log1p({literal(median)}) - log1p(actual_days)))",
    )


def _fit_effects(counts: DataFrame, mean: float) -> DataFrame:
    """Return one row per feature value with its fitted effect. Columns for the other features are null."""
    residuals_df = summarise(
        counts,
        FEATURES,
        n="sum(n)",
        unexplained=f"sum(n * (log1p(stay_days) - {literal(mean)}))",
    )
    for feature in FEATURES:
        window = f"OVER (PARTITION BY {feature})"
        effect_expr = f"if({feature} IS NULL, 0D, sum(unexplained) {window} / (sum(n) {window} + {_PRIOR_STAYS}))"
        residuals_df = residuals_df.selectExpr(
            "*", f"{effect_expr} AS {feature}_effect"
        )
        residuals_df = with_columns(
            residuals_df, unexplained=f"unexplained - n * {feature}_effect"
        )
    grouping_sets = ", ".join(f"({feature}, {feature}_effect)" for feature in FEATURES)
    return residuals_df.sparkSession.sql(
        f"SELECT * FROM {{cells}} GROUP BY GROUPING SETS ({grouping_sets})",
        cells=residuals_df.drop("n", "unexplained"),
    )
