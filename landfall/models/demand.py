"""Model each origin's travel demand as a function of destination state features."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from landfall.functions.codes import literal
from landfall.operators.grouping import summarise
from landfall.operators.joins import broadcast_if_small
from landfall.operators.scaling import standardize
from landfall.sources import Source
from landfall.star.airports import count_large_airports_per_state
from landfall.star.arrivals import count_arrivals
from landfall.star.dataset import Dataset

FEATURES = {
    "population": "ln(residents)",
    "foreign_born": "coalesce(born_abroad, 0) / residents",
    "airports": "log1p(coalesce(large_airports, 0))",
}


def fit_origin_demand_models(
    spark: SparkSession, data: str | Source, penalty: float = 1.0
) -> DataFrame:
    """Fit one ridge regression per origin code, predicting a state's ln(1 + arrivals) from standardized ``FEATURES``.

    All origins share the same states and features, and therefore the same regularized 3 x 3 Gram matrix. Inverting it
    once reduces every origin's slopes to weighted sums, so one aggregation fits all models. States without arrivals
    from an origin have a target of zero and need no rows.
    """
    dataset = Dataset(spark, data)
    states = standardize(_build_state_features(dataset), list(FEATURES))
    n_states, *gram_entries = states.selectExpr(
        "count(*)",
        *(f"coalesce(sum({a} * {b}), 0D)" for a in FEATURES for b in FEATURES),
    ).first()
    gram_inverse = np.linalg.inv(
        np.reshape(gram_entries, (len(FEATURES), -1)) + penalty * np.eye(len(FEATURES))
    )

    def build_slope_expr(weights: list[float]) -> str:
        weighted_sum = " + ".join(
            f"{literal(weight)} * {name}" for name, weight in zip(FEATURES, weights)
        )
        return f"sum(({weighted_sum}) * log1p(arrivals))"

    counts = count_arrivals(dataset.usable_arrivals(), "origin_code", "state_code")
    return summarise(
        counts.join(broadcast_if_small(states), "state_code"),
        ["origin_code"],
        arrivals="sum(arrivals)",
        intercept=f"sum(log1p(arrivals)) / {max(n_states, 1)}",
        **{
            f"{name}_slope": build_slope_expr(weights)
            for name, weights in zip(FEATURES, gram_inverse.tolist())
        },
    )


def _build_state_features(dataset: Dataset) -> DataFrame:
    totals = summarise(
        dataset.cities(),
        ["state_code"],
        residents="sum(double(population))",
        born_abroad="sum(double(foreign_born))",
    )
    states = dataset.lookups.state_codes.join(
        totals.where("residents > 0"), "state_code"
    )
    states = states.join(
        count_large_airports_per_state(dataset.airports_dimension()),
        "state_code",
        "left",
    )
    return states.selectExpr(
        "state_code", *(f"{sql} AS {name}" for name, sql in FEATURES.items())
    )
