"""K-means clustering."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.grouping import summarise
from landfall.operators.joins import broadcast_if_small
from landfall.session import run_concurrently
from landfall.storage.scratch import materialize_and_measure


def k_means(
    df: DataFrame, features: Sequence[str], k: int, seed: int = 0, num_runs: int = 3
) -> DataFrame:
    """Add each row's ``cluster``, from 0 to ``k - 1``, and its ``distance`` to the cluster centroid.

    K-means can converge to a poor local optimum, so ``num_runs`` models are fitted concurrently and the one with
    the lowest training cost is used. ``df`` is read many times and should be materialized.
    """
    if df.isEmpty():
        return df.selectExpr("*", "0 AS cluster", "0D AS distance")
    features_df = df.withColumn("features", array_to_vector(F.array(*features)))

    def fit(run: int, init_steps: int) -> KMeansModel:
        # The default solver fails when there are fewer than k distinct points.
        estimator = KMeans(
            k=k, maxIter=100, tol=1e-3, solver="row", predictionCol="cluster"
        )
        return estimator.setSeed(seed + run).setInitSteps(init_steps).fit(features_df)

    # If nearly all points are duplicates, a short initialisation can miss the rest and leave clusters empty.
    for init_steps in (2, 2 * k):
        models = run_concurrently(
            df.sparkSession, *(partial(fit, run, init_steps) for run in range(num_runs))
        )
        clustered_df = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(features_df)
        centroids_df = summarise(
            clustered_df,
            ["cluster"],
            **{f"mean_{name}": f"avg({name})" for name in features},
        )
        centroids_df, metrics = materialize_and_measure(
            centroids_df, clusters="count(*)"
        )
        if metrics["clusters"] == k:
            break
    else:
        if df.select(*features).distinct().limit(k).count() > metrics["clusters"]:
            raise RuntimeError(
                f"K-means found only {metrics['clusters']} of {k} clusters, though more rows differ"
            )
    squared_distance = " + ".join(f"pow({name} - mean_{name}, 2)" for name in features)
    joined_df = clustered_df.join(broadcast_if_small(centroids_df), "cluster")
    return joined_df.selectExpr(
        *df.columns, "cluster", f"sqrt({squared_distance}) AS distance"
    )
