"""Demographic segmentation of cities."""

from pyspark.sql import DataFrame, SparkSession

from landfall.operators.clustering import k_means
from landfall.operators.scaling import standardize
from landfall.sources import Source
from landfall.star.dataset import Dataset
from landfall.star.demographics import RACE_COLUMNS

_SHARES = ("veterans", "foreign_born", *RACE_COLUMNS)
FEATURES = ("median_age", *_SHARES)


def segment_cities(
    spark: SparkSession, data: str | Source, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster cities with complete data on standardized median age and veteran, foreign-born and race shares.

    ``distance`` is the distance from a city to the centroid of its ``segment``, in standard deviations.
    """
    complete_df = (
        Dataset(spark, data)
        .cities()
        .where(
            "population > 0 AND median_age IS NOT NULL AND veterans IS NOT NULL AND foreign_born IS NOT NULL"
        )
    )
    share_exprs = [
        f"least(1D, greatest(0D, {name} / population)) AS {name}" for name in _SHARES
    ]
    scaled_df = standardize(
        complete_df.selectExpr("city", "state_code", "median_age", *share_exprs),
        FEATURES,
    )
    return k_means(scaled_df, FEATURES, segments, seed).selectExpr(
        "city", "state_code", "cluster AS segment", "distance"
    )
