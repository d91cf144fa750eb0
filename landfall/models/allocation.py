"""Estimate the origin-by-state counts that cleaning would produce if no record were missing a state or an origin."""

from pyspark.sql import DataFrame, SparkSession

from landfall.operators.allocation import allocate_partial_counts
from landfall.operators.grouping import summarise
from landfall.sources import Source
from landfall.star.dataset import Dataset


def allocate_incomplete_arrivals(spark: SparkSession, data: str | Source) -> DataFrame:
    """Allocate records with only a valid origin, or only a valid state, across the observed origin-state pairs."""
    dataset = Dataset(spark, data)
    records = dataset.lookups.with_country(
        dataset.lookups.mark_listed(dataset.all_arrivals(), "state_code")
    )
    key_exprs = [
        "if(origin_country IS NULL, NULL, origin_code) AS origin_code",
        "if(state_code_listed, state_code, NULL) AS state_code",
    ]
    return allocate_partial_counts(
        summarise(records, key_exprs, observed="count(*)"), "origin_code", "state_code"
    )
