"""Cleaned views of a source, used as inputs to reports and models."""

from pyspark.sql import DataFrame, SparkSession

from landfall.sources import Source, open_source
from landfall.sources.lookups import Lookups
from landfall.star import airports, arrivals, demographics, fact


class Dataset:
    """Views over a data directory or an existing ``Source``."""

    def __init__(self, spark: SparkSession, data: str | Source):
        self.source = open_source(spark, data)

    @property
    def lookups(self) -> Lookups:
        return self.source.lookups

    def all_arrivals(self) -> DataFrame:
        """Return all arrival records with typed columns."""
        return arrivals.typed_arrivals(self.source.arrivals())

    def usable_arrivals(self) -> DataFrame:
        """Return the typed records that pass the cleaning filters."""
        return arrivals.usable_arrivals(self.source.arrivals(), self.lookups)

    def arrivals_with_origin(self) -> DataFrame:
        """Return the usable records with ``origin_country``, which is null for all unknown codes."""
        return self.lookups.with_country(self.usable_arrivals())

    def arrivals_dimension(
        self, strict: bool = False, trim_labels: bool = False
    ) -> DataFrame:
        return arrivals.arrivals_dimension(
            self.source.arrivals(), self.lookups, strict, trim_labels
        )

    def demographics_dimension(self) -> DataFrame:
        return demographics.demographics_dimension(
            self.source.demographics(), self.lookups
        )

    def airports_dimension(self, strict: bool = False) -> DataFrame:
        return airports.airports_dimension(self.source.airports(), strict)

    def fact_counts(self, *extra_keys: str) -> DataFrame:
        """Count arrivals for the fact table. Unlike the dimension, this needs no per-arrival state or city labels."""
        keys = [key for key in fact.COUNT_KEYS if key != "state"]
        return self.lookups.with_state_name(
            arrivals.count_arrivals(self.arrivals_with_origin(), *extra_keys, *keys)
        )

    def fact_table(self) -> DataFrame:
        return fact.fact_table(
            self.fact_counts(), self.demographics_dimension(), self.airports_dimension()
        )

    def cities(self) -> DataFrame:
        return demographics.cities(self.source.demographics())
