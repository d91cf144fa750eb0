"""Abstract base class for raw data sources."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from landfall.sources.lookups import Lookups


class Source(ABC):
    """Interface to the four raw, uncleaned inputs, whose schemas are declared in ``landfall.sources.schemas``."""

    spark: SparkSession

    @abstractmethod
    def arrivals(self) -> DataFrame:
        """Return all arrival records, each with the ``file_month`` of its source file."""

    @abstractmethod
    def demographics(self) -> DataFrame:
        """Return demographics with one row per city and race."""

    @abstractmethod
    def airports(self) -> DataFrame:
        """Return one row per landing site worldwide, with all columns as strings."""

    @property
    @abstractmethod
    def lookups(self) -> Lookups:
        """The state, port and country lookup tables, loaded once per source."""

    @abstractmethod
    def file_months(self) -> list[int]:
        """Return the available file months in ascending order."""

    def editions(self) -> list["Source"]:
        """Return this source, followed by one source for each later version of its city and airport files."""
        return [self]

    def delivery(self, file_month: int) -> DataFrame:
        """Return the arrival records from one monthly file."""
        return self.arrivals().where(f"file_month = {file_month:d}")
