"""Source for raw data as delivered: monthly arrival files, two delimited files and a JSON lookup document."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from landfall.sources import schemas
from landfall.sources.base import Source
from landfall.sources.delimited import read_delimited
from landfall.sources.lookups import Lookups
from landfall.sources.monthly_files import (
    ALL_MONTHS,
    PARTITION_TEMPLATE,
    read_monthly_files,
)


@dataclass(frozen=True)
class RawLayout:
    """Input paths relative to the delivery directory. Each may be a single file or a directory of files.

    Multiline CSV files cannot be split across tasks. ``line_breaks_in_values`` enables multiline parsing for the city
    and airport files. Arrival files are large, so they have a separate opt-in, ``line_breaks_in_arrivals``.
    """

    arrivals: str = f"arrivals{PARTITION_TEMPLATE}"
    arrivals_format: str = "parquet"
    demographics: str = "city_demographics.csv"
    airports: str = "airport_codes.csv"
    lookups: str = "code_lookups.json"
    line_breaks_in_values: bool = True
    line_breaks_in_arrivals: bool = False


class RawFiles(Source):
    """Reads raw files from a delivery directory. An arrival file must exist for every month in ``months``."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        months: Iterable[int] = ALL_MONTHS,
        layout: RawLayout = RawLayout(),
    ):
        self.spark = spark
        self.folder = base_dir
        self.months = sorted(months)
        self.layout = layout

    def arrivals(self) -> DataFrame:
        return self._read_months(self.months)

    def delivery(self, file_month: int) -> DataFrame:
        return self._read_months([file_month])

    def demographics(self) -> DataFrame:
        return read_delimited(
            self.spark,
            f"{self.folder}/{self.layout.demographics}",
            schemas.RAW_DEMOGRAPHICS_SCHEMA,
            separator=";",
            headers=schemas.DEMOGRAPHICS_HEADERS,
            multi_line=self.layout.line_breaks_in_values,
        )

    def airports(self) -> DataFrame:
        path = f"{self.folder}/{self.layout.airports}"
        return read_delimited(
            self.spark,
            path,
            schemas.RAW_AIRPORTS_SCHEMA,
            multi_line=self.layout.line_breaks_in_values,
        )

    @cached_property
    def lookups(self) -> Lookups:
        return Lookups.from_document(self.spark, f"{self.folder}/{self.layout.lookups}")

    def file_months(self) -> list[int]:
        return self.months

    def _read_months(self, months: list[int]) -> DataFrame:
        template = f"{self.folder}/{self.layout.arrivals}"
        layout = self.layout
        return read_monthly_files(
            self.spark,
            template,
            months,
            layout.arrivals_format,
            layout.line_breaks_in_arrivals,
        )
