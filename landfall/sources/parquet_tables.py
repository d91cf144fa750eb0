"""Source for raw data that has already been loaded into Parquet tables."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landfall.sources import schemas
from landfall.sources.base import Source
from landfall.sources.lookups import Lookups
from landfall.storage import files

TABLE_SCHEMAS: dict[str, StructType] = {
    "i94_arrivals": schemas.RAW_ARRIVALS_SCHEMA,
    "city_demographics": schemas.RAW_DEMOGRAPHICS_SCHEMA,
    "airport_codes": schemas.RAW_AIRPORTS_SCHEMA,
    "state_codes": schemas.STATE_CODES_SCHEMA,
    "port_codes": schemas.PORT_CODES_SCHEMA,
    "country_codes": schemas.COUNTRY_CODES_SCHEMA,
}

# Maps each input delivered as a full snapshot to the table that holds its next snapshot.
NEXT_SNAPSHOT_TABLES = {
    "city_demographics": "city_demographics_next",
    "airport_codes": "airport_codes_next",
}


class ParquetTables(Source):
    """Reads each table in ``TABLE_SCHEMAS`` from a ``<name>.parquet`` file or directory under ``base_dir``.

    ``name_overrides`` maps table names to the names they are stored under, where these differ.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        name_overrides: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = base_dir
        self.stored_as = name_overrides or {}

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{self.stored_as.get(name, name)}.parquet"
        )

    def editions(self) -> list[Source]:
        file_names = files.list_names(self.spark, self.folder)
        overrides = {
            name: next_name
            for name, next_name in NEXT_SNAPSHOT_TABLES.items()
            if f"{next_name}.parquet" in file_names
        }
        return (
            [self, ParquetTables(self.spark, self.folder, overrides)]
            if overrides and not self.stored_as
            else [self]
        )

    def arrivals(self) -> DataFrame:
        return self.table("i94_arrivals")

    def demographics(self) -> DataFrame:
        return self.table("city_demographics")

    def airports(self) -> DataFrame:
        return self.table("airport_codes")

    @cached_property
    def lookups(self) -> Lookups:
        return Lookups(
            self.table("state_codes"),
            self.table("port_codes"),
            self.table("country_codes"),
        )

    def file_months(self) -> list[int]:
        return (
            self.arrivals().selectExpr("sort_array(collect_set(file_month))").first()[0]
        )
