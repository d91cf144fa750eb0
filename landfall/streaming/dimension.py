"""Streaming ingestion for the arrivals dimension."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from landfall.star.arrivals import ARRIVALS_DIMENSION_SCHEMA, arrivals_dimension
from landfall.storage.tables import ParquetTable
from landfall.streaming.job import StreamJob


class ArrivalsDimension(StreamJob):
    """Clean and decode arrival files as they land, and append them to the arrivals dimension exactly once."""

    name = "stream_arrivals_dimension"

    @property
    def table(self) -> ParquetTable:
        return ParquetTable(
            self.spark, f"{self.folder}/arrivals", ARRIVALS_DIMENSION_SCHEMA
        )

    def writers(self, raw_arrivals: DataFrame) -> dict[str, DataStreamWriter]:
        cleaned = arrivals_dimension(raw_arrivals, self.dataset.lookups)
        return {
            "arrivals": cleaned.writeStream.format("parquet").option(
                "path", self.table.path
            )
        }

    def result(self) -> DataFrame:
        return self.table.read_or_empty().drop("file_month")
