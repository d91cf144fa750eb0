"""Raw data sources: raw input files, or a directory of Parquet tables with the same content."""

from pyspark.sql import SparkSession

from landfall.sources.base import Source
from landfall.sources.parquet_tables import ParquetTables
from landfall.sources.raw_files import RawFiles, RawLayout
from landfall.storage import files

__all__ = ["ParquetTables", "RawFiles", "RawLayout", "Source", "open_source"]


def open_source(spark: SparkSession, data: str | Source) -> Source:
    """Open a directory as ``RawFiles`` if it contains the lookup file, otherwise as ``ParquetTables``.

    An existing ``Source``, such as ``RawFiles`` with custom file names, is returned unchanged.
    """
    if isinstance(data, Source):
        return data
    if files.exists(spark, f"{data}/{RawLayout.lookups}"):
        return RawFiles(spark, data)
    return ParquetTables(spark, data)
