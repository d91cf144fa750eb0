"""Persistent markers for tracking completed work."""

from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from landfall.storage import files


@dataclass(frozen=True)
class CompletionMarkers:
    """Stores an empty marker file per completed item. Markers in a table's directory are cleared with the table."""

    spark: SparkSession
    folder: str

    def __contains__(self, item: str) -> bool:
        return files.exists(self.spark, self._marker(item))

    def __iter__(self) -> Iterator[str]:
        return map(unquote, files.list_names(self.spark, self.folder))

    def add(self, item: str) -> None:
        if item not in self:
            files.create_text(self.spark, self._marker(item))

    def _marker(self, item: str) -> str:
        return f"{self.folder}/{quote(item, safe='')}"
