"""Shared file source, checkpointing and query lifecycle for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from landfall.session import changed_settings
from landfall.sources import Source
from landfall.sources.schemas import RAW_ARRIVALS_SCHEMA
from landfall.star.dataset import Dataset
from landfall.storage.scratch import resolve_output_path

_settings_lock = Lock()


def read_landing_folder(
    spark: SparkSession, folder: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw arrivals from the Parquet files that land in the folder's ``file_month=<month>`` partitions."""
    options = (
        {}
        if max_files_per_batch is None
        else {"maxFilesPerTrigger": max_files_per_batch}
    )
    return (
        spark.readStream.schema(RAW_ARRIVALS_SCHEMA).options(**options).parquet(folder)
    )


class StreamJob(ABC):
    """Base class for jobs that transform a stream of raw arrivals into a stored table.

    ``data`` supplies the lookups and other static tables. Tables and checkpoints are written to the output folder; a
    job restarted on the same folder resumes from its checkpoints without losing or duplicating rows.
    """

    name: str

    # Spark config overrides for this job's queries only. A query copies the session config when it starts.
    settings: Mapping[str, str] = {}

    def __init__(
        self, spark: SparkSession, data: str | Source, output_dir: str | None = None
    ):
        self.spark = spark
        self.dataset = Dataset(spark, data)
        self.folder = resolve_output_path(spark, output_dir, self.name)

    @abstractmethod
    def writers(self, raw_arrivals: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for all data processed so far."""

    def start(self, raw_arrivals: DataFrame, **trigger) -> list[StreamingQuery]:
        """Start the job with a trigger such as ``processingTime="5 minutes"``."""
        writers = self.writers(raw_arrivals)
        with _settings_lock, changed_settings(self.spark, self.settings):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{self.folder}/checkpoints/{name}"
                )
                for name, writer in writers.items()
            ]

    def catch_up(self, raw_arrivals: DataFrame) -> None:
        """Process all currently available data, then stop."""
        queries = self.start(raw_arrivals, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
