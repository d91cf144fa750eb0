"""Jobs that write dimension tables. Each reads back and returns its output."""

from pyspark.sql import DataFrame, SparkSession

from landfall.plans.warehouse import Warehouse
from landfall.sources import Source
from landfall.star.arrivals import arrival_details
from landfall.star.dataset import Dataset
from landfall.storage.scratch import resolve_output_path
from landfall.storage.tables import write_and_read_back


def load_code_lookups(spark: SparkSession, data: str | Source) -> DataFrame:
    """List the state, port and country lookups by code. Fails if two state names share a code."""
    return Dataset(spark, data).lookups.entries()


def build_arrivals_dimension(
    spark: SparkSession,
    data: str | Source,
    output_dir: str | None = None,
    strict: bool = False,
    trim_labels: bool = False,
    append: bool = False,
) -> DataFrame:
    """Decode arrivals that have an origin and known state and port codes, and write them as Parquet.

    Each monthly file overwrites only its own partition. With ``append``, rows are appended instead, so rerunning
    the same files creates duplicates. With ``strict``, an unknown origin code fails the job instead of producing
    a null country. ``trim_labels`` removes the padding that most port labels have.
    """
    warehouse = Warehouse(spark, output_dir)
    warehouse.store_arrivals(Dataset(spark, data), strict, trim_labels, append)
    return warehouse.arrivals.read().drop("file_month")


def build_demographics_dimension(
    spark: SparkSession, data: str | Source, output_dir: str | None = None
) -> DataFrame:
    """Write each state's median age and population shares as CSV."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.store_demographics(Dataset(spark, data))
    return warehouse.demographics.read()


def build_airports_dimension(
    spark: SparkSession,
    data: str | Source,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write domestic airports as CSV, with parsed state, elevation and coordinates.

    With ``strict``, a malformed number fails the job instead of becoming null.
    """
    warehouse = Warehouse(spark, output_dir)
    warehouse.store_airports(Dataset(spark, data), strict)
    return warehouse.airports.read()


def build_all_dimensions(
    spark: SparkSession,
    data: str | Source,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write all three dimensions and return their row counts per state code."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.build_dimensions(Dataset(spark, data), strict)
    return warehouse.rows_per_state()


def build_arrival_details(
    spark: SparkSession, data: str | Source, output_dir: str | None = None
) -> DataFrame:
    """Write every raw arrival with parsed dates and decoded travel mode, visa category, age and gender."""
    dataset = Dataset(spark, data)
    details = arrival_details(dataset.source.arrivals(), dataset.lookups)
    return write_and_read_back(
        details, resolve_output_path(spark, output_dir, "arrival_details")
    )
