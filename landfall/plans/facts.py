"""Jobs that build fact tables from raw data or stored dimensions, and preview or validate them.

Data quality checks never modify the four warehouse tables. Each logs its result and writes its rows under ``checks``.
"""

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.codes import decode
from landfall.operators.grouping import summarise
from landfall.operators.ranking import top_n, top_n_per_group
from landfall.plans.warehouse import Warehouse
from landfall.quality import checks
from landfall.sources import Source
from landfall.star.airports import AIRPORT_TYPES
from landfall.star.dataset import Dataset
from landfall.star.fact import FACT_ORDER
from landfall.storage.scratch import resolve_output_path
from landfall.storage.tables import write_and_read_back


def build_fact_table(
    spark: SparkSession, data: str | Source, output_dir: str | None = None
) -> DataFrame:
    """Write the three dimensions and build the fact table from them.

    Arrival counts per month, origin and state are joined to the state's demographics and each of its large airports.
    Counts are repeated for each airport and must not be summed across airports.
    """
    warehouse = Warehouse(spark, output_dir)
    warehouse.build_dimensions(Dataset(spark, data))
    warehouse.build_fact()
    return warehouse.fact.read()


def build_fact_from_stored_dimensions(
    spark: SparkSession, warehouse_dir: str
) -> DataFrame:
    """Build and validate the fact table from a warehouse's existing dimensions, including any corrections.

    Dimensions are not modified, and a missing one raises an error. Failed checks are reported but do not fail the job.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.build_fact()
    warehouse.check()
    return warehouse.fact.read()


def build_fact_before_month(
    spark: SparkSession, warehouse_dir: str, before_month: int = 2
) -> DataFrame:
    """Build a partial fact table from stored dimensions for months before ``before_month`` (January only by default)."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.build_fact(before_month)
    return warehouse.fact.read()


def preview_fact_table(
    spark: SparkSession, data: str | Source, rows: int = 20
) -> DataFrame:
    """Return the first rows of the sorted fact table, with the full row count in ``total_rows``."""
    preview_cols = [*FACT_ORDER, "airport_name", "number_immigrants"]
    fact = Dataset(spark, data).fact_table().selectExpr(*preview_cols)
    return top_n(fact, preview_cols, rows).withColumn(
        "total_rows", fact.selectExpr("count(*)").scalar()
    )


def check_fact_nulls(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """List the null patterns in the key columns of the stored fact table."""
    return Warehouse(spark, warehouse_dir).check(checks.null_patterns)[0].rows


def check_fact_zero_totals(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Aggregate the stored fact table by state and flag zero totals."""
    return Warehouse(spark, warehouse_dir).check(checks.zero_totals)[0].rows


def check_fact_integrity(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Flag the months and states for which the stored fact table has fewer arrivals than the stored dimension."""
    return Warehouse(spark, warehouse_dir).check(checks.integrity)[0].rows


def reconcile_fact_with_arrivals(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Report which states in the arrivals dimension are missing or overcounted in the stored fact table."""
    return Warehouse(spark, warehouse_dir).check(checks.reconciliation)[0].rows


def arrivals_by_entry_airport(
    spark: SparkSession, data: str | Source, output_dir: str | None = None
) -> DataFrame:
    """Write arrival counts per month, origin, port and state, with the port's airport. Each arrival is counted once.

    Each port is matched to the largest airport whose local code equals the port code.
    """
    dataset = Dataset(spark, data)
    keys = ["year", "month", "origin_country", "port_code AS city_code", "state_code"]
    counts = summarise(
        dataset.arrivals_with_origin(), keys, number_immigrants="count(*)"
    )

    airports_with_port_code = dataset.airports_dimension().selectExpr(
        "*", "city_code AS port_code"
    )
    port_airports = dataset.lookups.keep_listed(airports_with_port_code, "port_code")
    size_rank_expr = decode(
        "type", {airport_type: rank for rank, airport_type in enumerate(AIRPORT_TYPES)}
    )
    airports = top_n_per_group(
        port_airports, ["city_code"], f"{size_rank_expr} DESC, ident", 1
    ).selectExpr(
        "city_code",
        "ident AS airport_ident",
        "name AS airport_name",
        "state_code AS airport_state_code",
    )
    fact = counts.join(airports, "city_code", "left").selectExpr(
        *counts.columns, *airports.columns[1:]
    )
    return write_and_read_back(
        fact, resolve_output_path(spark, output_dir, "arrivals_by_entry_airport")
    )
