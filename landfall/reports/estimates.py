"""Compact summaries for dashboards and ad hoc analysis: sketches, quantiles, frequent routes and sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from landfall.operators.grouping import summarise, with_grand_totals
from landfall.operators.quantiles import describe_histogram
from landfall.operators.sampling import stratified_sample
from landfall.sources import Source
from landfall.star.arrivals import count_arrivals
from landfall.star.dataset import Dataset
from landfall.star.entries import HAS_ADMISSION
from landfall.storage.scratch import resolve_output_path
from landfall.storage.tables import ParquetTable

# A sketch of 2 ** 14 registers takes about 8 KB and has a standard error of 0.8 percent.
_SKETCH_BITS = 14


def approx_distinct_admissions(
    spark: SparkSession, data: str | Source, output_dir: str | None = None
) -> DataFrame:
    """Estimate each state's distinct admission numbers per monthly file and for the year to date.

    One HyperLogLog sketch per state and file is stored in ``admission_sketches`` in the output directory, alongside
    those from earlier runs. Year-to-date estimates merge these sketches, so a monthly run needs only its own file.
    """
    sketches = summarise(
        Dataset(spark, data).usable_arrivals().where(HAS_ADMISSION),
        ["state_code", "file_month"],
        arrivals="count(*)",
        sketch=f"hll_sketch_agg(admnum, {_SKETCH_BITS})",
    )
    table = ParquetTable(
        spark,
        resolve_output_path(spark, output_dir, "admission_sketches"),
        sketches.schema,
        "file_month",
    )
    table.overwrite_partitions(sketches)
    ytd_sketch = (
        "hll_union_agg(sketch) OVER (PARTITION BY state_code ORDER BY file_month)"
    )
    return table.read_or_empty().selectExpr(
        "state_code",
        "file_month",
        "arrivals",
        "hll_sketch_estimate(sketch) AS admissions",
        f"hll_sketch_estimate({ytd_sketch}) AS admissions_to_date",
    )


def approx_stay_quantiles(
    spark: SparkSession,
    data: str | Source,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute length-of-stay quantiles per destination state.

    Lengths are whole days, so a histogram is as compact and mergeable as a quantile sketch, and is exact.
    """
    stays = Dataset(spark, data).usable_arrivals().where("stay_days IS NOT NULL")
    histogram = count_arrivals(stays, "state_code", "stay_days")
    stack_args = ", ".join(f"{p:d}, value_count, p{p:d}" for p in percentiles)
    return describe_histogram(
        histogram, ["state_code"], "stay_days", "arrivals", percentiles
    ).selectExpr(
        "state_code",
        f"stack({len(percentiles)}, {stack_args}) AS (percentile, stays, days)",
    )


def approx_frequent_routes(
    spark: SparkSession, data: str | Source, one_in: int = 500
) -> DataFrame:
    """Find the (origin, port, state) routes that account for at least one in ``one_in`` arrivals.

    Route cardinality is bounded by the lookup tables rather than the data volume, so every route can be counted
    and the results are exact.
    """
    route_cols = ["origin_code", "port_code", "state_code"]
    routes = summarise(
        Dataset(spark, data).usable_arrivals(),
        route_cols,
        estimated_arrivals="count(*)",
    )
    routes = with_grand_totals(routes, total_arrivals="sum(estimated_arrivals)")
    return routes.where(f"estimated_arrivals * {one_in:d} >= total_arrivals")


def sample_arrivals_stratified(
    spark: SparkSession, data: str | Source, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample of distinct records, stratified by file month and state, with sampling weights."""
    columns = ["file_month", "id", "state_code", "port_code", "visa_code"]
    records = Dataset(spark, data).usable_arrivals().selectExpr("cicid", *columns)
    sample = stratified_sample(
        records, ["file_month", "state_code"], ["cicid"], one_in, seed
    )
    return sample.selectExpr(*columns, "stratum_rows", "weight")
