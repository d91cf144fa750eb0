"""End-to-end pipeline from raw data to a validated star schema."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from landfall.plans.warehouse import Warehouse
from landfall.session import run_concurrently
from landfall.sources import Source
from landfall.star.dataset import Dataset
from landfall.storage.ledger import CompletionMarkers

log = logging.getLogger(__name__)


def run_star_schema(
    spark: SparkSession,
    data: str | Source,
    output_dir: str | None = None,
    strict: bool = False,
    run_name: str | None = None,
) -> DataFrame:
    """Write the three dimensions, build the fact table from them, and run the data quality checks.

    Returns ``item, row_count, passed``: the row count of each table and the violation count of each check. A failed
    check is reported and does not abort the run.

    Every stage overwrites its output, so an interrupted run is safe to restart. Given a ``run_name``, such as
    the delivery date, a restart under that name also skips completed stages.
    """
    warehouse = Warehouse(spark, output_dir)

    def run_stage(
        table: str, build: Callable[[], int], stale: bool = False
    ) -> tuple[bool, int]:
        """Build the table if needed, and return whether it was built and its row count."""
        completed_runs = CompletionMarkers(
            spark, f"{warehouse.tables[table].path}/_runs"
        )
        if run_name and run_name in completed_runs and not stale:
            log.info("Keeping %s, which run %s has already built", table, run_name)
            return False, warehouse.tables[table].read().count()
        row_count = build()
        if run_name:
            completed_runs.add(run_name)
        return True, row_count

    builders = warehouse.dimension_builds(Dataset(spark, data), strict)
    stage_results = run_concurrently(
        spark, *(partial(run_stage, table, build) for table, build in builders.items())
    )
    stage_results.append(
        run_stage(
            "fact",
            warehouse.build_fact,
            stale=any(rebuilt for rebuilt, _ in stage_results),
        )
    )

    check_results = warehouse.check()
    report_rows = [
        f"('{table}', {count}L, boolean(NULL))"
        for table, (_, count) in zip(warehouse.tables, stage_results)
    ]
    report_rows += [
        f"('{result.name}', {result.faults}L, {result.passed})"
        for result in check_results
    ]
    return spark.sql(
        f"VALUES {', '.join(report_rows)} AS report(item, row_count, passed)"
    )
