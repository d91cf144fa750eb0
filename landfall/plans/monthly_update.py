"""Monthly update: load one delivery into the arrivals dimension, refresh the fact table, run checks and log results."""

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.codes import literal
from landfall.plans.loading import ArrivalsLoader
from landfall.plans.monthly_fact import MonthlyFact
from landfall.plans.warehouse import Warehouse
from landfall.session import run_concurrently
from landfall.sources import Source, open_source
from landfall.sources.lookups import Lookups
from landfall.sources.schemas import make_schema
from landfall.storage.merged_table import MergedTable
from landfall.storage.scratch import temporary_tables

DELIVERY_LOG_SCHEMA = make_schema(
    file_month="int",
    corrected="boolean",
    arrival_rows="bigint",
    fact_rows="bigint",
    sum_immigrants="bigint",
    null_rows="bigint",
    lost_groups="bigint",
    zero_states="bigint",
    passed="boolean",
    delivery="int",
)


class MonthlyUpdate:
    """Ingests deliveries into a warehouse that already has its airports and demographics dimensions.

    Every step overwrites its output and the log is written last, so an interrupted update is safe to rerun. A
    delivery is logged unless its ``corrected`` flag and stored rows match the latest log entry for that file.
    """

    def __init__(self, warehouse: Warehouse, lookups: Lookups, strict: bool = False):
        self.warehouse = warehouse
        self.loader = ArrivalsLoader(warehouse, lookups, strict)
        self.log = MergedTable(
            warehouse.spark, f"{warehouse.folder}/delivery_log", DELIVERY_LOG_SCHEMA
        )

    @temporary_tables()
    def take(
        self, file_month: int, delivery: DataFrame, corrected: bool = False
    ) -> None:
        """Ingest the raw records in ``delivery``, replacing all data for ``file_month``. No other file is read."""
        warehouse = self.warehouse
        fact = MonthlyFact(self.warehouse)
        warehouse.require("airports", "demographics")
        self.loader.replace(file_month, delivery)
        fact.recount()
        fact_rows, digest = run_concurrently(
            warehouse.spark,
            lambda: warehouse.store_fact(fact.rows()),
            lambda: self._digest(file_month),
        )
        totals = warehouse.fact.read().selectExpr("coalesce(sum(number_immigrants), 0)")
        results, arrival_rows, (sum_immigrants,) = run_concurrently(
            warehouse.spark,
            warehouse.check,
            warehouse.arrivals.read().count,
            totals.first,
        )

        batches = self.log.merged_batches()
        fingerprint = f"{'corrected' if corrected else 'first'} {digest}"
        if (
            dict(batch.split(":")[1:] for batch in batches).get(str(file_month))
            != fingerprint
        ):
            violations = [result.faults for result in results]
            values = [
                file_month,
                corrected,
                arrival_rows,
                fact_rows,
                sum_immigrants,
                *violations,
                not any(violations),
            ]
            log_entry = warehouse.spark.sql(
                f"VALUES ({', '.join(map(literal, [*values, len(batches) + 1]))})"
            )
            self.log.merge(
                lambda df: df.union(log_entry),
                batch=f"{len(batches) + 1}:{file_month}:{fingerprint}",
            )

    def deliveries(self) -> DataFrame:
        """Return the delivery log, oldest first."""
        return self.log.read().orderBy("delivery").drop("delivery")

    def _digest(self, file_month: int) -> str:
        df = self.warehouse.arrivals.read().where(f"file_month = {file_month:d}")
        hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in df.columns)
        return str(
            df.selectExpr(
                f"coalesce(sum(CAST(xxhash64({hash_inputs}) AS DECIMAL(28))), 0)"
            ).first()[0]
        )


def update_warehouse_monthly(
    spark: SparkSession,
    data: str | Source,
    warehouse_dir: str,
    file_month: int,
    corrected: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Load a new or corrected monthly file into the arrivals and fact tables, run the checks and log the results.

    Returns the delivery log: for each delivery, its ``corrected`` flag, the resulting table row counts and the
    violation counts from the three checks. A failed check does not abort the update.
    """
    source = open_source(spark, data)
    update = MonthlyUpdate(Warehouse(spark, warehouse_dir), source.lookups, strict)
    update.take(file_month, source.delivery(file_month), corrected)
    return update.deliveries()
