"""Incremental refresh of the warehouse fact table, without re-aggregating all arrivals."""

import json
from collections.abc import Collection
from functools import cached_property
from hashlib import sha256

from pyspark.sql import DataFrame

from landfall.functions.codes import is_one_of
from landfall.operators.grouping import summarise
from landfall.plans.warehouse import Warehouse
from landfall.session import run_concurrently
from landfall.sources.schemas import make_schema
from landfall.star.arrivals import count_arrivals
from landfall.star.fact import (
    COUNT_KEYS,
    FACT_SCHEMA,
    FACT_ORDER,
    build_fact_rows,
    build_state_context,
)
from landfall.storage.merged_table import MergedTable
from landfall.storage.scratch import materialize

FILE_COUNTS_SCHEMA = make_schema(
    file_month="int",
    year="int",
    month="int",
    origin_country="string",
    state="string",
    state_code="string",
    arrivals="bigint",
)


class MonthlyFact:
    """Maintains arrival counts per monthly file for all states, and derives the fact table from them.

    Each file's counts are stored with a signature of the data file names in its arrivals partition. When any job
    loads, corrects or appends to a partition, only that partition is recounted and its counts are replaced. Only these
    narrow aggregates are shuffled; they are joined to the profiles and airports when the fact table is written.

    An instance caches the two small dimensions on first read, so create a new one for each run.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.counts = MergedTable(
            warehouse.spark,
            f"{warehouse.folder}/fact_counts",
            FILE_COUNTS_SCHEMA,
            "file_month",
        )
        self.editions = MergedTable(
            warehouse.spark, f"{warehouse.folder}/fact_editions", FACT_SCHEMA
        )

    def recount(self) -> list[int]:
        """Recount new or changed partitions in a single scan. Return the file months counted for the first time."""
        batches = self.counts.merged_batches()
        arrivals = self.warehouse.arrivals
        previous = dict(
            pair for batch in batches for pair in json.loads(batch)["files"]
        )
        current = {month: self._signature(month) for month in arrivals.partitions()}
        if changed := {
            month: signature
            for month, signature in current.items()
            if previous.get(month) != signature
        }:
            counts = count_arrivals(
                arrivals.read().where(is_one_of("file_month", changed)),
                "file_month",
                *COUNT_KEYS,
            )
            batch = json.dumps({"number": len(batches), "files": list(changed.items())})
            self.counts.merge(lambda _: counts, batch, changed.keys())
        return sorted(current.keys() - previous.keys())

    def rows(self, later_files: Collection[int] = ()) -> DataFrame:
        """Build fact rows from all counted files except ``later_files``, range-partitioned by ``FACT_ORDER``."""
        counts = self.counts.read(
            set(self.warehouse.arrivals.partitions()) - set(later_files)
        )
        # Range partitioning also co-locates equal keys, so the aggregation and the sort share one shuffle.
        totals = summarise(
            counts.repartitionByRange(*FACT_ORDER), COUNT_KEYS, arrivals="sum(arrivals)"
        )
        return build_fact_rows(totals, self._context)

    def add_editions(self, *snapshots: DataFrame) -> None:
        """Write fact snapshots as new versions, oldest first, without affecting readers of earlier versions."""
        self.editions.replace_in_turn(*snapshots)

    def publish(self) -> DataFrame:
        """Refresh the fact table, writing a version for each new file, and return the latest version.

        The latest version is also written to the warehouse fact table, which checks and views read.
        """
        new_files = self.recount()
        earlier_snapshots = [
            self.rows(later_files=new_files[i:]) for i in range(1, len(new_files))
        ]
        latest = self.rows()
        run_concurrently(
            self.warehouse.spark,
            lambda: self.add_editions(*earlier_snapshots, latest),
            lambda: self.warehouse.store_fact(latest),
        )
        return self.editions.read()

    @cached_property
    def _context(self) -> DataFrame:
        return materialize(
            build_state_context(*self.warehouse.read("demographics", "airports"))
        )

    def _signature(self, file_month: int) -> str:
        return sha256(
            " ".join(self.warehouse.arrivals.file_names(file_month)).encode()
        ).hexdigest()[:16]
