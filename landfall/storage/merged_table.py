"""Merge batches of changes into plain Parquet, tolerating interruptions, retries and concurrent readers."""

import json
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landfall.session import run_concurrently
from landfall.storage import files
from landfall.storage.scratch import observe_metrics
from landfall.storage.tables import empty_dataframe

# Placeholder partition value for unpartitioned tables.
_UNPARTITIONED = 0


class _Commit(NamedTuple):
    number: int
    batches: list[str]
    folders: dict[int, str]
    row_counts: dict[int, int]


@dataclass(frozen=True)
class MergedTable:
    """A versioned table updated through merges. Supports only one writer at a time.

    Each merge writes a new version directory, then a small commit file that points to the current data. A merge
    that fails before committing leaves the table unchanged, and DataFrames opened earlier remain readable. This
    class never deletes data; ``expired_folders`` lists what a retention job can remove.

    If ``partition_by`` (an integer expression) is set, a merge reads and rewrites only the specified partitions.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None = None

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions (all by default) as of the latest commit."""
        return self._rows(self._last_commit(), partitions)

    def merged_batches(self) -> list[str]:
        """Return the names of the batches merged so far, oldest first."""
        return self._last_commit().batches

    def partition_sizes(self) -> dict[int, int]:
        """Return the row count of each non-empty partition from commit metadata, without running a Spark job."""
        return self._last_commit().row_counts

    def merge(
        self,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch: str | None = None,
        partitions: Collection[int] = (_UNPARTITIONED,),
    ) -> None:
        """Overwrite ``partitions`` with ``merge_fn`` applied to their current rows. Idempotent for a named ``batch``."""
        last_commit = self._last_commit()
        if batch in last_commit.batches:
            return
        version_dir = _new_version_folder_name(last_commit.number + 1)
        merged_df = merge_fn(self._rows(last_commit, partitions)).selectExpr(
            *self.schema.names
        )
        if self.partition_by:
            written_counts = self._write_partitions(merged_df, version_dir, partitions)
            row_counts = {
                partition: count
                for partition, count in (
                    last_commit.row_counts | written_counts
                ).items()
                if count
            }
            folders = last_commit.folders | {
                partition: f"{version_dir}/_partition={partition}"
                for partition in written_counts
            }
            folders = {partition: folders[partition] for partition in row_counts}
        else:
            merged_df.write.parquet(f"{self.path}/{version_dir}")
            folders, row_counts = {_UNPARTITIONED: version_dir}, {}
        self._record(
            _Commit(
                last_commit.number + 1,
                [*last_commit.batches, batch] if batch else last_commit.batches,
                folders,
                row_counts,
            )
        )

    def replace_in_turn(self, *snapshots: DataFrame) -> None:
        """Overwrite an unpartitioned table with each snapshot in sequence, creating one commit per snapshot.

        Snapshots are written concurrently, then committed in order once all writes have finished.
        """
        if self.partition_by:
            raise ValueError(
                f"{self.path} has partitions, which only a merge can replace"
            )
        last_commit = self._last_commit()
        version_dirs = {
            number: _new_version_folder_name(number)
            for number, _ in enumerate(snapshots, start=last_commit.number + 1)
        }
        write_tasks = (
            partial(
                df.selectExpr(*self.schema.names).write.parquet,
                f"{self.path}/{version_dir}",
            )
            for df, version_dir in zip(snapshots, version_dirs.values(), strict=True)
        )
        run_concurrently(self.spark, *write_tasks)
        for number, version_dir in version_dirs.items():
            self._record(
                _Commit(number, last_commit.batches, {_UNPARTITIONED: version_dir}, {})
            )

    def expired_folders(self, kept_commits: int) -> list[str]:
        """List directories not referenced by the last ``kept_commits`` commits. Do not call during a merge."""
        recent_commits = map(
            self._commit,
            files.list_names(self.spark, f"{self.path}/_commits")[
                -max(kept_commits, 1) :
            ],
        )
        referenced_dirs = {
            folder.partition("/")[0]
            for commit in recent_commits
            for folder in commit.folders.values()
        }
        return [
            f"{self.path}/{name}"
            for name in files.list_names(self.spark, self.path)
            if name not in referenced_dirs
        ]

    def _write_partitions(
        self, df: DataFrame, version_dir: str, partitions: Collection[int]
    ) -> dict[int, int]:
        row_counts_expr = f"array({', '.join(f'count_if(_partition = {partition:d})' for partition in partitions)})"
        df, observation = observe_metrics(
            df.selectExpr("*", f"{self.partition_by} AS _partition"),
            sizes=row_counts_expr,
            total="count(*)",
        )
        df.write.parquet(f"{self.path}/{version_dir}", partitionBy="_partition")
        if sum(observation.get["sizes"]) < observation.get["total"]:
            raise ValueError(
                f"A merge into {self.path} gave rows outside the partitions {sorted(partitions)}"
            )
        return dict(zip(partitions, observation.get["sizes"], strict=True))

    def _record(self, commit: _Commit) -> None:
        content = [
            commit.batches,
            [*commit.folders.items()],
            [*commit.row_counts.items()],
        ]
        files.create_text(
            self.spark,
            f"{self.path}/_commits/{commit.number:010d}",
            json.dumps(content),
        )

    def _last_commit(self) -> _Commit:
        commit_files = files.list_names(self.spark, f"{self.path}/_commits")
        return (
            self._commit(commit_files[-1]) if commit_files else _Commit(0, [], {}, {})
        )

    def _commit(self, name: str) -> _Commit:
        batches, folders, row_counts = json.loads(
            files.read_text(self.spark, f"{self.path}/_commits/{name}")
        )
        return _Commit(int(name), batches, dict(folders), dict(row_counts))

    def _rows(self, commit: _Commit, partitions: Collection[int] | None) -> DataFrame:
        selected_dirs = [
            folder
            for partition, folder in commit.folders.items()
            if partitions is None or partition in partitions
        ]
        if not selected_dirs:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{folder}" for folder in selected_dirs)
        )


def _new_version_folder_name(commit_number: int) -> str:
    """Generate a unique directory name so that retries of the same commit do not collide."""
    return f"version-{commit_number:06d}-{uuid4().hex[:8]}"
