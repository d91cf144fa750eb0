"""Tables stored as CSV or Parquet files and always read with an explicit schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landfall.storage import files
from landfall.storage.scratch import observe_metrics

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(0).selectExpr(*columns).where("false")


@dataclass(frozen=True)
class CsvTable:
    """A folder of CSV files with headers. Empty strings read back as null; all other strings round-trip."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        return self.spark.read.csv(
            self.path, self.schema, multiLine=True, **CSV_OPTIONS
        )

    def overwrite(self, df: DataFrame) -> None:
        df.selectExpr(*self.schema.names).write.csv(
            self.path, mode="overwrite", **CSV_OPTIONS
        )


@dataclass(frozen=True)
class ParquetTable:
    """A folder of Parquet files, optionally partitioned by an integer column."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None = None

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        return (
            self.read()
            if files.exists(self.spark, self.path)
            else empty_dataframe(self.spark, self.schema)
        )

    def partitions(self) -> list[int]:
        """Return the partition values in ascending order."""
        return sorted(
            int(name.partition("=")[2])
            for name in files.list_names(self.spark, self.path)
        )

    def partition_path(self, value: int) -> str:
        return f"{self.path}/{self.partition_by}={value:d}"

    def file_names(self, value: int) -> list[str]:
        """List the file names in a partition. Every write generates new file names."""
        return files.list_names(self.spark, self.partition_path(value))

    def overwrite(self, df: DataFrame) -> None:
        self._write(df, "overwrite", partitionOverwriteMode="static")

    def append(self, df: DataFrame) -> None:
        """Append rows. Unlike the other write methods, this is not idempotent."""
        self._write(df, "append")

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._write(df, "overwrite", partitionOverwriteMode="dynamic")

    def write_partition(self, value: int, df: DataFrame) -> None:
        """Overwrite one partition, first clearing any files left by an interrupted attempt."""
        columns = [name for name in self.schema.names if name != self.partition_by]
        df.selectExpr(*columns).write.parquet(
            self.partition_path(value), mode="overwrite"
        )

    def replace_partition(self, value: int, df: DataFrame) -> None:
        """Replace one partition with ``df``, which may be empty. The old rows are kept if computing ``df`` fails."""
        df, observation = observe_metrics(
            df.drop(self.partition_by), row_count="count(*)"
        )
        self.overwrite_partitions(
            df.selectExpr("*", f"{value:d} AS {self.partition_by}")
        )
        if not observation.get["row_count"]:
            self.write_partition(value, empty_dataframe(self.spark, self.schema))

    def _write(self, df: DataFrame, mode: str, **options: str) -> None:
        writer = df.selectExpr(*self.schema.names).write.options(**options)
        writer.parquet(self.path, mode=mode, partitionBy=self.partition_by)


def write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and return a DataFrame that reads from it."""
    table = ParquetTable(df.sparkSession, path, df.schema)
    table.overwrite(df)
    return table.read()
