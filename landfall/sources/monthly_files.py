"""Locate the monthly arrival files from a path template and read them into one DataFrame."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from landfall.sources.delimited import read_delimited
from landfall.sources.schemas import MONTHLY_FILE_SCHEMA, RAW_ARRIVALS_SCHEMA
from landfall.storage import files
from landfall.storage.tables import empty_dataframe

# Month abbreviations used in file names.
MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
ALL_MONTHS = tuple(range(1, 13))

PARTITION_TEMPLATE = "/file_month={month}"


def month_path(template: str, month: int) -> str:
    """Format a path template with the month's number (``{month}``) and three-letter name (``{name}``)."""
    return template.format(
        month=month, name=dict(zip(ALL_MONTHS, MONTH_NAMES)).get(month, month)
    )


def find_monthly_files(
    spark: SparkSession, template: str, months: Iterable[int]
) -> dict[int, str]:
    """Return each month's file or directory path, or raise an error listing the missing months."""
    paths = {month: month_path(template, month) for month in months}
    if len(set(paths.values())) < len(paths):
        raise ValueError(
            f"The template {template!r} needs {{month}} or {{name}} to tell the months apart"
        )
    missing = [
        f"month {month} ({path})"
        for month, path in paths.items()
        if not files.exists(spark, path)
    ]
    if missing:
        raise FileNotFoundError(f"No arrival file for {', '.join(missing)}")
    return paths


def read_monthly_files(
    spark: SparkSession,
    template: str,
    months: Iterable[int] = ALL_MONTHS,
    file_format: str = "parquet",
    multi_line: bool = False,
) -> DataFrame:
    """Read the given months into one DataFrame, with a ``file_month`` column identifying the source file.

    Columns are matched by name: extra ones are ignored and missing ones are null. ``file_format`` is ``csv`` or a
    self-describing Spark format such as ``parquet``, ``orc`` or ``json``. Large CSV files are split across tasks
    unless ``multi_line`` is set to allow line breaks in values.
    """
    paths = find_monthly_files(spark, template, months)
    if not paths:
        return empty_dataframe(spark, RAW_ARRIVALS_SCHEMA)
    if file_format != "csv" and template.endswith(PARTITION_TEMPLATE):
        # Hive-style partition directories can be read in a single scan.
        base_path = template.removesuffix(PARTITION_TEMPLATE)
        return spark.read.load(
            list(paths.values()), file_format, RAW_ARRIVALS_SCHEMA, basePath=base_path
        )

    def read_file(path: str) -> DataFrame:
        if file_format == "csv":
            return read_delimited(
                spark,
                path,
                MONTHLY_FILE_SCHEMA,
                allow_missing=True,
                multi_line=multi_line,
            )
        return spark.read.load(path, file_format, MONTHLY_FILE_SCHEMA)

    return reduce(
        DataFrame.union,
        (
            read_file(path).selectExpr("*", f"{month:d} AS file_month")
            for month, path in paths.items()
        ),
    )
