"""Reader for delimited text files with a header row."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from landfall.storage.tables import CSV_OPTIONS


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    separator: str = ",",
    headers: Mapping[str, str] | None = None,
    allow_missing: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Read the columns of ``schema`` by header name, ignoring column order and extra columns.

    Spark applies an explicit schema by position, so the header row is read first to reorder the schema to match.
    ``headers`` maps column names to file headers where they differ. The job fails if a value cannot be parsed as
    its column's type, or if headers are inconsistent across files.

    With ``multi_line``, values may contain line breaks, but each file is read by a single task. Supply large inputs
    as multiple files, or disable it to let Spark split them.
    """
    options = {"sep": separator, "multiLine": multi_line, **CSV_OPTIONS}
    expected = {(headers or {}).get(field.name, field.name): field for field in schema}
    actual = spark.read.csv(path, **options).columns
    missing = [header for header in expected if header not in actual]
    if missing and not allow_missing:
        raise ValueError(f"{path} lacks the columns {missing}")

    file_schema = StructType(
        [
            StructField(
                header,
                expected[header].dataType if header in expected else StringType(),
            )
            for header in actual
        ]
    )
    df = spark.read.csv(
        path, file_schema, mode="FAILFAST", enforceSchema=False, **options
    )

    def column_expr(header: str, field: StructField) -> str:
        return (
            f"CAST(NULL AS {field.dataType.simpleString()})"
            if header in missing
            else f"`{header}`"
        )

    return df.selectExpr(
        *(
            f"{column_expr(header, field)} AS {field.name}"
            for header, field in expected.items()
        )
    )
