"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

import math
import os

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from landfall.plain_sql import with_dependencies
from landfall.sources.parquet_tables import NEXT_SNAPSHOT_TABLES, TABLE_SCHEMAS


def run_sql(folder: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in [*TABLE_SCHEMAS, *NEXT_SNAPSHOT_TABLES.values()]:
            if os.path.exists(path := f"{folder}/{table}.parquet"):
                connection.read_parquet(path).create_view(table)
        return connection.sql(statement).to_arrow_table()


def sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, in a sort order that ignores small floating-point differences."""
    table = data.toArrow() if isinstance(data, DataFrame) else data

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "list" if pa.types.is_list(field.type) else str(field.type))
        for field in table.schema
    ]


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, order and types match, and that rows match in any order, including duplicates."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} instead of {_column_types(expected)}"
    for actual_row, expected_row in zip(sorted_tuples(actual), sorted_tuples(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def sql_rows(folder: str, statement: str, dependencies: str) -> list[tuple]:
    """Run a statement that reads the reference queries named in ``dependencies`` as tables, and return sorted rows."""
    return sorted_tuples(
        run_sql(folder, with_dependencies(f"-- uses: {dependencies}\n{statement}"))
    )
