import json

import pytest

from landfall.plans.dimensions import load_code_lookups
from landfall.sources import ParquetTables, RawFiles, RawLayout, open_source
from landfall.sources.delimited import read_delimited
from landfall.sources.lookups import DOCUMENT_MEMBERS, Lookups
from landfall.sources.monthly_files import read_monthly_files
from landfall.sources.schemas import make_schema
from tests import made_up
from tests.comparing import assert_tables_equal, sorted_tuples


def empty_strings_to_null(rows: list[dict]) -> list[dict]:
    return [
        {name: None if value == "" else value for name, value in row.items()}
        for row in rows
    ]


def test_raw_and_parquet_sources_return_same_rows(spark, tmp_path, tables_of):
    rows = made_up.make_edge_case_rows()
    raw_source = RawFiles(spark, *made_up.write_delivery(tmp_path / "raw 100%", **rows))
    rows |= {name: empty_strings_to_null(rows[name]) for name in ("cities", "airports")}
    parquet_source = ParquetTables(spark, tables_of(**rows))
    assert_tables_equal(raw_source.arrivals(), parquet_source.arrivals())
    assert_tables_equal(raw_source.delivery(3), parquet_source.delivery(3))
    assert_tables_equal(raw_source.demographics(), parquet_source.demographics())
    assert_tables_equal(raw_source.airports(), parquet_source.airports())
    assert raw_source.file_months() == parquet_source.file_months()


def test_open_source_detects_source_type_from_folder_contents(
    spark, tmp_path, empty_tables
):
    input_dir, _ = made_up.write_delivery(tmp_path)
    assert isinstance(open_source(spark, input_dir), RawFiles)
    assert isinstance(open_source(spark, empty_tables), ParquetTables)


def test_lookups_load_verbatim_with_state_mapping_inverted(spark, tmp_path):
    input_dir, _ = made_up.write_delivery(tmp_path)
    assert sorted(sorted_tuples(load_code_lookups(spark, input_dir))) == sorted(
        [("state", code, name) for name, code in made_up.STATES.items()]
        + [("port", *entry) for entry in made_up.PORTS.items()]
        + [("country", *entry) for entry in made_up.COUNTRIES.items()]
    )


def test_duplicate_state_codes_are_rejected(spark, tables_of):
    with pytest.raises(ValueError, match="2 state names share the code 'AA'"):
        load_code_lookups(spark, tables_of(states={"Alder": "AA", "Aspen": "AA"}))


@pytest.mark.parametrize("member", DOCUMENT_MEMBERS)
def test_duplicate_lookup_key_is_reported_in_error(spark, tmp_path, member):
    sections = dict.fromkeys(DOCUMENT_MEMBERS, "{}") | {
        member: '{"7": "A", "8": "B", "7": "C"}'
    }
    path = tmp_path / "codes.json"
    path.write_text(
        "{"
        + ", ".join(f'"{name}": {entries}' for name, entries in sections.items())
        + "}"
    )
    with pytest.raises(Exception, match=f"{member} repeats the key 7"):
        Lookups.from_document(spark, str(path)).entries().collect()


def test_large_monthly_csv_is_split_across_partitions_unless_multiline(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "10k"})
    (tmp_path / "1.csv").write_text(
        "cicid,i94port\n" + "".join(f"{i},P01\n" for i in range(10_000))
    )
    for multiline, num_partitions in [(False, 9), (True, 1)]:
        layout = RawLayout("{month}.csv", "csv", line_breaks_in_arrivals=multiline)
        df = (
            RawFiles(spark, str(tmp_path), [1], layout)
            .arrivals()
            .selectExpr("cicid", "spark_partition_id() task")
        )
        assert sorted_tuples(
            df.selectExpr("count(DISTINCT cicid)", "count(DISTINCT task)")
        ) == [(10_000, num_partitions)]


def test_lookup_document_requires_all_three_members(spark, tmp_path):
    path = tmp_path / "codes.json"
    path.write_text(json.dumps({"us_state_code": {}, "immigration_codes": {}}))
    with pytest.raises(Exception, match="no member city_codes"):
        Lookups.from_document(spark, str(path)).entries().collect()


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_monthly_files_are_unioned_by_column_name(spark, tmp_path, file_format):
    columns_by_month = {
        "jan": "1D AS cicid, 'F' AS gender, 'AA' AS i94addr",
        "jun": "'x' AS extra, 'BB' AS i94addr, 2D AS cicid",
    }
    for name, columns in columns_by_month.items():
        spark.sql(f"SELECT {columns}").write.save(
            f"{tmp_path}/arrivals_{name}", file_format, header=True
        )
    df = read_monthly_files(spark, f"{tmp_path}/arrivals_{{name}}", [1, 6], file_format)
    actual = sorted_tuples(df.select("file_month", "cicid", "gender", "i94addr"))
    assert actual == [(1, 1.0, "F", "AA"), (6, 2.0, None, "BB")]


def test_missing_month_is_reported_in_error(spark, tmp_path):
    input_dir, _ = made_up.write_delivery(
        tmp_path,
        [made_up.make_arrival(file_month=1), made_up.make_arrival(file_month=3)],
    )
    with pytest.raises(FileNotFoundError, match="No arrival file for month 2 "):
        RawFiles(spark, input_dir, [1, 2, 3]).arrivals()


def test_path_template_requires_month_placeholder(spark, tmp_path):
    with pytest.raises(ValueError, match="tell the months apart"):
        RawFiles(spark, str(tmp_path), layout=RawLayout(arrivals="arrivals")).arrivals()


def test_read_delimited_handles_crlf_and_byte_order_mark(spark, tmp_path):
    path = tmp_path / "file.csv"
    path.write_bytes('﻿n,name\r\n1,"a, b"\r\n2,c\r\n'.encode())
    assert sorted_tuples(
        read_delimited(spark, str(path), make_schema(name="string", n="int"))
    ) == [("a, b", 1), ("c", 2)]


def test_read_delimited_rejects_missing_columns_and_malformed_records(spark, tmp_path):
    path = tmp_path / "file.csv"
    path.write_text("n,name\nmany,a\n")
    with pytest.raises(ValueError, match="lacks the columns"):
        read_delimited(spark, str(path), make_schema(size="int"))
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_delimited(spark, str(path), make_schema(n="int")).collect()
