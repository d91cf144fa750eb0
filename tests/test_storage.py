from types import SimpleNamespace

import pytest

from landfall.operators.grouping import summarise
from landfall.session import run_concurrently
from landfall.sources.schemas import make_schema
from landfall.storage import files
from landfall.storage.merged_table import MergedTable
from landfall.storage.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    materialize_and_measure,
    release,
    create_scratch_folder,
    temporary_tables,
)
from landfall.storage.tables import CsvTable, ParquetTable
from tests.comparing import sorted_tuples

COUNTS_SCHEMA = make_schema(n="bigint", key="int")


@pytest.fixture
def counts(spark):
    return lambda *keys: spark.sql(
        f"SELECT 1L AS n, explode(array({', '.join(map(str, keys))})) AS key"
    )


def make_sum_merge(updates_df):
    return lambda target_df: summarise(
        target_df.unionByName(updates_df), ["key"], n="sum(n)"
    )


def failing(rows):
    return rows.selectExpr("if(key > 0, raise_error('stopped'), n) AS n", "key")


def read_counts(table) -> dict[int, int]:
    return dict(sorted_tuples(summarise(table.read(), ["key"], n="sum(n)")))


def test_csv_round_trip_preserves_arbitrary_strings(spark, tmp_path):
    texts = [
        "a\r\nb",
        "a\rb",
        "\n",
        " x ",
        '"',
        '""',
        "\\",
        '\\"',
        "a,b",
        "#x",
        "\t",
        "Peñón 😀",
        "x" * 5000,
        None,
    ]
    table = CsvTable(
        spark,
        str(tmp_path / "table"),
        make_schema(first="string", number="double", last="string"),
    )
    df = spark.createDataFrame([(text, 1 / 3, text) for text in texts], table.schema)
    table.overwrite(df)
    assert sorted_tuples(table.read()) == sorted_tuples(df)


def test_parquet_write_modes(spark, tmp_path, counts):
    table = ParquetTable(spark, str(tmp_path / "table"), COUNTS_SCHEMA, "key")
    assert table.read_or_empty().count() == 0
    table.overwrite(counts(9))
    table.overwrite(counts(1, 2))
    table.append(counts(1, 2))
    assert read_counts(table) == {1: 2, 2: 2}
    table.overwrite_partitions(counts(2, 3))
    assert read_counts(table) == {1: 2, 2: 1, 3: 1}
    table.replace_partition(1, counts(1).where("n > 1"))
    assert read_counts(table) == {2: 1, 3: 1}


def test_failed_replace_preserves_existing_partition(spark, tmp_path, counts):
    table = ParquetTable(spark, str(tmp_path / "table"), COUNTS_SCHEMA, "key")
    table.overwrite(counts(1, 2))
    with pytest.raises(Exception, match="stopped"):
        table.replace_partition(1, failing(counts(1, 1)))
    assert read_counts(table) == {1: 1, 2: 1}


def test_batch_is_merged_exactly_once_after_failed_attempt(spark, tmp_path, counts):
    table = MergedTable(spark, str(tmp_path / "table"), COUNTS_SCHEMA)
    table.merge(make_sum_merge(counts(1, 2)), batch="first")
    with pytest.raises(Exception, match="stopped"):
        table.merge(failing, batch="second")
    assert read_counts(table) == {1: 1, 2: 1}
    for batch in ("second", "first", "third", "second"):
        table.merge(make_sum_merge(counts(2, 3)), batch=batch)
    assert read_counts(table) == {1: 1, 2: 3, 3: 2}
    assert table.merged_batches() == ["first", "second", "third"]


def test_merge_interrupted_before_commit_leaves_table_unchanged(
    spark, tmp_path, counts, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    table = MergedTable(spark, str(tmp_path / "table"), COUNTS_SCHEMA)
    table.merge(make_sum_merge(counts(1, 2)), "first")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("landfall.storage.files.create_text", interrupt)
        table.merge(make_sum_merge(counts(2, 3)), "second")
    assert read_counts(table) == {1: 1, 2: 1}
    table.merge(make_sum_merge(counts(2, 3)), "second")
    assert read_counts(table) == {1: 1, 2: 2, 3: 1}


def test_merge_updates_only_target_partitions_and_preserves_reader_snapshots(
    spark, tmp_path, counts
):
    table = MergedTable(spark, str(tmp_path / "table"), COUNTS_SCHEMA, "key")
    table.merge(make_sum_merge(counts(1, 2)), partitions=[1, 2])
    snapshot_df = table.read()
    for _ in range(3):
        table.merge(make_sum_merge(counts(2)), partitions=[2])
    assert read_counts(table) == {1: 1, 2: 4} and sorted_tuples(snapshot_df) == [
        (1, 1),
        (1, 2),
    ]
    assert [
        folder.split("-")[-2] for folder in table.expired_folders(kept_commits=2)
    ] == ["000002"]

    table.merge(lambda target_df: target_df.where("n < 0"), partitions=[1])
    with pytest.raises(ValueError, match="outside the partitions"):
        table.merge(make_sum_merge(counts(3)), partitions=[2])
    assert table.partition_sizes() == {2: 1}


def test_snapshots_commit_in_order_only_if_all_writes_succeed(spark, tmp_path, counts):
    table = MergedTable(spark, str(tmp_path / "table"), COUNTS_SCHEMA)
    table.merge(make_sum_merge(counts(1)), "first")
    table.replace_in_turn(counts(2), counts(3), counts(4))
    expired_keys = [
        spark.read.parquet(folder).first().key
        for folder in table.expired_folders(kept_commits=1)
    ]
    assert expired_keys == [1, 2, 3]

    with pytest.raises(Exception, match="stopped"):
        table.replace_in_turn(counts(5), failing(counts(6)))
    assert read_counts(table) == {4: 1} and table.merged_batches() == ["first"]


def test_only_scratch_tables_are_released(spark):
    retained_df = materialize(spark.range(1))
    with temporary_tables():
        (temp_df,) = run_concurrently(spark, lambda: materialize(spark.range(1)))
    release(spark.read.parquet(*retained_df.inputFiles()))
    assert [
        files.exists(spark, df.inputFiles()[0]) for df in (retained_df, temp_df)
    ] == [True, False]


def test_intermediate_tables_are_written_to_shared_folder(spark):
    materialized_df, metrics = materialize_and_measure(spark.range(10), total="sum(id)")
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING)
    assert metrics == {"total": 45}
    assert all(
        shared_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_shared_folder_setting_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "step")
