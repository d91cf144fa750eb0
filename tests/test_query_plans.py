"""Test the physical plan properties that determine how the reports scale."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame

from landfall.catalog import batch_jobs
from landfall.operators.components import connected_components
from landfall.operators.grouping import with_group_totals
from landfall.operators.proximity import cluster_points
from landfall.operators.ranking import with_descending_rank
from landfall.star.dataset import Dataset
from landfall.star.fact import FACT_ORDER


def executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan, omitting the initial plans that AQE replaced."""
    df.collect()
    lines, initial_plan_indent = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        indent = len(line) - len(line.lstrip(" :+-"))
        if initial_plan_indent is not None and indent < initial_plan_indent:
            initial_plan_indent = None
        if initial_plan_indent is None and "== Initial Plan ==" in line:
            initial_plan_indent = indent
        if initial_plan_indent is None:
            lines.append(line)
    return "\n".join(lines)


def arrival_scans(plan: str) -> list[str]:
    return re.findall(r"FileScan parquet .*i94_arrivals.*", plan)


@pytest.fixture(autouse=True)
def full_plan_text(settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})


@pytest.mark.parametrize(
    "job",
    [
        "gender_distribution",
        "visa_distribution",
        "average_age",
        "top_entry_cities",
        "approx_frequent_routes",
        "origin_state_affinity",
        "monthly_mix_drift",
    ],
)
def test_totals_use_single_scan_and_no_cross_join(spark, awkward_tables, job):
    plan = executed_plan(batch_jobs()[job](spark, awkward_tables))
    assert len(arrival_scans(plan)) == 1
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_tables):
    (scan,) = arrival_scans(
        executed_plan(batch_jobs()["gender_distribution"](spark, awkward_tables))
    )
    assert (
        "ReadSchema: struct<i94res:double,i94port:string,i94addr:string,gender:string>"
        in scan
    )
    pushed_filters = scan.partition("PushedFilters")[2]
    assert all(
        predicate in pushed_filters
        for predicate in ("IsNotNull(i94res)", "In(i94addr", "In(i94port")
    )


def test_arrivals_dimension_requires_no_shuffle(spark, awkward_tables):
    assert not re.search(
        r"\bExchange",
        executed_plan(Dataset(spark, awkward_tables).arrivals_dimension()),
    )


def test_wide_fact_rows_are_never_shuffled(spark, awkward_tables):
    plan = executed_plan(
        Dataset(spark, awkward_tables).fact_table().orderBy(*FACT_ORDER)
    )
    post_join_plan, join, _ = plan.partition("BroadcastHashJoin")
    assert join and "Exchange" not in post_join_plan


def test_stays_are_merged_with_one_shuffle_and_one_sort(spark, large_sample_tables):
    plan = executed_plan(
        batch_jobs()["merged_stay_periods"](spark, large_sample_tables).where(
            "stays > 2"
        )
    )
    assert re.findall(r"\b(Sort|Exchange) ", plan) == ["Sort", "Exchange"]


@pytest.fixture
def largest_share(settings, monkeypatch):
    """Disable auto-broadcast and AQE, and return a function giving the fraction of rows in the largest partition."""
    monkeypatch.setattr("landfall.operators.skew.ROWS_PER_SALT", 100)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
        }
    )

    def measure_skew(df: DataFrame) -> float:
        rows_per_partition = Counter(
            row[0] for row in df.selectExpr("spark_partition_id()", "*").collect()
        )
        return max(rows_per_partition.values()) / rows_per_partition.total()

    return measure_skew


def test_cluster_points_spreads_duplicate_coordinates_across_partitions(
    spark, largest_share
):
    points_df = spark.range(30_000).selectExpr(
        "id", "if(id < 100, id, 5D) AS longitude", "5D AS latitude"
    )
    assert largest_share(cluster_points(points_df, 0.5)) < 0.25


def test_ranking_spreads_skewed_value_across_partitions(spark, largest_share):
    df = spark.range(30_000).selectExpr(
        "id", "id DIV 29000 AS key", "least(id, 100) AS value"
    )
    assert (
        largest_share(with_descending_rank(df, "key", "value", "rank", spread_by="id"))
        < 0.25
    )


def test_group_totals_spread_skewed_key_across_partitions(spark, largest_share):
    df = spark.range(30_000).selectExpr("id", "least(id, 100) AS key")
    assert largest_share(with_group_totals(df, "key", "id", size=("sum", "1"))) < 0.25


def test_connected_components_spreads_star_graph_across_partitions(
    spark, largest_share
):
    assert (
        largest_share(
            connected_components(
                spark.range(1, 30_000).selectExpr("id AS a", "id DIV 30000 AS b")
            )
        )
        < 0.25
    )
