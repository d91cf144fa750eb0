"""Reports that track admission numbers across entries. These use all records, not only the usable ones."""

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.codes import is_one_of
from landfall.operators.components import connected_components
from landfall.operators.grouping import summarise, with_group_totals
from landfall.operators.intervals import with_period_start
from landfall.operators.pagerank import pagerank
from landfall.operators.partitioning import repartition_by_size
from landfall.operators.skew import get_row_count_and_hot_keys
from landfall.sources import Source
from landfall.star.dataset import Dataset
from landfall.star.entries import ENTRY_KEY, HAS_ADMISSION, find_reentries
from landfall.storage.scratch import materialize


def reentry_gaps(spark: SparkSession, data: str | Source) -> DataFrame:
    """List each re-entry with the days since the previous entry and the days abroad (negative if stays overlap)."""
    return find_reentries(Dataset(spark, data).all_arrivals())


def merged_stay_periods(spark: SparkSession, data: str | Source) -> DataFrame:
    """Merge each admission number's stays that share a day into periods, so that no night is counted twice.

    Most admission numbers have only one or two stays and gain nothing from pre-aggregation, so their records are
    shuffled just once, by ``admnum``. Only hot keys are pre-aggregated to one row per entry, to avoid skewed tasks.
    """
    stays = (
        Dataset(spark, data)
        .all_arrivals()
        .where(f"{HAS_ADMISSION} AND departure_date >= arrival_date")
    )
    row_count, hot_keys = get_row_count_and_hot_keys(stays, "admnum")
    is_hot_key = is_one_of("admnum", hot_keys)
    hot_entries = summarise(
        stays.where(is_hot_key),
        ENTRY_KEY,
        last_day="max(departure_date)",
        stays="count(DISTINCT departure_date)",
    )
    other_stays = stays.where(f"NOT {is_hot_key}").selectExpr(
        *ENTRY_KEY, "departure_date AS last_day", "1L AS stays"
    )

    # Each task buffers its rows twice: to sort them and to aggregate periods. Deduplication reuses the sort.
    partitioned = repartition_by_size(
        other_stays.unionByName(hot_entries), "admnum", row_count=2 * row_count
    )
    window = "OVER (PARTITION BY admnum ORDER BY arrival_date, last_day)"
    flagged = partitioned.selectExpr(
        "*", f"row_number() {window} > rank() {window} AS is_repeat"
    )
    return summarise(
        with_period_start(
            flagged.where("NOT is_repeat"), "admnum", "arrival_date", "last_day"
        ),
        ["admnum", "period_start AS start_date"],
        end_date="max(last_day)",
        nights="datediff(max(last_day), period_start)",
        stays="sum(stays)",
    )


def link_traveller_records(spark: SparkSession, data: str | Source) -> DataFrame:
    """Assign a traveller ID to every admission number, grouping admissions connected by shared file numbers.

    Admissions that share a file number are linked to the lowest admission number (the anchor) rather than pairwise.
    """
    arrivals = Dataset(spark, data).source.arrivals().where(HAS_ADMISSION)
    id_pairs = (
        arrivals.where(r"insnum RLIKE r'\A[0-9]+\z'")
        .selectExpr("admnum", "insnum")
        .distinct()
    )
    anchored = materialize(
        with_group_totals(id_pairs, "insnum", "admnum", anchor=("min", "admnum"))
    )
    components = connected_components(
        anchored.where("admnum != anchor").selectExpr("admnum AS a", "anchor AS b")
    )

    # Count each file number once, on its anchor row.
    members = summarise(anchored, ["admnum"], anchoring="count_if(admnum = anchor)")
    members = members.join(
        components.withColumnRenamed("node", "admnum"), "admnum", "left"
    ).selectExpr("admnum", "anchoring", "coalesce(component, admnum) AS traveller")
    travellers = with_group_totals(
        materialize(members),
        "traveller",
        "admnum",
        traveller_id=("min", "admnum"),
        admissions=("sum", "1"),
        file_numbers=("sum", "anchoring"),
    )
    all_admissions = (
        arrivals.selectExpr("admnum").distinct().join(travellers, "admnum", "left")
    )
    return all_admissions.selectExpr(
        "admnum",
        "coalesce(traveller_id, admnum) AS traveller_id",
        "coalesce(admissions, 1) AS admissions",
        "coalesce(file_numbers, 0) AS file_numbers",
    )


def rank_ports_by_reentry(spark: SparkSession, data: str | Source) -> DataFrame:
    """Score every port in the lookup by PageRank over the port-to-port transitions of returning visitors."""
    dataset = Dataset(spark, data)
    port_changes = find_reentries(dataset.all_arrivals()).where(
        "port_code != previous_port_code"
    )
    edges = summarise(
        port_changes,
        ["previous_port_code AS source", "port_code AS target"],
        weight="count(*)",
    )
    for endpoint in ("source", "target"):
        edges = edges.join(dataset.lookups.port_codes.toDF(endpoint), endpoint)
    edges = materialize(edges)

    endpoints = edges.selectExpr(
        "stack(2, source, weight, 0L, target, 0L, weight) AS (node, leaving, reaching)"
    )
    traffic = summarise(
        endpoints, ["node"], moves_out="sum(leaving)", moves_in="sum(reaching)"
    )
    scores = pagerank(dataset.lookups.port_codes.toDF("node"), edges)
    return scores.join(traffic, "node", "left").selectExpr(
        "node AS port_code",
        "coalesce(moves_out, 0) AS moves_out",
        "coalesce(moves_in, 0) AS moves_in",
        "score",
    )
