"""Airport history as a type 2 slowly changing dimension, so facts built from earlier snapshots remain traceable."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landfall.sources import Source, open_source
from landfall.sources.schemas import make_schema
from landfall.star.airports import AIRPORTS_DIMENSION_SCHEMA, airports_dimension
from landfall.storage.merged_table import MergedTable
from landfall.storage.scratch import resolve_output_path

_IDENT, *_DESCRIPTION = AIRPORTS_DIMENSION_SCHEMA
AIRPORT_HISTORY_SCHEMA = StructType(
    [
        _IDENT,
        *make_schema(valid_from="int", valid_to="int", end_reason="string"),
        *_DESCRIPTION,
    ]
)


def build_airport_history(
    spark: SparkSession,
    data: str | Source,
    output_dir: str | None = None,
    edition: int = 1,
) -> DataFrame:
    """Merge the full airport snapshots in ``data`` into the history table, numbering them from ``edition``.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null for the current version).
    ``end_reason`` records whether the airport was changed or removed. Previously merged editions are skipped
    without being read; an unmerged edition older than the latest merged one raises ``ValueError``.
    """
    history = MergedTable(
        spark,
        resolve_output_path(spark, output_dir, "airport_history"),
        AIRPORT_HISTORY_SCHEMA,
    )
    for edition_number, source in enumerate(
        open_source(spark, data).editions(), start=edition
    ):
        merged_editions = [int(batch) for batch in history.merged_batches()]
        if edition_number in merged_editions:
            continue
        if edition_number < max(merged_editions, default=edition_number):
            raise ValueError(
                f"Edition {edition_number} cannot be merged after edition {max(merged_editions)}"
            )
        history.merge(
            partial(
                _merge_airport_snapshot,
                airports_dimension(source.airports()),
                edition_number,
            ),
            batch=str(edition_number),
        )
    return history.read()


def _merge_airport_snapshot(
    airports: DataFrame, edition: int, history: DataFrame
) -> DataFrame:
    # Struct comparison treats null fields as equal. An ident is null only when it is empty in the source file.
    key_expr = "coalesce(ident, '') AS key"
    record_expr = f"struct({', '.join(AIRPORTS_DIMENSION_SCHEMA.names)})"
    current = history.where("valid_to IS NULL").selectExpr(
        key_expr, f"{record_expr} AS old", "valid_from AS since"
    )
    joined = current.join(
        airports.selectExpr(key_expr, f"{record_expr} AS new"), "key", "full"
    )
    end_reason_expr = (
        "CASE WHEN new IS NULL THEN 'removed' WHEN old != new THEN 'changed' END"
    )
    versions = joined.selectExpr(
        f"""stack(2, old, since, if(old <=> new, NULL, {edition:d}), {end_reason_expr},
                     if(old <=> new, NULL, new), {edition:d}, NULL, NULL)
            AS (airport, valid_from, valid_to, end_reason)"""
    )
    flattened = versions.where("airport IS NOT NULL").selectExpr(
        "airport.*", "valid_from", "valid_to", "end_reason"
    )
    return history.where("valid_to IS NOT NULL").unionByName(flattened)
