"""Border entries, keyed by admission number and arrival date. An entry may have multiple filed records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from landfall.operators.grouping import summarise

ENTRY_KEY = ("admnum", "arrival_date")

# Predicates on typed arrivals. The admission number 0 is a placeholder.
HAS_ADMISSION = "(admnum IS NOT NULL AND admnum != 0)"
IS_ENTRY = f"({HAS_ADMISSION} AND arrival_date IS NOT NULL)"


def latest_records(
    df: DataFrame, columns: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return ``file_month``, ``id`` and ``columns`` from each entry's latest record, plus per-entry ``aggregates``."""
    # Use an aggregate instead of a window so each task reduces to one record per entry before the shuffle.
    latest_record_expr = f"max(struct(file_month, id, {', '.join(columns)}))"
    entries_df = summarise(
        df.where(IS_ENTRY), ENTRY_KEY, record=latest_record_expr, **aggregates
    )
    return entries_df.selectExpr(*ENTRY_KEY, "record.*", *aggregates)


def find_reentries(arrivals_df: DataFrame) -> DataFrame:
    """Return every entry after the first for each admission number, with details of the previous entry.

    Records are deduplicated first, so each window partition holds at most one row per day.
    """
    window_clause = "OVER (PARTITION BY admnum ORDER BY arrival_date)"
    numbered_df = latest_records(
        arrivals_df, ["port_code", "departure_date"]
    ).selectExpr(
        *ENTRY_KEY,
        f"row_number() {window_clause} AS entry_number",
        "port_code",
        f"lag(port_code) {window_clause} AS previous_port_code",
        f"datediff(arrival_date, lag(arrival_date) {window_clause}) AS days_since_previous",
        f"datediff(arrival_date, lag(departure_date) {window_clause}) AS days_abroad",
    )
    return numbered_df.where("entry_number > 1")
