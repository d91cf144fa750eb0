"""Audits of the raw arrival records: rows dropped during cleaning, rule violations and duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landfall.functions.codes import (
    TRAVEL_MODES,
    VISA_CATEGORIES,
    is_one_of,
    value_at_index,
)
from landfall.functions.ratios import percent
from landfall.operators.grouping import summarise, with_columns
from landfall.operators.joins import broadcast_if_small
from landfall.operators.profiling import profile_columns
from landfall.sources import Source
from landfall.sources.schemas import RAW_ARRIVALS_SCHEMA, make_schema
from landfall.star.arrivals import MAX_AGE
from landfall.star.dataset import Dataset
from landfall.star.entries import ENTRY_KEY, IS_ENTRY
from landfall.storage.scratch import resolve_output_path
from landfall.storage.tables import write_and_read_back

QUARANTINE_SCHEMA = StructType([*RAW_ARRIVALS_SCHEMA, *make_schema(reason="string")])

# Each predicate is true if the rule is violated, and null if a required field is missing.
RULES = {
    "arrival_month": """
        CASE WHEN year IS NOT NULL AND month IS NOT NULL
             THEN year(arrival_date) != year OR month(arrival_date) != month END""",
    "departure_order": "departure_date < arrival_date",
    "age_range": f"stated_age < 0 OR stated_age > {MAX_AGE}",
    "birth_year": "bigint(year) - birth_year - stated_age NOT IN (0, 1)",
    "mode_code": f"NOT {is_one_of('mode_code', TRAVEL_MODES)}",
    "visa_code": f"NOT {is_one_of('visa_code', VISA_CATEGORIES)}",
    "filing_date": """
        CASE WHEN dtadfile IS NOT NULL AND arrival_date IS NOT NULL
             THEN coalesce(filed_date < arrival_date, true) END""",
    "match_flag": "(matflag IS NULL) != (departure_date IS NULL)",
}

# One tuple per coded field: (raw column, lookup name, SQL expression for the code as a string).
_CODED_FIELDS = (
    ("i94addr", "state", "state_code"),
    ("i94port", "port", "port_code"),
    ("i94res", "country", "string(origin_code)"),
    ("i94cit", "country", "string(citizenship_code)"),
)

# Fields monitored for distribution drift between files, mapped to SQL expressions for their values as strings.
_DISTRIBUTION_FIELDS = {
    "i94res": "string(origin_code)",
    "i94port": "port_code",
    "i94addr": "state_code",
    "i94mode": "string(mode_code)",
    "i94visa": "string(visa_code)",
}


def quarantine_dropped_arrivals(
    spark: SparkSession, data: str | Source, output_dir: str | None = None
) -> DataFrame:
    """Count raw rows by file and cleaning outcome, and quarantine the dropped rows.

    They are written to ``quarantine`` in the output directory, with all raw columns and the first matching ``reason``.
    """
    dataset = Dataset(spark, data)
    lookups = dataset.lookups
    flagged = lookups.mark_listed(dataset.all_arrivals(), "state_code", "port_code")
    classified = flagged.selectExpr(
        "*",
        """CASE WHEN state_code IS NULL THEN 'null_state'
                WHEN origin_code IS NULL THEN 'null_origin'
                WHEN NOT state_code_listed THEN 'unknown_state'
                WHEN NOT port_code_listed THEN 'unknown_port' END AS reason""",
    )
    dropped = classified.where("reason IS NOT NULL").selectExpr(
        *QUARANTINE_SCHEMA.names
    )
    write_and_read_back(dropped, resolve_output_path(spark, output_dir, "quarantine"))

    outcome_expr = "coalesce(reason, if(origin_country IS NULL, 'kept_unknown_origin', 'kept')) AS outcome"
    counts = summarise(
        lookups.with_country(classified),
        ["file_month", outcome_expr],
        row_count="count(*)",
    )
    return with_columns(
        counts,
        percentage=percent(
            "row_count", "sum(row_count) OVER (PARTITION BY file_month)"
        ),
    )


def _count_code_usage(arrivals: DataFrame) -> DataFrame:
    """Count the non-null codes in each coded field, returning ``field, lookup, code, file_month, row_count``."""
    stack_args = ", ".join(
        f"{index}, {code_expr}" for index, (_, _, code_expr) in enumerate(_CODED_FIELDS)
    )
    unpivoted = arrivals.selectExpr(
        "file_month", f"stack({len(_CODED_FIELDS)}, {stack_args}) AS (place, code)"
    )
    return summarise(
        unpivoted.where("code IS NOT NULL"), unpivoted.columns, row_count="count(*)"
    ).selectExpr(
        f"{value_at_index('place', [field for field, _, _ in _CODED_FIELDS])} AS field",
        f"{value_at_index('place', [lookup for _, lookup, _ in _CODED_FIELDS])} AS lookup",
        "* EXCEPT (place)",
    )


def unknown_codes_report(spark: SparkSession, data: str | Source) -> DataFrame:
    """List codes in use that are missing from the lookups, suggesting a correction if only case or padding differs."""
    dataset = Dataset(spark, data)
    known_codes = broadcast_if_small(dataset.lookups.entries())
    usage = summarise(
        _count_code_usage(dataset.all_arrivals()),
        ["field", "lookup", "code"],
        row_count="sum(row_count)",
        files="count(*)",
        first_file="min(file_month)",
    )
    unknown_codes = with_columns(
        usage.join(known_codes, ["lookup", "code"], "left_anti"),
        tidied="upper(trim(code))",
    )
    suggestions = known_codes.selectExpr(
        "lookup", "code AS tidied", "code AS suggestion"
    )
    report = unknown_codes.join(suggestions, ["lookup", "tidied"], "left")
    return report.selectExpr(
        "field", "code", "row_count", "files", "first_file", "suggestion"
    )


def audit_code_lookups(spark: SparkSession, data: str | Source) -> DataFrame:
    """Report how often each lookup code is used, and whether its label is padded or shared with other codes.

    Padding splits one place into two in a report, and a shared label merges codes. ``uses`` shows the impact of
    either problem and which codes could be retired.
    """
    dataset = Dataset(spark, data)
    usage = summarise(
        _count_code_usage(dataset.all_arrivals()),
        ["lookup", "code"],
        uses="sum(row_count)",
    )
    entries = dataset.lookups.entries().join(usage, ["lookup", "code"], "left")
    return with_columns(
        entries,
        uses="coalesce(uses, 0)",
        padded="label != trim(label)",
        codes_with_label="count(*) OVER (PARTITION BY lookup, trim(label))",
    )


def validate_arrival_rules(
    spark: SparkSession, data: str | Source, output_dir: str | None = None
) -> DataFrame:
    """Count the checked rows and violations per file for each rule in ``RULES``.

    Each invalid row is written once to ``violations`` in the output directory, with its ``broken_rules``.
    """
    arrivals = Dataset(spark, data).all_arrivals()
    flagged = with_columns(
        arrivals, **{f"breaks_{rule}": predicate for rule, predicate in RULES.items()}
    )

    rule_name_exprs = ", ".join(f"if(breaks_{rule}, '{rule}', NULL)" for rule in RULES)
    labelled = flagged.selectExpr(
        *RAW_ARRIVALS_SCHEMA.names, f"concat_ws(' ', {rule_name_exprs}) AS broken"
    )
    # Use explode to drop valid rows: a filter would be pushed below the casts and re-parse the columns for every rule.
    violations = labelled.selectExpr(
        *RAW_ARRIVALS_SCHEMA.names,
        "explode(if(broken = '', NULL, array(split(broken, ' ')))) AS broken_rules",
    )
    write_and_read_back(
        violations.hint("rebalance"),
        resolve_output_path(spark, output_dir, "violations"),
    )

    count_exprs = ", ".join(
        f"named_struct('rule', '{rule}', 'checked', count(breaks_{rule}), 'violations', count_if(breaks_{rule}))"
        for rule in RULES
    )
    return summarise(
        flagged, ["file_month"], tallies=f"array({count_exprs})"
    ).selectExpr("file_month", "inline(tallies)")


def profile_arrival_columns(spark: SparkSession, data: str | Source) -> DataFrame:
    """Profile every raw column: missing and distinct values, frequency of the most common value, and value range."""
    return profile_columns(Dataset(spark, data).source.arrivals())


def repeated_arrivals_report(spark: SparkSession, data: str | Source) -> DataFrame:
    """Count each file's exact duplicates, unidentified records, refilings, re-entries and first entries.

    Rows are rolled up to records, entries and admissions; an entry or admission belongs to the file of its first
    record. Each category is then the difference of two counts, which avoids sorting rows per admission number.
    """
    arrivals = Dataset(spark, data).all_arrivals()
    records = summarise(
        arrivals,
        ["file_month", "cicid", f"{IS_ENTRY} AS identified"],
        copies="count(*)",
    )
    entries = summarise(
        arrivals.where(IS_ENTRY), ENTRY_KEY, file_month="min(file_month)"
    )
    admissions = summarise(
        entries, ["admnum"], file_month="min_by(file_month, arrival_date)"
    )

    file_counts = (
        summarise(
            records,
            ["file_month"],
            row_count="sum(copies)",
            records="count(*)",
            identified="count_if(identified)",
        )
        .join(
            summarise(entries, ["file_month"], entries="count(*)"), "file_month", "left"
        )
        .join(
            summarise(admissions, ["file_month"], admissions="count(*)"),
            "file_month",
            "left",
        )
        .fillna(0, ["entries", "admissions"])
    )
    return file_counts.selectExpr(
        "file_month",
        "row_count",
        "row_count - records AS exact_copies",
        "records - identified AS unidentified",
        "identified - entries AS refiled",
        "entries - admissions AS reentries",
        "admissions AS first_entries",
    )


def monthly_mix_drift(spark: SparkSession, data: str | Source) -> DataFrame:
    """Measure drift in the distribution of origins, ports, states, modes and visas between consecutive files.

    ``distance`` is the total variation distance: the share of rows that would have to change their value.
    """
    stack_args = ", ".join(
        f"{index}, {expr}" for index, expr in enumerate(_DISTRIBUTION_FIELDS.values())
    )
    arrivals = Dataset(spark, data).all_arrivals()
    unpivoted = arrivals.selectExpr(
        "file_month",
        f"stack({len(_DISTRIBUTION_FIELDS)}, {stack_args}) AS (field, value)",
    )
    counts = summarise(unpivoted, unpivoted.columns, n="count(*)")
    # Raw states can be high-cardinality free text, so per-file row counts use a subquery, not a window over all values.
    file_counts = summarise(
        counts, ["file_month"], size=f"sum(n) DIV {len(_DISTRIBUTION_FIELDS)}"
    )
    size_map = file_counts.selectExpr(
        "map_from_entries(sort_array(collect_list(struct(file_month, size))))"
    ).scalar()
    shares = counts.withColumn("sizes", size_map).selectExpr(
        *unpivoted.columns,
        "array_position(map_keys(sizes), file_month) AS file_number",
        "n / sizes[file_month] AS share",
    )
    # Emit each share twice: as the current value for its own file, and as the baseline for the next file.
    comparison_rows = shares.selectExpr(
        "field",
        "value",
        "stack(2, file_number, file_month, share, 0D, file_number + 1, NULL, 0D, share)"
        " AS (comparison, file_month, share, earlier_share)",
    )
    paired_shares = summarise(
        comparison_rows,
        ["field", "comparison", "value"],
        file_month="max(file_month)",
        share="sum(share)",
        earlier_share="sum(earlier_share)",
    )
    drift = summarise(
        paired_shares.where("comparison > 1"),
        ["field", "comparison"],
        file_month="max(file_month)",
        distance="least(1D, sum(abs(share - earlier_share)) / 2)",
        new_values="count_if(earlier_share = 0)",
        gone_values="count_if(share = 0)",
    )
    return drift.where("file_month IS NOT NULL").selectExpr(
        "file_month",
        f"{value_at_index('field', _DISTRIBUTION_FIELDS)} AS field",
        "distance",
        "new_values",
        "gone_values",
    )
