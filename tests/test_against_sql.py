"""Compare every job that can be expressed in SQL with its reference query on realistic, edge-case and empty tables."""

import pytest

from landfall.catalog import batch_jobs
from landfall.plain_sql import load_sql, find_sql_files
from tests.comparing import assert_tables_equal, run_sql

STATEMENTS = {name: name for name in batch_jobs() if name in find_sql_files()} | {
    "build_airports_dimension": "airports_dimension",
    "build_demographics_dimension": "demographics_dimension",
    "build_arrival_details": "arrival_details",
    "build_fact_table": "fact_table",
    "build_airport_history": "airport_history",
    "preview_fact_table": "fact_preview",
    "refresh_fact_monthly": "fact_table",
    "refresh_daily_dashboard": "year_end_dashboard",
    "upsert_refiled_arrivals": "current_entries",
    "quarantine_dropped_arrivals": "cleaning_outcomes",
    "unknown_codes_report": "unknown_codes",
    "validate_arrival_rules": "rule_violations",
    "profile_arrival_columns": "arrival_column_profile",
    "repeated_arrivals_report": "repeated_arrivals",
    "audit_code_lookups": "lookup_usage",
    "audit_state_profiles": "profile_population_errors",
    "audit_city_demographics": "city_contradictions",
    "audit_airport_records": "airport_problems",
    "audit_state_coverage": "state_coverage",
    "approx_stay_quantiles": "stay_quantiles",
    "approx_frequent_routes": "frequent_routes",
}

# Jobs that take a warehouse directory. Order matters: each job leaves the warehouse in a valid state for the next.
WAREHOUSE_STATEMENTS = {
    "build_fact_before_month": "fact_before_february",
    "build_fact_from_stored_dimensions": "fact_table",
    "check_fact_nulls": "fact_null_patterns",
    "check_fact_integrity": "fact_integrity",
    "check_fact_zero_totals": "fact_state_totals",
    "reconcile_fact_with_arrivals": "fact_reconciliation",
}


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "empty_tables"])
@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(spark, request, job, tables):
    data_dir = request.getfixturevalue(tables)
    assert_tables_equal(
        batch_jobs()[job](spark, data_dir), run_sql(data_dir, load_sql(STATEMENTS[job]))
    )


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "empty_tables"])
def test_warehouse_jobs_match_reference_sql(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    batch_jobs()["build_all_dimensions"](spark, data_dir, str(tmp_path))
    for job, query_name in WAREHOUSE_STATEMENTS.items():
        assert_tables_equal(
            batch_jobs()[job](spark, str(tmp_path)),
            run_sql(data_dir, load_sql(query_name)),
        )


def test_every_sql_file_is_covered():
    covered_sql = "".join(
        load_sql(name) for name in (STATEMENTS | WAREHOUSE_STATEMENTS).values()
    )
    assert [
        name
        for name, path in find_sql_files().items()
        if path.read_text() not in covered_sql
    ] == []


@pytest.mark.parametrize(
    "job", ["build_fact_table", "quarantine_dropped_arrivals", "top_entry_cities"]
)
def test_lookups_too_large_to_broadcast_give_the_same_result(
    spark, awkward_tables, settings, monkeypatch, job
):
    monkeypatch.setattr("landfall.sources.lookups.INLINE_LIMIT_BYTES", 0)
    monkeypatch.setattr("landfall.operators.joins.BROADCAST_LIMIT_BYTES", 0)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_tables_equal(
        batch_jobs()[job](spark, awkward_tables),
        run_sql(awkward_tables, load_sql(STATEMENTS[job])),
    )
