"""Data quality checks for the fact table. Each returns its evaluated rows and a pass/fail status; none aborts a run.

If ``report_dir`` is given, a check writes those rows there under its name. Only the first failing rows are logged.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from landfall.operators.grouping import summarise
from landfall.operators.joins import join_null_safe
from landfall.star.airports import count_large_airports_per_state
from landfall.star.arrivals import count_arrivals
from landfall.storage.scratch import observe_metrics, resolve_output_path
from landfall.storage.tables import write_and_read_back

log = logging.getLogger(__name__)

IDENTIFYING_COLUMNS = ("year", "month", "origin_country", "state_code", "state")
_MONTH_AND_STATE = ["year", "month", "state_code"]
_LOGGED_EXAMPLES = 20


@dataclass(frozen=True)
class CheckResult:
    """Result of a check: the evaluated ``rows``, the ``failing`` subset and the violation count (``faults``)."""

    name: str
    rows: DataFrame
    failing: DataFrame
    faults: int

    @property
    def passed(self) -> bool:
        return self.faults == 0


def _evaluate_check(
    name: str,
    report_dir: str | None,
    df: DataFrame,
    failure_predicate: str,
    unit: str,
    weight: str = "1",
) -> CheckResult:
    path = resolve_output_path(df.sparkSession, report_dir, name)
    df, metrics = observe_metrics(
        df, faults=f"coalesce(sum(if({failure_predicate}, {weight}, 0)), 0)"
    )
    df = write_and_read_back(df, path)
    result = CheckResult(name, df, df.where(failure_predicate), metrics.get["faults"])
    if result.passed:
        log.info("%s: PASS", name)
    else:
        examples = "".join(
            f"\n  {row.asDict()}" for row in result.failing.take(_LOGGED_EXAMPLES)
        )
        log.warning(
            "%s: FAIL, %d %s, all listed in %s, such as:%s",
            name,
            result.faults,
            unit,
            path,
            examples,
        )
    return result


def null_patterns(fact: DataFrame, report_dir: str | None = None) -> CheckResult:
    """Count fact rows per combination of nulls in the identifying columns. Any null fails the check."""
    flags = {f"{name}_is_null": f"{name} IS NULL" for name in IDENTIFYING_COLUMNS}
    patterns = summarise(
        fact,
        [f"{predicate} AS {flag}" for flag, predicate in flags.items()],
        fact_rows="count(*)",
    )
    return _evaluate_check(
        "check_fact_nulls",
        report_dir,
        patterns,
        " OR ".join(flags),
        "fact rows with nulls",
        "fact_rows",
    )


def integrity(
    arrivals: DataFrame, fact: DataFrame, report_dir: str | None = None
) -> CheckResult:
    """Flag months and states where the fact table has fewer arrivals than the dimension.

    This check is lenient: only groups present on both sides are compared, and the fact total includes the join
    fan-out per airport. See ``reconciliation`` for the strict check.
    """
    expected = summarise(
        arrivals, [*_MONTH_AND_STATE, "state"], number_immigrants="count(*)"
    )
    actual = summarise(fact, _MONTH_AND_STATE, sum_immigrants="sum(number_immigrants)")
    comparison = expected.join(actual, _MONTH_AND_STATE).selectExpr(
        "*", "number_immigrants > sum_immigrants AS lost"
    )
    return _evaluate_check(
        "check_fact_integrity",
        report_dir,
        comparison,
        "lost",
        "groups with lost arrivals",
    )


def zero_totals(fact: DataFrame, report_dir: str | None = None) -> CheckResult:
    """Flag states whose arrivals in the fact table sum to zero."""
    totals = summarise(
        fact, ["state_code", "state"], sum_immigrants="sum(number_immigrants)"
    )
    totals = totals.selectExpr("*", "sum_immigrants = 0 AS is_zero")
    return _evaluate_check(
        "check_fact_zero_totals",
        report_dir,
        totals,
        "is_zero",
        "states without arrivals",
    )


def reconciliation(
    arrivals: DataFrame,
    demographics: DataFrame,
    airports: DataFrame,
    fact: DataFrame,
    report_dir: str | None = None,
) -> CheckResult:
    """Reconcile fact totals with arrival counts for every month and state. Any missing arrival fails the check.

    A group is either dropped (no profile or no large airport), inflated (several of either) or counted exactly once.
    """
    fact_totals = summarise(fact, _MONTH_AND_STATE, fact_sum="sum(number_immigrants)")
    comparison = (
        join_null_safe(
            count_arrivals(arrivals, *_MONTH_AND_STATE),
            fact_totals,
            _MONTH_AND_STATE,
            "left",
        )
        .join(
            summarise(demographics, ["state_code"], profiles="count(*)"),
            "state_code",
            "left",
        )
        .join(count_large_airports_per_state(airports), "state_code", "left")
        .selectExpr(
            *_MONTH_AND_STATE,
            "arrivals",
            *(
                f"coalesce({name}, 0) AS {name}"
                for name in ("profiles", "large_airports", "fact_sum")
            ),
        )
    )
    status_expr = """
        CASE WHEN profiles = 0 THEN 'no_profile'
             WHEN large_airports = 0 THEN 'no_airport'
             WHEN fact_sum > arrivals THEN 'inflated'
             ELSE 'exact' END AS status"""
    return _evaluate_check(
        "reconcile_fact_with_arrivals",
        report_dir,
        comparison.selectExpr("*", status_expr),
        "fact_sum < arrivals",
        "arrivals missing from the fact",
        weight="arrivals - fact_sum",
    )
