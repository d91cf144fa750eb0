"""Reports on length of stay and the number of visitors in the country."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.codes import VISA_CATEGORIES, is_one_of
from landfall.functions.parsing import date_literal
from landfall.functions.ratios import percent
from landfall.operators.calendar import fill_days
from landfall.operators.grouping import summarise, with_columns
from landfall.operators.quantiles import describe_histogram
from landfall.period import FILE_YEAR, REPORTING_DAY
from landfall.sources import Source
from landfall.star.arrivals import count_arrivals
from landfall.star.dataset import Dataset


def stay_length_stats(spark: SparkSession, data: str | Source) -> DataFrame:
    """Summarise completed stays per origin country and visa category, with exact percentiles."""
    keys = ["origin_country", "visa_code"]
    histogram = count_arrivals(
        Dataset(spark, data).arrivals_with_origin(), *keys, "stay_days"
    )
    return describe_histogram(
        histogram, keys, "stay_days", "arrivals", percentiles=(50, 90)
    ).selectExpr(
        *keys,
        "row_count AS arrivals",
        "value_count AS completed",
        "mean AS mean_days",
        "p50 AS median_days",
        "p90 AS p90_days",
        "maximum AS max_days",
    )


def overstay_rates(
    spark: SparkSession, data: str | Source, reporting_day: date = REPORTING_DAY
) -> DataFrame:
    """Among visitors due to leave before the reporting day, count those who left late or have no departure by then."""
    cutoff = date_literal(reporting_day)
    arrivals = with_columns(
        Dataset(spark, data).arrivals_with_origin(), is_due=f"allowed_until < {cutoff}"
    )
    outcomes = with_columns(
        arrivals,
        days_late=f"if(is_due AND departure_date <= {cutoff}, datediff(departure_date, allowed_until), NULL)",
    )
    # Use conditional aggregation: filtering out rows that are not due would parse the date two more times.
    counts = summarise(
        outcomes,
        ["origin_country", "visatype"],
        due="count_if(is_due)",
        left_in_time="count_if(days_late <= 0)",
        left_late="count_if(days_late > 0)",
        mean_days_late="avg(days_late) FILTER (WHERE days_late > 0)",
    )
    return counts.where("due > 0").selectExpr(
        "* EXCEPT (mean_days_late)",
        "due - left_in_time - left_late AS no_departure",
        f"{percent('due - left_in_time', 'due')} AS overstay_pct",
        "mean_days_late",
    )


def daily_visitors_present(
    spark: SparkSession, data: str | Source, year: int = FILE_YEAR
) -> DataFrame:
    """Count arrivals, departures and overnight visitors for every state in the lookup and every day of the year.

    Visitors with no recorded departure accumulate in ``unmatched`` instead of ``present``. Rather than being
    exploded into days, each stay becomes an arrival and a departure event, and presence is their running sum.
    """
    dataset = Dataset(spark, data)
    prev_year_end = date(year, 1, 1) - timedelta(1)
    stays = dataset.usable_arrivals().where(
        "arrival_date IS NOT NULL AND (departure_date < arrival_date) IS NOT TRUE"
    )
    events = stays.selectExpr(
        "state_code",
        "departure_date IS NULL AS open_ended",
        "stack(2, arrival_date, true, departure_date, false) AS (date, inbound)",
    )
    # Assign all earlier events to the last day of the previous year to form the opening balance.
    counts = summarise(
        events.where("date IS NOT NULL"),
        ["state_code", f"greatest(date, {date_literal(prev_year_end)}) AS day"],
        arrived="count_if(inbound)",
        departed="count_if(NOT inbound)",
        open_ended="count_if(open_ended)",
    )
    running_window = "OVER (PARTITION BY state_code ORDER BY day)"
    balances = fill_days(
        counts, dataset.lookups.state_codes, prev_year_end, date(year, 12, 31)
    ).selectExpr(
        "* EXCEPT (open_ended)",
        f"sum(arrived - open_ended - departed) {running_window} AS present",
        f"sum(open_ended) {running_window} AS unmatched",
    )
    return balances.where(f"day > {date_literal(prev_year_end)}")


def departure_curves(
    spark: SparkSession, data: str | Source, reporting_day: date = REPORTING_DAY
) -> DataFrame:
    """Estimate per visa category the share of visitors still present after each length of stay (Kaplan-Meier).

    Stays with no recorded departure by the reporting day are right-censored on that day.
    """
    cutoff = date_literal(reporting_day)
    stays = (
        Dataset(spark, data)
        .usable_arrivals()
        .where(
            f"{is_one_of('visa_code', VISA_CATEGORIES)} AND arrival_date <= least(departure_date, {cutoff})"
        )
    )
    durations = summarise(
        stays,
        [
            "visa_code",
            f"datediff(least(departure_date, {cutoff}), arrival_date) AS days",
        ],
        stays="count(*)",
        departed=f"count_if(departure_date <= {cutoff})",
    )
    risk_table = durations.selectExpr(
        "visa_code",
        "days",
        "sum(stays) OVER (PARTITION BY visa_code ORDER BY days DESC) AS at_risk",
        "departed",
    ).where("departed > 0")
    window = Window.partitionBy("visa_code").orderBy("days")
    return risk_table.withColumn(
        "still_present",
        F.product(F.expr("(at_risk - departed) / at_risk")).over(window),
    )
