"""Daily arrival forecasts by state."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.parsing import date_literal
from landfall.models.evaluation import Evaluation, evaluate
from landfall.operators.calendar import fill_days
from landfall.operators.grouping import with_columns
from landfall.period import FILE_YEAR
from landfall.sources import Source
from landfall.star.arrivals import count_arrivals
from landfall.star.dataset import Dataset

# Use whole weeks so that weekly seasonality does not bias the level or the trend.
_RECENT_DAYS = 28

# Fraction of the latest four-week growth that is expected to continue.
_TREND_DAMPING = 0.5

# Cap daily counts at about this multiple of the state's 95th percentile to avoid fitting one-off spikes.
_SURGE_LIMIT = 1.5

# Pseudocount added to both observed and expected arrivals to shrink each factor towards 1.
_PRIOR_ARRIVALS = 300


def forecast_state_arrivals(
    spark: SparkSession, data: str | Source, year: int = FILE_YEAR
) -> DataFrame:
    """Forecast December from earlier months for each state in the lookup, including actuals and a flat baseline."""
    dataset = Dataset(spark, data)
    counts_df = count_arrivals(
        dataset.usable_arrivals(), "state_code", "arrival_date AS day"
    )
    daily_df = fill_days(
        counts_df, dataset.lookups.state_codes, date(year, 1, 1), date(year, 12, 31)
    )
    return forecast_days(daily_df, first_forecast_day=date(year, 12, 1)).predictions


def forecast_days(daily_df: DataFrame, first_forecast_day: date) -> Evaluation:
    """Forecast the gap-filled series ``state_code, day, arrivals`` from ``first_forecast_day``, using earlier days.

    The forecast is the state's mean multiplied by four factors. The weekday, seasonal and trend factors are pooled
    across states, since most states have too few arrivals to estimate them. The fourth captures the state's recent
    deviation from the pooled seasonality.
    """

    def lookback_filter(days: int) -> str:
        return f"day >= {date_literal(first_forecast_day - timedelta(days))}"

    def smoothed_ratio(observed: str, expected: str) -> str:
        return f"(({observed} + {_PRIOR_ARRIVALS}) / ({expected} + {_PRIOR_ARRIVALS}))"

    def sum_over_states(expr: str) -> str:
        return f"sum({expr}) OVER (PARTITION BY day)"

    by_state = "OVER (PARTITION BY state_code)"
    by_weekday = "OVER (PARTITION BY state_code, weekday(day))"
    masked_df = with_columns(
        daily_df, known=f"if({lookback_filter(0)}, NULL, arrivals)"
    )
    outlier_cap = f"1 + {_SURGE_LIMIT} * percentile(known, 0.95) {by_state}"
    history_df = with_columns(
        with_columns(
            masked_df, usual=f"if(known > {outlier_cap}, {outlier_cap}, known)"
        ),
        baseline=f"avg(known) {by_state}",
        level=f"avg(usual) {by_state}",
        recent=f"sum(if({lookback_filter(_RECENT_DAYS)}, usual, 0)) {by_state}",
        before=f"sum(if({lookback_filter(2 * _RECENT_DAYS)} AND NOT {lookback_filter(_RECENT_DAYS)}, usual, 0)) {by_state}",
        on_weekday=f"sum(usual) {by_weekday}",
        weekdays=f"count(usual) {by_weekday}",
    )
    factors_df = with_columns(
        history_df.where(lookback_filter(0)),
        weekday_factor=smoothed_ratio(
            sum_over_states("on_weekday"), sum_over_states("level * weekdays")
        ),
        season_factor=smoothed_ratio(
            sum_over_states("recent"), sum_over_states(f"level * {_RECENT_DAYS}")
        ),
        trend_factor=f"pow({smoothed_ratio(sum_over_states('recent'), sum_over_states('before'))}, {_TREND_DAMPING})",
    )
    state_factor = smoothed_ratio("recent", f"level * {_RECENT_DAYS} * season_factor")
    forecasts_df = factors_df.selectExpr(
        "state_code",
        "day",
        "arrivals AS actual",
        "baseline",
        f"level * weekday_factor * season_factor * trend_factor * {state_factor} AS forecast",
    )
    return evaluate(
        forecasts_df,
        "Sum of squared errors of the daily forecast",
        model="sum(pow(forecast - actual, 2))",
        baseline="sum(pow(baseline - actual, 2))",
    )
