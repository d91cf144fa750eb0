"""Port-of-entry reports: traffic, flights, catchment areas and daily anomalies."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.codes import AIR_MODE_CODE, literal
from landfall.functions.parsing import date_literal
from landfall.functions.ratios import positive_or_null, percent
from landfall.operators.calendar import fill_days
from landfall.operators.grouping import summarise, with_columns, with_grand_totals
from landfall.operators.joins import broadcast_if_small
from landfall.operators.partitioning import repartition_by_hash
from landfall.operators.quantiles import describe_histogram
from landfall.operators.ranking import top_n, top_n_per_group
from landfall.period import FILE_YEAR
from landfall.sources import Source
from landfall.star.arrivals import count_arrivals
from landfall.star.dataset import Dataset
from landfall.star.demographics import cities


def top_entry_cities(
    spark: SparkSession, data: str | Source, count: int = 10
) -> DataFrame:
    """Find the top entry cities by arrivals. Port codes with the same trimmed label count as one city."""
    dataset = Dataset(spark, data)
    ports = dataset.lookups.with_city(
        count_arrivals(dataset.usable_arrivals(), "port_code")
    )
    by_city = summarise(
        ports, ["trim(city) AS city"], arrivals="sum(arrivals)", ports="count(*)"
    )
    shares = with_grand_totals(by_city, total="sum(arrivals)").selectExpr(
        *by_city.columns, f"{percent('arrivals', 'total')} AS percentage"
    )
    return top_n(shares, ["-arrivals", "city"], count)


def busiest_flights(
    spark: SparkSession, data: str | Source, count: int = 3
) -> DataFrame:
    """Find each port's top flights by arrivals, ignoring case, padding and leading zeros in flight numbers."""
    air_arrivals = (
        Dataset(spark, data).usable_arrivals().where(f"mode_code = {AIR_MODE_CODE}")
    )
    normalised = with_columns(
        air_arrivals,
        airline="upper(trim(airline))",
        flight_number="trim(LEADING '0' FROM upper(trim(fltno)))",
    )
    flight_keys = ["port_code", "airline", "flight_number"]
    flights = summarise(
        count_arrivals(
            normalised.where("airline != '' AND flight_number != ''"),
            *flight_keys,
            "arrival_date",
        ),
        flight_keys,
        arrivals="sum(arrivals)",
        active_days="count(arrival_date)",
        peak_day_arrivals="max(if(arrival_date IS NULL, 0, arrivals))",
    )
    top_flights = top_n_per_group(
        flights, ["port_code"], "arrivals DESC, airline, flight_number", count
    )
    return top_flights.selectExpr(
        "port_code", "position", "* EXCEPT (port_code, position)"
    )


def port_catchment(spark: SparkSession, data: str | Source) -> DataFrame:
    """Measure how concentrated each port's arrivals are across destination states.

    ``concentration`` is the sum of the states' squared shares (Herfindahl index). ``states_for_80`` is the minimum
    number of states that account for 80 percent of the port's arrivals.
    """
    counts = count_arrivals(
        Dataset(spark, data).usable_arrivals(), "port_code", "state_code"
    )
    running_totals = counts.selectExpr(
        "*",
        "sum(arrivals) OVER (PARTITION BY port_code) AS total",
        "sum(arrivals) OVER (PARTITION BY port_code ORDER BY arrivals DESC, state_code) - arrivals AS ahead",
    )
    return summarise(
        running_totals,
        ["port_code"],
        arrivals="sum(arrivals)",
        states="count(*)",
        top_state_code="min_by(state_code, ahead)",
        top_state_pct=percent("max(arrivals)", "sum(arrivals)"),
        concentration="sum(pow(arrivals, 2)) / pow(sum(arrivals), 2)",
        states_for_80="int(count_if(5 * ahead < 4 * total))",
    )


def entry_city_demographics(spark: SparkSession, data: str | Source) -> DataFrame:
    """Join each port's arrival count to the most populous city with the same name, ignoring case and padding."""
    dataset = Dataset(spark, data)
    name_expr = "upper(trim(city)) AS name"
    ports = dataset.lookups.ports.selectExpr("port_code", name_expr)
    candidates = (
        dataset.source.demographics()
        .selectExpr("*", name_expr)
        .join(broadcast_if_small(ports), "name", "left_semi")
    )
    matches = summarise(
        cities(candidates),
        [name_expr],
        candidates="count(*)",
        best="min(struct(population IS NULL, ~population, state_code, city, population, foreign_born))",
    )
    traffic = count_arrivals(dataset.usable_arrivals(), "port_code")
    return (
        ports.join(traffic, "port_code", "left")
        .join(matches, "name", "left")
        .selectExpr(
            "port_code",
            "coalesce(arrivals, 0) AS arrivals",
            "coalesce(candidates, 0) AS candidates",
            "best.city AS city",
            "best.state_code AS state_code",
            "best.population AS population",
            f"{percent('best.foreign_born', positive_or_null('best.population'))} AS foreign_born_pct",
        )
    )


def port_filing_delays(spark: SparkSession, data: str | Source) -> DataFrame:
    """Summarise each port's arrival-to-filing delay, i.e. how long late records keep raising its daily counts."""
    arrivals = with_columns(
        Dataset(spark, data).usable_arrivals(),
        delay="datediff(filed_date, arrival_date)",
    )
    histogram = count_arrivals(
        arrivals, "port_code", "if(delay >= 0, delay, NULL) AS delay"
    )
    return describe_histogram(
        histogram, ["port_code"], "delay", "arrivals", percentiles=(50, 90, 99)
    ).selectExpr(
        "port_code",
        "row_count AS arrivals",
        "value_count AS with_delay",
        *(
            f"{statistic} AS {statistic}_days"
            for statistic in ("mean", "p50", "p90", "p99")
        ),
    )


def port_daily_anomalies(
    spark: SparkSession,
    data: str | Source,
    year: int = FILE_YEAR,
    baseline_days: int = 28,
    threshold: float = 3.0,
) -> DataFrame:
    """Find the days on which a port's traffic was more than ``threshold`` standard deviations from its trailing mean.

    The standard deviation is floored at 1 so that an occasional arrival at a low-traffic port is not flagged.
    """
    dataset = Dataset(spark, data)
    first_day = date(year, 1, 1)
    counts = count_arrivals(
        dataset.usable_arrivals(), "port_code", "arrival_date AS day"
    )
    daily_counts = fill_days(
        counts, dataset.lookups.port_codes, first_day, date(year, 12, 31)
    )
    window = f"OVER (PARTITION BY port_code ORDER BY day ROWS BETWEEN {baseline_days:d} PRECEDING AND 1 PRECEDING)"
    rolling_stats = with_columns(
        repartition_by_hash(daily_counts, "port_code"),
        baseline=f"avg(arrivals) {window}",
        spread=f"greatest(1D, stddev_pop(arrivals) {window})",
    )
    with_baseline = rolling_stats.where(
        f"day >= {date_literal(first_day + timedelta(baseline_days))}"
    )
    scored = with_columns(with_baseline, score="(arrivals - baseline) / spread")
    # The tolerance excludes scores that equal the threshold to within floating-point error.
    return scored.where(f"abs(score) >= {literal(threshold + 5e-10)}")
