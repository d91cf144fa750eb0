"""The airports dimension: domestic airports with parsed state, elevation and coordinates."""

from pyspark.sql import DataFrame

from landfall.functions.codes import is_one_of, literal
from landfall.functions.parsing import parse_double, first_token, last_token
from landfall.operators.grouping import summarise
from landfall.sources.schemas import make_schema

AIRPORTS_DIMENSION_SCHEMA = make_schema(
    ident="string",
    type="string",
    name="string",
    elevation_ft="double",
    country="string",
    state_code="string",
    city_code="string",
    municipality="string",
    x_coordinate="double",
    y_coordinate="double",
)

HOME_COUNTRY = "US"

# Site types that count as airports, ordered from smallest to largest.
AIRPORT_TYPES = ("small_airport", "medium_airport", "large_airport")
IS_LARGE = "type = 'large_airport'"

# The string expression that each numeric column is parsed from.
_NUMERIC_SOURCE_EXPRS = {
    "elevation": "elevation_ft",
    "longitude": first_token("coordinates", ","),
    "latitude": last_token("coordinates", ","),
}


def parsed_sites(raw_df: DataFrame) -> DataFrame:
    """Add parsed ``elevation``, ``longitude``, ``latitude``, ``state_code`` and ``city_code`` columns.

    Also adds ``well_formed_position``, which flags coordinates that consist of exactly two numbers.
    """
    parsed_df = raw_df.selectExpr(
        "*",
        *(
            f"{parse_double(source_expr)} AS {name}"
            for name, source_expr in _NUMERIC_SOURCE_EXPRS.items()
        ),
        f"nullif({last_token('iso_region', '-')}, '') AS state_code",
        "nullif(local_code, '') AS city_code",
    )
    has_coordinates = (
        "longitude IS NOT NULL AND latitude IS NOT NULL AND coordinates LIKE '%,%'"
    )
    return parsed_df.selectExpr(
        "*",
        f"{has_coordinates} AND coordinates NOT LIKE '%,%,%' AS well_formed_position",
    )


def get_domestic_airports(
    raw_df: DataFrame, home_country: str = HOME_COUNTRY
) -> DataFrame:
    """Filter the raw sites to airports in ``home_country`` and parse them."""
    return parsed_sites(
        raw_df.where(
            f"iso_country = {literal(home_country)} AND {is_one_of('type', AIRPORT_TYPES)}"
        )
    )


def airports_dimension(
    raw_df: DataFrame, strict: bool = False, home_country: str = HOME_COUNTRY
) -> DataFrame:
    """Return one row per domestic airport. Malformed numbers become null, or fail the job if ``strict`` is set."""

    def build_numeric_expr(parsed_col: str, source_col: str) -> str:
        if not strict:
            return parsed_col
        error_expr = f"raise_error(concat('Malformed {source_col} of airport ', ident, ': ', {source_col}))"
        return f"CASE WHEN {source_col} != '' THEN coalesce({parsed_col}, {error_expr}) END"

    return get_domestic_airports(raw_df, home_country).selectExpr(
        "nullif(ident, '') AS ident",
        "type",
        "nullif(name, '') AS name",
        f"{build_numeric_expr('elevation', 'elevation_ft')} AS elevation_ft",
        "iso_country AS country",
        "state_code",
        "city_code",
        "nullif(municipality, '') AS municipality",
        f"{build_numeric_expr('longitude', 'coordinates')} AS x_coordinate",
        f"{build_numeric_expr('latitude', 'coordinates')} AS y_coordinate",
    )


def count_large_airports_per_state(airports_df: DataFrame) -> DataFrame:
    """Return ``state_code, large_airports`` for each state with at least one large airport in the dimension."""
    return summarise(
        airports_df.where(IS_LARGE), ["state_code"], large_airports="count(*)"
    )
