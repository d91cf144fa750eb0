"""Declared schemas of the raw inputs. Nothing is inferred, so no input is scanned just to learn its types."""

from pyspark.sql import types

_TYPES = {
    "boolean": types.BooleanType(),
    "int": types.IntegerType(),
    "bigint": types.LongType(),
    "double": types.DoubleType(),
    "string": types.StringType(),
    "date": types.DateType(),
}


def declare(**columns: str) -> types.StructType:
    """A schema of nullable columns from SQL type names. Unlike a DDL string, it needs no running session."""
    return types.StructType(
        [
            types.StructField(name, _TYPES[sql_type])
            for name, sql_type in columns.items()
        ]
    )


MONTHLY_FILE = declare(
    cicid="double",
    i94yr="double",
    i94mon="double",
    i94cit="double",
    i94res="double",
    i94port="string",
    arrdate="double",
    i94mode="double",
    i94addr="string",
    depdate="double",
    i94bir="double",
    i94visa="double",
    rec_count="double",
    dtadfile="string",
    visapost="string",
    occup="string",
    entdepa="string",
    entdepd="string",
    entdepu="string",
    matflag="string",
    biryear="double",
    dtaddto="string",
    gender="string",
    insnum="string",
    airline="string",
    admnum="bigint",
    fltno="string",
    visatype="string",
)

RAW_ARRIVALS = types.StructType([*MONTHLY_FILE, *declare(file_month="int")])

RAW_DEMOGRAPHICS = declare(
    city="string",
    state="string",
    median_age="double",
    male_population="bigint",
    female_population="bigint",
    total_population="bigint",
    number_of_veterans="bigint",
    foreign_born="bigint",
    state_code="string",
    race="string",
    race_count="bigint",
)

# The header of each column in the delivered demographics file.
DEMOGRAPHICS_HEADERS = {
    "city": "City",
    "state": "State",
    "median_age": "Median Age",
    "male_population": "Male Population",
    "female_population": "Female Population",
    "total_population": "Total Population",
    "number_of_veterans": "Number of Veterans",
    "foreign_born": "Foreign-born",
    "state_code": "State Code",
    "race": "Race",
    "race_count": "Count",
}

RAW_AIRPORTS = declare(
    ident="string",
    type="string",
    name="string",
    elevation_ft="string",
    iso_country="string",
    iso_region="string",
    municipality="string",
    local_code="string",
    coordinates="string",
)

STATE_CODES = declare(state_name="string", state_code="string")
PORT_CODES = declare(port_code="string", city="string")
COUNTRY_CODES = declare(country_code="string", country="string")
