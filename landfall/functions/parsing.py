"""Parse numbers and dates from loosely typed source columns. Unparseable values become null."""

from datetime import date

# Numeric dates are days since this epoch; values above the limit are placeholders, not dates.
EPOCH_DATE = date(1960, 1, 1)
MAX_EPOCH_DAYS = 50_000

_MAGNITUDE_LIMITS = {"int": 2**31, "bigint": 2**63}
_DATE_FIELD_PATTERNS = {
    "yyyy": "(19|20)[0-9][0-9]",
    "MM": "[0-9][0-9]",
    "dd": "[0-9][0-9]",
}
_DECIMAL_PATTERN = r"\A *+[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)? *+\z"


def date_literal(day: date) -> str:
    return f"DATE'{day.isoformat()}'"


def finite_or_null(number: str) -> str:
    """Replace NaN and infinite doubles with null."""
    return f"CASE WHEN abs({number}) < double('inf') THEN {number} END"


def truncate_to_integer(number: str, sql_type: str = "int") -> str:
    """Truncate a double toward zero to ``int`` or ``bigint``. NaN and out-of-range values become null."""
    return f"CASE WHEN abs({number}) < {_MAGNITUDE_LIMITS[sql_type]}D THEN CAST({number} AS {sql_type}) END"


def parse_numeric_date(days: str) -> str:
    """Convert days since ``EPOCH_DATE`` (a double) to a date, truncating fractions toward zero."""
    return (
        f"CASE WHEN {days} > -1D AND {days} < {MAX_EPOCH_DAYS + 1}D "
        f"THEN date_add({date_literal(EPOCH_DATE)}, CAST({days} AS int)) END"
    )


def parse_compact_date(text: str, date_format: str) -> str:
    """Parse an eight-digit date in a format such as ``yyyyMMdd``, accepting only valid dates from 1900 to 2099."""
    pattern = date_format
    for field, field_pattern in _DATE_FIELD_PATTERNS.items():
        pattern = pattern.replace(field, field_pattern)
    fields = ", ".join(
        f"substr({text}, {date_format.index(field) + 1}, {len(field)})"
        for field in _DATE_FIELD_PATTERNS
    )
    return rf"CASE WHEN {text} RLIKE r'\A{pattern}\z' THEN try_cast(concat_ws('-', {fields}) AS date) END"


def parse_double(text: str) -> str:
    """Parse a decimal string as a finite double. A plain cast would also accept '12f', 'NaN' or '0x1p3'."""
    return f"CASE WHEN {text} RLIKE r'{_DECIMAL_PATTERN}' THEN {finite_or_null(f'try_cast({text} AS double)')} END"


def first_token(text: str, separator: str) -> str:
    """Return the text before the first separator, or the whole string if there is none."""
    return f"substring_index({text}, '{separator}', 1)"


def last_token(text: str, separator: str) -> str:
    """Return the text after the last separator, or the whole string if there is none."""
    return f"substring_index({text}, '{separator}', -1)"
