"""Small fixed code lists of the source data, and decoding by them."""

import re
from collections.abc import Iterable, Mapping

# Labels of the travel mode and visa category codes on an arrival record.
TRAVEL_MODES = {1: "Air", 2: "Sea", 3: "Land", 9: "Not reported"}
VISA_CATEGORIES = {1: "Business", 2: "Pleasure", 3: "Student"}
AIR_MODE_CODE = 1

# The code that stands for every destination outside the list of states.
OTHER_STATE = "99"

# Short names for the long race names of the demographics file, and the races that get a column.
SHORT_RACE_NAMES = {
    "American Indian and Alaska Native": "Native",
    "Black or African-American": "Afroamerican",
    "Hispanic or Latino": "Latino",
}
RACES = ("Afroamerican", "Asian", "Latino", "Native", "White")


def literal(value: int | float | str) -> str:
    """A number or text as a SQL literal."""
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return f"double('{value}')"
    # An unescaped brace could be taken for the start of a ${variable}.
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"


def is_one_of(column: str, values: Iterable[int | str]) -> str:
    """True if the column holds one of the values; false for an empty list."""
    listed = ", ".join(literal(value) for value in values)
    return f"({column} IN ({listed}))" if listed else "false"


def decode(
    column: str, labels: Mapping[int | str, int | str], otherwise: str = "NULL"
) -> str:
    """The label of a code, or the expression ``otherwise`` for codes that have none."""
    cases = " ".join(
        f"WHEN {literal(code)} THEN {literal(label)}" for code, label in labels.items()
    )
    return f"CASE {column} {cases} ELSE {otherwise} END" if cases else otherwise


def value_at_index(place: str, values: Iterable[int | str]) -> str:
    """The value at a place, counted from 0: a small number can then stand in for a name during an aggregation."""
    return decode(place, dict(enumerate(values)))


def age_band(age: str) -> str:
    """The first year of an age's ten-year band; everyone from 90 up shares one band."""
    return f"CASE WHEN {age} >= 90 THEN 90 ELSE {age} - {age} % 10 END"
