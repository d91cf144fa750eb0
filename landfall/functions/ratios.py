"""Ratio expressions that return null instead of failing on division by zero."""


def ratio(numerator: str, denominator: str, scale: int = 1) -> str:
    return f"try_divide({scale}D * double({numerator}), double({denominator}))"


def percent(numerator: str, denominator: str) -> str:
    return ratio(numerator, denominator, scale=100)


def positive_or_null(number: str) -> str:
    """Replace non-positive values with null. Useful for denominators such as a population."""
    return f"CASE WHEN {number} > 0 THEN {number} END"
