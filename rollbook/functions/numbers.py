"""Strict numeric parsing of strings. A plain cast would also accept `6d`, `Infinity` and `0x1p3`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that upstream sources use for a missing value in a CSV field.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "None", "null")

_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer with no decimal point or exponent, or return null. Surrounding spaces are ignored."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal with an optional exponent as a double, or return null. Surrounding spaces are ignored."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def marker_to_null(text: Column) -> Column:
    """Replace values that exactly match one of `NULL_MARKERS` with null."""
    return F.when(~text.isin(*NULL_MARKERS), text)
