"""Parse numbers from string columns and round report metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_number,
    isnull,
    lit,
    nanvl,
    signum,
    substring_index,
    translate,
    trim,
    try_divide,
    when,
)

from barflow.functions.columns import ColumnOrName, as_column

# Stricter than Spark's casts, which also accept "1d", "0x1p3" and "Infinity".
_NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
_LONG_LIMIT = 2.0**63


def is_number(column: ColumnOrName) -> Column:
    """Check whether a string is a decimal, with optional sign, exponent and surrounding spaces."""
    return as_column(column).rlike(_NUMBER_PATTERN)


def is_missing(column: ColumnOrName) -> Column:
    """Check whether a string is null, blank or ``NaN``."""
    return isnull(column) | trim(column).isin("", "NaN")


def is_malformed(column: ColumnOrName) -> Column:
    """Check whether a string is neither missing nor a valid number."""
    return ~(is_missing(column) | is_number(column))


def numeric_string_or_null(column: ColumnOrName) -> Column:
    """Return the string if it is a valid number, otherwise null."""
    return when(is_number(column), as_column(column))


def to_double(numeric_string: Column) -> Column:
    """Cast the output of ``numeric_string_or_null`` to double, returning null on overflow."""
    value = numeric_string.try_cast("double")
    # Infinity times zero is NaN, so this nulls out overflows while parsing the string only once.
    return nan_to_null(value + value * 0)


def to_long(numeric_string: Column) -> Column:
    """Truncate the output of ``numeric_string_or_null`` to a long, returning null on overflow.

    Values without an exponent skip the intermediate cast to double, so they lose no precision.
    """
    has_exponent = numeric_string.contains("e") | numeric_string.contains("E")
    integer_part = when(
        ~has_exponent, substring_index(numeric_string, ".", 1).try_cast("long")
    )
    value = numeric_string.try_cast("double")
    return coalesce(
        integer_part, when(F.abs(value) < _LONG_LIMIT, value.try_cast("long"))
    )


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null. NaN marks a missing value, but Spark orders it above every number."""
    return nanvl(value, lit(None))


def sign(value: Column) -> Column:
    """Return the sign as an integer: -1, 0 or 1."""
    return signum(value).cast("int")


def round_metric(value: Column) -> Column:
    """Round to four decimal places, half to even on the double's exact value, as Python does.

    Spark's ``round`` and ``bround`` use the shortest decimal representation and differ on
    near-ties. ``format_number`` matches Python except at 0.00005, which is just above the tie.
    """
    formatted = translate(format_number(value, 4), ",", "")
    return when(F.abs(value) == 0.00005, value * 2).otherwise(formatted.cast("double"))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a rounded percentage of ``total``, or 0 if ``total`` is 0."""
    return round_metric(coalesce(try_divide(part, total) * 100, lit(0.0)))
