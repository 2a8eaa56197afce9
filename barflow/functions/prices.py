"""Row-level bar checks. Convert NaN to null first; null comparisons do not count as violations."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

from barflow.functions.columns import ColumnOrName


def high_below_low() -> Column:
    """Check whether the high is below the low."""
    return expr("high < low")


def high_below_body() -> Column:
    """Check whether the high is below the open or the close."""
    return expr("high < greatest(open, close)")


def low_above_body() -> Column:
    """Check whether the low is above the open or the close."""
    return expr("low > least(open, close)")


def non_positive_price() -> Column:
    """Check whether any OHLC price is zero or negative."""
    return expr("least(open, high, low, close) <= 0")


def is_valid_ohlc() -> Column:
    """Check whether all OHLC prices are non-null, positive and consistent. Never returns null."""
    return expr(
        "(low > 0 AND open BETWEEN low AND high AND close BETWEEN low AND high) IS TRUE"
    )


def typical_price() -> Column:
    """Return the mean of high, low and close, the assumed trade price for a bar's volume."""
    return expr("(high + low + close) / 3")


def traded_volume() -> Column:
    """Return ``real_volume`` for use as a weight, treating null and negative values as 0."""
    return expr("greatest(real_volume, 0)")


def is_zero_or_null(volume: ColumnOrName) -> Column:
    """Check whether the reported volume is zero or null."""
    return coalesce(volume, lit(0)) == 0
