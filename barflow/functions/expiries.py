"""Futures expiry dates. Contracts expire on the Wednesday nearest the 15th of even months."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_add,
    dayofmonth,
    month,
    next_day,
    trunc,
    weekday,
    when,
)

from barflow.functions.columns import ColumnOrName, as_column

# The Wednesday nearest the 15th is the only Wednesday from the 12th through the 18th.
_FIRST_DAY, _LAST_DAY = 12, 18
_WEDNESDAY = 2


def is_expiry(date: ColumnOrName) -> Column:
    """Check whether the date is a contract expiry date."""
    return (
        (month(date) % 2 == 0)
        & (weekday(date) == _WEDNESDAY)
        & dayofmonth(date).between(_FIRST_DAY, _LAST_DAY)
    )


def latest_expiry_date(date: ColumnOrName) -> Column:
    """Return the most recent expiry date on or before ``date``."""
    even_month = add_months(trunc(date, "month"), -(month(date) % 2))
    candidate = _expiry_date_for_month(even_month)
    previous_expiry = _expiry_date_for_month(add_months(even_month, -2))
    return when(candidate <= as_column(date), candidate).otherwise(previous_expiry)


def _expiry_date_for_month(month_start: Column) -> Column:
    day_before_range = date_add(month_start, _FIRST_DAY - 2)
    return next_day(day_before_range, "Wednesday")
