"""Timestamp conversions and arithmetic for a bar's ``time`` column.

The *market clock* treats the stored epoch seconds as wall-clock time and is used by every analysis.
The *audit clock* treats them as UTC and converts to the market time zone, to check that assumption.
It repeats an hour when daylight saving time ends, so it is never used as a key or for ordering.

Dates and times of day are derived with integer arithmetic, independent of the session time zone.
Spark's timestamp casts, ``date_format``, ``date_trunc`` and ``timestampdiff`` all depend on it.
"""

import calendar
from datetime import UTC, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    coalesce,
    concat,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    raise_error,
    timestamp_add,
    timestamp_seconds,
    try_element_at,
    try_subtract,
    unix_seconds,
    when,
)

from barflow.functions.columns import ColumnOrName, as_column
from barflow.market import (
    DAY,
    HOUR,
    MARKET_ZONE,
    MINUTE,
    TIMEFRAME_MINUTES,
    TradingWindow,
)

MICROS_PER_SECOND = 1_000_000

# Values outside this range, such as milliseconds mistaken for seconds, convert to null timestamps.
_MIN_EPOCH_SECONDS = calendar.timegm((1600, 1, 1, 0, 0, 0))
_MAX_EPOCH_SECONDS = calendar.timegm((9999, 1, 1, 0, 0, 0))


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def is_valid_epoch(time: ColumnOrName) -> Column:
    """Check whether epoch seconds are within the supported timestamp range."""
    return as_column(time).between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)


def _valid_epoch_or_null(time: ColumnOrName) -> Column:
    return when(is_valid_epoch(time), as_column(time))


def market_clock(time: ColumnOrName) -> Column:
    """Convert epoch seconds to a wall-clock timestamp without applying a time zone offset."""
    return timestamp_add("SECOND", _valid_epoch_or_null(time), _epoch())


def utc_to_market_seconds(time: ColumnOrName) -> Column:
    """Convert UTC epoch seconds to wall-clock epoch seconds in the market time zone."""
    return unix_seconds(
        from_utc_timestamp(timestamp_seconds(_valid_epoch_or_null(time)), MARKET_ZONE)
    )


def audit_clock(time: ColumnOrName) -> Column:
    """Convert UTC epoch seconds to a timestamp in the market time zone."""
    return timestamp_add("SECOND", utc_to_market_seconds(time), _epoch())


def to_epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a wall-clock timestamp to whole epoch seconds. Inverse of ``market_clock``."""
    return (as_column(timestamp) - _epoch()).cast("long")


def to_epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a wall-clock timestamp to epoch microseconds."""
    return (
        (as_column(timestamp) - _epoch()).cast("decimal(18,6)") * MICROS_PER_SECOND
    ).cast("long")


def ceil_epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a wall-clock timestamp to epoch seconds, rounding up."""
    return ceil((as_column(timestamp) - _epoch()).cast("decimal(18,6)")).cast("long")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional seconds between two wall-clock timestamps."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional minutes between two times given in epoch seconds."""
    return try_subtract(end, start) / MINUTE


def interval_index(time: ColumnOrName, interval_seconds: int) -> Column:
    """Return the index of the fixed-width interval containing ``time``, counted from the epoch."""
    return floor(as_column(time) / interval_seconds)


def interval_start(time: ColumnOrName, interval_seconds: Column | int) -> Column:
    """Round ``time`` down to the start of its midnight-aligned interval."""
    seconds = as_column(time)
    return seconds - pmod(seconds, interval_seconds)


def epoch_day(time: ColumnOrName) -> Column:
    """Return the number of days since the epoch on the market clock."""
    return interval_index(time, DAY)


def epoch_day_to_date(day: ColumnOrName) -> Column:
    """Convert days since the epoch to a date."""
    day_col = as_column(day)
    valid_day = when(
        day_col.between(_MIN_EPOCH_SECONDS // DAY, _MAX_EPOCH_SECONDS // DAY), day_col
    )
    return date_from_unix_date(valid_day.cast("int"))


def market_date(time: ColumnOrName) -> Column:
    """Return the calendar date on the market clock."""
    return epoch_day_to_date(epoch_day(time))


def second_of_day(time: ColumnOrName) -> Column:
    """Return the seconds since midnight."""
    return pmod(time, DAY)


def minute_of_day(time: ColumnOrName) -> Column:
    """Return the whole minutes since midnight."""
    return (second_of_day(time) / MINUTE).cast("int")


def hour_of_day(time: ColumnOrName) -> Column:
    """Return the hour of the day (0-23)."""
    return (second_of_day(time) / HOUR).cast("int")


def in_window(time: ColumnOrName, window: TradingWindow) -> Column:
    """Check whether the time of day is within the window (inclusive, at second precision).

    Returns false for values outside the supported timestamp range.
    """
    end = DAY if window.end is None else window.end
    return is_valid_epoch(time) & second_of_day(time).between(window.start, end)


def timeframe_minutes(timeframe: ColumnOrName = "timeframe") -> Column:
    """Return the bar duration in minutes, or null for an unknown timeframe."""
    map_entries = ", ".join(
        f"'{name}', {minutes}" for name, minutes in TIMEFRAME_MINUTES.items()
    )
    return try_element_at(expr(f"map({map_entries})"), timeframe)


def timeframe_seconds(timeframe: ColumnOrName = "timeframe") -> Column:
    """Return the bar duration in seconds, or null for an unknown timeframe."""
    return timeframe_minutes(timeframe) * MINUTE


def require_timeframe_minutes(timeframe: ColumnOrName = "timeframe") -> Column:
    """Return the bar duration in minutes, failing the job on an unknown timeframe."""
    error = raise_error(concat(lit("unknown timeframe: "), timeframe))
    return coalesce(timeframe_minutes(timeframe), error)


def lookback_range(as_of: datetime | None, years: int) -> tuple[int, int]:
    """Return the start and end epoch seconds of the ``years`` calendar years ending at ``as_of``.

    ``as_of`` is a wall-clock time. It defaults to now in the market time zone or UTC, whichever is
    later, since a feed may use either. 29 February falls back to the 28th in a non-leap year.
    """
    zones = (ZoneInfo(MARKET_ZONE), UTC)
    as_of = as_of or max(datetime.now(zone).replace(tzinfo=None) for zone in zones)
    year = as_of.year - years
    day = min(as_of.day, calendar.monthrange(year, as_of.month)[1])
    start = as_of.replace(year=year, day=day)
    return calendar.timegm(start.timetuple()), calendar.timegm(as_of.timetuple())
