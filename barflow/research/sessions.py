"""Intraday window specs and column expressions for the output of ``get_valid_bars``."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, try_divide, when

from barflow.functions import clocks, prices
from barflow.market import DECISION_BAR_SECONDS, DECISION_WINDOW, HOUR, OPENING_BLOCK
from barflow.operators.timeline import cumulative_frame

# Seconds between a decision and the measurement of its outcome.
HORIZON = HOUR


def symbol_day_window(*extra_keys: str) -> WindowSpec:
    """Return a window partitioned by symbol and day, plus ``block`` to reuse a ``Timeline`` shuffle."""
    return Window.partitionBy("symbol", "block", "day", *extra_keys)


def session(*extra_keys: str) -> WindowSpec:
    """Return ``symbol_day_window`` ordered by time."""
    return symbol_day_window(*extra_keys).orderBy("time")


def close_time() -> Column:
    """Return the close time of an M15 bar in epoch seconds."""
    return col("time") + DECISION_BAR_SECONDS


def is_decision() -> Column:
    """Check whether an M15 bar closes within the decision window."""
    return clocks.in_window(close_time(), DECISION_WINDOW)


def decision_time() -> Column:
    """Return ``close_time`` as a market timestamp aliased to ``decision_time``."""
    return clocks.market_clock(close_time()).alias("decision_time")


def in_first_hour() -> Column:
    """Check whether a bar starts within the opening block (end exclusive)."""
    return clocks.second_of_day("time").between(
        OPENING_BLOCK.start, OPENING_BLOCK.end - 1
    )


def value_after(col_name: str, offset_seconds: int = HORIZON) -> Column:
    """Return the value exactly ``offset_seconds`` later on the same day (look-ahead).

    The result is null if there is no bar at that time.
    """
    return first(col_name).over(session().rangeBetween(offset_seconds, offset_seconds))


def with_session_levels(bars_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Add the session open and the running high, low, volume, VWAP and first-hour range."""
    running_window = cumulative_frame(session(*extra_keys))
    cumulative_volume = F.sum(prices.traded_volume()).over(running_window)
    cumulative_turnover = F.sum(prices.typical_price() * prices.traded_volume()).over(
        running_window
    )
    return bars_df.withColumns(
        {
            "session_open": first("open").over(running_window),
            "high_so_far": F.max("high").over(running_window),
            "low_so_far": F.min("low").over(running_window),
            "volume_so_far": cumulative_volume,
            "vwap": try_divide(cumulative_turnover, cumulative_volume),
            "opening_high": F.max(when(in_first_hour(), col("high"))).over(
                running_window
            ),
            "opening_low": F.min(when(in_first_hour(), col("low"))).over(
                running_window
            ),
        }
    )
