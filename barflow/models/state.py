"""Market state features shared by all models, computed at each M15 close.

Distances are normalised by the typical bar range so that symbols at any price level can be pooled.
That range is a geometric mean and distances are clipped, which limits the impact of a bad high.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    expr,
    first,
    least,
    lit,
    log1p,
    signum,
    sqrt,
    year,
)

from barflow.functions import clocks, prices
from barflow.market import DECISION_WINDOW, HOUR
from barflow.operators.timeline import Timeline, cumulative_frame
from barflow.research import sessions
from barflow.research.features import RANGE_BARS

ACTIVITY_FEATURES = (
    "log_range",
    "recent_log_range",
    "day_log_range",
    "volume_surprise",
    "day_phase",
    "day_phase_squared",
)
# Positive when the price has been rising.
DIRECTION_FEATURES = (
    "day_drift",
    "vwap_distance",
    "day_position",
    "hour_move",
    "bar_move",
)
MAX_RANGE_UNITS = 10.0


def with_market_state(bars: DataFrame) -> DataFrame:
    """Add ``year``, ``range_unit`` and the shared features to valid M15 bars, without lookahead."""
    log_range = expr("log1p(high - low)")
    log_volume = log1p(prices.traded_volume())
    rolling_df = Timeline(["symbol"]).trailing(
        bars,
        RANGE_BARS,
        lambda window: {
            "recent_log_range": avg(log_range).over(window),
            "volume_surprise": log_volume - avg(log_volume).over(window),
        },
    )
    day_window = cumulative_frame(sessions.session())
    hour_window = sessions.session().rangeBetween(1 - HOUR, 0)
    phase = day_phase(sessions.close_time())
    day_position = expr(
        "try_divide(close - low_so_far, high_so_far - low_so_far) - 0.5"
    )
    day_move = expr("close - session_open")
    return (
        sessions.with_session_levels(rolling_df)
        .withColumn("range_unit", exp("recent_log_range"))
        .withColumns(
            {
                "year": year(clocks.market_date(sessions.close_time())),
                "log_range": log_range,
                "day_log_range": avg(log_range).over(day_window),
                "day_phase": phase,
                "day_phase_squared": phase * phase,
                "day_drift": in_ranges(day_move / sqrt(count("*").over(day_window))),
                "vwap_distance": in_ranges(expr("close - vwap")),
                "day_position": day_position,
                "hour_move": in_ranges(col("close") - first("open").over(hour_window)),
                "bar_move": in_ranges(expr("close - open")),
            }
        )
    )


def in_ranges(points: Column) -> Column:
    """Convert a distance to clipped multiples of ``range_unit``, preserving nulls."""
    normalised = points / col("range_unit")
    return signum(normalised) * least(F.abs(normalised), lit(MAX_RANGE_UNITS))


def day_phase(time: Column) -> Column:
    """Scale the time of day from -1 at the start of the decision window to 1 at its end."""
    half_width = (DECISION_WINDOW.end - DECISION_WINDOW.start) / 2
    return (clocks.second_of_day(time) - DECISION_WINDOW.start) / half_width - 1


def align_features_to_side(df: DataFrame) -> DataFrame:
    """Multiply the direction features by ``side`` so that positive values favour the trade."""
    return df.withColumns({name: expr(f"{name} * side") for name in DIRECTION_FEATURES})
