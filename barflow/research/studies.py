"""Event studies and rule-based baselines that measure setup outcomes before any model is fitted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    first,
    isnotnull,
    lag,
    last,
    least,
    lit,
    median,
    try_divide,
    when,
    year,
)

from barflow import market
from barflow.functions import clocks
from barflow.functions.columns import explode_records, sum_where
from barflow.functions.expiries import is_expiry
from barflow.functions.numbers import sign
from barflow.operators.bars import get_valid_bars
from barflow.operators.gaps import has_time_gap, with_previous_bar
from barflow.operators.quantiles import Histogram
from barflow.operators.timeline import Timeline
from barflow.research import sessions
from barflow.research.features import RANGE_BARS, with_recent_ranges

CANDIDATE_START_TIMES = (
    market.time_of_day(9, 30),
    market.time_of_day(9, 45),
    market.time_of_day(10),
)
MAX_STRETCH = 8
BASELINE_WINDOW = market.TradingWindow(
    "baseline_window",
    "Decisions whose next hour ends by the flat deadline",
    market.DECISION_WINDOW.start,
    market.FLAT_DEADLINE.start - sessions.HORIZON,
)


def get_decision_bars(raw_df: DataFrame) -> DataFrame:
    """Return all valid M15 bars, including those outside the decision window."""
    return get_valid_bars(raw_df, [market.DECISION_TIMEFRAME])


def compare_decision_windows(raw_df: DataFrame) -> DataFrame:
    """Summarise spread, volume, range and time gaps for each candidate decision window start."""
    close_second = clocks.second_of_day(sessions.close_time())
    exploded_windows = explode_records(
        {
            "window_start": market.format_time_of_day(start),
            "inside": close_second.between(start, market.DECISION_WINDOW.end),
        }
        for start in CANDIDATE_START_TIMES
    )
    group_keys = ("symbol", "window_start")
    mean_cols = {"spread_mean": "spread", "volume_mean": "real_volume"}
    counts_df = (
        with_previous_bar(get_decision_bars(raw_df))
        .select("*", exploded_windows)
        .filter("inside")
        .groupBy(*group_keys, expr("high - low").alias("range"))
        .agg(
            count("*").alias("rows"),
            *[
                F.sum(col(name).cast("double")).alias(f"{name}_sum")
                for name in mean_cols.values()
            ],
            *[count(name).alias(f"{name}_rows") for name in mean_cols.values()],
            count_if(has_time_gap()).alias("gaps"),
        )
    )
    histogram = Histogram(group_keys, "range")
    return histogram.summarize(
        counts_df,
        F.sum("rows").alias("decisions"),
        *[
            try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_rows")).alias(output_col)
            for output_col, name in mean_cols.items()
        ],
        histogram.mean().alias("range_mean"),
        histogram.quantile(0.95).alias("range_p95"),
        F.sum("gaps").alias("time_gap_bars"),
    )


def signed_forward_move(side_col: str) -> Column:
    """Return the points from ``close`` to ``later_close``, signed by ``side_col`` (look-ahead)."""
    return expr(f"if({side_col} > 0, later_close - close, close - later_close)")


def with_breakouts(levels_df: DataFrame) -> DataFrame:
    """Flag the first decision bar per day and side that closes outside the first-hour range.

    Expects M15 bars from ``with_session_levels``. Adds ``breakout_side`` and ``breakout_level``,
    which are null on all other bars.
    """
    after_first_hour = clocks.second_of_day("time") >= market.OPENING_BLOCK.end
    is_candidate = after_first_hour & sessions.is_decision()

    def is_first_match(condition: str) -> Column:
        match_time = when(is_candidate & expr(condition), col("time"))
        return F.min(match_time).over(sessions.session()) == col("time")

    side = when(is_first_match("close > opening_high"), 1).when(
        is_first_match("close < opening_low"), -1
    )
    level = expr(
        "CASE breakout_side WHEN 1 THEN opening_high WHEN -1 THEN opening_low END"
    )
    return levels_df.withColumn("breakout_side", side).withColumn(
        "breakout_level", level
    )


def is_breakout_accepted() -> Column:
    """Check whether ``later_close`` is still beyond the breakout level (look-ahead)."""
    return expr("breakout_side * (later_close - breakout_level) > 0")


def find_breakout_events(raw_df: DataFrame) -> DataFrame:
    """Return breakouts of the first-hour high or low with their outcome one hour later."""
    bars_df = get_decision_bars(raw_df).withColumn(
        "later_close", sessions.value_after("close")
    )
    return (
        with_breakouts(sessions.with_session_levels(bars_df))
        .filter("breakout_side IS NOT NULL")
        .select(
            "symbol",
            clocks.epoch_day_to_date("day").alias("date"),
            col("breakout_side").alias("side"),
            sessions.decision_time(),
            col("breakout_level").alias("level"),
            "close",
            is_breakout_accepted().alias("accepted"),
            signed_forward_move("breakout_side").alias("move_points"),
        )
    )


def summarise_level_breaks(raw_df: DataFrame) -> DataFrame:
    """Summarise how often a level break still held an hour later, per symbol, level and side.

    The levels are the day's high, low and VWAP as of the previous bar, and the previous session's
    close. A decision bar breaks a level if it closes beyond it and the previous bar that day did
    not. The high can only be broken upwards, and the low downwards.
    """
    session_window = sessions.session()
    level_exprs = {
        "day_high": lag("high_so_far").over(session_window),
        "day_low": lag("low_so_far").over(session_window),
        # Round so that floating-point error does not turn a close exactly at VWAP into a break.
        "vwap": F.round(lag("vwap").over(session_window), 4),
        "previous_close": first("prev_close").over(session_window),
    }
    bars_df = Timeline(["symbol"]).with_previous(get_decision_bars(raw_df), "close")
    close_exprs = {
        "last_close": lag("close").over(session_window),
        "later_close": sessions.value_after("close"),
    }
    exploded_levels = explode_records(
        {"level_name": name, "level": col(name)} for name in level_exprs
    )
    return (
        sessions.with_session_levels(bars_df)
        .withColumns(level_exprs | close_exprs)
        .filter(sessions.is_decision() & isnotnull("later_close"))
        .select("symbol", "close", *close_exprs, exploded_levels)
        .withColumn("side", sign(expr("close - level")))
        .filter("side != 0 AND side * (last_close - level) <= 0")
        .filter(
            "side = CASE level_name WHEN 'day_high' THEN 1 WHEN 'day_low' THEN -1 ELSE side END"
        )
        .groupBy("symbol", "level_name", "side")
        .agg(
            count("*").alias("events"),
            expr("count_if(side * (later_close - level) > 0) AS accepted"),
            avg(signed_forward_move("side")).alias("mean_move"),
        )
    )


def get_bars_with_pullbacks(raw_df: DataFrame) -> DataFrame:
    """Return valid M15 bars with the latest same-day H1 bar completed as of their start time.

    Adds the H1 bar's ``hour_open`` and ``hour_close``. ``pullback_side`` is the H1 direction on
    decision bars that move against it but close beyond its open, and null on all other bars.
    """
    is_hourly = col("timeframe") == "H1"
    as_of_time = when(is_hourly, col("time") + market.HOUR).otherwise(col("time"))
    as_of_window = sessions.symbol_day_window().orderBy("known_from")
    hourly_exprs = {
        f"hour_{name}": last(when(is_hourly, col(name)), ignorenulls=True).over(
            as_of_window
        )
        for name in ("open", "close")
    }
    side = sign(expr("hour_close - hour_open"))
    is_pullback = (side * expr("close - open") < 0) & (
        side * expr("close - hour_open") > 0
    )
    return (
        get_valid_bars(raw_df, ["H1", market.DECISION_TIMEFRAME])
        .withColumn("known_from", as_of_time)
        .withColumns(hourly_exprs)
        .filter(~is_hourly)
        .withColumn("pullback_side", when(sessions.is_decision() & is_pullback, side))
        .drop("known_from", "timeframe")
    )


def summarise_pullbacks(raw_df: DataFrame) -> DataFrame:
    """Summarise trend continuation in the hour after a pullback, per symbol and side."""
    counts_df = (
        get_bars_with_pullbacks(raw_df)
        .withColumns(
            {"side": col("pullback_side"), "later_close": sessions.value_after("close")}
        )
        .filter("side IS NOT NULL AND later_close IS NOT NULL")
        .groupBy("symbol", "side", signed_forward_move("side").alias("move"))
        .agg(count("*").alias("rows"))
    )
    histogram = Histogram(("symbol", "side"), "move")
    return histogram.summarize(
        counts_df,
        F.sum("rows").alias("events"),
        sum_where(col("move") > 0, "rows").alias("continued"),
        histogram.mean().alias("mean_move"),
        histogram.quantile(0.5).alias("median_move"),
    )


def summarise_exhaustion(raw_df: DataFrame) -> DataFrame:
    """Summarise the next hour's move in the day's direction, per symbol and ``stretch`` bucket.

    ``stretch`` is the distance from the session open in multiples of the recent mean bar range.
    """
    day_move = col("close") - first("open").over(sessions.session())
    decisions_df = (
        with_recent_ranges(get_decision_bars(raw_df))
        .withColumns(
            {"day_move": day_move, "later_close": sessions.value_after("close")}
        )
        .filter(sessions.is_decision() & (col("range_bars") == RANGE_BARS))
        .filter("day_move != 0 AND range_sum != 0 AND later_close IS NOT NULL")
    )
    range_multiple = F.abs("day_move") * RANGE_BARS / col("range_sum")
    stretch_bucket = (
        least(range_multiple, lit(MAX_STRETCH)).cast("int").alias("stretch")
    )
    forward_move = signed_forward_move("day_move")
    return decisions_df.groupBy("symbol", stretch_bucket).agg(
        count("*").alias("events"),
        count_if(forward_move < 0).alias("reversed"),
        avg(forward_move).alias("mean_move"),
        F.min(forward_move).alias("worst_move"),
    )


def compute_time_of_day_risk(raw_df: DataFrame) -> DataFrame:
    """Summarise the next hour's absolute move by symbol, time of day and expiry-day flag."""
    # The horizon may cross midnight, so pair closes by shifted time instead of a per-day window.
    exploded_times = explode_records(
        {"time": col("time") - offset, "is_later": offset > 0}
        for offset in (0, sessions.HORIZON)
    )
    counts_df = (
        get_decision_bars(raw_df)
        .select("symbol", "close", exploded_times)
        .groupBy("symbol", "time")
        .agg(
            expr("abs(sum(if(is_later, close, -close))) AS move"),
            count("*").alias("closes"),
        )
        .filter("closes = 2")
        .groupBy(
            "symbol",
            clocks.minute_of_day(sessions.close_time()).alias("minute_of_day"),
            is_expiry(clocks.market_date(sessions.close_time())).alias("expiry_day"),
            "move",
        )
        .agg(count("*").alias("rows"))
    )
    histogram = Histogram(("symbol", "minute_of_day", "expiry_day"), "move")
    below_cost_count = sum_where(col("move") <= market.APPROVAL_COST_POINTS, "rows")
    return histogram.summarize(
        counts_df,
        F.sum("rows").alias("events"),
        histogram.mean().alias("mean_move"),
        F.max("move").alias("max_move"),
        histogram.quantile(0.95).alias("p95_move"),
        (below_cost_count / F.sum("rows")).alias("below_cost_share"),
    )


def summarise_opening_gaps(raw_df: DataFrame) -> DataFrame:
    """Summarise how often and how quickly overnight gaps were filled, per symbol and direction.

    The exact median buffers one value per symbol and day, so its memory use is bounded by the
    number of trading days.
    """
    bars_df = get_valid_bars(raw_df, [market.EXECUTION_TIMEFRAME])
    session_window = sessions.session()
    gap_bars_df = (
        Timeline(["symbol"])
        .with_previous(bars_df, "close")
        .withColumns(
            {
                "last_close": first("prev_close").over(session_window),
                "gap": first(expr("open - prev_close")).over(session_window),
            }
        )
        .filter("gap != 0")
    )
    is_gap_filled = expr("if(gap > 0, low <= last_close, high >= last_close)")
    filled_at = F.min(when(is_gap_filled, col("time")))
    daily_df = gap_bars_df.groupBy("symbol", "block", "day", "gap").agg(
        clocks.minutes_between(F.min("time"), filled_at).alias("fill_minutes")
    )
    return daily_df.groupBy("symbol", sign(col("gap")).alias("gap_direction")).agg(
        count("*").alias("sessions"),
        count("fill_minutes").alias("filled_sessions"),
        avg(F.abs("gap")).alias("gap_abs_mean"),
        median("fill_minutes").alias("median_fill_minutes"),
    )


def baseline_rule_sides() -> dict[str, Column]:
    """Map each baseline rule to the side it takes after an M15 bar; 0 means no trade."""
    momentum = sign(expr("close - open"))
    return {
        "always_long": lit(1),
        "always_short": lit(-1),
        "momentum": momentum,
        "reversal": -momentum,
    }


def traded_move() -> Column:
    """Return the points from the next open to the close an hour after the decision (look-ahead)."""
    move = sessions.value_after("close") - sessions.value_after(
        "open", market.DECISION_BAR_SECONDS
    )
    return when(clocks.in_window(sessions.close_time(), BASELINE_WINDOW), move)


def net_point_measures() -> list[Column]:
    """Return aggregates over the ``side`` and ``move`` columns, net of the approval cost."""
    net_points = when(
        col("side") != 0, expr("side * move") - market.APPROVAL_COST_POINTS
    )
    return [
        count(net_points).alias("events"),
        count_if(net_points > 0).alias("wins"),
        F.sum(net_points).alias("net_total"),
        avg(net_points).alias("net_mean"),
    ]


def rule_baselines(raw_df: DataFrame) -> DataFrame:
    """Compute net points for ``baseline_rule_sides`` per symbol and year, as a model benchmark."""
    exploded_rules = explode_records(
        {"rule": name, "side": side} for name, side in baseline_rule_sides().items()
    )
    return (
        get_decision_bars(raw_df)
        .withColumn("move", traded_move())
        .filter("move IS NOT NULL")
        .select(
            "symbol",
            year(clocks.epoch_day_to_date("day")).alias("year"),
            "move",
            exploded_rules,
        )
        .filter("side != 0")
        .groupBy("symbol", "year", "rule")
        .agg(*net_point_measures())
    )
