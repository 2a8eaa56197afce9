"""Detect incorrect but internally consistent prices that pass the quality gate and validation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, greatest, least, try_divide

from barflow.functions.clocks import market_clock, market_date
from barflow.functions.columns import explode_records, sum_where
from barflow.market import EXECUTION_TIMEFRAME
from barflow.operators import resample
from barflow.operators.bars import get_valid_bars
from barflow.operators.runs import find_constant_runs
from barflow.schemas import BAR_KEY, PRICES, SERIES

MIN_FROZEN_BARS = 3
# A move and reversal of this size within a single bar is implausible for an index.
MAX_WICK_PCT = 20.0


def find_frozen_runs(raw: DataFrame, min_bars: int = MIN_FROZEN_BARS) -> DataFrame:
    """Return runs of at least ``min_bars`` consecutive valid bars with unchanged OHLC prices."""
    return find_constant_runs(get_valid_bars(raw), SERIES, PRICES, min_bars).select(
        *SERIES,
        market_clock("first_time").alias("first_datetime"),
        market_clock("last_time").alias("last_datetime"),
        "bars",
        "close",
    )


def find_price_spikes(raw: DataFrame, max_wick_pct: float = MAX_WICK_PCT) -> DataFrame:
    """Return highs and lows of valid bars more than ``max_wick_pct`` percent beyond the body."""
    extremes = explode_records(
        {"extreme": name, "price": col(name), "body_edge": edge_fn("open", "close")}
        for name, edge_fn in (("high", greatest), ("low", least))
    )
    return (
        get_valid_bars(raw)
        .select(*BAR_KEY, extremes)
        .withColumn("wick_pct", expr("abs(price - body_edge) / body_edge * 100"))
        .filter(col("wick_pct") > max_wick_pct)
    )


def reconcile_bars_with_ticks(raw: DataFrame, ticks: DataFrame) -> DataFrame:
    """Reconcile stored M5 bars with captured trades, for each symbol and date that has ticks.

    A capture may miss trades, so it can only show that a bar is wrong: a trade falls outside the
    bar's range, or the trade count exceeds its tick volume. Ticks are aggregated before the join.
    """
    valid_ticks = resample.deduplicate_ticks(resample.filter_priced_ticks(ticks))
    tick_bars = resample.aggregate_ticks_to_bars(
        valid_ticks, [EXECUTION_TIMEFRAME]
    ).selectExpr(
        *BAR_KEY, "high AS traded_high", "low AS traded_low", "tick_volume AS ticks"
    )
    has_tick_volume = col("tick_volume") > 0
    return (
        tick_bars.join(
            get_valid_bars(raw, [EXECUTION_TIMEFRAME]), list(BAR_KEY), "left"
        )
        .groupBy("symbol", market_date("time").alias("date"))
        .agg(
            count("*").alias("traded_intervals"),
            expr("count_if(high IS NULL) AS without_sound_bar"),
            expr(
                "count_if(traded_high > high OR traded_low < low) AS traded_outside_bar"
            ),
            expr("count_if(ticks > tick_volume) AS undercounted_bars"),
            try_divide(
                sum_where(has_tick_volume, "ticks"),
                sum_where(has_tick_volume, "tick_volume"),
            ).alias("captured_share"),
        )
    )
