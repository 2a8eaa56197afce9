"""Backtest signals and replay logged trades on stored M5 bars, with conservative fill assumptions.

A trade enters at the open of its first bar. If a bar hits both the stop and the target, the stop
takes precedence, and a bar that opens beyond the stop fills at its open. All trades close within
the day, so each searches one array of at most a day's bars, which avoids a join to individual bars.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    equal_null,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    struct,
    try_element_at,
    when,
)

from barflow import market
from barflow.functions import clocks
from barflow.functions.columns import explode_records, sum_where
from barflow.operators.bars import get_valid_bars
from barflow.operators.dedup import keep_first
from barflow.operators.joins import lookup_join, salted_join
from barflow.research.trades import deduplicate_trades
from barflow.schemas import PRICES

PATH_MINUTES = 60
STATUSES = ("unchecked", "different_exit", "different_result", "consistent")


def run_backtest(
    signals: DataFrame,
    raw: DataFrame,
    instruments: DataFrame,
    stop_points: float,
    target_points: float,
    deadline: int = market.FLAT_DEADLINE.start,
) -> DataFrame:
    """Simulate single-contract trades from signals and return them with their ``point_value``.

    ``signals`` has ``symbol``, ``decision_time``, ``setup`` and a ``side`` of 1 or -1. Signals are
    deduplicated by symbol and decision time, keeping the first in setup order. A signal is skipped
    if its symbol is not in ``instruments``, if no bar is available by the entry cutoff, or if the
    symbol's previous trade is still open. ``stop_points`` and ``target_points`` are distances from
    the entry price, and ``deadline`` is in seconds since midnight.
    """
    valid_signals = signals.select("symbol", "decision_time", "setup", "side").filter(
        "side IN (1, -1)"
    )
    unique_signals = keep_first(
        valid_signals, ["symbol", "decision_time"], "setup", "side"
    ).withColumn("day", clocks.epoch_day(clocks.to_epoch_seconds("decision_time")))
    entries = (
        unique_signals.join(_collect_bars_by_day(raw, deadline), ["symbol", "day"])
        .withColumn("path", _bars_in_window("decision_time"))
        .withColumn("entry", get("path", 0))
        .filter(clocks.second_of_day("entry.time") <= market.STOP_NEW_ENTRIES.start)
    )
    entry_price = col("entry.open")
    side = col("side")
    bar_end = least(
        col("exit_bar") + market.EXECUTION_BAR_SECONDS,
        col("day") * market.DAY + deadline,
    )
    trade = struct(
        "decision_time",
        "setup",
        "side",
        clocks.market_clock("entry.time").alias("entry_time"),
        entry_price.alias("entry_price"),
        clocks.market_clock(bar_end).alias("exit_time"),
        col("left_at").alias("exit_price"),
        col("left_for").alias("exit_reason"),
    )
    trades_by_day = (
        _with_exits(
            entries,
            entry_price - side * stop_points,
            entry_price + side * target_points,
        )
        .groupBy("symbol", "day")
        .agg(sort_array(collect_list(trade)).alias("trades"))
    )
    executed_trades = trades_by_day.select(
        "symbol", inline(_drop_overlapping_trades(col("trades")))
    )
    return lookup_join(
        executed_trades, instruments.select("symbol", "point_value"), ["symbol"]
    )


def net_pnl(scenario: market.CostScenario) -> Column:
    """Return the P&L of a ``run_backtest`` trade, net of the scenario's costs."""
    net_points = expr("side * (exit_price - entry_price)") - 2 * scenario.slippage
    return net_points * col("point_value").cast("double") - float(scenario.fixed)


def compute_scenario_totals(trades: DataFrame) -> DataFrame:
    """Aggregate the net P&L of ``run_backtest`` trades by symbol, setup, year and cost scenario."""
    scenarios = explode_records(
        {"scenario": scenario.name, "net": net_pnl(scenario)}
        for scenario in market.COST_SCENARIOS
    )
    year = F.year(col("decision_time").cast("date")).alias("year")
    return (
        trades.select("symbol", "setup", year, scenarios)
        .groupBy("symbol", "setup", "year", "scenario")
        .agg(count("*").alias("trades"), F.sum("net").alias("net_pnl"))
    )


def reconcile_trades(
    trade_log: DataFrame, raw: DataFrame, minutes: int = PATH_MINUTES
) -> DataFrame:
    """Compare each logged trade with its replay on bars starting within ``minutes`` of its signal.

    A trade is ``consistent`` if the exit reasons match and the points differ by no more than the
    approval scenario's round-trip slippage.
    """
    trades = deduplicate_trades(trade_log).withColumn(
        "day", clocks.epoch_day(clocks.to_epoch_seconds("signal_time"))
    )
    bars_by_day = _collect_bars_by_day(raw, market.FLAT_DEADLINE.start)
    paths = salted_join(trades, bars_by_day, ["symbol", "day"], "left").withColumn(
        "path", _bars_in_window("signal_time", minutes * market.MINUTE)
    )
    logged_points = expr(
        "if(exit_time IS NULL, NULL, side * (exit_price - entry_price))"
    )
    replayed_trades = _with_exits(
        paths, col("stop_price"), col("target_price")
    ).withColumns(
        {
            "replay_reason": col("left_for"),
            "replay_points": expr("side * (left_at - get(path, 0).open)"),
            "logged_points": logged_points.cast("double"),
        }
    )
    difference = F.abs(col("replay_points") - col("logged_points"))
    status = (
        when(difference.isNull(), "unchecked")
        .when(~equal_null("exit_reason", "replay_reason"), "different_exit")
        .when(difference > 2 * market.APPROVAL.slippage, "different_result")
        .otherwise("consistent")
    )
    return replayed_trades.withColumn("status", status).select(
        "trade_id",
        "run_id",
        "replay_reason",
        "replay_points",
        "logged_points",
        "status",
    )


def summarise_reconciliation_by_run(reconciled_trades: DataFrame) -> DataFrame:
    """Count each run's trades by status and sum the logged and replayed points of checked ones."""
    status = col("status")
    return reconciled_trades.groupBy("run_id").agg(
        *[count_if(status == name).alias(name) for name in STATUSES],
        *[
            sum_where(status != "unchecked", points_col).alias(points_col)
            for points_col in ("logged_points", "replay_points")
        ],
    )


def _collect_bars_by_day(raw: DataFrame, deadline: int) -> DataFrame:
    return (
        get_valid_bars(raw, [market.EXECUTION_TIMEFRAME])
        .filter(clocks.second_of_day("time") < deadline)
        .groupBy("symbol", "day")
        .agg(sort_array(collect_list(struct("time", *PRICES))).alias("bars"))
    )


def _bars_in_window(start_col: str, seconds: int = market.DAY) -> Column:
    window_start = clocks.ceil_epoch_seconds(start_col)
    return F.filter(
        "bars", lambda bar: (bar.time - window_start).between(0, seconds - 1)
    )


def _with_exits(trades: DataFrame, stop: Column, target: Column) -> DataFrame:
    """Add ``exit_bar``, exit price (``left_at``) and exit reason (``left_for``) from ``path``."""
    is_long = col("side") == 1
    stop_price = col("stop_at")
    target_price = col("target_at")

    def hits_stop(bar: Column) -> Column:
        return when(is_long, bar.low <= stop_price).otherwise(bar.high >= stop_price)

    def hits_target(bar: Column) -> Column:
        return when(is_long, bar.high >= target_price).otherwise(
            bar.low <= target_price
        )

    trigger_bar = col("touch")
    last_bar = try_element_at("path", lit(-1))
    stop_fill_price = when(is_long, least(stop_price, trigger_bar.open)).otherwise(
        greatest(stop_price, trigger_bar.open)
    )

    def select_by_outcome(
        on_stop: object, on_target: object, on_timeout: object
    ) -> Column:
        early_exit = when(hits_stop(trigger_bar), on_stop).when(
            trigger_bar.isNotNull(), on_target
        )
        return early_exit.when(last_bar.isNotNull(), on_timeout)

    return (
        trades.withColumns(
            {"stop_at": stop.cast("double"), "target_at": target.cast("double")}
        )
        .withColumn(
            "touch",
            get(F.filter("path", lambda bar: hits_stop(bar) | hits_target(bar)), 0),
        )
        .withColumns(
            {
                "exit_bar": coalesce(trigger_bar.time, last_bar.time),
                "left_at": select_by_outcome(
                    stop_fill_price, target_price, last_bar.close
                ),
                "left_for": select_by_outcome("stop", "target", "time"),
            }
        )
    )


def _drop_overlapping_trades(trades: Column) -> Column:
    """Drop trades decided before the last accepted trade's exit from a day's sorted trade array."""

    def append_if_no_overlap(acc: Column, trade: Column) -> Column:
        overlaps = trade.decision_time < try_element_at(acc, lit(-1)).exit_time
        return when(overlaps, acc).otherwise(array_append(acc, trade))

    return aggregate(trades, F.slice(trades, 1, 0), append_if_no_overlap)
