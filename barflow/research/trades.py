"""Costs, PnL and drawdowns of logged trades. Monetary values are exact, unrounded decimals."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    trunc,
    when,
    zeroifnull,
)

from barflow import market
from barflow.functions.clocks import to_epoch_seconds
from barflow.functions.columns import explode_records
from barflow.operators.joins import lookup_join
from barflow.operators.timeline import (
    SUM,
    Timeline,
    preceding_frame,
    cumulative_frame,
    time_block,
)
from barflow.schemas import MONEY

# Break-even distances are rounded up to a multiple of this many points, the usual tick size.
BREAKEVEN_STEP = 5
TRADE_BLOCK_SECONDS = 5 * market.MINUTE


def deduplicate_trades(trade_log_df: DataFrame) -> DataFrame:
    """Drop ``note`` and deduplicate trades. Assumes rows sharing a ``trade_id`` are identical."""
    return trade_log_df.drop("note").distinct()


def get_closed_trades(trade_log_df: DataFrame, instruments_df: DataFrame) -> DataFrame:
    """Return closed trades on known instruments, joined with the instrument's ``point_value``."""
    closed_df = deduplicate_trades(trade_log_df).filter(
        "exit_time IS NOT NULL AND exit_price IS NOT NULL"
    )
    return lookup_join(
        closed_df, instruments_df.select("symbol", "point_value"), ["symbol"]
    )


def net_result(
    scenario: market.CostScenario = market.APPROVAL,
    forced_close_fee: Decimal = market.FORCED_CLOSE_FEE,
) -> Column:
    """Return a closed trade's net PnL after the scenario's costs and any forced-close fee."""
    points = expr("side * (exit_price - entry_price)") - 2 * scenario.slippage
    fee = when(col("exit_reason") == "forced", forced_close_fee).otherwise(0)
    pnl_per_contract = (points * col("point_value") - scenario.fixed - fee).cast(MONEY)
    return (pnl_per_contract * col("contracts")).cast(MONEY)


def build_trade_timeline(partition_keys: Sequence[str], time_col: str) -> Timeline:
    """Build a ``Timeline`` of trades ordered by ``time_col``, then ``trade_id``.

    Unlike bars, the number of trades per day is unbounded, so each block spans only a few minutes.
    """
    block = time_block(to_epoch_seconds(time_col), TRADE_BLOCK_SECONDS)
    return Timeline(partition_keys, (time_col, "trade_id"), block)


def with_realised_pnl(
    trades_df: DataFrame, time_col: str, net_pnl: Column
) -> DataFrame:
    """Add ``date`` (from ``time_col``), ``net`` and ``realised`` columns to each trade.

    ``realised`` is the cumulative net PnL per run and date, ordered by exit time.
    """
    dated_df = trades_df.withColumns(
        {"date": col(time_col).cast("date"), "net": net_pnl}
    )
    exit_timeline = build_trade_timeline(("run_id", "date"), "exit_time")
    return exit_timeline.scan(
        dated_df,
        lambda window: {"realised": F.sum("net").over(cumulative_frame(window))},
        {"net": SUM},
        carried_only=True,
    ).drop("block")


def compute_net_results(trades_df: DataFrame) -> DataFrame:
    """Compute each closed trade's costs and PnL under every cost scenario, ignoring exit reason."""
    exploded_scenarios = explode_records(
        {
            "scenario": scenario.name,
            "fixed": lit(scenario.fixed).cast("decimal(8,2)"),
            "slipped_points": 2 * scenario.slippage,
        }
        for scenario in market.COST_SCENARIOS
    )
    gross_pnl = expr(
        "side * (exit_price - entry_price) * point_value * contracts"
    ).cast(MONEY)
    fixed_cost = expr("fixed * contracts").cast(MONEY)
    slippage_cost = expr("slipped_points * point_value * contracts").cast(MONEY)
    breakeven_steps = expr(
        f"(fixed + slipped_points * point_value) / (point_value * {BREAKEVEN_STEP})"
    )
    priced_df = trades_df.withColumn("gross_pnl", gross_pnl).select(
        "*", exploded_scenarios
    )
    return priced_df.select(
        "trade_id",
        "scenario",
        "gross_pnl",
        fixed_cost.alias("fixed_cost"),
        slippage_cost.alias("slippage_cost"),
        (col("gross_pnl") - fixed_cost - slippage_cost).cast(MONEY).alias("net_pnl"),
        (ceil(breakeven_steps).cast("long") * BREAKEVEN_STEP).alias("breakeven_points"),
    )


def evaluate_cost_approval(trades_df: DataFrame) -> DataFrame:
    """Compute net PnL under three cost scenarios and an approval verdict per strategy and symbol."""
    scenarios = (market.OPTIMISTIC, market.BASE, market.APPROVAL)
    totals_df = trades_df.groupBy("strategy", "symbol").agg(
        count("*").alias("trades"),
        *[
            F.sum(net_result(scenario)).cast(MONEY).alias(f"net_{scenario.name}")
            for scenario in scenarios
        ],
        count_if(net_result() > 0).alias("approval_wins"),
    )
    verdict = (
        when(expr("net_approval > 0"), "approved")
        .when(expr("net_optimistic > 0 OR net_base > 0"), "rejected_cost_sensitive")
        .otherwise("rejected")
    )
    return totals_df.withColumn("verdict", verdict)


def compute_drawdowns(trades_df: DataFrame) -> DataFrame:
    """Compute net PnL, intraday PnL low, equity and drawdown per run and exit date."""
    daily_df = (
        with_realised_pnl(trades_df, "exit_time", net_result())
        .groupBy("run_id", "date")
        .agg(
            count("*").alias("trades"),
            F.sum("net").cast(MONEY).alias("net_pnl"),
            least(F.min("realised"), lit(0)).cast(MONEY).alias("intraday_low"),
        )
    )
    running_window = cumulative_frame(Window.partitionBy("run_id").orderBy("date"))
    starting_capital = lit(market.STARTING_CAPITAL)
    equity = F.sum("net_pnl").over(running_window).cast(MONEY) + starting_capital
    peak_equity = greatest(F.max("equity").over(running_window), starting_capital)
    return daily_df.withColumn("equity", equity.cast(MONEY)).withColumn(
        "drawdown", (peak_equity - col("equity")).cast(MONEY)
    )


def compute_period_losses(
    trade_log_df: DataFrame, instruments_df: DataFrame, net_pnl: Column
) -> DataFrame:
    """Compute net PnL, worst day and lowest cumulative PnL per run and exit week or month.

    Weeks start on Monday. A trade with no exit price or an unknown symbol is counted as
    ``unpriced`` and contributes 0.
    """
    exited_df = deduplicate_trades(trade_log_df).filter("exit_time IS NOT NULL")
    trades_df = lookup_join(
        exited_df, instruments_df.select("symbol", "point_value"), ["symbol"], "left"
    )
    period_starts = {
        "week": expr("date - weekday(date)"),
        "month": trunc("date", "month"),
    }
    daily_df = (
        with_realised_pnl(
            trades_df.withColumn("unpriced", net_pnl.isNull()),
            "exit_time",
            zeroifnull(net_pnl),
        )
        .groupBy("run_id", "date")
        .agg(
            count("*").alias("trades"),
            count_if("unpriced").alias("unpriced"),
            F.sum("net").cast(MONEY).alias("net"),
            F.min("realised").cast(MONEY).alias("low"),
        )
        .select(
            "*",
            explode_records(
                {"period": name, "period_start": day}
                for name, day in period_starts.items()
            ),
        )
    )
    period_key = ("run_id", "period", "period_start")
    prior_pnl = (
        F.sum("net")
        .over(preceding_frame(Window.partitionBy(*period_key).orderBy("date")))
        .cast(MONEY)
    )
    return (
        daily_df.withColumn("low", zeroifnull(prior_pnl) + col("low"))
        .groupBy(*period_key)
        .agg(
            F.sum("trades").alias("trades"),
            F.sum("unpriced").alias("unpriced"),
            F.sum("net").cast(MONEY).alias("net_pnl"),
            F.min("net").alias("worst_day"),
            least(F.min("low"), lit(0)).cast(MONEY).alias("period_low"),
        )
    )
