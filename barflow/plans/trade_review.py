"""Jobs that analyse logged paper trades: costs, drawdowns and rule compliance."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from barflow import market
from barflow.research import claims, conduct, fills, replay, risk, trades
from barflow.sources.outputs import write_table
from barflow.sources.storage import resolve_output_folder
from barflow.sources.tables import Tables


def trade_net_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each closed trade's net P&L under three cost scenarios and three stress scenarios."""
    return trades.compute_net_results(_load_closed_trades(spark, data_dir))


def strategy_cost_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate which strategies are profitable at approval costs, and which need lower costs."""
    return trades.evaluate_cost_approval(_load_closed_trades(spark, data_dir))


def setup_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each strategy's P&L by setup, and validate its reported setups against the bars."""
    tables = Tables(spark, data_dir)
    closed_trades = _load_closed_trades(spark, data_dir)
    return claims.summarise_results_by_setup(
        closed_trades, tables.trade_setups(), tables.raw_bars()
    )


def run_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's daily P&L, equity and drawdown, for sizing daily loss limits."""
    return trades.compute_drawdowns(_load_closed_trades(spark, data_dir))


def trade_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check logged trades against the operating rules on hours, position size and closing."""
    return conduct.find_rule_violations(Tables(spark, data_dir).trade_log())


def missed_exit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades that stayed open after the market had reached their stop or target."""
    tables = Tables(spark, data_dir)
    return conduct.find_missed_exits(tables.trade_log(), tables.raw_bars())


def daily_limit_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the effect of candidate daily loss limits and trade caps on each strategy."""
    return risk.simulate_daily_limits(_load_closed_trades(spark, data_dir))


def run_period_losses(
    spark: SparkSession,
    data_dir: str,
    *,
    fixed: Decimal = market.APPROVAL.fixed,
    slippage: int = market.APPROVAL.slippage,
    forced_close_fee: Decimal = market.FORCED_CLOSE_FEE,
) -> DataFrame:
    """Compute each run's weekly and monthly P&L and maximum loss, for sizing loss limits."""
    tables = Tables(spark, data_dir)
    net_pnl = trades.net_result(
        market.CostScenario("chosen", fixed, slippage), forced_close_fee
    )
    return trades.compute_period_losses(
        tables.trade_log(), tables.instruments(), net_pnl
    )


def held_through_halt(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find trades that stayed open through their run's kill switch or daily stop.

    Writes them to ``held_trades``, and every run with at least one such trade to ``blocked_runs``.
    """
    out_dir = resolve_output_folder(spark, out_dir, "halts")
    violations = conduct.find_trades_held_through_halts(
        Tables(spark, data_dir).trade_log()
    )
    held_trades = write_table(violations, f"{out_dir}/held_trades")
    blocked_runs = (
        held_trades.groupBy("run_id").count().withColumnRenamed("count", "held_trades")
    )
    write_table(blocked_runs, f"{out_dir}/blocked_runs")
    return held_trades


def paper_backtest_agreement(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    minutes: int = replay.PATH_MINUTES,
) -> DataFrame:
    """Replay every logged trade on stored bars, and reconcile the log with the backtest.

    Writes ``replayed_trades`` and the per-run summary ``agreement_by_run``.
    """
    tables = Tables(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir, "agreement")
    replayed = replay.reconcile_trades(tables.trade_log(), tables.raw_bars(), minutes)
    reconciled = write_table(replayed, f"{out_dir}/replayed_trades")
    write_table(
        replay.summarise_reconciliation_by_run(reconciled),
        f"{out_dir}/agreement_by_run",
    )
    return reconciled


def fill_slippage_audit(
    spark: SparkSession, data_dir: str, *, max_tick_age: int = fills.MAX_TICK_AGE
) -> DataFrame:
    """Compare logged fills with the last traded price to validate the slippage assumption."""
    tables = Tables(spark, data_dir)
    return fills.compute_slippage_by_hour(
        tables.trade_log(), tables.ticks(), max_tick_age
    )


def run_promotion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate which runs qualify for promotion: fully checked, free of failures and profitable."""
    tables = Tables(spark, data_dir)
    return risk.evaluate_promotion(
        tables.trade_log(), tables.instruments(), tables.raw_bars()
    )


def _load_closed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return trades.get_closed_trades(tables.trade_log(), tables.instruments())
