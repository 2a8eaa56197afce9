"""Tests for backtests and trade log reviews with hand-calculated results."""

from datetime import date, time
from decimal import Decimal

from barflow.plans import research, trade_review
from barflow.schemas import BOOLEAN, INT, STRING, WALL_CLOCK, build_schema
from tests.builders import (
    bar,
    make_clean_bars,
    clock,
    make_df,
    make_instrument,
    tick,
    trade,
    values,
)

DAY = "2024-03-04"
INSTRUMENTS = [make_instrument()]
SIGNALS_SCHEMA = build_schema(
    symbol=STRING, decision_time=WALL_CLOCK, setup=STRING, side=INT, accepted=BOOLEAN
)


def make_intraday_trade(trade_id, entry_at, exit_at, points=0, **overrides):
    """Build an intraday trade that gains ``points`` if it is long."""
    prices = {"exit_price": Decimal(100 + points)}
    return trade(
        trade_id,
        f"{DAY} {entry_at}",
        exit_at and f"{DAY} {exit_at}",
        **prices | overrides,
    )


def test_rejects_strategy_that_breaks_even_at_approval_costs(run_job):
    gains = {"wins": 51, "even": 50, "loses": 15}
    trade_log = [
        make_intraday_trade(n, "10:00", "11:00", gain, strategy=name)
        for n, (name, gain) in enumerate(gains.items())
    ]
    verdicts_df = run_job(
        trade_review.strategy_cost_approval,
        trade_log=trade_log,
        instruments=INSTRUMENTS,
    )
    assert values(verdicts_df, "strategy", "net_approval", "verdict") == [
        ("even", 0, "rejected_cost_sensitive"),
        ("loses", -7, "rejected"),
        ("wins", Decimal("0.2"), "approved"),
    ]


def test_reported_setup_is_confirmed_only_when_side_matches_bars(run_job):
    bars = [bar(f"{DAY} 09:00", timeframe="M15"), bar(f"{DAY} 10:00", 111.0, "M15")]
    signal_time = clock(f"{DAY} 10:15")
    trade_log = [
        make_intraday_trade(n, "10:15", "11:00", 100, side=s, signal_time=signal_time)
        for n, s in enumerate([1, -1, 1])
    ]
    reported_setups = [
        {"trade_id": n, "setup": s}
        for n, s in enumerate(["breakout", "breakout", "Breakout"])
    ]
    tables = {
        "trade_log": trade_log,
        "trade_setups": reported_setups * 2,
        "instruments": INSTRUMENTS,
    }
    results_df = run_job(trade_review.setup_results, *bars, **tables)
    assert values(results_df, *results_df.columns[1:]) == [
        ("breakout", False, 1, 0, -30),
        ("breakout", True, 1, 1, 10),
        ("unknown", False, 1, 1, 10),
    ]


def test_drawdown_is_measured_from_peak_daily_equity(run_job):
    trade_log = [
        make_intraday_trade(1, "10:00", "10:30"),
        make_intraday_trade(2, "11:00", "11:30", 250),
        trade(3, DAY, "2024-03-05"),
    ]
    drawdowns_df = run_job(
        trade_review.run_drawdowns, trade_log=trade_log, instruments=INSTRUMENTS
    )
    assert [row[2:] for row in values(drawdowns_df, *drawdowns_df.columns)] == [
        (2, 30, -10, 10_030, 0),
        (1, -10, -10, 10_020, 10),
    ]


def test_week_spans_month_boundary_and_unpriced_trades_add_zero_pnl(run_job):
    trade_log = [
        trade(1, "2024-02-29", "2024-02-29 12:00", exit_reason="forced"),
        trade(2, "2024-03-01", "2024-03-01 12:00"),
        trade(3, "2024-03-01", "2024-03-01 12:00", exit_price=Decimal(400)),
        trade(4, DAY, DAY, symbol="aaa"),
        trade(5, DAY, None),
    ]
    periods_df = run_job(
        trade_review.run_period_losses, trade_log=trade_log * 2, instruments=INSTRUMENTS
    )
    assert values(periods_df, *periods_df.columns[1:]) == [
        ("month", date(2024, 2, 1), 1, 0, -26, -26, -26),
        ("month", date(2024, 3, 1), 3, 1, 40, 0, -10),
        ("week", date(2024, 2, 26), 3, 0, 14, -26, -36),
        ("week", date(2024, 3, 4), 1, 1, 0, 0, 0),
    ]
    cost_options = {"fixed": Decimal(0), "slippage": 0, "forced_close_fee": Decimal(1)}
    low_cost_df = run_job(
        trade_review.run_period_losses,
        trade_log=trade_log[:1],
        instruments=INSTRUMENTS,
        options=cost_options,
    )
    assert values(low_cost_df, "net_pnl") == [-1, -1]


def test_missed_exit_requires_full_bar_within_holding_period(run_job):
    levels = {"stop_price": Decimal(90), "target_price": Decimal(110)}
    trade_log = [
        make_intraday_trade(1, "10:00", "10:05:01.5", **levels),
        make_intraday_trade(2, "10:00:00.5", "11:00", **levels),
        make_intraday_trade(3, "10:00", "10:04:59", **levels),
        trade(4, "1999-01-01", "2099-01-01", target_price=Decimal(110)),
    ]
    missed_exits_df = run_job(
        trade_review.missed_exit_audit, bar(f"{DAY} 10:00"), trade_log=trade_log
    )
    assert values(missed_exits_df, "trade_id", "trigger_kind") == [
        (1, "stop"),
        (4, "target"),
    ]
    assert values(missed_exits_df, "seconds_late")[0] == 1.5


def test_exit_exactly_at_halt_time_is_not_late(run_job, spark, tmp_path):
    trade_log = [
        make_intraday_trade(9, "10:00", "11:00", exit_reason="daily_stop"),
        make_intraday_trade(8, "10:00", "11:00", exit_reason="kill_switch"),
        trade(7, "2024-06-03", "2024-06-03 12:00", exit_reason="daily_stop"),
        make_intraday_trade(1, "10:30", "11:00:00.25", symbol="BBB"),
        make_intraday_trade(2, "11:00", "12:00"),
        make_intraday_trade(3, "10:59", None),
        make_intraday_trade(4, "10:30", "12:00", run_id=2),
    ]
    violations_df = run_job(
        trade_review.held_through_halt,
        trade_log=trade_log * 2,
        options={"out_dir": tmp_path},
    )
    assert values(
        violations_df,
        "trade_id",
        "halts",
        "halt_trade_id",
        "halt_reason",
        "seconds_late",
    ) == [
        (1, 2, 8, "kill_switch", 0.25),
        (3, 3, 8, "kill_switch", None),
    ]
    assert spark.read.parquet(str(tmp_path / "blocked_runs")).collect() == [(1, 2)]


def test_run_promotion_requires_all_trades_verified(run_job):
    trade_log = [
        make_intraday_trade(run_id, "10:00", "10:05", 500, run_id=run_id)
        for run_id in range(5)
    ]
    trade_log += [
        make_intraday_trade(11, "10:05", "10:10", run_id=1, exit_price=None),
        make_intraday_trade(12, "10:05", "10:06", -99, run_id=2, symbol="aaa"),
        make_intraday_trade(13, "10:05", "10:15", run_id=3),
        make_intraday_trade(14, "10:01", "10:02", run_id=4, exit_reason="kill_switch"),
        make_intraday_trade(15, "10:00", "10:10", run_id=5),
    ]
    bars = [bar(f"{DAY} 10:00"), bar(f"{DAY} 10:05")]
    runs_df = run_job(
        trade_review.run_promotion_gate,
        *bars,
        trade_log=trade_log,
        instruments=INSTRUMENTS,
    )
    assert values(
        runs_df, "run_id", "unpriced_trades", "unchecked_trades", "verdict"
    ) == [
        (0, 0, 0, "promotable"),
        (1, 1, 0, "unverified"),
        (2, 1, 0, "unverified"),
        (3, 0, 1, "unverified"),
        (4, 0, 0, "operating_failure"),
        (5, 0, 0, "unprofitable"),
    ]


def test_fill_is_matched_to_latest_tick_in_preceding_minute(run_job):
    tick_prices = [
        ("09:59", 1.0),
        ("09:59", 95.0),
        ("10:00:01", 1.0),
        ("10:30", 75.0),
        ("10:58:59.5", 1.0),
    ]
    ticks = [
        tick(n, f"{DAY} {tick_time}", price)
        for n, (tick_time, price) in enumerate(tick_prices)
    ]
    trade_log = [
        make_intraday_trade(1, "10:00", "11:00"),
        make_intraday_trade(2, "10:30", "10:30:30"),
    ]
    slippage_df = run_job(
        trade_review.fill_slippage_audit, trade_log=trade_log, ticks=ticks
    )
    assert values(slippage_df, *slippage_df.columns[1:]) == [
        ("entry", 10, 2, 2, 15, 24, 1, 1, 1),
        ("exit", 10, 1, 1, -25, -25, 0, 0, 0),
        ("exit", 11, 1, 0, None, None, 0, 0, 0),
    ]


def test_log_and_replay_agree_within_40_point_tolerance(run_job):
    def make_logged_trade(trade_id, points, reason, signal=f"{DAY} 10:00", stop=80):
        overrides = {
            "signal_time": signal and clock(signal),
            "stop_price": stop and Decimal(stop),
        }
        return make_intraday_trade(
            trade_id, "10:00", "11:00", points, exit_reason=reason, **overrides
        )

    trade_log = [
        make_logged_trade(1, -10, "stop"),
        make_logged_trade(2, -9, "stop"),
        make_logged_trade(3, 0, None, stop=None),
    ]
    bars = [
        bar(f"{DAY} 10:00"),
        bar(f"{DAY} 10:55", 50.0, close=55.0),
        bar(f"{DAY} 11:00", 900.0),
    ]
    trade_log.append(make_logged_trade(4, 0, "time", signal=None))
    comparison_df = run_job(
        trade_review.paper_backtest_agreement, *bars, trade_log=trade_log
    )
    assert values(
        comparison_df, "trade_id", "replay_reason", "replay_points", "status"
    ) == [
        (1, "stop", -50, "consistent"),
        (2, "stop", -50, "different_result"),
        (3, "time", -45, "different_exit"),
        (4, None, None, "unchecked"),
    ]


def test_backtest_holds_one_position_and_skipped_signals_do_not_block_entries(
    run_job, spark
):
    decisions = [
        ("09:55", 1, False),
        ("10:00", -1, True),
        ("10:05", 1, True),
        ("10:10", 1, True),
    ]
    signals = [
        dict(
            zip(
                SIGNALS_SCHEMA.names,
                ("AAA", clock(f"{DAY} {decision_time}"), "breakout", side, accepted),
            )
        )
        for decision_time, side, accepted in decisions
    ]
    prices = {
        "10:00": 1000.0,
        "10:05": 1400.0,
        "10:10": 1400.0,
        "11:58": 1500.0,
        "12:00": 50.0,
    }
    bars = [bar(f"{DAY} {start}", price) for start, price in prices.items()]
    options = {
        "signals": make_df(spark, SIGNALS_SCHEMA, signals),
        "flat_deadline": time(12),
    }
    trades_df = run_job(
        research.conservative_backtest, *bars, instruments=INSTRUMENTS, options=options
    )
    assert values(
        trades_df, "exit_time", "exit_price", "exit_reason", "net_pnl", "stress_pnl"
    ) == [
        (clock(f"{DAY} 10:10"), 1400, "stop", -90, -107.5),
        (clock(f"{DAY} 12:00"), 1500, "time", 10, -7.5),
    ]


def test_research_dataset_uses_prior_bars_and_removes_blocked_symbol(
    run_job, spark, tmp_path
):
    bars = [*make_clean_bars("AAA"), bar(f"{DAY} 12:15", high=400.0)]
    bars += [
        bar(f"{DAY} {start}", timeframe="M15", high=140.0)
        for start in ("11:30", "11:45")
    ]
    inputs = {
        "market_calendar": [{"market_date": date(2024, 3, 4), "day_kind": "regular"}],
        "options": {"out_dir": tmp_path},
    }
    dataset_df = run_job(research.research_dataset, *bars, **inputs)
    assert values(dataset_df, "decision_time", "mean_range", "label") == [
        (clock(f"{DAY} 12:15"), 40, 1)
    ]
    assert run_job(
        research.research_dataset, *bars, bar(None, high=1.0), **inputs
    ).isEmpty()
    withheld_df = spark.read.parquet(
        str(tmp_path / "research_dataset/withheld_symbols")
    )
    assert withheld_df.collect() == [("AAA", "high_below_low")]
