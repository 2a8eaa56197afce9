"""Tests for labels, costs and trading rules against hand-calculated results."""

from decimal import Decimal

import pytest

from barflow import schemas
from barflow.operators import feed
from barflow.research import conduct, decisions, features, risk, rolls, trades
from barflow.sources.tables import Tables
from tests.builders import (
    bar,
    batch,
    clock,
    make_df,
    make_instrument,
    make_raw_bars_df,
    seconds,
    trade,
    values,
)
from tests.compare import assert_same_rows

DAY = "2024-03-04"


def build_closed_trades(spark, *trade_rows):
    instruments = make_df(spark, schemas.INSTRUMENTS, [make_instrument()])
    return trades.get_closed_trades(
        make_df(spark, schemas.TRADE_LOG, trade_rows), instruments
    )


def test_context_excludes_incomplete_bars_and_preserves_null_close(spark):
    raw = make_raw_bars_df(
        spark,
        bar("2020-01-01 09:00", 7.0, "H1"),
        bar(f"{DAY} 09:00", timeframe="H1", close=None),
        *[bar(f"{DAY} {time}", timeframe="M15") for time in ("09:30", "09:45")],
    )
    assert values(
        features.closed_bar_context(raw), "decision_time", "h1_start", "h1_close"
    ) == [
        (clock(f"{DAY} 09:45"), clock("2020-01-01 09:00"), 7),
        (clock(f"{DAY} 10:00"), clock(f"{DAY} 09:00"), None),
    ]


@pytest.mark.parametrize(
    "build",
    [
        features.closed_bar_context,
        features.session_running_levels,
        features.relative_volume,
        features.average_true_range,
        features.trend_averages,
        features.decision_features,
    ],
)
def test_features_do_not_change_when_later_bars_arrive(spark, awkward_data, build):
    raw = Tables(spark, awkward_data).raw_bars()
    before_cutoff = build(raw.filter(f"time < {seconds('2024-03-11 12:00')}"))
    join_keys = [
        name
        for name in (*schemas.BAR_KEY, "decision_time")
        if name in before_cutoff.columns
    ]
    assert_same_rows(
        build(raw).join(before_cutoff, join_keys, "left_semi"), before_cutoff
    )


def test_triple_barrier_uses_first_touch_and_resolves_ties_as_stop_loss(spark):
    price_paths = {
        "BOTH": [("10:00", 1300, 700)],
        "UP": [("10:00", 1299, 701), ("12:00", 1300, 900), ("12:05", 1000, 1)],
        "DEADLINE": [("09:55", 9000, 1), ("16:30", 1000, 1000), ("17:00", 9000, 1)],
        "TOO_LATE": [("16:35", 9000, 1)],
    }
    raw = make_raw_bars_df(
        spark,
        *[
            bar(f"{DAY} 09:45", timeframe="M15", symbol=symbol)
            for symbol in price_paths
        ],
        *[
            bar(f"{DAY} {time}", 1000.0, symbol=symbol, high=high, low=low)
            for symbol, path in price_paths.items()
            for time, high, low in path
        ],
    )
    labels = decisions.compute_triple_barrier_labels(raw)
    assert values(labels, "symbol", "label", "exit_price", "label_end_time") == [
        ("BOTH", -1, 700, clock(f"{DAY} 10:05")),
        ("DEADLINE", 0, 1000, clock(f"{DAY} 16:35")),
        ("UP", 1, 1300, clock(f"{DAY} 12:05")),
    ]


def test_holiday_defers_roll_and_earlier_prices_are_back_adjusted(spark):
    daily_prices = {
        "2024-02-09": 100.0,
        "2024-02-15": 150.0,
        "2024-04-16": 160.0,
        "2024-04-17": 140.0,
    }
    raw = make_raw_bars_df(
        spark, *[bar(day, price, "D1") for day, price in daily_prices.items()]
    )
    assert [
        row[1:] for row in values(rolls.back_adjust(raw), "time", "adjustment", "close")
    ] == [
        (30, 130),
        (-20, 130),
        (-20, 140),
        (0, 140),
    ]


def test_coverage_gaps_are_failed_ranges_minus_successful_ranges(spark):
    ranges = [
        (0, 10, None),
        (10, 30, None),
        (5, 25, None),
        (20, 25, []),
        (40, 40, None),
    ]
    batches = [
        batch(n, rates, range_start=start, range_end=end)
        for n, (start, end, rates) in enumerate(ranges)
    ]
    gaps = feed.find_coverage_gaps(make_df(spark, schemas.RATE_BATCHES, batches * 2))
    assert values(gaps, "hole_start", "hole_end", "failed_batches") == [
        (0, 20, 3),
        (25, 30, 1),
    ]


def test_cost_scenarios_report_net_pnl_and_breakeven_points(spark):
    results = trades.compute_net_results(
        build_closed_trades(spark, trade(1, f"{DAY} 10:00", f"{DAY} 11:00"))
    )
    assert values(results, "breakeven_points", "net_pnl", "scenario") == [
        (15, Decimal("-3"), "optimistic"),
        (25, Decimal("-5"), "base"),
        (50, Decimal("-10"), "approval"),
        (60, Decimal("-11.5"), "platform"),
        (130, Decimal("-26"), "forced_close"),
        (140, Decimal("-27.5"), "platform_forced_close"),
    ]


def test_detects_rule_violations_that_depend_on_earlier_trades(spark):
    trade_rows = [
        trade(1, f"{DAY} 10:00", f"{DAY} 11:00", exit_reason="kill_switch"),
        trade(2, f"{DAY} 10:30", f"{DAY} 10:45"),
        trade(3, f"{DAY} 11:00", "2024-06-01 12:00"),
        trade(4, "2024-05-02 16:30", "2024-05-02 17:00"),
        trade(5, f"{DAY} 12:00", f"{DAY} 12:00", run_id=2, exit_reason="daily_stop"),
    ]
    violations = conduct.find_rule_violations(
        make_df(spark, schemas.TRADE_LOG, trade_rows)
    )
    assert values(violations, "trade_id", "rule") == [
        (2, "pyramiding"),
        (3, "entry_after_halt"),
        (3, "overnight"),
        (3, "past_flat_deadline"),
        (4, "pyramiding"),
    ]


def test_daily_stop_blocks_entries_only_after_loss_is_realised(spark):
    closed_trades = build_closed_trades(
        spark,
        trade(1, f"{DAY} 10:00", f"{DAY} 11:00", entry_price=Decimal(550)),
        trade(2, f"{DAY} 10:30", f"{DAY} 12:00"),
        trade(3, f"{DAY} 11:30", f"{DAY} 12:30"),
    )
    actual = risk.simulate_daily_limits(closed_trades).filter(
        "daily_limit = 'daily_stop_100'"
    )
    assert values(actual, "trades_taken", "trades_skipped", "net_pnl") == [
        (2, 1, Decimal(-110))
    ]
