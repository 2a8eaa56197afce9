"""Tests for decisions and event studies on small inputs with hand-calculated results."""

from datetime import date

import pytest

from barflow.plans import event_studies, feature_tables
from tests.builders import bar, clock, seconds, values

DAY = "2024-03-04"


def make_m15_bar(start, open_price, close_price=None, day=DAY, **overrides):
    """Build an M15 bar without wicks."""
    close_price = open_price if close_price is None else close_price
    prices = {
        "close": close_price,
        "high": max(open_price, close_price),
        "low": min(open_price, close_price),
    }
    return bar(f"{day} {start}", open_price, "M15", **prices | overrides)


def test_decision_status_reports_first_failed_filter(run_job):
    bars = [
        make_m15_bar("09:30", 100),
        make_m15_bar("09:45", 100),
        make_m15_bar("10:00", 0),
        make_m15_bar("16:15", 100),
    ]
    bars += [
        make_m15_bar("12:00", 100, day=day) for day in ("2024-03-05", "2024-04-17")
    ]
    calendar = [
        {"market_date": date(2024, *day), "day_kind": "regular"}
        for day in ((3, 4), (4, 17))
    ]
    events_df = run_job(feature_tables.decision_events, *bars, market_calendar=calendar)
    assert [status for _, status in values(events_df, "decision_time", "status")] == [
        "outside_window",
        "eligible",
        "bad_prices",
        "after_gap",
        "irregular_day",
        "expiry_day",
    ]


def test_entry_uses_next_available_bar_until_entry_cutoff(run_job):
    bars = [make_m15_bar("09:45", 100), make_m15_bar("16:15", 100)]
    bars += [bar(f"{DAY} 09:55"), bar(f"{DAY} 10:10", 107.0), bar(f"{DAY} 16:35")]
    entries_df = run_job(feature_tables.decision_entries, *bars)
    assert values(entries_df, "decision_time", "delay_minutes", "entry_gap_points") == [
        (clock(f"{DAY} 10:00"), 10, 7),
        (clock(f"{DAY} 16:30"), None, None),
    ]


def test_opening_regime_ends_before_10am(run_job):
    bars = [
        bar("2024-03-01 09:00"),
        bar("2024-03-01 18:00", 90.0),
        bar(f"{DAY} 10:00", 900.0),
    ]
    bars += [
        bar(f"{DAY} 09:00", close=103.0),
        bar(f"{DAY} 09:55", close=96.0, real_volume=30),
    ]
    regime_row = (
        run_job(feature_tables.opening_regime, *bars).filter(f"date = '{DAY}'").first()
    )
    assert regime_row[2:] == (2, 110, 90, -1, 10, pytest.approx(0.05), 5, 50, 2.5)


def test_excursions_cover_exactly_the_next_hour(run_job):
    prices = {"09:55": 500.0, "10:00": 100.0, "10:55": 130.0, "11:00": 900.0}
    bars = [
        make_m15_bar("09:45", 100),
        *[bar(f"{DAY} {start}", price) for start, price in prices.items()],
    ]
    excursion_row = run_job(feature_tables.forward_excursions, *bars).first()
    assert excursion_row[2:] == (2, 100, 30, 40, 10, clock(f"{DAY} 11:00"))


def test_scaling_is_fitted_on_84_days_before_each_week(run_job):
    ranges = {
        "2023-12-10": 900,
        "2023-12-11": 10,
        "2024-03-03": 30,
        DAY: 500,
        "2024-03-05": 50,
    }
    bars = [make_m15_bar("12:00", 100, 100 + size, day) for day, size in ranges.items()]
    scaled_df = run_job(feature_tables.walk_forward_scaling, *bars).filter(
        "range_points = 50"
    )
    assert scaled_df.first()[3:] == (date(2024, 3, 4), 2, 20, 10, 3)


def test_earlier_window_start_includes_more_bars(run_job):
    bars = [
        make_m15_bar("09:00", 100, 900),
        make_m15_bar("09:15", 100, 130),
        make_m15_bar("09:45", 100, 110),
    ]
    windows_df = run_job(event_studies.decision_window_alternatives, *bars)
    assert values(
        windows_df, "window_start", "decisions", "range_p95", "time_gap_bars"
    ) == [
        ("09:30", 2, 29, 1),
        ("09:45", 1, 10, 1),
        ("10:00", 1, 10, 1),
    ]


def test_breakout_is_first_close_strictly_outside_opening_range(run_job):
    closes = {"10:00": 110, "10:15": 115, "10:30": 120, "11:15": 110, "16:15": 99}
    bars = [
        make_m15_bar("09:00", 100, 110),
        *[make_m15_bar(start, close) for start, close in closes.items()],
    ]
    events_df = run_job(event_studies.breakout_event_study, *bars)
    assert values(events_df, "side", "level", "close", "accepted", "move_points") == [
        (-1, 100, 99, None, None),
        (1, 110, 115, False, -5),
    ]


def test_retracement_from_day_high_is_not_a_level_break(run_job):
    bars = [
        make_m15_bar("09:45", 100, 120),
        make_m15_bar("10:00", 120, 110),
        make_m15_bar("10:15", 110, 125),
    ]
    bars += [make_m15_bar("11:00", 110), make_m15_bar("11:15", 121)]
    breaks_df = run_job(event_studies.level_break_study, *bars).filter(
        "level_name LIKE 'day%'"
    )
    assert values(breaks_df, *breaks_df.columns[1:]) == [("day_high", 1, 1, 1, -4)]


def test_pullback_must_stay_beyond_hourly_open(run_job):
    hourly_bar = bar(f"{DAY} 09:00", 100.0, "H1", close=110.0)
    bars = [
        make_m15_bar("10:00", 110, 105),
        make_m15_bar("10:15", 105, 100),
        make_m15_bar("11:00", 112),
        make_m15_bar("11:15", 112),
    ]
    study_df = run_job(event_studies.pullback_event_study, hourly_bar, *bars)
    assert study_df.collect() == [("AAA", 1, 1, 1, 7, 7)]


def test_price_extension_requires_14_bars_and_is_capped(run_job):
    start = seconds(f"{DAY} 09:00")
    rising_bars = [
        {**make_m15_bar("09:00", 100 + n, 101 + n), "time": start + 900 * n}
        for n in range(14)
    ]
    study_df = run_job(
        event_studies.exhaustion_event_study, *rising_bars, make_m15_bar("13:15", 110)
    )
    assert study_df.collect() == [("AAA", 8, 1, 1, -4, -4)]


def test_move_must_strictly_exceed_cost(run_job):
    bars = [make_m15_bar("10:00", 100), make_m15_bar("11:00", 150)]
    bars += [
        make_m15_bar("10:00", 200, day="2024-03-05"),
        make_m15_bar("11:00", 130, day="2024-03-05"),
    ]
    risk_df = run_job(event_studies.time_of_day_risk, *bars)
    assert risk_df.collect() == [("AAA", 615, False, 2, 60, 70, 69, 0.5)]


def test_gap_is_filled_when_price_touches_previous_close(run_job):
    prices = {
        "01 18:00": 100.0,
        "04 09:00": 130.0,
        "04 09:20": 110.0,
        "05 09:00": 160.0,
    }
    bars = [bar(f"2024-03-{start}", price) for start, price in prices.items()]
    assert run_job(event_studies.opening_gap_study, *bars).collect() == [
        ("AAA", 1, 2, 1, 40, 20)
    ]


def test_baselines_enter_at_next_open_and_deduct_50_point_cost(run_job):
    bars = [
        make_m15_bar("15:45", 100, 90),
        make_m15_bar("16:00", 95),
        make_m15_bar("16:15", 95),
        make_m15_bar("16:45", 155),
        make_m15_bar("17:00", 1),
    ]
    assert values(
        run_job(event_studies.rule_baselines, *bars), "rule", "wins", "net_total"
    ) == [
        ("always_long", 1, 10),
        ("always_short", 0, -110),
        ("momentum", 0, -110),
        ("reversal", 1, 10),
    ]
