"""Test bar and data quality jobs on small inputs with hand-calculated expected results."""

from datetime import date

import pytest

from barflow.plans import audit, diagnostics, files, ingestion, releases
from tests.builders import (
    HEADER,
    bar,
    batch,
    clock,
    make_instrument,
    rate,
    seconds,
    tick,
    values,
)

DAY = "2024-03-04"


def make_calendar_rows(*days, close_minute=1105):
    return [
        {
            "market_date": date.fromisoformat(day),
            "open_minute": 540,
            "close_minute": close_minute,
        }
        for day in days
    ]


def make_file_line_rows(name, *lines):
    return [
        {"file_name": name, "line_no": n, "line": line}
        for n, line in enumerate(lines, 1)
    ]


def test_extract_bar_range_is_inclusive_and_keeps_first_duplicate(run_job):
    start = seconds("2023-02-28 12:00")
    end = seconds("2024-02-29 12:00")
    bars = [bar(time, 1.0) for time in (start - 1, start, end, end + 1, None)]
    bars += [bar(end, 2.0), bar(end - 1, symbol="BBB"), bar(end - 2, timeframe="H1")]
    options = {"symbol": "AAA", "years": 1, "as_of": clock("2024-02-29 12:00")}
    result_df = run_job(ingestion.extract_bar_range, *bars, options=options)
    assert values(result_df, "time", "open") == [(start, 1), (end, 1)]


def test_coarse_bars_from_ticks_align_to_midnight(run_job):
    trades = [("07:59:59", 5.0), ("08:00", 7.0), ("11:59:59", 3.0), ("12:00", 6.0)]
    ticks = [tick(n, f"{DAY} {time}", price) for n, (time, price) in enumerate(trades)]
    bars_df = run_job(ingestion.build_bars, ticks=ticks * 2).filter(
        "timeframe IN ('H4', 'D1')"
    )
    assert values(
        bars_df, "timeframe", "time", "open", "high", "low", "close", "tick_volume"
    ) == [
        ("D1", seconds(DAY), 5, 7, 3, 6, 4),
        ("H4", seconds(f"{DAY} 04:00"), 5, 5, 5, 5, 1),
        ("H4", seconds(f"{DAY} 08:00"), 7, 7, 3, 3, 2),
        ("H4", seconds(f"{DAY} 12:00"), 6, 6, 6, 6, 1),
    ]


def test_daily_counts_include_duplicates_and_split_at_midnight(run_job):
    bars = [bar(time) for time in (0, 0, 5, 86_399, 86_400, None)]
    counts = values(run_job(audit.daily_counts, *bars), "date", "rows")
    assert counts == [(date(1970, 1, 1), 4), (date(1970, 1, 2), 1)]
    assert run_job(audit.daily_counts_summary, *bars).first()[2:] == (2, 1, 2.5, 4)


def test_source_presence_distinguishes_header_only_from_missing_file(run_job):
    lines = make_file_line_rows("A_M5.csv", "time,é", "1", "") + make_file_line_rows(
        "A_H1.csv", HEADER
    )
    presence_df = run_job(files.source_presence, bar_file_lines=lines)
    columns = (
        "timeframe",
        "file_size_bytes",
        "rows",
        "missing_columns",
        "extra_columns",
    )
    assert presence_df.count() == 6
    assert values(presence_df.filter("raw_exists OR timeframe = 'D1'"), *columns) == [
        ("D1", None, 0, None, None),
        ("H1", 56, 0, "", ""),
        ("M5", 11, 1, "open;high;low;close;tick_volume;spread;real_volume", "é"),
    ]


def test_bad_cell_report_distinguishes_malformed_from_missing_values(run_job):
    lines = make_file_line_rows("A_M5.csv", "open,time", " 5e0 ,NaN", "", " 1d", "abc,")
    report_df = run_job(files.bad_cell_report, bar_file_lines=lines).drop("file_name")
    assert values(report_df, *report_df.columns) == [
        ("open", 3, 0, 2, 4, " 1d"),
        ("time", 3, 3, 0, None, None),
    ]


def test_reconciliation_reports_rows_added_by_feed(run_job):
    batches = [
        batch(1, [rate(f"{DAY} 18:25"), rate(f"{DAY} 18:35")]),
        batch(2, [rate(0)], timeframe="H1"),
    ]
    bars = [bar(f"{DAY} 18:25"), bar(f"{DAY} 18:30")]
    reconciled_df = run_job(
        audit.reconcile_raw_processed, *bars, rate_batches=batches * 2
    )
    columns = (
        "timeframe",
        "raw_rows",
        "row_delta_vs_raw_unique",
        "processed_official_pct",
    )
    assert values(reconciled_df.filter("raw_rows > 0"), *columns) == [
        ("H1", 1, None, None),
        ("M5", 4, -1, 50),
    ]


def test_roll_up_preserves_null_close_and_incomplete_intervals(run_job):
    bars = [bar(0, 100.0), bar(899, 200.0, close=None), bar(900, 300.0)]
    m15_df = run_job(ingestion.roll_up_bars, *bars).filter("timeframe = 'M15'")
    assert values(
        m15_df, "time", "open", "high", "low", "close", "real_volume", "source_bars"
    ) == [
        (0, 100, 210, 90, None, 40, 2),
        (900, 300, 310, 290, 300, 20, 1),
    ]


def test_common_period_coverage_considers_bars_outside_the_period(run_job):
    bars = [bar(time, timeframe="M15") for time in (0, 900, 1800)]
    bars += [*map(bar, (900, 1200, 1800, 2100, 2400)), bar(0, symbol="BBB")]
    periods_df = run_job(releases.common_period, *bars)
    assert values(periods_df, *periods_df.columns) == [
        ("AAA", clock("1970-01-01 00:15"), clock("1970-01-01 00:30"), 2, 3, 1, 1),
        ("BBB", None, None, 0, 0, 0, 0),
    ]


def test_duplicate_conflicts_include_reverted_revisions(run_job):
    bars = [bar(0), bar(0, spread=9), bar(0), bar(300), bar(300, close=None, spread=9)]
    bars += [bar(600, low=None), bar(600, low=float("nan"))]
    conflicts_df = run_job(diagnostics.duplicate_conflicts, *bars)
    assert values(
        conflicts_df, "time", "copies", "versions", "changed_columns", "last_close"
    ) == [
        (0, 3, 2, "", 100),
        (300, 2, 2, "close;spread", None),
    ]


def test_clock_offset_follows_daylight_saving(run_job):
    bars = map(bar, ("2018-01-10 01:59", "2018-01-10 02:00", "2018-07-10 02:59"))
    offsets_df = run_job(diagnostics.clock_offset_audit, *bars)
    shifts = values(offsets_df, "offset_minutes", "bars", "date_shift_bars")
    assert shifts == [(120, 2, 1), (180, 1, 1)]


def test_repairs_timestamps_only_for_unambiguously_utc_symbols(run_job):
    bars = [bar(f"{DAY} 21:25", timeframe="M15"), bar(DAY, timeframe="D1")]
    bars.append(bar(f"{DAY} 15:00", timeframe="M15", symbol="EITHER"))
    assert values(
        run_job(diagnostics.repair_utc_stamps, *bars), "symbol", "datetime_market"
    ) == [
        ("AAA", clock("2024-03-03 21:00")),
        ("AAA", clock(f"{DAY} 18:25")),
    ]


def test_gaps_are_assigned_to_hour_of_later_bar(run_job):
    bars = [bar(3300, 100.0), bar(3600, 90.0, spread=8), bar(3901, 120.0)]
    df = run_job(diagnostics.hourly_gap_profile, *bars).drop("symbol", "timeframe")
    assert values(df, *df.columns) == [
        (0, 1, 5, 20, 0, None, None),
        (1, 2, 8, 40, 1, 20, 30),
    ]


def test_rollover_is_abnormal_only_above_five_times_typical_gap(run_job):
    gaps = {"2024-02-12": 0, "2024-02-13": 1, "2024-02-14": 5, "2024-04-18": -6}
    bars = [bar(day, 128.0, "D1", open=128.0 + gap) for day, gap in gaps.items()]
    rollovers_df = run_job(
        diagnostics.rollover_jump_audit, *bars, instruments=[make_instrument()]
    )
    assert values(
        rollovers_df, "expiry_date", "gap_points", "typical_gap_pct", "abnormal"
    ) == [
        (date(2024, 2, 14), 5, 1 / 128, False),
        (date(2024, 4, 17), -6, 1 / 128, True),
    ]


def test_classify_time_gaps_distinguishes_closures_from_missing_data(run_job):
    timestamps = (
        "01 10:00",
        "01 10:05",
        "01 10:15",
        "04 09:00",
        "05 09:00",
        "07 09:00",
    )
    calendar = make_calendar_rows(*[f"2024-03-0{day}" for day in (1, 4, 5, 6, 7)])
    bars = [bar(f"2024-03-{ts}") for ts in timestamps]
    gaps_df = run_job(diagnostics.classify_time_gaps, *bars, market_calendar=calendar)
    gap_rows = values(gaps_df, "time", "gap_kind", "missed_sessions", "suspicious")
    assert [row[1:] for row in gap_rows] == [
        ("intraday_hole", 0, True),
        ("market_closed", 0, False),
        ("overnight", 0, False),
        ("missing_sessions", 1, True),
    ]


def test_session_completeness_counts_bar_at_close_as_unexpected(run_job):
    calendar = make_calendar_rows(DAY, close_minute=555) + make_calendar_rows(
        "2024-03-05"
    )
    bars = map(
        bar, (f"{DAY} 09:00", f"{DAY} 09:01", f"{DAY} 09:15", "2024-03-06 10:00")
    )
    sessions_df = run_job(
        diagnostics.session_completeness, *bars, market_calendar=calendar
    )
    assert [row[3:] for row in values(sessions_df, *sessions_df.columns)] == [
        (3, 1, 2, 2),
        (113, 0, 113, 0),
        (0, 0, 0, 1),
    ]


def test_timeframe_consistency_check_starts_at_first_fine_bar(run_job):
    coarse_bars = [
        bar(0, timeframe="M15"),
        bar(900, 101.0, "M15"),
        bar(1800, timeframe="M15"),
    ]
    bars = [
        *coarse_bars,
        bar(3600, timeframe="M15"),
        *map(bar, (900, 1800, 2100, 2700)),
    ]
    consistency_df = run_job(diagnostics.timeframe_consistency, *bars).filter(
        "timeframe = 'M15'"
    )
    assert consistency_df.first()[2:] == (2, 1, 1, 1, 1)


def test_volume_reliability_compares_bars_with_both_volumes(run_job):
    volumes = [(10, 5), (20, 50), (10, None), (0, 0)]
    bars = [
        bar(n, tick_volume=ticks, real_volume=real)
        for n, (ticks, real) in enumerate(volumes)
    ]
    metrics = run_job(diagnostics.volume_reliability, *bars).first()
    assert metrics[2:] == (date(1970, 1, 1), 4, 2, 1, 1, 1.5, pytest.approx(1))


def test_spread_runs_skip_nulls_and_mode_ties_resolve_to_lowest(run_job):
    bars = [bar(n, spread=spread) for n, spread in enumerate([0, 5, None, 5, 0])]
    assert run_job(diagnostics.spread_reliability, *bars).first()[2:] == (
        4,
        2,
        0,
        0.5,
        2,
        2,
    )


def test_frozen_price_run_requires_three_identical_bars(run_job):
    bars = [
        bar(300 * n, price)
        for n, price in enumerate([50.0, 50.0, 60.0, 60.0, 60.0, 50.0])
    ]
    df = run_job(diagnostics.frozen_price_runs, *bars)
    assert values(df, "first_datetime", "bars", "close") == [
        (clock("1970-01-01 00:10"), 3, 60)
    ]


def test_price_spikes_exclude_wick_equal_to_threshold(run_job):
    df = run_job(
        diagnostics.price_spikes, bar(0, high=120.0), bar(300, high=1000.0, low=75.0)
    )
    assert values(df, "time", "extreme", "wick_pct") == [
        (300, "high", 900),
        (300, "low", 25),
    ]


def test_tick_bar_agreement_flags_prices_only_outside_bar_range(run_job):
    trades = [("10:00", 110.0), ("10:05", 111.0), ("10:09", 100.0), ("10:10", 100.0)]
    ticks = [tick(n, f"{DAY} {time}", price) for n, (time, price) in enumerate(trades)]
    bars = [bar(f"{DAY} 10:00", tick_volume=5), bar(f"{DAY} 10:05", tick_volume=1)]
    agreement_df = run_job(diagnostics.tick_bar_agreement, *bars, ticks=ticks)
    assert agreement_df.first()[2:] == (3, 1, 1, 1, 0.5)
