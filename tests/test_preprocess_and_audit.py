"""Tests for preprocessing and the audit, using small inputs with hand-calculated results."""

import pytest

from barflow import schemas
from barflow.operators.gaps import preprocess
from barflow.plans.audit import audit_bars, quality_verdict
from barflow.plans.preprocessing import preprocess_bars
from barflow.plans.releases import publish_approved_bars
from barflow.quality import gate, profile
from barflow.schemas import DOUBLE, STRING, build_schema
from barflow.sources.tables import Tables
from tests.builders import (
    bar,
    make_clean_bars,
    clock,
    make_df,
    make_raw_rows,
    make_raw_bars_df,
    seconds,
    values,
    write_tables,
)
from tests.compare import assert_same_rows

# Covers a duplicate bar, an out-of-order bar with zero prices, a holiday gap, a bar with
# high < low at the session's last timestamp, and an after-hours bar.
SEVEN_BARS = [
    ("2024-02-09 18:15", 128000, 128100, 127950, 128050, 100, 5, 400),
    ("2024-02-09 18:20", 128050, 128100, 128000, 128055, 80, 5, 300),
    ("2024-02-09 18:20", 128050, 128100, 128000, 128060, 90, 5, 350),
    ("2024-02-14 13:05", 129400, 129450, 0, 0, 0, 10, 0),
    ("2024-02-14 13:00", 129420, 129500, 129380, 129450, 500, 5, 2000),
    ("2024-02-14 18:25", 129300, 129200, 129350, 129310, 60, -5, None),
    ("2024-02-14 18:30", 129310, 129320, 129300, 129315, 10, 0, 20),
]


@pytest.fixture(scope="module")
def raw(spark):
    bars = [bar(time, **dict(zip(schemas.VALUES, rest))) for time, *rest in SEVEN_BARS]
    return make_raw_bars_df(spark, *bars)


def test_gap_features(raw):
    columns = (
        "minutes_since_prev",
        "has_time_gap",
        "is_session_start",
        "gap_points",
        "gap_pct",
    )
    assert values(preprocess(raw), "datetime_market", *columns, "gap_direction") == [
        (clock("2024-02-09 18:15"), None, False, True, None, None, 0),
        (clock("2024-02-09 18:20"), 5, False, False, 0, 0, 0),
        (clock("2024-02-14 13:00"), 6880, True, True, 1360, 1360 / 128060, 1),
        (clock("2024-02-14 13:05"), 5, False, False, -50, -50 / 129450, -1),
        (clock("2024-02-14 18:25"), 320, True, False, 129300, None, 1),
        (clock("2024-02-14 18:30"), 5, False, False, 0, 0, 0),
    ]


def test_series_profile(raw):
    metrics = profile.build_series_profile(
        profile.time_steps(raw), profile.compute_value_counts(raw)
    )
    assert metrics.first().asDict() == {
        "symbol": "AAA",
        "timeframe": "M5",
        "rows": 7,
        "valid_time_rows": 7,
        "duplicate_time_rows": 1,
        "normalized_unique_time_rows": 6,
        "first_utc_to_market": clock("2024-02-09 15:15"),
        "last_utc_to_market": clock("2024-02-14 15:30"),
        "first_raw_clock": clock("2024-02-09 18:15"),
        "last_raw_clock": clock("2024-02-14 18:30"),
        "unique_days_raw_clock": 2,
        "utc_market_official_pct": 100.0,
        "raw_clock_official_pct": 85.7143,
        "utc_market_decision_pct": 100.0,
        "raw_clock_decision_pct": 28.5714,
        "gap_rows": 2,
        "gap_rows_pct": 28.5714,
        "max_minutes_since_prev": 6880.0,
        "real_volume_zero_pct": 28.5714,
        "tick_volume_zero_pct": 14.2857,
        "spread_mean": 3.5714,
        "spread_p95": 8.5,
        "spread_max": 10.0,
        "spread_negative_rows": 1,
        "high_low_anomalies": 1,
        "high_price_anomalies": 1,
        "low_price_anomalies": 1,
        "non_positive_price_rows": 1,
    }


def test_hourly_profile(raw):
    hourly = profile.hourly_profile(profile.compute_value_counts(raw)).drop(
        *schemas.SERIES
    )
    assert values(hourly, *hourly.columns) == [
        ("raw_clock", 13, 2, 7.5, 9.75, 250, 50),
        ("raw_clock", 18, 5, 2.0, 5.0, 68, 20),
        ("utc_to_market", 10, 2, 7.5, 9.75, 250, 50),
        ("utc_to_market", 15, 5, 2.0, 5.0, 68, 20),
    ]


def test_null_timestamps_are_deduplicated_and_sorted_last(spark):
    times = [1, 1, 2, 10, None, None]
    raw = make_raw_bars_df(spark, *[bar(time, 100 + n) for n, time in enumerate(times)])
    assert tuple(profile.count_timestamps(raw).first())[2:] == (6, 4, 2, 3)
    null_time_bars = preprocess(raw).filter("time IS NULL")
    assert values(null_time_bars, "open", "gap_points", "is_session_start") == [
        (105, 2, True)
    ]


def test_longest_gaps_break_ties_by_earliest_timestamp(spark):
    raw = make_raw_bars_df(spark, *[bar(time) for time in (0, 600, 1200, 2400, 3000)])
    gap_times = values(
        profile.gap_extremes(profile.time_steps(raw), limit=2), "datetime_raw_clock"
    )
    assert gap_times == [clock("1970-01-01 00:10"), clock("1970-01-01 00:40")]


def test_clock_inference_requires_min_coverage_and_margin(spark):
    cases = [
        ("D1", None, None, "raw_clock_daily"),
        ("M5", 80, 95, "utc_to_market"),
        ("M5", 94.9999, 0, "review"),
        ("M5", 95, 80, "raw_clock"),
        ("M5", 95, 80.0001, "review"),
    ]
    schema = build_schema(
        timeframe=STRING, raw_clock_official_pct=DOUBLE, utc_market_official_pct=DOUBLE
    )
    coverage = make_df(spark, schema, [dict(zip(schema.names, case)) for case in cases])
    actual = coverage.withColumn("advice", profile.infer_clock())
    assert values(actual, *actual.columns) == cases


def test_preprocessing_is_idempotent(spark, awkward_data, tmp_path):
    processed = preprocess_bars(spark, awkward_data, tmp_path)
    assert_same_rows(
        preprocess(processed.selectExpr("*", "0L AS ingest_seq")), processed
    )


def test_preprocessing_fails_before_writing_if_columns_are_missing(
    spark, raw, tmp_path
):
    raw.drop("spread", "low").write.parquet(Tables(spark, tmp_path).path("raw_bars"))
    with pytest.raises(ValueError, match="low, spread"):
        preprocess_bars(spark, tmp_path, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_missing_column_blocks_audit_and_release(spark, tmp_path):
    incomplete = make_raw_bars_df(spark, *make_clean_bars("AAA")).drop("real_volume")
    incomplete.write.parquet(Tables(spark, tmp_path).path("raw_bars"))
    assert values(audit_bars(spark, tmp_path), "blockers", "warnings") == [(1, 0)]
    with pytest.raises(ValueError, match="real_volume"):
        publish_approved_bars(spark, tmp_path)


def test_preprocessing_writes_series_in_time_order_and_reports_row_counts(
    spark, tmp_path
):
    times = [None, *range(30_000, 0, -300)]
    rows = make_raw_rows(*map(bar, times), bar(300), bar(0, timeframe="M1"))
    preprocess_bars(spark, write_tables(tmp_path, raw_bars=rows), tmp_path)
    part_files = sorted((tmp_path / "processed/symbol=AAA/timeframe=M5").glob("part-*"))
    stored_times = [
        row.time
        for path in part_files
        for row in spark.read.parquet(str(path)).collect()
    ]
    assert stored_times == times[::-1]
    for report, expected in {
        "rows_written": ("M5", "101"),
        "rejected_rows": ("M1", "1"),
    }.items():
        actual = spark.read.csv(str(tmp_path / report), header=True)
        assert values(actual, "timeframe", "rows") == [expected]


def test_preprocessing_rerun_removes_series_missing_from_source(spark, tmp_path):
    preprocess_bars(
        spark,
        write_tables(tmp_path, raw_bars=make_raw_rows(bar(0, symbol="OLD"))),
        tmp_path,
    )
    reprocessed = preprocess_bars(
        spark, write_tables(tmp_path, raw_bars=make_raw_rows(bar(0))), tmp_path
    )
    assert values(reprocessed, "symbol") == ["AAA"]


def test_audit_and_quality_verdict_block_millisecond_timestamps(spark, tmp_path):
    # Parsed as epoch seconds, these timestamps all fall at noon, tens of millennia from now.
    timestamps_ms = [
        (seconds("2024-03-04 12:03:36") + day * 86400) * 1000 for day in range(40)
    ]
    data_dir = write_tables(
        tmp_path,
        raw_bars=make_raw_rows(*make_clean_bars("AAA"), *map(bar, timestamps_ms)),
    )
    for job in (audit_bars, quality_verdict):
        assert values(job(spark, data_dir), "blockers", "verdict") == [(1, "blocked")]


def test_audit_detects_stale_processed_table(spark, tmp_path):
    def run_audit(*extra_bars):
        data_dir = write_tables(
            tmp_path, raw_bars=make_raw_rows(*make_clean_bars("AAA"), *extra_bars)
        )
        audit_bars(spark, data_dir, tmp_path, processed_dir=tmp_path / "processed")
        return values(
            spark.read.parquet(str(tmp_path / "report/findings")), "rule", "timeframes"
        )

    preprocess_bars(
        spark,
        write_tables(tmp_path, raw_bars=make_raw_rows(*make_clean_bars("AAA"))),
        tmp_path,
    )
    assert run_audit() == []
    assert run_audit(bar("2024-03-04 12:05")) == [("row_delta", "M5")]


def make_twenty_bars(symbol, after_hours=0, silent=0):
    """Extend a clean symbol to twenty M5 bars, optionally with after-hours or zero-volume bars."""
    noon = seconds("2024-03-05 12:00")
    night = seconds("2024-03-05 20:00")
    times = [(night if n < after_hours else noon) + 300 * n for n in range(19)]
    return make_clean_bars(symbol) + [
        bar(time, symbol=symbol, real_volume=0 if n < silent else 1)
        for n, time in enumerate(times)
    ]


def test_audit_writes_all_tables_and_returns_verdict_per_symbol(spark, tmp_path):
    rows = make_raw_rows(
        *make_twenty_bars("ON_THE_LIMITS", after_hours=1, silent=4),
        *make_twenty_bars("LATE", after_hours=2),
        *make_twenty_bars("SILENT", silent=5),
        *make_clean_bars("NO_DAILY")[1:],
        *make_clean_bars("NO_M5")[:-1],
        bar("2024-03-04 12:00", symbol="REVISED", high=1.0),
        *make_clean_bars("REVISED"),
        *make_clean_bars("UNTIMED"),
        bar(None, symbol="UNTIMED"),
    )
    verdicts = audit_bars(spark, write_tables(tmp_path, raw_bars=rows), tmp_path)
    assert values(verdicts, *verdicts.columns) == [
        ("LATE", 1, 0, "blocked"),
        ("NO_DAILY", 1, 1, "blocked"),
        ("NO_M5", 2, 1, "blocked"),
        ("ON_THE_LIMITS", 0, 0, "approved"),
        ("REVISED", 1, 1, "blocked"),
        ("SILENT", 0, 1, "approved_with_warnings"),
        ("UNTIMED", 0, 1, "approved_with_warnings"),
    ]
    column_counts = {
        "raw_summary": 34,
        "daily_counts": 4,
        "daily_counts_summary": 6,
        "hourly_profile": 9,
        "gap_extremes": 10,
        "comparison": 16,
        "operational_windows": 6,
        "findings": 4,
        "verdicts": 6,
    }
    tables = {
        name: spark.read.parquet(str(tmp_path / "report" / name))
        for name in column_counts
    }
    assert {name: len(table.first()) for name, table in tables.items()} == column_counts
    expected = gate.list_rule_failures(
        gate.compute_store_metrics(make_df(spark, schemas.RAW_BARS, rows))
    )
    assert_same_rows(tables["findings"], expected)
