"""Tests for streaming jobs with late data, duplicates, varying batch boundaries and crashes."""

import os
import time
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from barflow.market import DAY
from barflow.plans import streams
from barflow.plans.definitions import load_job_sql
from barflow.streaming.bars import (
    BarIngest,
    DecisionEntries,
    GapFeatures,
    QualityMonitor,
)
from barflow.streaming.ticks import LiveBars, TradingSpells
from tests.builders import make_arrow_table, bar, batch, clock, rate, tick, values
from tests.compare import assert_same_rows, run_sql
from tests.failures import Stopped, stopping_before_marker


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that writes input rows, runs a new job instance and returns its result."""
    input_dir, file_ids = tmp_path / "inbox", count()
    input_dir.mkdir()

    def run(job_type, *rows, age_seconds=0):
        if rows:
            path = input_dir / f"{next(file_ids)}.parquet"
            mtime = time.time() - age_seconds
            pq.write_table(make_arrow_table(job_type.schema, rows), path)
            os.utime(path, (mtime, mtime))
        job = job_type(spark, str(input_dir), str(tmp_path / "out"))
        job.catch_up()
        return job.result()

    return run


def make_job_crashing_after_write(job_type):
    """Return a job subclass that crashes after writing a batch, before the checkpoint commit."""

    class CrashingJob(job_type):
        def store(self, batch_df, version):
            super().store(batch_df, version)
            raise Stopped

    return CrashingJob


def test_ingest_keeps_first_record_and_backfills_across_crashes(deliver):
    deliver(BarIngest, batch(1, [rate("2025-01-02", 1.0)]))
    with stopping_before_marker("finished/1-1"), pytest.raises(StreamingQueryException):
        deliver(BarIngest, batch(2, [rate("2025-01-02", 2.0), rate("1999-01-01", 2.0)]))
    with pytest.raises(StreamingQueryException):
        deliver(make_job_crashing_after_write(BarIngest))
    stored_df = deliver(BarIngest, batch(3, [rate("1999-01-01", 3.0)]), batch(4, None))
    assert values(stored_df, "open", "batch_id") == [(1, 1), (2, 2)]


def make_daily_batch(job_type, day_of_month):
    """Build one day's input, which adds new rows to the job's output table."""
    day = f"2024-03-0{day_of_month}"
    return {
        "batch_id": [
            batch(2 * day_of_month, [rate(f"{day} 10:00")], timeframe="M15"),
            batch(2 * day_of_month + 1, [rate(f"{day} 10:15")]),
        ],
        "ingest_seq": [bar(f"{day} 10:00", ingest_seq=day_of_month)],
        "seq": [tick(day_of_month, f"{day} 10:00")],
    }[job_type.arrival_order]


@pytest.mark.parametrize(
    "job_type",
    [BarIngest, DecisionEntries, GapFeatures, QualityMonitor, LiveBars, TradingSpells],
)
def test_reads_year_old_file_after_restart_without_state_store(
    deliver, tmp_path, job_type
):
    rows_per_batch = deliver(job_type, *make_daily_batch(job_type, 5)).count()
    backfilled_df = deliver(
        job_type, *make_daily_batch(job_type, 6), age_seconds=365 * DAY
    )
    assert backfilled_df.count() == 2 * rows_per_batch > 0
    assert not (tmp_path / "out/progress/state").exists()


def test_entry_matches_out_of_order_and_updates_on_late_data(deliver):
    def match_entries(*batches):
        return values(deliver(DecisionEntries, *batches), "signal_close", "entry_price")

    assert (
        match_entries(
            batch(1, [rate("2024-03-04 10:10", 3.0), rate("2024-03-04 10:15", 4.0)])
        )
        == []
    )
    assert match_entries(
        batch(2, [rate("2024-03-04 09:45", 1.0)], timeframe="M15")
    ) == [(1, 3)]
    assert match_entries(batch(3, [rate("2024-03-04 10:00", open=None)])) == [(1, None)]


def test_gap_features_use_highest_ingest_seq_regardless_of_arrival_order(deliver):
    def compute_gaps(*bars):
        return values(deliver(GapFeatures, *bars), "time", "ingest_seq", "gap_points")

    compute_gaps(bar(0, 100.0, ingest_seq=5), bar(600, 130.0, ingest_seq=6))
    updated_gaps = compute_gaps(
        bar(300, 110.0, ingest_seq=7), bar(0, 999.0, ingest_seq=1)
    )
    assert updated_gaps == [(0, 5, None), (300, 7, 10), (600, 6, 20)]


def test_monitor_counts_replayed_batch_once(deliver):
    deliver(
        QualityMonitor, bar(None, ingest_seq=1), bar("2024-03-04 12:00", ingest_seq=2)
    )
    with pytest.raises(StreamingQueryException):
        deliver(
            make_job_crashing_after_write(QualityMonitor),
            bar(None, ingest_seq=3, real_volume=0),
        )
    counters_df = deliver(
        QualityMonitor, bar(None, ingest_seq=4), bar("2024-03-04", ingest_seq=5)
    )
    assert values(counters_df, "rows", "alert") == [(2, "blocker"), (3, "warning")]


def test_late_tick_updates_bar_and_duplicate_is_counted_once(deliver):
    first_tick = tick(1, "2024-03-04 10:01", 10.0)
    deliver(LiveBars, first_tick, tick(2, "2024-03-05 10:00", 50.0))
    with stopping_before_marker("bars/finished/1-1"), pytest.raises(
        StreamingQueryException
    ):
        deliver(LiveBars, first_tick, tick(3, "2024-03-04 10:00", 20.0))
    bars_df = deliver(LiveBars).filter("timeframe = 'M5'")
    assert values(bars_df, "open", "close", "tick_volume") == [(20, 10, 2), (50, 50, 1)]


def test_late_tick_merges_two_sessions_across_midnight(deliver):
    def sessionize(job_type, *ticks):
        return values(deliver(job_type, *ticks), "first_ts", "ticks", "pause_seconds")

    first_ts = "2024-03-04 23:56"
    second_ts = "2024-03-05 00:06"
    third_ts = "2024-03-05 00:11:00.5"
    assert sessionize(
        TradingSpells, tick(1, first_ts), tick(2, second_ts), tick(3, third_ts)
    ) == [
        (clock(first_ts), 1, None),
        (clock(second_ts), 1, 600),
        (clock(third_ts), 1, 300.5),
    ]
    with pytest.raises(StreamingQueryException):
        sessionize(
            make_job_crashing_after_write(TradingSpells), tick(4, "2024-03-05 00:01")
        )
    merged_sessions = sessionize(TradingSpells, tick(1, first_ts), tick(5, None))
    assert merged_sessions == [(clock(first_ts), 3, None), (clock(third_ts), 1, 300.5)]


@pytest.mark.parametrize("marker", ["delivery-00001/_LANDED", "finished/2-2"])
def test_interrupted_replay_counts_each_row_exactly_once(
    spark, awkward_data, tmp_path, marker
):
    with stopping_before_marker(marker), pytest.raises(
        (Stopped, StreamingQueryException)
    ):
        streams.stream_quality_monitor(spark, awkward_data, tmp_path)
    resumed_df = streams.stream_quality_monitor(spark, awkward_data, tmp_path)
    assert_same_rows(
        resumed_df, run_sql(load_job_sql("stream_quality_monitor"), awkward_data)
    )


@pytest.mark.parametrize(
    ("job", "deliveries"),
    [
        (streams.ingest_bar_stream, 5),
        (streams.stream_decision_entries, 1),
        (streams.stream_gap_features, 5),
        (streams.stream_quality_monitor, 1),
        (streams.stream_build_bars, 1),
        (streams.stream_trading_spells, 5),
    ],
)
def test_result_is_independent_of_batch_boundaries(
    spark, awkward_data, tmp_path, job, deliveries
):
    job(spark, awkward_data, tmp_path, deliveries=deliveries)
    rerun_df = job(spark, awkward_data, tmp_path, deliveries=deliveries)
    assert_same_rows(rerun_df, run_sql(load_job_sql(job.__name__), awkward_data))
