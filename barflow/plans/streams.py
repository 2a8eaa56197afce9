"""Streaming jobs replayed over historical data.

Each job writes its source table to ``inbox`` in ``deliveries`` batches, stopping and resuming the
stream between them, and requires its own ``out_dir``. To consume a live folder instead, create
the job from ``barflow.streaming`` and call ``start``.
"""

from pyspark.sql import DataFrame, SparkSession

from barflow.sources.storage import resolve_output_folder
from barflow.sources.tables import Tables
from barflow.streaming.bars import (
    BarIngest,
    DecisionEntries,
    GapFeatures,
    QualityMonitor,
)
from barflow.streaming.job import StreamJob
from barflow.streaming.ticks import LiveBars, TradingSpells

DELIVERIES = 3


def ingest_bar_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Consume the feed's overlapping batches as a stream, and store each bar exactly once."""
    return _replay_stream(
        BarIngest, Tables(spark, data_dir).rate_batches(), out_dir, deliveries
    )


def stream_decision_entries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Join streaming M15 closes to the M5 bar that opens next, regardless of arrival order."""
    return _replay_stream(
        DecisionEntries, Tables(spark, data_dir).rate_batches(), out_dir, deliveries
    )


def stream_gap_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Maintain gap features over a bar stream, recomputing them after late or revised bars."""
    return _replay_stream(
        GapFeatures, Tables(spark, data_dir).raw_bars(), out_dir, deliveries
    )


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Monitor incoming bars, maintaining daily quality counters and an alert level per series."""
    return _replay_stream(
        QualityMonitor, Tables(spark, data_dir).raw_bars(), out_dir, deliveries
    )


def stream_build_bars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Aggregate a tick stream into M15 and M5 bars, updating them when late ticks arrive."""
    return _replay_stream(
        LiveBars, Tables(spark, data_dir).ticks(), out_dir, deliveries
    )


def stream_trading_spells(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Sessionize the tick stream into periods of continuous trading to detect interruptions."""
    return _replay_stream(
        TradingSpells, Tables(spark, data_dir).ticks(), out_dir, deliveries
    )


def _replay_stream(
    job: type[StreamJob], history: DataFrame, out_dir: str | None, deliveries: int
) -> DataFrame:
    spark = history.sparkSession
    out_dir = resolve_output_folder(spark, out_dir, "stream")
    return job(spark, f"{out_dir}/inbox", out_dir).replay(history, deliveries)
