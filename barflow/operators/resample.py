"""Aggregate ticks into bars and resample fine bars to coarser timeframes.

Intervals are aligned to wall-clock midnight and include their start but not their end. Empty
intervals produce no bar. A bar's spread is the minimum spread in its interval.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, min_by, struct

from barflow.functions.clocks import to_epoch_seconds, interval_start
from barflow.functions.columns import explode_records
from barflow.functions.numbers import nan_to_null
from barflow.market import (
    DAY,
    EXECUTION_BAR_SECONDS,
    EXECUTION_TIMEFRAME,
    MINUTE,
    TIMEFRAME_MINUTES,
    TIMEFRAMES,
)
from barflow.operators.bars import (
    BarPartitioning,
    get_latest_bars,
    filter_timestamped_rows,
)
from barflow.schemas import BAR_KEY, VALUES
from barflow.session import estimate_num_partitions

COARSE_TIMEFRAMES = tuple(name for name in TIMEFRAMES if name != EXECUTION_TIMEFRAME)
TICK_KEY = ("symbol", "seq")


def deduplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Drop ticks with a null timestamp and deduplicate. Rows with the same key are identical."""
    return ticks.filter("ts IS NOT NULL").dropDuplicates(list(TICK_KEY))


def filter_priced_ticks(ticks: DataFrame) -> DataFrame:
    """Return the ticks that have a positive price."""
    return ticks.filter(nan_to_null("price") > 0)


def aggregate_ticks_to_bars(
    ticks: DataFrame, timeframes: Sequence[str] = TIMEFRAMES, tasks: int | None = None
) -> DataFrame:
    """Aggregate deduplicated, priced ticks into five-minute bars once, then resample those bars.

    If ``tasks`` is set, repartition by day into that many partitions before resampling.
    """
    bar_start = interval_start(to_epoch_seconds("ts"), EXECUTION_BAR_SECONDS).alias(
        "time"
    )
    sortable_tick = struct("ts", "seq", "price")
    fine_bars = ticks.groupBy("symbol", bar_start).agg(
        F.min(sortable_tick)["price"].alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max(sortable_tick)["price"].alias("close"),
        count("*").alias("tick_volume"),
        F.min("spread").alias("spread"),
        F.sum(coalesce("volume", lit(0))).alias("real_volume"),
    )
    if tasks:
        fine_bars = BarPartitioning(tasks, _day_start()).deal(fine_bars)
    return resample_bars(fine_bars, timeframes).drop("source_bars")


def partition_fine_bars_by_day(raw_bars: DataFrame) -> DataFrame:
    """Return the latest five-minute bars partitioned by day, scaling partitions to the input."""
    num_partitions = estimate_num_partitions(
        filter_timestamped_rows(raw_bars, [EXECUTION_TIMEFRAME])
    )
    return get_latest_bars(
        raw_bars, [EXECUTION_TIMEFRAME], BarPartitioning(num_partitions, _day_start())
    )


def resample_bars(
    fine_bars: DataFrame, timeframes: Sequence[str] = COARSE_TIMEFRAMES
) -> DataFrame:
    """Resample deduplicated five-minute bars to each timeframe, keeping incomplete intervals.

    Open and close come from the first and last bar, even if null. Other aggregates ignore nulls.
    No interval crosses midnight, so input that is partitioned by day needs no shuffle.
    """
    intervals = explode_records(
        {
            "timeframe": name,
            "time": interval_start("fine_time", TIMEFRAME_MINUTES[name] * MINUTE),
        }
        for name in timeframes
    )
    source_bars = fine_bars.select(
        "symbol",
        _day_start().alias("midnight"),
        col("time").alias("fine_time"),
        *VALUES
    )
    return (
        source_bars.select("*", intervals)
        .groupBy(*BAR_KEY, "midnight")
        .agg(
            min_by("open", "fine_time").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", "fine_time").alias("close"),
            F.sum("tick_volume").alias("tick_volume"),
            F.min("spread").alias("spread"),
            F.sum("real_volume").alias("real_volume"),
            count("*").alias("source_bars"),
        )
        .drop("midnight")
    )


def _day_start() -> Column:
    return interval_start("time", DAY)
