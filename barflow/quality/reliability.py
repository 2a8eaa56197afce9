"""Cross-timeframe consistency checks and reliability metrics for volume and spread."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    covar_pop,
    expr,
    isnull,
    median,
    min_by,
    stddev_pop,
    struct,
    trunc,
    try_divide,
    when,
)

from barflow.functions.clocks import market_date
from barflow.functions.columns import any_of, null_safe_not_equal
from barflow.market import EXECUTION_TIMEFRAME
from barflow.operators.bars import get_latest_bars, filter_timestamped_rows
from barflow.operators.joins import lookup_join
from barflow.operators.resample import (
    COARSE_TIMEFRAMES,
    partition_fine_bars_by_day,
    resample_bars,
)
from barflow.operators.runs import find_constant_runs
from barflow.schemas import BAR_KEY, PRICES, SERIES, VOLUMES
from barflow.sources.storage import materialize


def check_timeframe_consistency(raw: DataFrame) -> DataFrame:
    """Compare source coarse bars with resampled M5 bars, from each symbol's first M5 timestamp."""
    compared_values = struct(*PRICES, *VOLUMES)
    resampled_bars = resample_bars(partition_fine_bars_by_day(raw))
    source_bars = get_latest_bars(raw, COARSE_TIMEFRAMES)
    joined = resampled_bars.select(*BAR_KEY, compared_values.alias("rolled")).join(
        source_bars.select(*BAR_KEY, compared_values.alias("delivered")),
        list(BAR_KEY),
        "full",
    )
    m5_start_times = materialize(
        filter_timestamped_rows(raw, [EXECUTION_TIMEFRAME])
        .groupBy("symbol")
        .agg(F.min("time").alias("start"))
    )

    def count_since_start(condition: Column) -> Column:
        return count_if(expr("time >= start") & condition)

    def has_mismatch(columns: Sequence[str]) -> Column:
        return any_of(
            null_safe_not_equal(f"rolled.{name}", f"delivered.{name}")
            for name in columns
        )

    is_matched = expr("rolled IS NOT NULL AND delivered IS NOT NULL")
    return (
        lookup_join(joined, m5_start_times, ["symbol"])
        .groupBy(*SERIES)
        .agg(
            count_since_start(is_matched).alias("compared"),
            count_since_start(is_matched & has_mismatch(PRICES)).alias(
                "price_mismatches"
            ),
            count_since_start(is_matched & has_mismatch(VOLUMES)).alias(
                "volume_mismatches"
            ),
            count_since_start(isnull("delivered")).alias("only_rolled"),
            count_since_start(isnull("rolled")).alias("only_delivered"),
        )
    )


def compute_volume_reliability(raw: DataFrame) -> DataFrame:
    """Compare real volume with tick volume per series and month.

    The exact median buffers one month of a series' deduplicated bars, so its memory use is bounded.
    """
    has_volumes = expr("tick_volume > 0 AND real_volume > 0")
    tick_volume, real_volume = (when(has_volumes, col(name)) for name in VOLUMES)
    both_vary = (F.min(tick_volume) < F.max(tick_volume)) & (
        F.min(real_volume) < F.max(real_volume)
    )
    # Spark's corr fails under ANSI mode when either column is constant.
    correlation = try_divide(
        covar_pop(tick_volume, real_volume),
        stddev_pop(tick_volume) * stddev_pop(real_volume),
    )
    return (
        get_latest_bars(raw)
        .groupBy(*SERIES, trunc(market_date("time"), "month").alias("month"))
        .agg(
            count("*").alias("bars"),
            count_if(has_volumes).alias("usable_bars"),
            expr(
                "count_if(tick_volume > 0 AND coalesce(real_volume, 0) <= 0) AS silent_bars"
            ),
            count_if(real_volume < tick_volume).alias("below_ticks_bars"),
            median(real_volume / tick_volume).alias("median_ratio"),
            when(both_vary, correlation).alias("correlation"),
        )
    )


def compute_spread_reliability(raw: DataFrame) -> DataFrame:
    """Measure how much each series' reported spread varies and how long it stays constant."""
    runs = find_constant_runs(
        get_latest_bars(raw).filter("spread IS NOT NULL"), SERIES, ["spread"]
    )
    per_spread = runs.groupBy(*SERIES, "spread").agg(
        F.sum("bars").alias("bars"),
        count("*").alias("runs"),
        F.max("bars").alias("longest"),
    )
    return per_spread.groupBy(*SERIES).agg(
        F.sum("bars").alias("bars"),
        count("*").alias("distinct_spreads"),
        min_by("spread", struct(-col("bars"), "spread")).alias("modal_spread"),
        (F.max("bars") / F.sum("bars")).alias("modal_share"),
        (F.sum("runs") - 1).alias("changes"),
        F.max("longest").alias("longest_run"),
    )
