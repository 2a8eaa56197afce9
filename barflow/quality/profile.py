"""Data quality metrics for raw series.

Unknown timeframes are ignored and duplicates are counted. The metrics derive from two aggregations
of the raw rows, ``time_steps`` and ``compute_value_counts``. A single report leaves them lazy so
Spark can prune unused work; the full audit materializes each once and reuses it for all tables.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    equal_null,
    expr,
    isnotnull,
    lit,
    median,
    row_number,
    try_divide,
    when,
)

from barflow import market
from barflow.functions import clocks, prices
from barflow.functions.columns import alias_columns, explode_records, sum_where
from barflow.functions.numbers import percent, round_metric
from barflow.operators.bars import (
    get_latest_bars,
    filter_timeframes,
    filter_timestamped_rows,
    nan_prices_to_null,
)
from barflow.operators.gaps import (
    has_time_gap,
    minutes_since_prev,
    get_latest_bars_with_previous,
    with_previous_bar,
)
from barflow.operators.quantiles import Histogram
from barflow.schemas import BAR_KEY, SERIES

FIT_WINDOWS = {"official": market.OFFICIAL_SESSION, "decision": market.DECISION_WINDOW}
LONGEST_GAPS_LIMIT = 25
# Processed bars that include these columns can be used in place of ``time_steps``.
STEP_DETAIL_COLUMNS = ("copies", "prev_time", "prev_close")


def time_steps(raw: DataFrame, *, rescan: bool = False) -> DataFrame:
    """Return one row per series and timestamp, with its row count (``copies``) and ``prev_time``.

    Rows that follow a time gap also have the latest ``open`` and the previous bar's latest close.
    For ``rescan``, see ``get_latest_bars_with_previous``.
    """
    return get_latest_bars_with_previous(raw, "open", "close", rescan=rescan).select(
        *BAR_KEY,
        "copies",
        "prev_time",
        *[
            when(has_time_gap(), col(name)).alias(name)
            for name in ("open", "prev_close")
        ],
    )


def compute_value_counts(raw: DataFrame) -> DataFrame:
    """Compute additive counts and sums by series, hour under each time interpretation, and spread.

    Unknown timeframes are included, so the result also shows which series exist.
    """
    hour_columns = {
        "raw_clock": clocks.hour_of_day("time"),
        "utc_to_market": clocks.hour_of_day(clocks.utc_to_market_seconds("time")),
    }
    return (
        nan_prices_to_null(raw)
        .groupBy(*SERIES, *alias_columns(hour_columns), "spread")
        .agg(
            _rows(),
            F.sum(col("tick_volume").cast("double")).alias("ticks"),
            F.count("tick_volume").alias("rows_with_ticks"),
            *alias_columns(_zero_volume_counts() | _anomaly_counts()),
        )
    )


def count_timestamps(raw: DataFrame) -> DataFrame:
    """Count total, timestamped and duplicate rows, and distinct timestamps, per series.

    Null timestamps are treated as equal when counting duplicates.
    """
    return _count_rows_per_timestamp(raw).groupBy(*SERIES).agg(*_timestamp_measures())


def compute_time_coverage(raw: DataFrame) -> DataFrame:
    """Return each series' time range under both interpretations, and its count of market dates."""
    distinct_days = count_distinct(clocks.epoch_day("time")).alias(
        "unique_days_raw_clock"
    )
    return (
        _with_audit_time(filter_timeframes(raw))
        .groupBy(*SERIES)
        .agg(*_coverage_measures(), distinct_days)
    )


def session_fit(raw: DataFrame) -> DataFrame:
    """Compute the percentage of timestamped rows within trading hours, per series.

    The result covers both time interpretations and includes the recommended one.
    """
    fit_metrics = (
        _with_audit_time(filter_timeframes(raw))
        .groupBy(*SERIES)
        .agg(*_fit_measures(lit(1)))
    )
    return fit_metrics.withColumn("recommended_time_interpretation", infer_clock())


def infer_clock() -> Column:
    """Return the time interpretation that clearly best fits the official session, else ``review``."""
    raw_pct = col("raw_clock_official_pct")
    utc_pct = col("utc_market_official_pct")

    def is_better_fit(pct: Column, other_pct: Column) -> Column:
        return (pct >= market.MIN_SESSION_PCT) & (
            pct - other_pct >= market.MIN_CLOCK_LEAD_PCT
        )

    return (
        when(col("timeframe") == "D1", "raw_clock_daily")
        .when(is_better_fit(raw_pct, utc_pct), "raw_clock")
        .when(is_better_fit(utc_pct, raw_pct), "utc_to_market")
        .otherwise("review")
    )


def compute_gap_stats(steps: DataFrame) -> DataFrame:
    """Compute the gap count, its percentage of timestamped rows and the longest step per series.

    A gap is a step in ``time_steps`` that is longer than the bar duration.
    """
    return steps.groupBy(*SERIES).agg(*_gap_measures())


def compute_zero_volume_share(raw: DataFrame) -> DataFrame:
    """Compute the percentage of all rows with zero or null volume, for real and tick volume."""
    zero_counts = _zero_volume_counts()
    percentages = {
        f"{name}_pct": percent(count, F.count("*"))
        for name, count in zero_counts.items()
    }
    return (
        filter_timeframes(raw)
        .groupBy(*SERIES)
        .agg(_rows(), *alias_columns(percentages))
    )


def compute_spread_stats(raw: DataFrame) -> DataFrame:
    """Compute the mean, exact 95th percentile and maximum spread, and count negative spreads."""
    histogram = Histogram(SERIES, "spread")
    spread_counts = filter_timeframes(raw).groupBy(*SERIES, "spread").agg(_rows())
    return histogram.summarize(spread_counts, *_spread_measures(histogram))


def count_ohlc_anomalies(raw: DataFrame) -> DataFrame:
    """Count the rows that fail each of four independent OHLC price checks."""
    return (
        filter_timeframes(raw).groupBy(*SERIES).agg(*alias_columns(_anomaly_counts()))
    )


def build_series_profile(steps: DataFrame, value_counts: DataFrame) -> DataFrame:
    """Compute all of the metrics above from ``time_steps`` and ``compute_value_counts``."""
    is_new_day = ~equal_null(clocks.epoch_day("time"), clocks.epoch_day("prev_time"))
    time_metrics = (
        _with_audit_time(steps)
        .groupBy(*SERIES)
        .agg(
            *_timestamp_measures(),
            *_coverage_measures(),
            count_if(isnotnull("time") & is_new_day).alias("unique_days_raw_clock"),
            *_fit_measures(col("copies")),
            *_gap_measures(),
        )
    )
    histogram = Histogram(SERIES, "spread")
    value_metrics = histogram.summarize(
        value_counts,
        *[_percent_of_rows(name) for name in _zero_volume_counts()],
        *_spread_measures(histogram),
        *[F.sum(name).alias(name) for name in _anomaly_counts()],
    )
    return time_metrics.join(value_metrics, list(SERIES))


def daily_counts(df: DataFrame) -> DataFrame:
    """Count timestamped rows per series and market date, omitting dates with no rows.

    ``df`` may be raw rows or the output of ``time_steps``.
    """
    row_count = F.sum("copies").alias("rows") if "copies" in df.columns else _rows()
    daily_counts = (
        filter_timestamped_rows(df)
        .groupBy(*SERIES, clocks.epoch_day("time").alias("day"))
        .agg(row_count)
    )
    return daily_counts.select(
        *SERIES, clocks.epoch_day_to_date("day").alias("date"), "rows"
    )


def daily_counts_summary(daily_counts: DataFrame) -> DataFrame:
    """Aggregate ``daily_counts`` into a day count and the min, median and max rows per day.

    The exact median buffers one value per day of a series, so its memory use is bounded.
    """
    return daily_counts.groupBy(*SERIES).agg(
        F.count("*").alias("days"),
        F.min("rows").alias("min_rows_per_day"),
        median("rows").alias("median_rows_per_day"),
        F.max("rows").alias("max_rows_per_day"),
    )


def hourly_profile(value_counts: DataFrame) -> DataFrame:
    """Aggregate row counts, spread and volume by hour of day under each time interpretation.

    ``value_counts`` is the output of ``compute_value_counts``.
    """
    per_interpretation = explode_records(
        {"interpretation": name, "hour": col(name)}
        for name in ("raw_clock", "utc_to_market")
    )
    histogram = Histogram((*SERIES, "interpretation", "hour"), "spread")
    tick_volume_mean = try_divide(F.sum("ticks"), F.sum("rows_with_ticks"))
    return histogram.summarize(
        filter_timeframes(value_counts)
        .select("*", per_interpretation)
        .filter("hour IS NOT NULL"),
        F.sum("rows").alias("rows"),
        round_metric(histogram.mean()).alias("spread_mean"),
        round_metric(histogram.quantile(0.95)).alias("spread_p95"),
        round_metric(tick_volume_mean).alias("tick_volume_mean"),
        _percent_of_rows("real_volume_zero"),
    )


def gap_extremes(steps: DataFrame, limit: int = LONGEST_GAPS_LIMIT) -> DataFrame:
    """Return each series' ``limit`` longest gaps in ``time_steps``, ranking earlier ties first."""
    rank_window = Window.partitionBy(*SERIES).orderBy(
        desc("minutes_since_prev"), "time"
    )
    return (
        steps.filter(has_time_gap())
        .withColumn("minutes_since_prev", minutes_since_prev())
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= limit)
        .select(
            *SERIES,
            clocks.market_clock("time").alias("datetime_raw_clock"),
            clocks.audit_clock("time").alias("datetime_utc_to_market"),
            clocks.market_clock("prev_time").alias("prev_datetime_raw_clock"),
            "minutes_since_prev",
            clocks.require_timeframe_minutes().alias("expected_minutes"),
            "open",
            "prev_close",
            expr("open - prev_close").alias("gap_points"),
        )
    )


def build_hourly_gap_profile(raw: DataFrame) -> DataFrame:
    """Aggregate max spread, volume, time gaps and price gaps of the latest bars by market hour."""
    price_gap = expr("abs(open - prev_close)")
    return (
        with_previous_bar(get_latest_bars(raw), "close")
        .groupBy(*SERIES, clocks.hour_of_day("time").alias("hour"))
        .agg(
            F.count("*").alias("bars"),
            F.max("spread").alias("spread_max"),
            F.sum("real_volume").alias("real_volume"),
            count_if(has_time_gap()).alias("time_gap_bars"),
            avg(price_gap).alias("gap_abs_mean"),
            F.max(price_gap).alias("gap_abs_max"),
        )
    )


def _rows() -> Column:
    return F.count("*").alias("rows")


def _percent_of_rows(count_col: str) -> Column:
    return percent(F.sum(count_col), F.sum("rows")).alias(f"{count_col}_pct")


def _count_rows_per_timestamp(raw: DataFrame) -> DataFrame:
    return filter_timeframes(raw).groupBy(*BAR_KEY).agg(F.count("*").alias("copies"))


def _with_audit_time(df: DataFrame) -> DataFrame:
    return df.withColumn("audit_time", clocks.utc_to_market_seconds("time"))


def _timestamp_measures() -> list[Column]:
    return [
        F.sum("copies").alias("rows"),
        sum_where(isnotnull("time"), "copies").alias("valid_time_rows"),
        F.sum(col("copies") - 1).alias("duplicate_time_rows"),
        F.count("time").alias("normalized_unique_time_rows"),
    ]


def _coverage_measures() -> list[Column]:
    return [
        clocks.market_clock(agg_fn(time_col)).alias(f"{bound}_{clock}")
        for clock, time_col in (("utc_to_market", "audit_time"), ("raw_clock", "time"))
        for bound, agg_fn in (("first", F.min), ("last", F.max))
    ]


def _fit_measures(weight: Column) -> list[Column]:
    timestamped_count = sum_where(isnotnull("time"), weight)
    is_intraday = col("timeframe") != "D1"
    percentages = {
        f"{clock}_{name}_pct": percent(
            sum_where(clocks.in_window(time_col, window), weight), timestamped_count
        )
        for name, window in FIT_WINDOWS.items()
        for clock, time_col in (("utc_market", "audit_time"), ("raw_clock", "time"))
    }
    return [when(is_intraday, pct).alias(name) for name, pct in percentages.items()]


def _gap_measures() -> list[Column]:
    timestamped_count = sum_where(isnotnull("time"), "copies")
    gap_count = count_if(has_time_gap())
    # Duplicates count as zero-minute steps, so a single duplicated timestamp gives 0, not null.
    max_step = when(
        timestamped_count > 1, coalesce(F.max(minutes_since_prev()), lit(0.0))
    )
    return [
        gap_count.alias("gap_rows"),
        percent(gap_count, timestamped_count).alias("gap_rows_pct"),
        round_metric(max_step).alias("max_minutes_since_prev"),
    ]


def _zero_volume_counts() -> dict[str, Column]:
    return {
        f"{volume_col}_zero": count_if(prices.is_zero_or_null(volume_col))
        for volume_col in ("real_volume", "tick_volume")
    }


def _spread_measures(histogram: Histogram) -> list[Column]:
    return [
        round_metric(histogram.mean()).alias("spread_mean"),
        round_metric(histogram.quantile(0.95)).alias("spread_p95"),
        F.max("spread").cast("double").alias("spread_max"),
        sum_where(col("spread") < 0, "rows").alias("spread_negative_rows"),
    ]


def _anomaly_counts() -> dict[str, Column]:
    return {
        "high_low_anomalies": count_if(prices.high_below_low()),
        "high_price_anomalies": count_if(prices.high_below_body()),
        "low_price_anomalies": count_if(prices.low_above_body()),
        "non_positive_price_rows": count_if(prices.non_positive_price()),
    }
