"""Trading window reference table, per-window row counts and window flags for bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from barflow.functions.clocks import in_window, market_clock
from barflow.functions.columns import explode_records
from barflow.functions.numbers import percent
from barflow.market import (
    INTRADAY_TIMEFRAMES,
    OFFICIAL_SESSION,
    OPERATIONAL_WINDOWS,
    TradingWindow,
    format_time_of_day,
)
from barflow.operators.bars import distinct_times, filter_timestamped_rows
from barflow.schemas import BAR_KEY, SERIES


def build_window_table(spark: SparkSession) -> DataFrame:
    """Return one row per trading window, with its bounds in market time and ``datetime_market``."""
    return spark.range(1, numPartitions=1).select(
        explode_records(
            {
                "name": window.name,
                "description": window.description,
                **_format_bounds(window, "market_time"),
                **_format_bounds(window, "datetime_market"),
            }
            for window in OPERATIONAL_WINDOWS
        )
    )


def compute_window_shares(raw: DataFrame) -> DataFrame:
    """Return the count and percentage of timestamped rows per intraday series and trading window.

    Duplicate rows are included.
    """
    counts = (
        filter_timestamped_rows(raw, INTRADAY_TIMEFRAMES)
        .groupBy(*SERIES)
        .agg(
            count("*").alias("total"),
            *[
                count_if(in_window("time", w)).alias(w.name)
                for w in OPERATIONAL_WINDOWS
            ],
        )
    )
    window_records = explode_records(
        {
            "name": window.name,
            **_format_bounds(window, "market_time"),
            "rows": col(window.name),
        }
        for window in OPERATIONAL_WINDOWS
    )
    return (
        counts.select(*SERIES, "total", window_records)
        .withColumn("rows_pct", percent(col("rows"), col("total")))
        .drop("total")
    )


def tag_windows(raw: DataFrame) -> DataFrame:
    """Return each distinct intraday bar with one flag per window, based on the bar's start time."""
    return distinct_times(raw, INTRADAY_TIMEFRAMES).select(
        *BAR_KEY,
        market_clock("time").alias("datetime_market"),
        (~in_window("time", OFFICIAL_SESSION)).alias("out_of_session"),
        *[
            in_window("time", w).alias(w.name)
            for w in OPERATIONAL_WINDOWS
            if w != OFFICIAL_SESSION
        ],
    )


def _format_bounds(window: TradingWindow, prefix: str) -> dict[str, str]:
    return {
        f"{prefix}_start": format_time_of_day(window.start),
        f"{prefix}_end": format_time_of_day(window.end),
    }
