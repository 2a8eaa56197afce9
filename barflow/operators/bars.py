"""Standard views of the raw store, from all rows to validated, deduplicated bars."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from barflow.functions.clocks import epoch_day, market_clock
from barflow.functions.numbers import nan_to_null
from barflow.functions.prices import is_valid_ohlc
from barflow.market import TIMEFRAMES
from barflow.operators.dedup import keep_first, keep_last
from barflow.operators.timeline import time_block
from barflow.schemas import BAR_KEY, PRICES, SERIES, VALUES


class BarPartitioning(NamedTuple):
    """Hash partitioning of bars into ``tasks`` partitions by symbol and time bucket (``span``).

    ``span`` must depend only on ``time``. Including it in the grouping key avoids another shuffle.
    """

    tasks: int
    span: Column

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition by symbol and ``span``."""
        return df.repartition(self.tasks, "symbol", self.span)


def nan_prices_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in any price columns present."""
    return df.withColumns(
        {name: nan_to_null(name) for name in PRICES if name in df.columns}
    )


def filter_timeframes(
    raw: DataFrame, timeframes: Sequence[str] = TIMEFRAMES
) -> DataFrame:
    """Filter to ``timeframes`` and replace NaN prices with null. Keeps duplicates and null times."""
    return nan_prices_to_null(raw.filter(col("timeframe").isin(*timeframes)))


def filter_timestamped_rows(
    raw: DataFrame, timeframes: Sequence[str] = TIMEFRAMES
) -> DataFrame:
    """Apply ``filter_timeframes`` and drop rows with a null time."""
    return filter_timeframes(raw.filter("time IS NOT NULL"), timeframes)


def distinct_times(raw: DataFrame, timeframes: Sequence[str] = TIMEFRAMES) -> DataFrame:
    """Return the distinct combinations of symbol, timeframe and non-null time."""
    return filter_timestamped_rows(raw.select(*BAR_KEY), timeframes).distinct()


def get_latest_bars(
    raw: DataFrame,
    timeframes: Sequence[str] = TIMEFRAMES,
    partitioning: BarPartitioning | None = None,
) -> DataFrame:
    """Return the most recently ingested bar for each symbol, timeframe and non-null time.

    If ``partitioning`` is given, rows are repartitioned first and the result keeps that layout.
    """
    df = filter_timestamped_rows(raw, timeframes)
    if partitioning is None:
        return keep_last(df, BAR_KEY, "ingest_seq")
    partitioned_df = partitioning.deal(df).withColumn("_span", partitioning.span)
    return keep_last(partitioned_df, (*BAR_KEY, "_span"), "ingest_seq").drop("_span")


def get_valid_bars(
    raw: DataFrame,
    timeframes: Sequence[str] = TIMEFRAMES,
    partitioning: BarPartitioning | None = None,
) -> DataFrame:
    """Return the latest bars with valid OHLC prices, adding the epoch ``day`` and time ``block``.

    A bar whose latest version is invalid is dropped, with no fallback to an earlier version.
    """
    bars = (
        get_latest_bars(raw, timeframes, partitioning)
        .filter(is_valid_ohlc())
        .drop("ingest_seq")
    )
    return bars.withColumns({"day": epoch_day("time"), "block": time_block("time")})


def count_rows_per_series(df: DataFrame) -> DataFrame:
    """Count ``rows`` per symbol and timeframe, including unrecognised ones."""
    return df.groupBy(*SERIES).agg(count("*").alias("rows"))


def with_market_clock(bars: DataFrame) -> DataFrame:
    """Select the bar key, a derived ``datetime_market`` and the seven value columns."""
    return bars.select(*BAR_KEY, market_clock("time").alias("datetime_market"), *VALUES)


def get_bar_range(
    raw: DataFrame, symbol: str, timeframe: str, start: int, end: int
) -> DataFrame:
    """Return one series over an inclusive time range, keeping the first ingested row per bar."""
    filtered_df = raw.filter(
        (col("symbol") == symbol) & col("time").between(start, end)
    )
    return with_market_clock(
        keep_first(filter_timeframes(filtered_df, [timeframe]), BAR_KEY, "ingest_seq")
    )
