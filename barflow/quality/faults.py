"""Row-level validation and detection of conflicting duplicate bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnull, max_by, min_by, pmod, struct

from barflow.functions import prices
from barflow.functions.clocks import timeframe_seconds
from barflow.functions.columns import any_of, null_safe_not_equal, concat_true_flags
from barflow.operators.bars import filter_timestamped_rows, nan_prices_to_null
from barflow.operators.joins import lookup_join
from barflow.schemas import BAR_KEY, PRICES, VALUES

TICK_TOLERANCE = 0.001


def with_fault_reasons(raw: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add ``reasons`` to each raw row: its failed checks joined by ``;``, or an empty string."""
    normalized = nan_prices_to_null(raw.withColumn("original", struct(*raw.columns)))
    enriched = lookup_join(
        normalized, instruments.select("symbol", "tick_size"), ["symbol"], "left"
    )
    bar_seconds = timeframe_seconds()
    fault_conditions = {
        "unknown_symbol": isnull("tick_size"),
        "unknown_timeframe": isnull(bar_seconds),
        "missing_time": isnull("time"),
        "misaligned_time": pmod("time", bar_seconds) != 0,
        "missing_price": any_of(isnull(name) for name in PRICES),
        "non_positive_price": prices.non_positive_price(),
        "high_below_low": prices.high_below_low(),
        "high_below_body": prices.high_below_body(),
        "low_above_body": prices.low_above_body(),
        "off_tick_price": any_of(_is_off_tick(name) for name in PRICES),
        "negative_spread": expr("spread < 0"),
        "negative_volume": expr("least(tick_volume, real_volume) < 0"),
    }
    return enriched.select(
        "original.*", concat_true_flags(fault_conditions).alias("reasons")
    )


def find_duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Return bars with conflicting duplicates, and how their first and last records differ.

    For these bars, keep-first and keep-last deduplication may give different results.
    """
    versions = (
        filter_timestamped_rows(raw)
        .groupBy(*BAR_KEY, *VALUES)
        .agg(
            count("*").alias("copies"),
            F.min("ingest_seq").alias("first_seq"),
            F.max("ingest_seq").alias("last_seq"),
        )
    )
    bars = versions.groupBy(*BAR_KEY).agg(
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
        *[min_by(name, "first_seq").alias(f"first_{name}") for name in VALUES],
        *[max_by(name, "last_seq").alias(f"last_{name}") for name in VALUES],
    )
    changed_columns = concat_true_flags(
        {name: null_safe_not_equal(f"first_{name}", f"last_{name}") for name in VALUES}
    )
    return bars.filter("versions > 1").select(
        *BAR_KEY,
        "copies",
        "versions",
        "first_seq",
        "last_seq",
        changed_columns.alias("changed_columns"),
        "first_close",
        "last_close",
    )


def _is_off_tick(price_col: str) -> Column:
    return (
        expr(f"abs({price_col} - rint({price_col} / tick_size) * tick_size)")
        > TICK_TOLERANCE
    )
