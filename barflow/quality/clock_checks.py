"""Time zone offset checks, and conversion of UTC-stamped symbols to market time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from barflow.functions import clocks
from barflow.market import DECISION_TIMEFRAME
from barflow.operators.bars import distinct_times, filter_timestamped_rows
from barflow.operators.joins import lookup_join
from barflow.quality.profile import session_fit
from barflow.schemas import SERIES, VALUES


def compute_clock_offsets(raw: DataFrame) -> DataFrame:
    """Count distinct times per series and UTC offset, and those whose date shifts on conversion."""
    times = distinct_times(raw).withColumn(
        "audit_time", clocks.utc_to_market_seconds("time")
    )
    offset = (
        clocks.minutes_between("audit_time", "time").cast("int").alias("offset_minutes")
    )
    has_date_shift = clocks.epoch_day("time") != clocks.epoch_day("audit_time")
    return times.groupBy(*SERIES, offset).agg(
        count("*").alias("bars"),
        count_if(has_date_shift).alias("date_shift_bars"),
        clocks.market_clock(F.min("time")).alias("first_datetime"),
        clocks.market_clock(F.max("time")).alias("last_datetime"),
    )


def find_utc_stamped_symbols(raw: DataFrame) -> DataFrame:
    """Find symbols whose M15 rows match trading hours only as UTC, with both match percentages."""
    return (
        session_fit(filter_timestamped_rows(raw, [DECISION_TIMEFRAME]))
        .filter("recommended_time_interpretation = 'utc_to_market'")
        .select("symbol", "raw_clock_official_pct", "utc_market_official_pct")
    )


def convert_to_market_time(raw: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return all timestamped rows of ``symbols``, converting ``time`` from UTC to market time."""
    return lookup_join(
        filter_timestamped_rows(raw), symbols.select("symbol"), ["symbol"], "left_semi"
    ).select(
        "ingest_seq",
        *SERIES,
        col("time").alias("original_time"),
        clocks.utc_to_market_seconds("time").alias("time"),
        clocks.audit_clock("time").alias("datetime_market"),
        *VALUES,
    )
