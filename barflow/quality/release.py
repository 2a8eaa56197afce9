"""Select and fingerprint research data: approved symbols over their common M15 and M5 period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    equal_null,
    explode_outer,
    expr,
    isnull,
    least,
    lit,
    sha2,
    when,
    xxhash64,
)

from barflow.functions.clocks import epoch_day, market_clock
from barflow.market import (
    DECISION_BAR_SECONDS,
    DECISION_TIMEFRAME,
    EXECUTION_BAR_SECONDS,
    TRADING_TIMEFRAMES,
)
from barflow.operators.bars import (
    get_latest_bars,
    filter_timestamped_rows,
    with_market_clock,
)
from barflow.operators.joins import lookup_join
from barflow.quality import gate
from barflow.schemas import RAW_COLUMNS, SERIES, VALUES
from barflow.sources.storage import materialize

# Number of independent 64-bit hashes per bar; two give a 128-bit fingerprint.
_HASH_LANES = 2


def compute_series_spans(bars: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each series' ``first_time`` and ``last_time``, plus any extra aggregates."""
    bounds = F.min("time").alias("first_time"), F.max("time").alias("last_time")
    return bars.groupBy(*SERIES).agg(*bounds, *extra_aggs)


def compute_common_spans(spans: DataFrame) -> DataFrame:
    """Return the ``start`` and ``end`` of the M15 and M5 overlap for each symbol that has either.

    Both are null if there is no overlap.
    """
    start = F.max("first_time")
    end = F.min("last_time")
    has_overlap = (count("*") == len(TRADING_TIMEFRAMES)) & (start <= end)
    return (
        spans.filter(col("timeframe").isin(*TRADING_TIMEFRAMES))
        .groupBy("symbol")
        .agg(
            when(has_overlap, start).alias("start"), when(has_overlap, end).alias("end")
        )
    )


def compute_common_period(raw: DataFrame) -> DataFrame:
    """Return each symbol's common M15 and M5 period, with coverage counts for that period."""
    timestamped_rows = filter_timestamped_rows(raw, TRADING_TIMEFRAMES)
    # Explode each M5 bar to every possible start time of an M15 bar that would contain it.
    offsets = list(range(0, DECISION_BAR_SECONDS, EXECUTION_BAR_SECONDS))
    offset = explode_outer(when(col("timeframe") != DECISION_TIMEFRAME, lit(offsets)))
    has_m5_at_offset = [
        bool_or(col("offset").eqNullSafe(seconds)) for seconds in offsets
    ]
    coverage = (
        timestamped_rows.select("symbol", "time", offset.alias("offset"))
        .groupBy("symbol", expr("time - coalesce(offset, 0)").alias("time"))
        .agg(
            bool_or(isnull("offset")).alias("m15"),
            has_m5_at_offset[0].alias("m5"),
            least(*has_m5_at_offset).alias("covered"),
        )
    )
    in_period = col("time").between(col("start"), col("end"))
    daily_counts = (
        lookup_join(
            coverage,
            materialize(compute_common_spans(compute_series_spans(timestamped_rows))),
            ["symbol"],
        )
        .groupBy("symbol", "start", "end", epoch_day("time"))
        .agg(
            count_if(in_period & col("m15")).alias("m15_bars"),
            count_if(in_period & col("m5")).alias("m5_bars"),
            count_if(in_period & expr("m15 AND covered")).alias("m15_fully_covered"),
        )
    )
    return daily_counts.groupBy("symbol", *_common_period_columns()).agg(
        *[
            F.sum(name).alias(name)
            for name in ("m15_bars", "m5_bars", "m15_fully_covered")
        ],
        expr("count_if(m15_bars > 0 AND m5_bars > 0) AS common_days"),
    )


def withheld_symbols(raw: DataFrame) -> DataFrame:
    """Return the symbols blocked by the quality gate, with their ``blocker_rules``."""
    blocked = gate.compute_verdicts(gate.compute_store_metrics(raw)).filter(
        "blockers > 0"
    )
    return blocked.select("symbol", "blocker_rules")


def get_released_periods(raw: DataFrame, withheld: DataFrame) -> DataFrame:
    """Return the ``start`` and ``end`` of the common period of each symbol not in ``withheld``."""
    spans = compute_common_spans(
        compute_series_spans(filter_timestamped_rows(raw, TRADING_TIMEFRAMES))
    )
    return spans.dropna().join(withheld, "symbol", "left_anti")


def get_releasable_bars(raw: DataFrame, withheld: DataFrame) -> DataFrame:
    """Return the latest M15 and M5 bars within the periods from ``get_released_periods``."""
    timestamped_rows = filter_timestamped_rows(raw, TRADING_TIMEFRAMES)
    periods = materialize(get_released_periods(raw, withheld))
    in_period = col("time").between(col("start"), col("end"))
    period_rows = lookup_join(timestamped_rows, periods, ["symbol"]).filter(in_period)
    return with_market_clock(get_latest_bars(period_rows, TRADING_TIMEFRAMES))


def compute_fingerprints(bars: DataFrame) -> DataFrame:
    """Return the time span, bar count and ``content_hash`` of each series of deduplicated bars.

    The hash is built from sums of per-bar hashes, so it is order-independent and can be partially
    aggregated before the shuffle. It detects accidental changes, not tampering. Spark's hash skips
    nulls, so each value's null flag is hashed as well.
    """
    hash_inputs = (*RAW_COLUMNS, *[isnull(name) for name in VALUES])
    hash_sums = [
        F.sum(xxhash64(lit(salt), *hash_inputs).cast("decimal(38,0)"))
        for salt in range(_HASH_LANES)
    ]
    digest = sha2(concat_ws(":", count("*"), *hash_sums), 256)
    return compute_series_spans(
        bars, count("*").alias("bars"), digest.alias("content_hash")
    )


def manifest(fingerprints: DataFrame) -> DataFrame:
    """Build a snapshot manifest from ``compute_fingerprints``, with each symbol's common period."""
    return fingerprints.join(
        compute_common_spans(fingerprints), "symbol", "left"
    ).select(
        *SERIES,
        "bars",
        market_clock("first_time").alias("first_datetime"),
        market_clock("last_time").alias("last_datetime"),
        *_common_period_columns(),
        "content_hash",
    )


def verify_fingerprints(bars: DataFrame, expected: DataFrame) -> None:
    """Raise ``ValueError`` unless ``bars`` has exactly the series and hashes of ``expected``."""
    actual = compute_fingerprints(bars).selectExpr(
        *SERIES, "content_hash AS found_hash"
    )
    comparison = expected.join(actual, list(SERIES), "full")
    mismatch = (
        comparison.filter(~equal_null("content_hash", "found_hash"))
        .select(*SERIES)
        .first()
    )
    if mismatch is not None:
        raise ValueError(
            f"{mismatch.symbol} {mismatch.timeframe} does not match its content hash"
        )


def _common_period_columns() -> list[Column]:
    return [market_clock(bound).alias(f"common_{bound}") for bound in ("start", "end")]
