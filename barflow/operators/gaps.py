"""Preprocessing: deduplicate by timestamp, then add market and audit datetimes and gap features.

Nights, weekends and trading halts are legitimate gaps, so missing bars are never imputed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from barflow.functions import clocks
from barflow.functions.numbers import sign
from barflow.operators.bars import filter_timeframes
from barflow.operators.timeline import CarryAggregate, Timeline
from barflow.schemas import (
    BAR_KEY,
    PROCESSED_BARS,
    RAW_BARS,
    SERIES,
    VALUES,
    require_columns,
)

_LATEST_BAR_CARRY = CarryAggregate(
    lambda name, time: max_by(name, struct(time, "ingest_seq")),
    lambda name, _: col(name),
)


def with_previous_bar(bars: DataFrame, *columns: str) -> DataFrame:
    """Add ``prev_time`` and ``prev_<name>`` from the series' previous bar, even across sessions."""
    return Timeline(SERIES).with_previous(bars, "time", *columns)


def get_latest_bars_with_previous(
    raw: DataFrame, *value_cols: str, rescan: bool = False, in_ranges: bool = False
) -> DataFrame:
    """Deduplicate to the latest ``value_cols``, adding ``copies``, ``prev_time`` and ``prev_close``.

    Use ``rescan`` for a stored table, where rereading a few columns is cheap. The second scan finds
    each block's last close, so deduplication and the lag share a single shuffle and sort.
    Otherwise ``raw`` is read once and shuffled twice.
    """
    rows = filter_timeframes(raw)
    timeline = Timeline(SERIES, in_ranges=in_ranges)
    if not rescan:
        latest_values = [max_by(name, "ingest_seq").alias(name) for name in value_cols]
        deduplicated_df = rows.groupBy(*BAR_KEY).agg(
            *latest_values, count("*").alias("copies")
        )
        return timeline.with_previous(deduplicated_df, "time", "close")
    masked_values = [
        when(isnotnull("ingest_seq"), col(name)).alias(name) for name in value_cols
    ]
    return timeline.scan(
        rows.select(*BAR_KEY, "ingest_seq", *masked_values),
        lambda w: {f"prev_{name}": lag(name).over(w) for name in ("time", "close")},
        {"close": _LATEST_BAR_CARRY},
        carried_only=True,
        along=_deduplicate_within_blocks,
    )


def _deduplicate_within_blocks(rows: DataFrame) -> DataFrame:
    """Keep the last ingested row per timestamp in each block, with the row count as ``copies``."""
    block_window = Window.partitionBy(*SERIES, "block")
    time_order = asc_nulls_last("time")
    same_time_window = block_window.orderBy(time_order).rangeBetween(
        Window.currentRow, Window.currentRow
    )
    ingest_window = block_window.orderBy(time_order, "ingest_seq")
    has_next = lead(lit(True), default=False).over(ingest_window)
    is_superseded = has_next & lead("time").over(ingest_window).eqNullSafe(col("time"))
    return (
        rows.withColumn("replaced", is_superseded)
        .withColumn("copies", count("*").over(same_time_window))
        .filter("NOT replaced")
        .drop("replaced", "ingest_seq")
    )


def minutes_since_prev() -> Column:
    """Return the fractional minutes from ``prev_time`` to ``time``."""
    return clocks.minutes_between("prev_time", "time")


def has_time_gap() -> Column:
    """Return whether more than one bar interval has elapsed since ``prev_time``. Never null."""
    return coalesce(minutes_since_prev() > clocks.timeframe_minutes(), lit(False))


def clock_columns() -> dict[str, Column]:
    """Return columns for the market datetime, its short alias and the audit datetime."""
    market_datetime = clocks.market_clock("time")
    return {
        "datetime": market_datetime,
        "datetime_market": market_datetime,
        "datetime_utc_to_market": clocks.audit_clock("time"),
    }


def gap_columns() -> dict[str, Column]:
    """Return the eight gap feature columns. Requires ``prev_time`` and ``prev_close``.

    ``gap_pct`` is a fraction of the previous close, and null if that close is 0.
    """
    is_new_day = clocks.epoch_day("time") != clocks.epoch_day("prev_time")
    price_gap = expr("open - prev_close")
    return {
        "minutes_since_prev": minutes_since_prev(),
        "expected_minutes": clocks.require_timeframe_minutes(),
        "has_time_gap": has_time_gap(),
        "is_session_start": coalesce(is_new_day, lit(True)),
        "gap_points": price_gap,
        "gap_pct": try_divide(price_gap, "prev_close"),
        "gap_abs": F.abs(price_gap),
        "gap_direction": coalesce(sign(price_gap), lit(0)),
    }


def add_gap_features(
    bars: DataFrame, *, in_ranges: bool = False, has_previous: bool = False
) -> DataFrame:
    """Add the gap features to bars that are unique per series and time. Adds no rows.

    Set ``has_previous`` if the bars already have ``prev_time`` and ``prev_close``.
    """
    if not has_previous:
        bars = Timeline(SERIES, in_ranges=in_ranges).with_previous(
            bars, "time", "close"
        )
    return bars.withColumns(gap_columns())


def preprocess(
    raw: DataFrame, *details: str, rescan: bool = False, in_ranges: bool = False
) -> DataFrame:
    """Transform raw rows of the supported timeframes into processed bars.

    Keeps the row with the highest ``ingest_seq`` per timestamp. A series' null times collapse into
    one row, ordered last. ``details`` selects extra columns: ``copies`` (raw rows per bar),
    ``prev_time`` and ``prev_close``. With ``in_ranges``, the result is range-partitioned by series
    and time. For ``rescan``, see ``get_latest_bars_with_previous``.
    """
    require_columns(raw, RAW_BARS.names, "the raw input")
    deduplicated_df = get_latest_bars_with_previous(
        raw, *VALUES, rescan=rescan, in_ranges=in_ranges
    )
    features_df = add_gap_features(deduplicated_df, has_previous=True).withColumns(
        clock_columns()
    )
    return features_df.select(*PROCESSED_BARS.names, *details)
