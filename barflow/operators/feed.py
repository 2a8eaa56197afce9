"""Operators for feed batches: responses to range requests that may overlap, repeat or fail."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, posexplode, struct, when

from barflow.functions.columns import any_of, null_safe_not_equal, explode_records
from barflow.market import TIMEFRAMES
from barflow.operators.bars import filter_timestamped_rows
from barflow.operators.dedup import keep_first, keep_last
from barflow.operators.joins import lookup_join
from barflow.operators.timeline import Timeline
from barflow.schemas import BAR_KEY, SERIES, VALUES

DELIVERY_ORDER = ("batch_id", "position")


def filter_known_symbols(batches: DataFrame, instruments: DataFrame) -> DataFrame:
    """Keep batches whose symbol exactly matches one in the instrument catalogue."""
    return lookup_join(batches, instruments.select("symbol"), ["symbol"], "left_semi")


def explode_batches(batches: DataFrame) -> DataFrame:
    """Explode to one row per bar with its ``position``. Failed and empty batches yield no rows."""
    exploded_df = batches.select(
        *SERIES, "batch_id", posexplode("rates").alias("position", "bar")
    )
    return exploded_df.select(*SERIES, "bar.*", *DELIVERY_ORDER)


def get_first_delivered_bars(
    batches: DataFrame, timeframes: Sequence[str] = TIMEFRAMES
) -> DataFrame:
    """Return the first delivered version of each bar, with its ``batch_id``."""
    return keep_first(
        _explode_with_delivery_order(batches, timeframes), BAR_KEY, "turn"
    ).drop("turn")


def get_last_delivered_bars(batches: DataFrame) -> DataFrame:
    """Return the last delivered version of each bar."""
    return keep_last(
        _explode_with_delivery_order(batches, TIMEFRAMES), BAR_KEY, "turn"
    ).drop("turn", "batch_id")


def _explode_with_delivery_order(
    batches: DataFrame, timeframes: Sequence[str]
) -> DataFrame:
    """Return timestamped bars with delivery order encoded as one number, which avoids a sort."""
    delivery_seq = expr(f"CAST(batch_id AS DECIMAL(19)) * {2**31} + position")
    return (
        filter_timestamped_rows(explode_batches(batches), timeframes)
        .withColumn("turn", delivery_seq)
        .drop("position")
    )


def filter_new_bars(bars: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Keep bars whose key is not yet stored. Stored keys are deduplicated before the shuffle."""
    return bars.join(
        existing_df.select(*BAR_KEY).distinct(), list(BAR_KEY), "left_anti"
    )


def find_changed_bars(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the source bars to upsert into ``target``, each with its ``action``."""
    existing_df = target.select(*BAR_KEY, struct(*VALUES).alias("stored"))
    is_changed = any_of(null_safe_not_equal(name, f"stored.{name}") for name in VALUES)
    action = when(isnull("stored"), "inserted").when(is_changed, "updated")
    joined_df = source.join(existing_df, list(BAR_KEY), "left")
    return joined_df.select(*BAR_KEY, *VALUES, action.alias("action")).filter(
        "action IS NOT NULL"
    )


def find_coverage_gaps(batches: DataFrame) -> DataFrame:
    """Return the maximal intervals covered only by failed requests, with a failure count for each.

    A sweep line over the interval endpoints keeps running counts of starts and ends, which avoids
    a self-join. An empty response counts as a success.
    """
    intervals_df = batches.filter("range_end > range_start").select(
        *SERIES, "batch_id", "range_start", "range_end", isnull("rates").alias("failed")
    )
    endpoints = explode_records(
        [
            {"time": col("range_start"), "step": 1},
            {"time": col("range_end"), "step": -1},
        ]
    )
    deltas_df = (
        intervals_df.distinct()
        .select(*SERIES, "failed", endpoints)
        .groupBy(*BAR_KEY)
        .agg(
            expr("count_if(failed AND step = 1) AS beginning"),
            expr("count_if(failed AND step = -1) AS ending"),
            expr("sum(if(failed, 0, step)) AS cover_change"),
        )
    )
    timeline = Timeline(SERIES)
    running_totals_df = timeline.running_totals(
        deltas_df, begun="beginning", ended="ending", cover="cover_change"
    )
    has_gap_after = expr("begun > ended AND cover = 0")
    has_gap_before = expr("begun - beginning > ended - ending AND cover = cover_change")
    boundaries_df = running_totals_df.filter(has_gap_after != has_gap_before).select(
        *BAR_KEY, "begun", "beginning", "ended", has_gap_before.alias("closes_hole")
    )
    return (
        timeline.with_previous(boundaries_df, "time", "ended")
        .filter("closes_hole")
        .selectExpr(
            *SERIES,
            "prev_time AS hole_start",
            "time AS hole_end",
            "begun - beginning - prev_ended AS failed_batches",
        )
    )
