"""Checks of bars against the exchange calendar. Unlisted dates are treated as closed."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    lead,
    least,
    lit,
    sequence,
    unix_date,
    when,
)

from barflow.functions import clocks
from barflow.market import DAY, MINUTE
from barflow.operators.bars import distinct_times
from barflow.operators.gaps import has_time_gap, minutes_since_prev, with_previous_bar
from barflow.operators.joins import lookup_join
from barflow.schemas import BAR_KEY, SERIES

# Sessions are counted from 1970 to this epoch day, which caps the lookup table at 47,483 rows.
_MAX_CALENDAR_DAY = (date(2100, 1, 1) - date(1970, 1, 1)).days


def classify_time_gaps(raw: DataFrame, calendar: DataFrame) -> DataFrame:
    """Classify each time gap, counting missed sessions and flagging gaps no closure explains."""
    gaps = with_previous_bar(distinct_times(raw)).filter(has_time_gap())
    gaps = gaps.withColumns(
        {"day": clocks.epoch_day("time"), "prev_day": clocks.epoch_day("prev_time")}
    )
    session_counts = broadcast(_count_cumulative_sessions(calendar))
    for name, day in {"by_start": col("prev_day"), "by_end": col("day") - 1}.items():
        keyed_gaps = gaps.withColumn("counted_day", least(day, lit(_MAX_CALENDAR_DAY)))
        gaps = keyed_gaps.join(
            session_counts.withColumnRenamed("sessions", name), "counted_day", "left"
        )
    missed_sessions = expr(
        "greatest(coalesce(by_end, 0) - coalesce(by_start, 0), 0)"
    ).cast("long")
    is_same_day = expr("day = prev_day")
    gap_kind = (
        when(is_same_day, "intraday_hole")
        .when(missed_sessions > 0, "missing_sessions")
        .when(expr("day = prev_day + 1"), "overnight")
        .otherwise("market_closed")
    )
    return gaps.select(
        *BAR_KEY,
        "prev_time",
        minutes_since_prev().alias("minutes_since_prev"),
        missed_sessions.alias("missed_sessions"),
        gap_kind.alias("gap_kind"),
        (is_same_day | (missed_sessions > 0)).alias("suspicious"),
    )


def compute_session_completeness(raw: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count expected, present, missing and unexpected bars per series and date.

    One bar is expected for each midnight-aligned interval that overlaps the date's session. The
    result includes every date from a series' first to its last that has a session or a bar.
    """
    sessions = calendar.filter("close_minute > open_minute").select(
        unix_date("market_date").cast("long").alias("day"),
        greatest(col("open_minute") * MINUTE, lit(0)).alias("opens"),
        least(col("close_minute") * MINUTE, lit(DAY)).alias("closes"),
    )
    times = distinct_times(raw).withColumn("day", clocks.epoch_day("time"))
    daily_counts = (
        lookup_join(times, sessions, ["day"], "left")
        .groupBy(*SERIES, col("day").alias("found_day"))
        .agg(count("*").alias("bars"), count_if(_is_expected_time()).alias("present"))
    )
    next_observed_day = lead("found_day").over(
        Window.partitionBy(*SERIES).orderBy("found_day")
    )
    date_spine = daily_counts.withColumn(
        "until", coalesce(next_observed_day - 1, "found_day")
    ).withColumn("day", explode(sequence("found_day", "until")))
    bar_seconds = clocks.timeframe_seconds()
    num_intervals = ceil(col("closes") / bar_seconds) - floor(
        col("opens") / bar_seconds
    )
    expected = greatest(num_intervals, lit(0))
    present = expr("if(day = found_day, present, 0)")
    return (
        lookup_join(date_spine, sessions, ["day"], "left")
        .filter("day = found_day OR opens IS NOT NULL")
        .select(
            *SERIES,
            clocks.epoch_day_to_date("day").alias("date"),
            expected.alias("expected_bars"),
            present.alias("present_bars"),
            (expected - present).alias("missing_bars"),
            expr("if(day = found_day, bars - present, 0)").alias("unexpected_bars"),
        )
    )


def _is_expected_time() -> Column:
    bar_seconds = clocks.timeframe_seconds()
    start = clocks.second_of_day("time")
    return (
        (start % bar_seconds == 0)
        & (start < col("closes"))
        & (start + bar_seconds > col("opens"))
    )


def _count_cumulative_sessions(calendar: DataFrame) -> DataFrame:
    """Return the cumulative session count for each day from the first trading date onwards.

    Counting the sessions between any two days then takes only two lookups and a subtraction.
    """
    sessions = calendar.filter("open_minute IS NOT NULL AND close_minute IS NOT NULL")
    days = sessions.select(unix_date("market_date").cast("long").alias("day"))
    sorted_days = days.filter(col("day").between(0, _MAX_CALENDAR_DAY)).selectExpr(
        "sort_array(collect_set(day)) AS days"
    )
    day_range_sql = (
        f"sequence(day, coalesce(get(days, i + 1) - 1, {_MAX_CALENDAR_DAY}))"
    )
    return sorted_days.selectExpr(
        f"posexplode(transform(days, (day, i) -> {day_range_sql})) AS (earlier, stretch)"
    ).selectExpr("explode(stretch) AS counted_day", "earlier + 1 AS sessions")
