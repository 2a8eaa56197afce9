"""Point-in-time features computed from closed bars. No row depends on a later bar."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lag,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from barflow.functions import clocks, prices
from barflow.functions.numbers import sign
from barflow.market import (
    DECISION_BAR_SECONDS,
    DECISION_TIMEFRAME,
    EXECUTION_TIMEFRAME,
    TIMEFRAMES,
    TRADING_TIMEFRAMES,
)
from barflow.operators.bars import (
    BarPartitioning,
    get_latest_bars,
    get_valid_bars,
    filter_timestamped_rows,
)
from barflow.operators.joins import asof_join
from barflow.operators.smoothing import Smoothing, add_exponential_averages
from barflow.operators.timeline import Transform, Timeline, preceding_frame, time_block
from barflow.research import sessions
from barflow.schemas import BAR_KEY, PRICES, SERIES
from barflow.session import estimate_num_partitions

CONTEXT_TIMEFRAMES = ("H1", "H4", "D1")
TREND_TIMEFRAMES = ("H1", DECISION_TIMEFRAME)
VOLUME_SESSIONS = 20
RANGE_BARS = 14
FAST_BARS, SLOW_BARS = 9, 21


def closed_bar_context(raw: DataFrame) -> DataFrame:
    """Join each M15 close to the latest closed H1, H4 and D1 bars, with no staleness limit."""
    context_bars = get_latest_bars(raw, CONTEXT_TIMEFRAMES).select(
        *BAR_KEY,
        *[
            when(col("timeframe") == timeframe, struct("time", "close")).alias(
                timeframe
            )
            for timeframe in CONTEXT_TIMEFRAMES
        ],
    )
    bars = get_latest_bars(raw, [DECISION_TIMEFRAME]).select("symbol", "time", "close")
    context_columns = [
        column
        for timeframe in CONTEXT_TIMEFRAMES
        for column in (
            clocks.market_clock(f"{timeframe}.time").alias(
                f"{timeframe.lower()}_start"
            ),
            col(f"{timeframe}.close").alias(f"{timeframe.lower()}_close"),
        )
    ]
    return with_closed_context(bars, context_bars).select(
        "symbol", sessions.decision_time(), "close", *context_columns
    )


def with_closed_context(bars: DataFrame, context_bars: DataFrame) -> DataFrame:
    """As-of join the non-key columns of closed higher-timeframe bars onto M15 bars."""
    # Start time of the M15 bar that closes at the same time as the context bar.
    effective_time = col("time") + clocks.timeframe_seconds() - DECISION_BAR_SECONDS
    aligned_context = context_bars.withColumn("time", effective_time).drop("timeframe")
    return asof_join(bars, aligned_context, ["symbol"], "time")


def session_running_levels(raw: DataFrame) -> DataFrame:
    """Return the session open and running high, low, volume and VWAP for each M15 and M5 bar."""
    preceding_window = preceding_frame(sessions.session("timeframe"))
    levels = sessions.with_session_levels(
        get_valid_bars(raw, TRADING_TIMEFRAMES), "timeframe"
    )
    return levels.select(
        *BAR_KEY,
        "session_open",
        "high_so_far",
        "low_so_far",
        "volume_so_far",
        "vwap",
        (col("high") > F.max("high").over(preceding_window))
        .eqNullSafe(True)
        .alias("new_high"),
        (col("low") < F.min("low").over(preceding_window))
        .eqNullSafe(True)
        .alias("new_low"),
    )


def summarise_first_hours(raw: DataFrame) -> DataFrame:
    """Aggregate M5 bars into first-hour metrics and ``day_close`` per symbol and day."""
    bar_struct = struct(
        "time", *PRICES, "spread", prices.traded_volume().alias("volume")
    )
    return (
        get_valid_bars(raw, [EXECUTION_TIMEFRAME])
        .withColumn("hour", when(sessions.in_first_hour(), bar_struct))
        .groupBy("symbol", "day")
        .agg(
            count("hour.time").alias("bars"),
            F.max("hour.high").alias("range_high"),
            F.min("hour.low").alias("range_low"),
            min_by("open", "hour.time").alias("first_open"),
            max_by("close", "hour.time").alias("last_close"),
            expr("sqrt(sum(pow(hour.close / hour.open - 1, 2))) AS volatility"),
            avg("hour.spread").alias("spread_mean"),
            F.sum("hour.volume").alias("volume"),
            max_by("close", "time").alias("day_close"),
        )
    )


def compute_opening_regime(raw: DataFrame) -> DataFrame:
    """Compute daily first-hour range, direction, gap, volatility, spread and relative volume."""
    day_window = Window.partitionBy("symbol").orderBy("day")
    baseline_volume = avg("volume").over(day_window.rowsBetween(-VOLUME_SESSIONS, -1))
    return (
        summarise_first_hours(raw)
        .withColumn("prev_close", lag("day_close").over(day_window))
        .filter("bars > 0")
        .select(
            "symbol",
            clocks.epoch_day_to_date("day").alias("date"),
            "bars",
            "range_high",
            "range_low",
            sign(expr("last_close - first_open")).alias("direction"),
            expr("first_open - prev_close AS opening_gap"),
            "volatility",
            "spread_mean",
            "volume",
            try_divide("volume", baseline_volume).alias("relative_volume"),
        )
    )


def relative_volume(raw: DataFrame, history: int = VOLUME_SESSIONS) -> DataFrame:
    """Divide each bar's volume by the mean of the previous ``history`` bars at that time of day."""
    bars = get_latest_bars(raw, TRADING_TIMEFRAMES).selectExpr(
        *BAR_KEY, "if(real_volume >= 0, real_volume, NULL) AS volume"
    )
    # Each time of day occurs once per date, so partition size is bounded by the number of dates.
    slot_window = (
        Window.partitionBy(*SERIES, "slot").orderBy("time").rowsBetween(-history, -1)
    )
    with_baseline = bars.withColumn("slot", clocks.second_of_day("time")).select(
        *bars.columns,
        count("volume").over(slot_window).alias("history_bars"),
        avg("volume").over(slot_window).alias("usual_volume"),
    )
    return with_baseline.withColumn(
        "relative_volume", try_divide("volume", "usual_volume")
    )


def _get_bars_and_timeline(
    raw: DataFrame, timeframes: Sequence[str]
) -> tuple[DataFrame, Timeline]:
    """Return the valid bars and their timeline, with a shared partition count sized to the data."""
    num_partitions = estimate_num_partitions(filter_timestamped_rows(raw, timeframes))
    bars = get_valid_bars(
        raw, timeframes, BarPartitioning(num_partitions, time_block("time"))
    )
    return bars, Timeline(SERIES, tasks=num_partitions)


def average_true_range(raw: DataFrame, period: int = RANGE_BARS) -> DataFrame:
    """Compute the true range and its Wilder average (ATR) over each series' full history."""
    bars, timeline = _get_bars_and_timeline(raw, TIMEFRAMES)
    ranges = timeline.numbered(
        bars.select(*BAR_KEY, "high", "low", "close"), "close"
    ).selectExpr(
        *BAR_KEY,
        "block",
        "position",
        "greatest(high, prev_close) - least(low, prev_close) AS true_range",
    )
    smoothed = add_exponential_averages(
        ranges, SERIES, "true_range", {"atr": Smoothing.wilder(period)}
    )
    return smoothed.select(*BAR_KEY, "true_range", "atr")


def trend_averages(
    raw: DataFrame, fast: int = FAST_BARS, slow: int = SLOW_BARS
) -> DataFrame:
    """Compute fast and slow exponential moving averages of H1 and M15 closes, and their ratio."""
    bars, timeline = _get_bars_and_timeline(raw, TREND_TIMEFRAMES)
    closes = timeline.numbered(bars.select(*BAR_KEY, "close"))
    averages = {"ema_fast": Smoothing.ema(fast), "ema_slow": Smoothing.ema(slow)}
    return add_exponential_averages(closes, SERIES, "close", averages).selectExpr(
        *BAR_KEY, "close", *averages, "ema_fast / ema_slow AS trend_ratio"
    )


def with_recent_ranges(bars: DataFrame, along: Transform | None = None) -> DataFrame:
    """Add the rolling sum and count of the last ``RANGE_BARS`` bar ranges, across days."""
    return Timeline(["symbol"]).trailing(
        bars,
        RANGE_BARS,
        lambda window: {
            "range_sum": F.sum(expr("high - low")).over(window),
            "range_bars": count("*").over(window),
        },
        along,
    )


def decision_features(raw: DataFrame) -> DataFrame:
    """Return one row of model features per decision.

    A feature is null if its input bars are missing or its divisor is null or zero.
    """
    hourly_bars = get_valid_bars(raw, ["H1"]).selectExpr(
        *BAR_KEY, "close - open AS h1_move"
    )
    bars = with_recent_ranges(
        get_valid_bars(raw, [DECISION_TIMEFRAME]),
        along=lambda df: with_closed_context(df, hourly_bars),
    )
    return (
        sessions.with_session_levels(bars)
        .filter(sessions.is_decision())
        .withColumn("minute_of_day", clocks.minute_of_day(sessions.close_time()))
        .withColumn("decision_time", sessions.decision_time())
        .selectExpr(
            "symbol",
            "decision_time",
            "minute_of_day",
            "range_sum / range_bars AS mean_range",
            "close - session_open AS day_move",
            "try_divide(close, vwap) AS vwap_ratio",
            "try_divide(close - opening_low, opening_high - opening_low) AS opening_position",
            "try_divide(close - low_so_far, high_so_far - low_so_far) AS day_position",
            "h1_move",
        )
    )
