"""Decision eligibility, entry matching and forward-looking labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    element_at,
    explode,
    expr,
    get,
    isnull,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
)

from barflow import market
from barflow.functions import clocks
from barflow.functions.expiries import is_expiry
from barflow.functions.prices import is_valid_ohlc
from barflow.operators.bars import get_latest_bars, get_valid_bars
from barflow.operators.gaps import has_time_gap, with_previous_bar
from barflow.operators.joins import lookup_join
from barflow.research.sessions import (
    HORIZON,
    close_time,
    decision_time,
    is_decision,
    symbol_day_window,
)
from barflow.schemas import PRICES

ELIGIBLE = "eligible"
BARRIER_POINTS = 300.0


def decision_events(raw: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each M15 close with its status: the first hard filter it fails, or ``eligible``."""
    bars = with_previous_bar(get_latest_bars(raw, [market.DECISION_TIMEFRAME]))
    dated_bars = bars.withColumn("market_date", clocks.market_date(close_time()))
    status = (
        when(~is_decision(), "outside_window")
        .when(~col("day_kind").eqNullSafe("regular"), "irregular_day")
        .when(is_expiry("market_date"), "expiry_day")
        .when(~is_valid_ohlc(), "bad_prices")
        .when(isnull("prev_time") | has_time_gap(), "after_gap")
        .otherwise(ELIGIBLE)
    )
    day_kinds = calendar.select("market_date", "day_kind")
    return lookup_join(dated_bars, day_kinds, ["market_date"], "left").select(
        "symbol", decision_time(), status.alias("status")
    )


def match_decision_entries(raw: DataFrame) -> DataFrame:
    """Match each decision to the first M5 bar starting at or after it, up to the entry cutoff."""
    forward_window = symbol_day_window().orderBy(desc("instant"))
    entry = F.min(when(_allows_entry(), struct("time", "open"))).over(forward_window)
    return (
        _interleave_decisions_and_bars(raw)
        .withColumn("entry", entry)
        .filter(~_is_execution_bar())
        .select(
            "symbol",
            decision_time(),
            col("close").alias("signal_close"),
            clocks.market_clock("entry.time").alias("entry_time"),
            col("entry.open").alias("entry_price"),
            clocks.minutes_between("instant", "entry.time").alias("delay_minutes"),
            expr("entry.open - close AS entry_gap_points"),
        )
    )


def compute_forward_excursions(raw: DataFrame) -> DataFrame:
    """Compute a long position's return, MFE and MAE over the hour after each decision.

    MFE and MAE are the maximum favourable and maximum adverse excursions.
    """
    next_hour_window = (
        symbol_day_window().orderBy("instant").rangeBetween(0, HORIZON - 1)
    )
    is_path_bar = _is_execution_bar()
    paths = _interleave_decisions_and_bars(raw).withColumns(
        {
            f"path_{name}": when(is_path_bar, col(name))
            for name in ("time", "high", "low")
        }
    )
    path_metrics = paths.withColumns(
        {
            "path_bars": count("path_time").over(next_hour_window),
            "entry_price": min_by("open", "path_time").over(next_hour_window),
            "last_close": max_by("close", "path_time").over(next_hour_window),
            "last_time": F.max("path_time").over(next_hour_window),
            "highest": F.max("path_high").over(next_hour_window),
            "lowest": F.min("path_low").over(next_hour_window),
        }
    )
    return path_metrics.filter(~is_path_bar & (col("path_bars") > 0)).select(
        "symbol",
        decision_time(),
        "path_bars",
        "entry_price",
        expr("last_close - entry_price AS future_return"),
        expr("highest - entry_price AS mfe"),
        expr("entry_price - lowest AS mae"),
        _label_end_time(col("last_time")),
    )


def compute_triple_barrier_labels(
    raw: DataFrame, barrier_points: float = BARRIER_POINTS
) -> DataFrame:
    """Label each decision by the first barrier hit: upper (1), lower (-1) or flat deadline (0).

    A bar that hits both price barriers is conservatively treated as a stop. Each day's M5 bars are
    collected into one array and searched per decision, which avoids joining decisions to bars.
    """
    execution_bar = when(_is_execution_bar(), struct("time", *PRICES))
    daily_arrays = (
        _interleave_decisions_and_bars(raw)
        .groupBy("symbol", "day")
        .agg(
            collect_list(when(~_is_execution_bar(), col("time"))).alias("decisions"),
            sort_array(collect_list(execution_bar)).alias("bars"),
            F.max(when(_allows_entry(), col("time"))).alias("last_entry"),
        )
    )
    entry_price = col("entry.open")
    upper = entry_price + barrier_points
    lower = entry_price - barrier_points
    barrier_hits = F.filter(
        "path", lambda bar: (bar.high >= upper) | (bar.low <= lower)
    )
    outcomes = (
        daily_arrays.withColumn("time", explode("decisions"))
        .filter(close_time() <= col("last_entry"))
        .withColumn("path", F.filter("bars", lambda bar: bar.time >= close_time()))
        .withColumn("entry", get("path", 0))
        .withColumns({"touch": get(barrier_hits, 0), "last": element_at("path", -1)})
    )

    def select_by_outcome(
        on_timeout: object, on_stop: object, on_target: object
    ) -> Column:
        hit_stop = col("touch.low") <= lower
        return (
            when(isnull("touch"), on_timeout)
            .when(hit_stop, on_stop)
            .otherwise(on_target)
        )

    return outcomes.select(
        "symbol",
        decision_time(),
        entry_price.alias("entry_price"),
        select_by_outcome(0, -1, 1).alias("label"),
        select_by_outcome("time", "stop", "target").alias("exit_reason"),
        select_by_outcome(col("last.close"), lower, upper).alias("exit_price"),
        _label_end_time(coalesce("touch.time", "last.time")),
    )


def _interleave_decisions_and_bars(raw: DataFrame) -> DataFrame:
    """Return decision bars and the M5 bars a position may span, with a shared ordering column.

    ``instant`` is the close time for decision bars and the start time for M5 bars.
    """
    before_deadline = ~clocks.in_window("time", market.FLAT_DEADLINE)
    return (
        get_valid_bars(raw, market.TRADING_TIMEFRAMES)
        .filter(when(_is_execution_bar(), before_deadline).otherwise(is_decision()))
        .withColumn(
            "instant", when(_is_execution_bar(), col("time")).otherwise(close_time())
        )
    )


def _is_execution_bar() -> Column:
    return col("timeframe") == market.EXECUTION_TIMEFRAME


def _allows_entry() -> Column:
    return _is_execution_bar() & (
        clocks.second_of_day("time") <= market.STOP_NEW_ENTRIES.start
    )


def _label_end_time(bar_start: Column) -> Column:
    return clocks.market_clock(bar_start + market.EXECUTION_BAR_SECONDS).alias(
        "label_end_time"
    )
