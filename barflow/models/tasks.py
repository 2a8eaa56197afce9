"""Classification task definitions: the events, label and features for each model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    asinh,
    col,
    expr,
    forall,
    greatest,
    isnotnull,
    struct,
    when,
    year,
)

from barflow import market
from barflow.functions import clocks
from barflow.models import state
from barflow.models.walk_forward import ClassificationTask
from barflow.operators.joins import asof_join
from barflow.research import sessions, studies
from barflow.research.trades import net_result

QUIET_RANGE_POINTS = 250

NO_TRADE_GATE = ClassificationTask("no_trade_gate", "quiet", state.ACTIVITY_FEATURES)
BREAKOUT_ACCEPTANCE = ClassificationTask(
    "breakout_acceptance",
    "accepted",
    (*state.DIRECTION_FEATURES, "beyond_level", "day_phase"),
)
PULLBACK_CONTINUATION = ClassificationTask(
    "pullback_continuation",
    "continued",
    (*state.DIRECTION_FEATURES, "context_body", "day_phase"),
)
# A new signal has no strategy, stop or target yet, so it is scored on market features only.
SIGNAL_META_LABEL = ClassificationTask(
    "signal_meta_label",
    "profitable",
    (*state.DIRECTION_FEATURES, "cost_in_ranges", "day_phase"),
)
META_LABEL = ClassificationTask(
    "meta_label",
    "profitable",
    (*SIGNAL_META_LABEL.features, "stop_distance", "target_distance"),
    categories=("strategy",),
)


def build_gate_events(bars: DataFrame) -> DataFrame:
    """Build decision events from ``with_market_state`` output.

    ``quiet`` is null unless the next hour is complete.
    """
    offsets = range(
        market.DECISION_BAR_SECONDS, sessions.HORIZON + 1, market.DECISION_BAR_SECONDS
    )
    highs = array(*[sessions.value_after("high", offset) for offset in offsets])
    lows = array(*[sessions.value_after("low", offset) for offset in offsets])
    is_quiet = array_max("highs") - array_min("lows") < QUIET_RANGE_POINTS
    decisions_df = bars.withColumns({"highs": highs, "lows": lows}).filter(
        sessions.is_decision()
    )
    return _to_labelled_events(
        decisions_df, NO_TRADE_GATE, when(forall("highs", isnotnull), is_quiet)
    )


def build_breakout_events(bars: DataFrame) -> DataFrame:
    """Build breakout events from ``with_market_state`` output.

    ``accepted`` is null if the bar one hour later is missing.
    """
    breakouts_df = _select_setups(studies.with_breakouts(bars), "breakout_side")
    breakout_distance = state.in_ranges(expr("abs(close - breakout_level)"))
    features_df = breakouts_df.withColumn("beyond_level", breakout_distance)
    return _to_labelled_events(
        features_df, BREAKOUT_ACCEPTANCE, studies.is_breakout_accepted(), "side"
    )


def build_pullback_events(bars: DataFrame) -> DataFrame:
    """Build pullback events, labelled where the outcome is known.

    Expects ``get_bars_with_pullbacks`` output passed through ``with_market_state``.
    """
    body_size = state.in_ranges(expr("abs(hour_close - hour_open)"))
    features_df = _select_setups(bars, "pullback_side").withColumn(
        "context_body", body_size
    )
    return _to_labelled_events(
        features_df,
        PULLBACK_CONTINUATION,
        studies.signed_forward_move("side") > 0,
        "side",
    )


def build_trade_events(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """As-of join closed trades to the market state of the last bar closed at or before entry."""
    entries_df = trades.select(
        "trade_id",
        "symbol",
        "strategy",
        "side",
        "point_value",
        clocks.to_epoch_seconds("entry_time").alias("instant"),
        expr("double(side * (entry_price - stop_price)) AS stop_points"),
        expr("double(side * (target_price - entry_price)) AS target_points"),
        year(col("entry_time").cast("date")).alias("year"),
        year(greatest("entry_time", "exit_time").cast("date")).alias("outcome_year"),
        (net_result() > 0).alias(META_LABEL.label),
    )
    market_state_df = bars.select(
        "symbol",
        sessions.close_time().alias("instant"),
        struct("range_unit", *state.DIRECTION_FEATURES).alias("market"),
    )
    joined_df = asof_join(
        entries_df, market_state_df, ["symbol"], "instant", market.HOUR
    ).select("*", "market.*")
    distances = {
        f"{level}_distance": asinh(state.in_ranges(col(f"{level}_points")))
        for level in ("stop", "target")
    }
    return (
        with_signal_features(joined_df)
        .withColumns({**distances, "day_phase": state.day_phase(col("instant"))})
        .select(
            "trade_id",
            "strategy",
            "year",
            "outcome_year",
            "profitable",
            *META_LABEL.features,
        )
    )


def with_signal_features(signals: DataFrame) -> DataFrame:
    """Align each signal's direction features to its side and add its cost in range units."""
    cost = market.APPROVAL
    cost_points = 2 * cost.slippage + float(cost.fixed) / col("point_value").cast(
        "double"
    )
    return state.align_features_to_side(signals).withColumn(
        "cost_in_ranges", state.in_ranges(cost_points)
    )


def _select_setups(bars: DataFrame, side_col: str) -> DataFrame:
    outcomes_df = bars.withColumns(
        {"later_close": sessions.value_after("close"), "side": col(side_col)}
    )
    return state.align_features_to_side(outcomes_df.filter("side IS NOT NULL"))


def _to_labelled_events(
    df: DataFrame, task: ClassificationTask, label: Column, *extra_cols: str
) -> DataFrame:
    """Select the event columns. Outcomes resolve within an hour, so ``outcome_year`` is ``year``."""
    return df.select(
        "symbol",
        sessions.decision_time(),
        *extra_cols,
        "year",
        col("year").alias("outcome_year"),
        label.alias(task.label),
        *task.features,
    )
