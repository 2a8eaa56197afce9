"""The decision chain: hard filters, no-trade gate, setup, setup model and meta-label, in order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from barflow.models import state, tasks
from barflow.models.walk_forward import walk_forward
from barflow.operators.dedup import keep_first
from barflow.operators.joins import lookup_join
from barflow.research import decisions, sessions, studies
from barflow.research.dataset import DECISION_KEY
from barflow.research.trades import get_closed_trades
from barflow.session import run_concurrently
from barflow.sources.storage import materialize

SIGNAL_KEY = [*DECISION_KEY, "side"]
NEUTRAL_PROBABILITY = 0.5


def run_decision_chain(
    raw: DataFrame,
    calendar: DataFrame,
    trade_log: DataFrame,
    instruments: DataFrame,
    model_dir: str,
) -> DataFrame:
    """Return one row per M15 close, with the rejecting ``stage`` and ``reason``, or ``accepted``.

    All probabilities are out of sample. They are reported even when an earlier stage has already
    rejected the close, so that each filter's effect can be analyzed separately. In a year for which
    a model has no training history, its stage rejects the close with ``no_model``. A close that is
    both a breakout and a pullback is treated as a breakout.
    """
    bars = materialize(state.with_market_state(studies.get_bars_with_pullbacks(raw)))
    breakouts, pullbacks = run_concurrently(
        raw.sparkSession,
        lambda: materialize(tasks.build_breakout_events(bars)),
        lambda: materialize(tasks.build_pullback_events(bars)),
    )
    trade_events = tasks.build_trade_events(
        get_closed_trades(trade_log, instruments), bars
    )
    signals = breakouts.select(*SIGNAL_KEY).union(pullbacks.select(*SIGNAL_KEY))
    signal_events = _unlabelled_signal_events(bars, signals, instruments)
    meta_events = trade_events.unionByName(signal_events, allowMissingColumns=True)
    gate_preds, breakout_preds, pullback_preds, meta_preds = run_concurrently(
        raw.sparkSession,
        lambda: walk_forward(
            tasks.build_gate_events(bars), tasks.NO_TRADE_GATE, model_dir
        ),
        lambda: walk_forward(breakouts, tasks.BREAKOUT_ACCEPTANCE, model_dir),
        lambda: walk_forward(pullbacks, tasks.PULLBACK_CONTINUATION, model_dir),
        lambda: walk_forward(meta_events, tasks.SIGNAL_META_LABEL, model_dir),
    )
    setups = _scored_setups("breakout", breakouts, breakout_preds).unionByName(
        _scored_setups("pullback", pullbacks, pullback_preds)
    )
    listed_symbols = instruments.select("symbol", lit(True).alias("listed"))
    joined = (
        lookup_join(
            decisions.decision_events(raw, calendar), listed_symbols, ["symbol"], "left"
        )
        .join(_select_probabilities(gate_preds, "quiet"), DECISION_KEY, "left")
        .join(keep_first(setups, DECISION_KEY, "setup"), DECISION_KEY, "left")
        .join(_select_probabilities(meta_preds, "meta", "side"), SIGNAL_KEY, "left")
    )
    return joined.withColumn("stop", _first_rejection()).selectExpr(
        *DECISION_KEY,
        "coalesce(stop.stage, 'accepted') AS stage",
        "stop.reason",
        "stop IS NULL AS accepted",
        "setup",
        "side",
        "quiet_probability",
        "setup_probability",
        "meta_probability",
    )


def _unlabelled_signal_events(
    bars: DataFrame, signals: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Convert signals to unlabelled events for scoring by the model trained on logged trades."""
    signal_bars = signals.distinct().join(
        bars.select("*", sessions.decision_time()), DECISION_KEY
    )
    enriched = lookup_join(
        signal_bars, instruments.select("symbol", "point_value"), ["symbol"]
    )
    feature_cols = tasks.SIGNAL_META_LABEL.features
    return tasks.with_signal_features(enriched).select(
        *SIGNAL_KEY, "year", *feature_cols
    )


def _scored_setups(
    setup_name: str, events: DataFrame, predictions: DataFrame
) -> DataFrame:
    setups = events.select(*DECISION_KEY, "side", lit(setup_name).alias("setup"))
    return setups.join(
        _select_probabilities(predictions, "setup"), DECISION_KEY, "left"
    )


def _select_probabilities(
    predictions: DataFrame, prefix: str, *extra_cols: str
) -> DataFrame:
    decision_preds = predictions.filter("decision_time IS NOT NULL")
    return decision_preds.selectExpr(
        *DECISION_KEY, *extra_cols, f"probability AS {prefix}_probability"
    )


def _first_rejection() -> Column:
    rejection_rules = (
        ("hard_filter", col("status"), f"status != '{decisions.ELIGIBLE}'"),
        ("hard_filter", "unknown_symbol", "listed IS NULL"),
        ("no_trade_gate", "no_model", "quiet_probability IS NULL"),
        ("no_trade_gate", "quiet_hour", f"quiet_probability >= {NEUTRAL_PROBABILITY}"),
        ("setup", "no_setup", "setup IS NULL"),
        ("setup_model", "no_model", "setup_probability IS NULL"),
        ("setup_model", "likely_to_fail", f"setup_probability < {NEUTRAL_PROBABILITY}"),
        ("meta_label", "no_model", "meta_probability IS NULL"),
        ("meta_label", "likely_to_lose", f"meta_probability < {NEUTRAL_PROBABILITY}"),
    )
    return coalesce(
        *[
            when(
                expr(condition),
                struct(lit(stage).alias("stage"), lit(reason).alias("reason")),
            )
            for stage, reason, condition in rejection_rules
        ]
    )
