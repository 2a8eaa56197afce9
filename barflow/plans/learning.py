"""Jobs for models trained with yearly walk-forward validation, and the decision chain using them.

Each model writes to its own folder under ``out_dir``: the fitted pipeline for each year, the
training periods, the predictions, and out-of-sample metrics compared with a naive baseline.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from barflow.models import chain, regimes, selection, tasks
from barflow.models.state import with_market_state
from barflow.models.walk_forward import ClassificationTask, walk_forward
from barflow.research.studies import get_bars_with_pullbacks, get_decision_bars
from barflow.research.trades import get_closed_trades
from barflow.sources.outputs import write_table
from barflow.sources.storage import resolve_output_folder, scratch_scope
from barflow.sources.tables import Tables


def session_regime_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster trading days into regimes by opening-hour features, and write ``regime_centres``."""
    days, centres = regimes.cluster_regimes(
        regimes.opening_hour_features(Tables(spark, data_dir).raw_bars())
    )
    write_table(
        centres, f"{resolve_output_folder(spark, out_dir, 'regimes')}/regime_centres"
    )
    return days


def no_trade_gate_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a model to predict whether the next hour's volatility will be too low to trade."""
    bars = with_market_state(get_decision_bars(Tables(spark, data_dir).raw_bars()))
    return _train_and_predict(
        tasks.build_gate_events(bars),
        tasks.NO_TRADE_GATE,
        out_dir,
        "symbol",
        "decision_time",
    )


def breakout_acceptance_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a model to classify breakouts of the opening-hour range as accepted or false."""
    events = tasks.build_breakout_events(
        with_market_state(get_decision_bars(Tables(spark, data_dir).raw_bars()))
    )
    dated_events = events.withColumn("date", col("decision_time").cast("date"))
    return _train_and_predict(
        dated_events, tasks.BREAKOUT_ACCEPTANCE, out_dir, "symbol", "date", "side"
    )


def pullback_continuation_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a model to predict whether a trend continues after a pullback."""
    bars = with_market_state(
        get_bars_with_pullbacks(Tables(spark, data_dir).raw_bars())
    )
    events = tasks.build_pullback_events(bars)
    return _train_and_predict(
        events, tasks.PULLBACK_CONTINUATION, out_dir, "symbol", "decision_time", "side"
    )


def meta_label_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a model on logged trades to accept or reject signals using only entry-time features."""
    tables = Tables(spark, data_dir)
    trades = get_closed_trades(tables.trade_log(), tables.instruments())
    events = tasks.build_trade_events(
        trades, with_market_state(get_decision_bars(tables.raw_bars()))
    )
    scored = _train_and_predict(events, tasks.META_LABEL, out_dir, "trade_id")
    return scored.withColumn("accept", col("probability") >= chain.NEUTRAL_PROBABILITY)


def walk_forward_model_selection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select, tune and calibrate a direction model per year, and compare it with baseline rules."""
    events = selection.build_direction_events(Tables(spark, data_dir).raw_bars())
    out_dir = resolve_output_folder(spark, out_dir, "selection")
    return selection.select_and_compare(events, f"{out_dir}/model_selection")


@scratch_scope()
def signal_decision_chain(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run every M15 close through filters and models, logging the rejection stage and reason."""
    tables = Tables(spark, data_dir)
    chain_dir = f"{resolve_output_folder(spark, out_dir, 'chain')}/decision_chain"
    decision_log = chain.run_decision_chain(
        tables.raw_bars(),
        tables.market_calendar(),
        tables.trade_log(),
        tables.instruments(),
        chain_dir,
    )
    return write_table(decision_log, f"{chain_dir}/log")


def _train_and_predict(
    events: DataFrame, task: ClassificationTask, out_dir: str | None, *key: str
) -> DataFrame:
    out_dir = resolve_output_folder(events.sparkSession, out_dir, "model")
    predictions = walk_forward(events.filter(isnotnull(task.label)), task, out_dir)
    return predictions.select(*key, task.label, "train_rows", "probability")
