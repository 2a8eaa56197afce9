"""Jobs that build the model training dataset from raw bars and backtest its signals."""

from datetime import time
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from barflow import market
from barflow.operators.bars import get_latest_bars
from barflow.operators.joins import lookup_join
from barflow.quality import release
from barflow.research import dataset, features, replay
from barflow.research.dataset import DECISION_KEY
from barflow.research.decisions import BARRIER_POINTS
from barflow.session import run_concurrently
from barflow.sources.outputs import write_table
from barflow.sources.storage import materialize, resolve_output_folder, scratch_scope
from barflow.sources.tables import Tables

_SOURCE_TIMEFRAMES = ("H1", *market.TRADING_TIMEFRAMES)


@scratch_scope()
def research_dataset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the training dataset: features and labels of approved symbols' eligible decisions.

    Includes only decisions within a symbol's common M15 and M5 period, though earlier bars are
    still used to compute their features. Under ``research_dataset`` it overwrites ``features`` and
    ``labels`` (which share the same keys), the source bars' ``manifest`` and ``withheld_symbols``.
    """
    tables = Tables(spark, data_dir)
    dataset_dir = f"{resolve_output_folder(spark, out_dir, 'dataset')}/research_dataset"
    all_bars = tables.raw_bars(strict=True)
    withheld = write_table(
        release.withheld_symbols(all_bars), f"{dataset_dir}/withheld_symbols"
    )
    raw, labelled = _load_released_data(tables, withheld)
    manifest = release.manifest(
        release.compute_fingerprints(get_latest_bars(raw, _SOURCE_TIMEFRAMES))
    )
    labels, all_features, _ = run_concurrently(
        spark,
        lambda: write_table(labelled, f"{dataset_dir}/labels"),
        lambda: materialize(features.decision_features(raw)),
        lambda: write_table(manifest, f"{dataset_dir}/manifest"),
    )
    features_df = write_table(
        all_features.join(labels, DECISION_KEY, "left_semi"), f"{dataset_dir}/features"
    )
    return features_df.join(labels, DECISION_KEY)


@scratch_scope()
def conservative_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    signals: DataFrame | str | None = None,
    fixed: Decimal = market.APPROVAL.fixed,
    slippage: int = market.APPROVAL.slippage,
    stop: float = BARRIER_POINTS,
    target: float = BARRIER_POINTS,
    flat_deadline: time = market.CONFIG.flat_deadline,
) -> DataFrame:
    """Backtest signals on M5 bars, one contract at a time, under approval and stress costs.

    ``signals`` is a DataFrame or Parquet path with ``symbol``, ``decision_time``, ``setup`` and
    ``side``. If it has an ``accepted`` column, like the decision chain's log, only accepted rows
    are used. It defaults to the breakouts and pullbacks of the research dataset. Under
    ``backtest`` the job writes ``trades`` and their ``totals`` for every cost scenario.
    """
    tables = Tables(spark, data_dir)
    backtest_dir = f"{resolve_output_folder(spark, out_dir, 'backtest')}/backtest"
    raw = tables.raw_bars(strict=True)
    if signals is None:
        raw, labelled = _load_released_data(tables, release.withheld_symbols(raw))
        signals = dataset.detect_setups(raw).join(labelled, DECISION_KEY, "left_semi")
    elif not isinstance(signals, DataFrame):
        signals = spark.read.parquet(str(signals))
    if "accepted" in signals.columns:
        signals = signals.filter("accepted")

    base_costs = market.CostScenario("net", fixed, slippage)
    stress_costs = market.CostScenario("stress", fixed + market.STRESS_FEES, slippage)
    executed_trades = replay.run_backtest(
        signals,
        raw,
        tables.instruments(),
        stop,
        target,
        market.seconds_of(flat_deadline),
    )
    trades_with_pnl = executed_trades.withColumns(
        {
            f"{scenario.name}_pnl": replay.net_pnl(scenario)
            for scenario in (base_costs, stress_costs)
        }
    )
    trades = write_table(trades_with_pnl, f"{backtest_dir}/trades")
    write_table(replay.compute_scenario_totals(trades), f"{backtest_dir}/totals")
    return trades.drop("point_value")


def _load_released_data(
    tables: Tables, withheld: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return all raw rows of the released symbols, and their labelled decisions."""
    periods = materialize(release.get_released_periods(tables.raw_bars(), withheld))
    raw = lookup_join(tables.raw_bars(), periods, ["symbol"], "left_semi")
    return raw, dataset.build_labelled_decisions(raw, tables.market_calendar(), periods)
