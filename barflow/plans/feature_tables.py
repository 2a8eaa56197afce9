"""Jobs that build decision events, features and labels."""

from pyspark.sql import DataFrame, SparkSession

from barflow.research import decisions, features, rolls, scaling
from barflow.sources.outputs import write_table
from barflow.sources.storage import materialize, resolve_output_folder
from barflow.sources.tables import Tables


def decision_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the hard filters to every M15 close, and report its decision eligibility and reason."""
    tables = Tables(spark, data_dir)
    return decisions.decision_events(tables.raw_bars(), tables.market_calendar())


def decision_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each decision at an M15 close to its entry bar, the next M5 bar."""
    return decisions.match_decision_entries(Tables(spark, data_dir).raw_bars())


def closed_bar_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each M15 close to the latest closed H1, H4 and D1 bars."""
    return features.closed_bar_context(Tables(spark, data_dir).raw_bars())


def session_running_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running session VWAP, high and low at each bar."""
    return features.session_running_levels(Tables(spark, data_dir).raw_bars())


def opening_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each day's first hour: range, direction, gap, volatility, spread and volume."""
    return features.compute_opening_regime(Tables(spark, data_dir).raw_bars())


def relative_volume(
    spark: SparkSession, data_dir: str, *, history: int = features.VOLUME_SESSIONS
) -> DataFrame:
    """Compare each bar's volume with the historical baseline for that time of day."""
    return features.relative_volume(Tables(spark, data_dir).raw_bars(), history)


def average_true_range(
    spark: SparkSession, data_dir: str, *, period: int = features.RANGE_BARS
) -> DataFrame:
    """Compute true range and average true range (ATR) as each series' volatility measure."""
    return features.average_true_range(Tables(spark, data_dir).raw_bars(), period)


def trend_averages(
    spark: SparkSession,
    data_dir: str,
    *,
    fast: int = features.FAST_BARS,
    slow: int = features.SLOW_BARS,
) -> DataFrame:
    """Compute fast and slow EMAs as trend features for H1 and M15 bars."""
    return features.trend_averages(Tables(spark, data_dir).raw_bars(), fast, slow)


def back_adjusted_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust continuous series so that contract rolls create no artificial returns."""
    tables = Tables(spark, data_dir)
    return rolls.back_adjust(
        rolls.filter_continuous_symbols(tables.raw_bars(), tables.instruments())
    )


def decision_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``features`` for tabular models: one row per decision, with no look-ahead leakage."""
    features_df = features.decision_features(Tables(spark, data_dir).raw_bars())
    return write_table(
        features_df, f"{resolve_output_folder(spark, out_dir, 'features')}/features"
    )


def forward_excursions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``diagnostics``: each decision's next-hour return and best and worst excursion."""
    excursions_df = decisions.compute_forward_excursions(
        Tables(spark, data_dir).raw_bars()
    )
    return write_table(
        excursions_df,
        f"{resolve_output_folder(spark, out_dir, 'excursions')}/diagnostics",
    )


def triple_barrier_labels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    barrier: float = decisions.BARRIER_POINTS,
) -> DataFrame:
    """Write ``labels``: whether the upper, lower or time barrier was reached first."""
    labels_df = decisions.compute_triple_barrier_labels(
        Tables(spark, data_dir).raw_bars(), barrier
    )
    return write_table(
        labels_df, f"{resolve_output_folder(spark, out_dir, 'labels')}/labels"
    )


def walk_forward_scaling(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    weeks: int = scaling.TRAINING_WEEKS,
) -> DataFrame:
    """Standardise each decision's range using only prior weeks, and write the fitted ``folds``."""
    ranges = materialize(
        scaling.compute_decision_ranges(Tables(spark, data_dir).raw_bars())
    )
    out_dir = resolve_output_folder(spark, out_dir, "scaling")
    folds = write_table(scaling.fit_folds(ranges, weeks), f"{out_dir}/folds")
    return scaling.standardise(ranges, folds)
