"""Select a model of the next hour's direction without leaking data from the test year.

Each training window is split chronologically into fit, tuning and calibration sets. Candidates run
feature selection and training on the fit set. The one with the lowest log loss on the tuning set is
selected, and its probabilities are calibrated on the calibration set. The model trades only when
its expected gain exceeds the approval cost.
"""

from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import UnivariateFeatureSelector, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    when,
)

from barflow.functions.columns import explode_records
from barflow.functions.numbers import sign
from barflow.market import APPROVAL_COST_POINTS
from barflow.models import state
from barflow.models import walk_forward as wf
from barflow.models.metrics import log_loss, yearly_metrics
from barflow.research import studies
from barflow.schemas import DOUBLE, STRING, build_schema
from barflow.sources.outputs import write_table
from barflow.sources.storage import create_literal_table, materialize, scratch_scope

LABEL = "rises"
FEATURES = (*state.DIRECTION_FEATURES, *state.ACTIVITY_FEATURES)
# Cumulative fractions of a training window's rows at which the tuning and calibration sets start.
SPLIT_FRACTIONS = (0.6, 0.8)
SELECTION_SCHEMA = build_schema(
    wf.FOLD_SCHEMA,
    candidate=STRING,
    features=STRING,
    tuning_log_loss=DOUBLE,
    move_in_ranges=DOUBLE,
)


@dataclass(frozen=True)
class ModelCandidate:
    """Hyperparameters: number of features to select, and a ridge penalty or random forest depth."""

    name: str
    features: int
    ridge: float = 0.0
    forest_depth: int = 0

    def pipeline(self) -> Pipeline:
        """Build a pipeline of ANOVA feature selection followed by the classifier."""
        output_cols = {
            "probabilityCol": "score",
            "rawPredictionCol": "margin",
            "predictionCol": "vote",
        }
        classifier = (
            RandomForestClassifier(maxDepth=self.forest_depth, seed=0, **output_cols)
            if self.forest_depth
            else LogisticRegression(regParam=self.ridge, **output_cols)
        )
        selector = UnivariateFeatureSelector(
            featuresCol="offered", outputCol="features"
        )
        selector.setFeatureType("continuous").setLabelType("categorical")
        selector.setSelectionThreshold(self.features)
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="offered")
        return Pipeline(stages=[assembler, selector, classifier])


CANDIDATES = (
    ModelCandidate("small_logistic", features=2, ridge=0.001),
    ModelCandidate("ridge_logistic", features=6, ridge=0.1),
    ModelCandidate("random_forest", features=6, forest_depth=3),
)


@dataclass(frozen=True)
class _SelectionResult:
    record: dict[str, object]
    predictions: DataFrame


def build_direction_events(raw: DataFrame) -> DataFrame:
    """Return the decision bars the baseline rules trade, with features, ``move`` and its label."""
    bars = state.with_market_state(studies.get_decision_bars(raw)).withColumn(
        "move", studies.traded_move()
    )
    return (
        bars.filter("move IS NOT NULL")
        .select(
            "symbol",
            "time",
            "day",
            "year",
            "open",
            "close",
            "range_unit",
            "move",
            *FEATURES,
        )
        .withColumns({"outcome_year": col("year"), LABEL: col("move") > 0})
        .fillna(0.0, list(FEATURES))
    )


@scratch_scope()
def select_and_compare(events: DataFrame, out_dir: str) -> DataFrame:
    """Return the selected model's yearly trading results and metrics alongside each rule's results.

    Every year is included. If no model could be selected, the model makes no trades and ``status``
    is ``no_history`` or ``short_history`` instead of ``fitted``. Writes ``models``, ``choices``
    (with training periods), ``predictions`` and ``comparison``.
    """
    spark, events = events.sparkSession, materialize(events, "year")
    folds = wf.plan_folds(events, LABEL)
    fold_results = wf.map_folds(
        spark, folds, lambda fold: _select_model(events, fold, out_dir)
    )
    selections = [result for result in fold_results if result]
    selections_df = create_literal_table(
        spark, [result.record for result in selections], SELECTION_SCHEMA
    )
    scored_df = wf.union_fold_predictions(
        events, [result.predictions for result in selections]
    )
    write_table(selections_df, f"{out_dir}/choices")
    predictions_df = write_table(scored_df.drop(*FEATURES), f"{out_dir}/predictions")
    is_fitted = col("year").isin([result.record["year"] for result in selections])
    has_history = col("year").isin([fold.year for fold in folds])
    status = (
        when(is_fitted, "fitted")
        .when(has_history, "short_history")
        .otherwise("no_history")
    )
    comparison_df = _compare_approaches(
        predictions_df, events.filter(~is_fitted), selections_df
    )
    report_df = comparison_df.withColumn(
        "status", when(col("approach") == "model", status)
    )
    return write_table(report_df, f"{out_dir}/comparison")


def _select_model(
    events: DataFrame, fold: wf.Fold, out_dir: str
) -> _SelectionResult | None:
    labelled_df = wf.with_numeric_label(fold.training(events, LABEL), LABEL)
    with wf.repeatable_layout(
        labelled_df, ("symbol", "time"), fold.train_rows
    ) as train_df:
        splits = _chronological_splits(train_df)
        if splits is None:
            return None
        fit_df, tuning_df, calibration_df = splits
        models = {
            candidate: candidate.pipeline().fit(fit_df) for candidate in CANDIDATES
        }
        losses = {
            candidate: _mean_log_loss(model, tuning_df)
            for candidate, model in models.items()
        }
        best_candidate = min(losses, key=losses.get)
        calibrator = LogisticRegression(featuresCol="score", regParam=fold.ridge)
        model = Pipeline(stages=[*models[best_candidate].stages, calibrator]).fit(
            calibration_df
        )
        mean_abs_move = train_df.agg(avg(F.abs(state.in_ranges(col("move"))))).first()[
            0
        ]
    fold.save(model, out_dir)
    record = {
        **vars(fold),
        "candidate": best_candidate.name,
        "features": ";".join(
            FEATURES[index] for index in sorted(model.stages[1].selectedFeatures)
        ),
        "tuning_log_loss": losses[best_candidate],
        "move_in_ranges": mean_abs_move,
    }
    return _SelectionResult(record, wf.predict(model, fold.scored(events)))


def _chronological_splits(train_df: DataFrame) -> list[DataFrame] | None:
    """Split on day boundaries, which no outcome spans. Return None if any split lacks a class."""
    daily_df = train_df.groupBy("day").agg(
        count("*").alias("rows"), count_if(LABEL).alias("up")
    )
    # Safe to collect: there is only one row per day.
    days = sorted(daily_df.collect())
    cumulative_rows = list(accumulate(day.rows for day in days))
    boundaries = [
        bisect_right(cumulative_rows, fraction * cumulative_rows[-1])
        for fraction in SPLIT_FRACTIONS
    ]
    splits = [days[start:end] for start, end in pairwise([0, *boundaries, len(days)])]
    if not all(
        0 < sum(day.up for day in split) < sum(day.rows for day in split)
        for split in splits
    ):
        return None
    return [
        train_df.filter(col("day").between(split[0].day, split[-1].day))
        for split in splits
    ]


def _mean_log_loss(model: PipelineModel, df: DataFrame) -> float:
    scored_df = model.transform(df).withColumn(
        "forecast", wf.positive_class_probability("score")
    )
    return scored_df.agg(avg(log_loss("forecast", LABEL))).first()[0]


def _compare_approaches(
    predictions_df: DataFrame, unscored_df: DataFrame, selections_df: DataFrame
) -> DataFrame:
    expected_gain = expr("(2 * probability - 1) * move_in_ranges * range_unit")
    model_side = when(F.abs(expected_gain) > APPROVAL_COST_POINTS, sign(expected_gain))
    sides = {"model": coalesce(model_side, lit(0)), **studies.baseline_rule_sides()}
    exploded_approaches = explode_records(
        {"approach": name, "side": side} for name, side in sides.items()
    )
    # Safe to broadcast: there is only one selection per year.
    results_df = (
        predictions_df.unionByName(unscored_df, allowMissingColumns=True)
        .join(broadcast(selections_df), "year", "left")
        .select("year", "move", exploded_approaches)
        .groupBy("year", "approach")
        .agg(count("*").alias("decisions"), *studies.net_point_measures())
    )
    model_metrics_df = (
        yearly_metrics(predictions_df, LABEL)
        .join(selections_df, "year")
        .select(
            "year",
            "train_rows",
            "candidate",
            "features",
            "auc",
            "brier",
            "baseline_brier",
        )
        .withColumn("approach", lit("model"))
    )
    return results_df.join(model_metrics_df, ["year", "approach"], "left")
