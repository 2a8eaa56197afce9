"""Yearly walk-forward validation: each year is scored by a model trained only on earlier years.

Events have the ``year`` in which they are scored and the ``outcome_year`` in which their label
became known. Events with a null label are scored but excluded from training.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from typing import TypeVar

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit

from barflow.models.metrics import yearly_metrics
from barflow.schemas import DOUBLE, INT, LONG, build_schema
from barflow.session import run_concurrently
from barflow.sources.outputs import write_table
from barflow.sources.storage import create_literal_table, materialize, scratch_scope

Result = TypeVar("Result")

ROWS_PER_TASK = 50_000
MAX_TASKS = 4096
PRIOR_ROWS = 10
FOLD_SCHEMA = build_schema(
    year=INT,
    first_train_year=INT,
    last_train_year=INT,
    train_rows=LONG,
    base_rate=DOUBLE,
)


@dataclass(frozen=True)
class ClassificationTask:
    """A task that predicts a boolean ``label`` from numeric ``features`` and string ``categories``."""

    name: str
    label: str
    features: tuple[str, ...]
    categories: tuple[str, ...] = ()


@dataclass(frozen=True)
class Fold:
    """A test year and its training period.

    ``base_rate`` is the positive rate in the training set, used as the baseline forecast.
    """

    year: int
    first_train_year: int
    last_train_year: int
    train_rows: int
    base_rate: float

    @property
    def ridge(self) -> float:
        """L2 penalty worth ``PRIOR_ROWS`` rows: strong on small training sets, weak on large ones."""
        return PRIOR_ROWS / self.train_rows

    def training(self, events: DataFrame, label_col: str) -> DataFrame:
        """Return the labelled events whose outcome was known before the test year."""
        history_df = events.filter(col("year") < self.year)
        return history_df.filter(
            isnotnull(label_col) & (col("outcome_year") < self.year)
        )

    def scored(self, events: DataFrame) -> DataFrame:
        """Return the test year's events with ``train_rows`` and ``base_rate`` added."""
        return events.filter(col("year") == self.year).withColumns(
            {
                "train_rows": lit(self.train_rows).cast(LONG),
                "base_rate": lit(self.base_rate),
            }
        )

    def save(self, model: PipelineModel, out_dir: str) -> None:
        """Save the fold's model under ``models``, named by test year and training period."""
        name = f"{self.year}-trained-{self.first_train_year}-to-{self.last_train_year}"
        model.write().overwrite().save(f"{out_dir}/models/{name}")


@scratch_scope()
def walk_forward(
    events: DataFrame, task: ClassificationTask, out_dir: str
) -> DataFrame:
    """Return events with a predicted ``probability`` for every year that has training data.

    Writes each year's fitted scaler and model, the ``folds`` with their training periods, the
    ``predictions``, and yearly model and baseline ``metrics`` to ``<out_dir>/<task name>``.
    """
    spark, out_dir = events.sparkSession, f"{out_dir}/{task.name}"
    events = materialize(events.fillna(0.0, list(task.features)), "year")
    folds = plan_folds(events, task.label)

    def fit_and_score(fold: Fold) -> DataFrame:
        train_df = fold.training(events, task.label).coalesce(
            num_partitions_for(fold.train_rows)
        )
        model = _build_pipeline(task, fold).fit(
            with_numeric_label(train_df, task.label)
        )
        fold.save(model, out_dir)
        return predict(model, fold.scored(events))

    scored_df = union_fold_predictions(events, map_folds(spark, folds, fit_and_score))
    predictions_df = write_table(
        scored_df.drop(*task.features), f"{out_dir}/predictions"
    )
    run_concurrently(
        spark,
        lambda: write_table(
            create_literal_table(spark, map(vars, folds), FOLD_SCHEMA),
            f"{out_dir}/folds",
        ),
        lambda: write_table(
            yearly_metrics(predictions_df, task.label), f"{out_dir}/metrics"
        ),
    )
    return predictions_df


def plan_folds(events: DataFrame, label_col: str) -> list[Fold]:
    """Build the folds from label counts, collecting only one row per (year, outcome year) pair."""
    counts = (
        events.groupBy("year", "outcome_year")
        .agg(F.count(label_col).alias("rows"), count_if(label_col).alias("positives"))
        .collect()
    )
    folds = []
    for year in sorted({count.year for count in counts}):
        if train_counts := [
            count for count in counts if count.rows and count.outcome_year < year
        ]:
            train_rows = sum(count.rows for count in train_counts)
            first_year = min(c.year for c in train_counts)
            last_year = max(c.outcome_year for c in train_counts)
            folds.append(
                Fold(
                    year,
                    first_year,
                    last_year,
                    train_rows,
                    sum(c.positives for c in train_counts) / train_rows,
                )
            )
    return folds


def map_folds(
    spark: SparkSession, folds: Sequence[Fold], func: Callable[[Fold], Result]
) -> list[Result]:
    """Apply ``func`` to each fold concurrently."""
    return run_concurrently(spark, *[partial(func, fold) for fold in folds])


def union_fold_predictions(
    events: DataFrame, fold_predictions: Sequence[DataFrame]
) -> DataFrame:
    """Union all folds' predictions. With no folds, return an empty DataFrame of the same schema."""
    empty_df = (
        Fold(0, 0, 0, 0, 0.0)
        .scored(events)
        .withColumn("probability", lit(0.0))
        .limit(0)
    )
    return reduce(
        lambda left, right: left.unionByName(right), fold_predictions, empty_df
    )


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``probability``, the model's predicted probability of the positive class."""
    return model.transform(rows).select(
        *rows.columns, positive_class_probability("probability").alias("probability")
    )


def positive_class_probability(vector_col: str) -> Column:
    """Extract the positive class probability from a classifier's probability vector."""
    return vector_to_array(col(vector_col))[1]


def with_numeric_label(rows: DataFrame, label_col: str) -> DataFrame:
    """Cast the boolean label to the 0/1 ``label`` column that Spark ML expects."""
    return rows.withColumn("label", col(label_col).cast("double"))


def num_partitions_for(rows: int) -> int:
    """Return a partition count that avoids tiny tasks, since fitting makes many passes."""
    return min(1 + rows // ROWS_PER_TASK, MAX_TASKS)


@contextmanager
def repeatable_layout(
    rows: DataFrame, key: Sequence[str], count: int
) -> Iterator[DataFrame]:
    """Cache rows partitioned and sorted by ``key`` so that seeded sampling is reproducible."""
    cached_df = (
        rows.repartition(num_partitions_for(count), *key)
        .sortWithinPartitions(*key)
        .persist()
    )
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def _build_pipeline(task: ClassificationTask, fold: Fold) -> Pipeline:
    # Each category seen in training gets its own coefficient; unseen categories get none.
    encoders = [
        encoder
        for name in task.categories
        for encoder in (
            StringIndexer(
                inputCol=name, outputCol=f"{name}_number", handleInvalid="keep"
            ),
            OneHotEncoder(inputCol=f"{name}_number", outputCol=f"{name}_flags"),
        )
    ]
    input_cols = [*task.features, *[f"{name}_flags" for name in task.categories]]
    return Pipeline(
        stages=[
            *encoders,
            VectorAssembler(inputCols=input_cols, outputCol="unscaled"),
            StandardScaler(inputCol="unscaled", outputCol="features"),
            LogisticRegression(family="binomial", regParam=fold.ridge),
        ]
    )
