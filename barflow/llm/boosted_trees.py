"""Gradient-boosted trees trained with Spark ML and scored as a SQL expression.

Compiling the trees to nested ``CASE`` expressions keeps scoring inside whole-stage code generation
and requires neither feature vectors nor a model on the executors.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit, when

_SPLIT_LINE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")
_SATURATED_MARGIN = 10.0


@dataclass(frozen=True)
class Split:
    """A tree node that takes ``low`` if ``feature <= threshold``. Leaves are float margins."""

    feature: str
    threshold: float
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """A binary classifier whose margin is the sum of the per-tree margins."""

    trees: tuple[Split | float, ...]

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability for a struct column of features."""
        margin = sum((_tree_margin(tree, features) for tree in self.trees), lit(0.0))
        return 1 / (1 + exp(-2 * margin))


def fit(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    n_trees: int,
    max_depth: int,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Train on a boolean label. Single-class input predicts that class; empty input, false."""
    classes = {value for (value,) in train_df.select(label_col).distinct().collect()}
    if len(classes) < 2:
        return BoostedTrees(
            (_SATURATED_MARGIN if True in classes else -_SATURATED_MARGIN,)
        )
    assembled_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(
        train_df.select(*feature_cols, col(label_col).cast("double").alias("label"))
    )
    classifier = GBTClassifier(
        maxIter=n_trees, maxDepth=max_depth, stepSize=learning_rate, seed=0
    )
    model = classifier.fit(assembled_df)
    return BoostedTrees(
        tuple(
            _parse_tree(iter(tree.toDebugString.splitlines()[1:]), feature_cols, weight)
            for tree, weight in zip(model.trees, model.treeWeights)
        )
    )


def _parse_tree(
    lines: Iterator[str], feature_cols: Sequence[str], weight: float
) -> Split | float:
    """Parse a tree from Spark ML's ``toDebugString`` output, which lists nodes depth first."""
    line = next(lines)
    if not (split_match := _SPLIT_LINE_PATTERN.search(line)):
        return weight * float(line.rpartition("Predict: ")[2])
    low = _parse_tree(lines, feature_cols, weight)
    next(lines)
    high = _parse_tree(lines, feature_cols, weight)
    return Split(feature_cols[int(split_match[1])], float(split_match[2]), low, high)


def _tree_margin(tree: Split | float, features: Column) -> Column:
    if not isinstance(tree, Split):
        return lit(tree)
    is_low = features[tree.feature] <= tree.threshold
    return when(is_low, _tree_margin(tree.low, features)).otherwise(
        _tree_margin(tree.high, features)
    )
