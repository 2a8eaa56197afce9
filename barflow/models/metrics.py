"""Out-of-sample metrics for probability forecasts, computed for all years in one pass."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    floor,
    greatest,
    isnotnull,
    lit,
    log,
    when,
)

from barflow.operators.timeline import Timeline

# Each year's forecasts are ranked in parallel across this many score buckets; ranks are unaffected.
_SCORE_BUCKETS = 10_000
_PROBABILITY_EPSILON = 1e-15


def log_loss(probability_col: str, label_col: str) -> Column:
    """Return the per-row log loss against a boolean label."""
    likelihood = when(col(label_col), col(probability_col)).otherwise(
        1 - col(probability_col)
    )
    return -log(greatest(likelihood, lit(_PROBABILITY_EPSILON)))


def squared_error(probability_col: str, label_col: str) -> Column:
    """Return the per-row squared error, whose mean is the Brier score."""
    return F.pow(col(probability_col) - col(label_col).cast("double"), 2)


def yearly_metrics(predictions: DataFrame, label_col: str) -> DataFrame:
    """Compute the exact ROC AUC and the losses of ``probability`` and ``base_rate`` per year.

    AUC is null for a year with only one class. A constant forecast would score 0.5.
    """
    losses = {
        "brier": squared_error("probability", label_col),
        "baseline_brier": squared_error("base_rate", label_col),
        "log_loss": log_loss("probability", label_col),
        "baseline_log_loss": log_loss("base_rate", label_col),
    }
    totals_by_score = (
        predictions.filter(isnotnull(label_col))
        .groupBy("year", "probability")
        .agg(
            count_if(label_col).alias("positives"),
            count_if(~col(label_col)).alias("negatives"),
            *[F.sum(loss).alias(name) for name, loss in losses.items()],
        )
    )
    score_order = Timeline(
        ["year"], ["probability"], floor(col("probability") * _SCORE_BUCKETS)
    )
    row_count = expr("sum(positives + negatives)")
    return (
        score_order.running_totals(totals_by_score, negatives_so_far="negatives")
        .withColumn("pairs_won", expr("positives * (negatives_so_far - negatives / 2)"))
        .groupBy("year")
        .agg(
            row_count.alias("rows"),
            (F.sum("positives") / row_count).alias("positive_share"),
            expr(
                "try_divide(sum(pairs_won), double(sum(positives)) * sum(negatives)) AS auc"
            ),
            *[(F.sum(name) / row_count).alias(name) for name in losses],
        )
    )
