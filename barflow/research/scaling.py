"""Feature scaling for weekly walk-forward folds, fitted only on the preceding weeks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    expr,
    lit,
    sqrt,
    struct,
    trunc,
    unix_date,
    var_pop,
    when,
)

from barflow.functions.clocks import epoch_day_to_date
from barflow.research.sessions import decision_time, is_decision
from barflow.research.studies import get_decision_bars

TRAINING_WEEKS = 12
FOLD_KEY = ("symbol", "fold_start")


def compute_decision_ranges(raw_df: DataFrame) -> DataFrame:
    """Compute each decision bar's ``range_points`` and ``fold_start`` (the Monday of its week)."""
    return (
        get_decision_bars(raw_df)
        .filter(is_decision())
        .select(
            "symbol",
            decision_time(),
            expr("high - low AS range_points"),
            trunc(epoch_day_to_date("day"), "week").alias("fold_start"),
        )
    )


def fit_folds(ranges_df: DataFrame, training_weeks: int = TRAINING_WEEKS) -> DataFrame:
    """Compute each fold's date bounds and the mean and standard deviation of its training data.

    The training data is the preceding ``training_weeks`` weeks. Weekly moments are pooled around
    the overall mean to avoid the catastrophic cancellation of the naive sum-of-squares formula.
    """
    weekly_stats_df = ranges_df.groupBy(*FOLD_KEY).agg(
        count("*").alias("n"),
        F.sum("range_points").alias("total"),
        var_pop("range_points").alias("variance"),
        F.min("range_points").alias("least"),
        F.max("range_points").alias("most"),
    )
    training_days = 7 * training_weeks
    train_window = (
        Window.partitionBy("symbol").orderBy("day").rangeBetween(-training_days, -1)
    )
    pooled_df = weekly_stats_df.withColumn("day", unix_date("fold_start")).select(
        *FOLD_KEY,
        coalesce(F.sum("n").over(train_window), lit(0)).alias("train_rows"),
        (F.sum("total").over(train_window) / F.sum("n").over(train_window)).alias(
            "train_mean"
        ),
        (F.min("least").over(train_window) < F.max("most").over(train_window)).alias(
            "varies"
        ),
        collect_list(struct("n", "total", "variance"))
        .over(train_window)
        .alias("weeks"),
    )
    sum_squared_deviations = expr(
        "aggregate(weeks, 0D, (earlier, week) ->"
        " earlier + week.n * (week.variance + pow(week.total / week.n - train_mean, 2)))"
    )
    return pooled_df.select(
        *FOLD_KEY,
        date_add("fold_start", 6).alias("fold_end"),
        date_sub("fold_start", training_days).alias("train_start"),
        date_sub("fold_start", 1).alias("train_end"),
        "train_rows",
        "train_mean",
        when(col("varies"), sqrt(sum_squared_deviations / col("train_rows"))).alias(
            "train_std"
        ),
    )


def standardise(ranges_df: DataFrame, folds_df: DataFrame) -> DataFrame:
    """Convert each decision bar's range to a z-score using its fold's training statistics."""
    return ranges_df.join(folds_df, list(FOLD_KEY)).selectExpr(
        *ranges_df.columns,
        "train_rows",
        "train_mean",
        "train_std",
        "try_divide(range_points - train_mean, train_std) AS range_z",
    )
