"""Detect runs of consecutive bars with equal values (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lag, lead, struct, when

from barflow.functions.columns import null_safe_not_equal
from barflow.operators.timeline import cumulative_frame, time_block


def find_constant_runs(
    bars: DataFrame, keys: Sequence[str], value_cols: Sequence[str], min_bars: int = 1
) -> DataFrame:
    """Return each maximal run with its values, ``first_time``, ``last_time`` and ``bars`` count.

    Times must be unique per key. Comparisons are null-safe, and time gaps do not end a run. Runs
    are first detected per block. Only boundary runs, at most two per block, are then merged in one
    window partition per series. Interior runs are already complete and stay partitioned by block.
    """
    partition_cols = (*keys, "block")
    meets_min_bars = col("bars") >= min_bars
    single_bar_runs = bars.withColumn("block", time_block("time")).selectExpr(
        *partition_cols,
        *value_cols,
        "time AS first_time",
        "time AS last_time",
        "1 AS bars"
    )
    block_runs = (
        _merge_adjacent_runs(
            single_bar_runs, partition_cols, value_cols, origin=col("first_time")
        )
        .filter(col("at_edge") | meets_min_bars)
        .withColumn("block", when(~col("at_edge"), col("block")))
    )
    runs = _merge_adjacent_runs(
        block_runs, partition_cols, value_cols, origin=time_block("first_time")
    )
    return runs.filter(meets_min_bars).drop("block", "at_edge")


def _merge_adjacent_runs(
    partial_runs: DataFrame,
    partition_cols: Sequence[str],
    value_cols: Sequence[str],
    origin: Column,
) -> DataFrame:
    """Merge adjacent runs with equal values; ``at_edge`` flags a partition's first and last run.

    Runs with the same ``origin`` are known to be distinct, so they are not merged even if the runs
    between them were filtered out.
    """
    window = Window.partitionBy(*partition_cols).orderBy("first_time")
    values = struct(*value_cols)
    prev_values = lag(values).over(window)
    next_time = lead("first_time").over(window)
    is_run_start = null_safe_not_equal(values, prev_values) | (
        origin == lag(origin).over(window)
    )
    return (
        partial_runs.withColumns(
            {
                "run": when(is_run_start, col("first_time")),
                "at_edge": isnull(prev_values) | isnull(next_time),
            }
        )
        .withColumn("run", F.max("run").over(cumulative_frame(window)))
        .groupBy(*partition_cols, *value_cols, col("run").alias("first_time"))
        .agg(
            F.max("last_time").alias("last_time"),
            F.sum("bars").alias("bars"),
            bool_or("at_edge").alias("at_edge"),
        )
    )
