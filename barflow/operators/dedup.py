"""Deterministic deduplication.

Both functions aggregate rather than rank, so duplicates are combined map-side and a key with
millions of duplicates shuffles only one row per input partition.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct


def keep_last(df: DataFrame, key_cols: Sequence[str], *order_cols: str) -> DataFrame:
    """Keep the last row per key by ``order_cols``, which must not tie for differing rows."""
    return _deduplicate(df, key_cols, order_cols, max_by)


def keep_first(df: DataFrame, key_cols: Sequence[str], *order_cols: str) -> DataFrame:
    """Keep the first row per key by ``order_cols``, which must not tie for differing rows."""
    return _deduplicate(df, key_cols, order_cols, min_by)


def _deduplicate(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in key_cols]
    grouped = df.groupBy(*key_cols)
    if len(order_cols) == 1:
        # One aggregate per column preserves hash aggregation and allows column pruning.
        deduplicated_df = grouped.agg(
            *[agg_func(name, order_cols[0]).alias(name) for name in value_cols]
        )
    else:
        struct_df = grouped.agg(
            agg_func(struct(*value_cols), struct(*order_cols)).alias("winner")
        )
        deduplicated_df = struct_df.select(*key_cols, "winner.*")
    return deduplicated_df.select(*df.columns)
