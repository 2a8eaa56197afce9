"""Joins that tolerate skewed join keys."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, pmod, xxhash64

from barflow.functions.columns import quoted, unique_column_name
from barflow.operators.timeline import BLOCK_SECONDS, Timeline, time_block

MAX_BROADCAST_ROWS = 500_000
SALTS = 256


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a narrow lookup table, using a broadcast join if it is small or else a salted join.

    The size check triggers a count, so ``lookup_df`` should be materialized or cheap to compute.
    ``how`` must be an inner join or one of the left joins.
    """
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup_df), list(on), how)
    return salted_join(rows, lookup_df, on, how)


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left join, salting the join key to spread hot keys across tasks.

    Each ``lookup_df`` row is replicated only for the salts its key uses, so rare keys stay cheap.
    Salts are hashed from row content, so they are deterministic across task retries.
    """
    hashable_cols = [
        quoted(name)
        for name, dtype in rows.dtypes
        if not re.search("map<|variant", dtype)
    ]
    salt_col = unique_column_name(rows, "_salt")
    salted_df = rows.withColumn(salt_col, pmod(xxhash64(*hashable_cols), SALTS))
    replicated_df = lookup_df.join(salted_df.select(*on, salt_col).distinct(), list(on))
    return salted_df.join(replicated_df, [*on, salt_col], how).drop(salt_col)


def join_aggregate(
    rows: DataFrame, summary: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join to a large aggregate on its grouping key, allowing AQE skew handling.

    AQE splits a skewed partition only if both sides were shuffled specifically for the join. An
    aggregate is already partitioned by its key, so repartition it first to force that shuffle.
    """
    return rows.join(summary.repartition(xxhash64(on)), on, how)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    on: str,
    block_seconds: int = BLOCK_SECONDS,
) -> DataFrame:
    """Add the latest non-null value of every right column to each left row, with no lookback limit.

    ``on`` holds epoch seconds on both sides, and exact matches are included. Pack columns in a
    struct if they must come from the same row or their nulls must be preserved. The sides are
    unioned and forward-filled in time order, which avoids a range join. Left rows keep any existing
    ``block``, such as the lookback rows of a ``Timeline`` on the same column.
    """
    right_cols = [name for name in right.columns if name not in (*keys, on)]
    sort_key = col(on) * 2
    unioned_df = left.withColumn("_turn", sort_key + 1).unionByName(
        right.withColumn("_turn", sort_key), allowMissingColumns=True
    )
    existing_block_cols = ["block"] if "block" in left.columns else []
    timeline = Timeline(
        keys, ["_turn"], coalesce(*existing_block_cols, time_block(on, block_seconds))
    )
    filled_df = timeline.fill_forward(unioned_df, *right_cols)
    return filled_df.filter(col("_turn") > sort_key).drop("_turn")
