"""SparkSession setup. These settings do not affect results, so any session can be used."""

import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording a Python call site for every Column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_ACTIONS = 8
ROWS_PER_TASK = 250_000
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession with the recommended settings and any ``overrides``.

    In local mode, the number of shuffle partitions defaults to one per core.
    """
    conf = {**SETTINGS, **(overrides or {})}
    spark = SparkSession.builder.appName("barflow").config(map=conf).getOrCreate()
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(_SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Check whether the session runs in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before any AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get(_SHUFFLE_PARTITIONS))


def estimate_num_partitions(df: DataFrame) -> int:
    """Return the shuffle partition count, raised if tasks would exceed ``ROWS_PER_TASK`` rows.

    Triggers a count, so ``df`` should be materialized or cheap to compute.
    """
    return max(
        get_shuffle_partitions(df.sparkSession), math.ceil(df.count() / ROWS_PER_TASK)
    )


def can_rebalance(spark: SparkSession) -> bool:
    """Check whether AQE is configured to split skewed partitions for a ``rebalance`` hint."""
    required_flags = ("enabled", "optimizeSkewsInRebalancePartitions.enabled")
    return all(
        spark.conf.get(f"spark.sql.adaptive.{flag}").lower() == "true"
        for flag in required_flags
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
