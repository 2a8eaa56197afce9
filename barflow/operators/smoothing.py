"""Exponential moving averages over the full history of a series, computed in parallel.

The recurrence ``y[t] = d * y[t-1] + (1 - d) * x[t]`` unrolls to ``d**t`` times a running sum of
``(1 - d) * x[j] / d**j``. The running sum is a window function, and resetting the exponent in every
chunk of rows keeps the powers from overflowing a double. Rows stay partitioned by the time blocks
used to number them: only one partial sum per *segment* (the rows that share a block and a chunk)
is shuffled, then decayed and carried into later segments.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    floor,
    greatest,
    lit,
    map_from_entries,
    struct,
    when,
)

from barflow.operators.timeline import cumulative_frame

_MAX_SCALE = 1e100
_MAX_CHUNK_ROWS = 65_536


@dataclass(frozen=True)
class Smoothing:
    """Exponential smoothing with factor ``weight``, seeded with the mean of ``warm_up`` values."""

    weight: float
    warm_up: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.weight < 1:
            raise ValueError("smoothing needs a period of at least 2")

    @classmethod
    def ema(cls, period: int) -> "Smoothing":
        """Return settings for a standard EMA, seeded with the first value."""
        return cls(2 / (period + 1))

    @classmethod
    def wilder(cls, period: int) -> "Smoothing":
        """Return settings for Wilder's smoothing, which is null until ``period`` values exist."""
        return cls(1 / period, period)

    @property
    def decay(self) -> float:
        """The decay factor applied to the previous average at each row."""
        return 1 - self.weight


def add_exponential_averages(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    averages: Mapping[str, Smoothing],
) -> DataFrame:
    """Add one column per entry in ``averages``, smoothing the non-null column ``value_col``.

    ``df`` must have the ``position`` and ``block`` columns from ``Timeline.numbered``, and no null
    keys.
    """
    min_decay = min(smoothing.decay for smoothing in averages.values())
    chunk_size = min(int(-math.log(_MAX_SCALE, min_decay)), _MAX_CHUNK_ROWS)
    position = col("position")
    chunk = floor((position - 1) / chunk_size)

    def scale_factor(smoothing: Smoothing) -> Column:
        exponent = greatest(position, lit(smoothing.warm_up)) - 1 - chunk * chunk_size
        return F.pow(smoothing.decay, exponent)

    def scaled_term(smoothing: Smoothing) -> Column:
        is_warm_up = position <= smoothing.warm_up
        weight = when(is_warm_up, 1 / smoothing.warm_up).otherwise(smoothing.weight)
        return col(value_col) * weight / scale_factor(smoothing)

    def compute_average(name: str, smoothing: Smoothing) -> Column:
        window = Window.partitionBy(*keys, "block", "_chunk").orderBy("position")
        total = col("_carried")[col("_chunk")][name] + F.sum(name).over(
            cumulative_frame(window)
        )
        return when(position >= smoothing.warm_up, total * scale_factor(smoothing))

    terms = df.withColumns(
        {"_chunk": chunk} | {name: scaled_term(averages[name]) for name in averages}
    )
    return (
        terms.join(
            _compute_chunk_carries(terms, keys, averages, chunk_size), [*keys, "block"]
        )
        .withColumns(
            {
                name: compute_average(name, smoothing)
                for name, smoothing in averages.items()
            }
        )
        .select(*df.columns, *averages)
    )


def _compute_chunk_carries(
    terms: DataFrame,
    keys: Sequence[str],
    averages: Mapping[str, Smoothing],
    chunk_size: int,
) -> DataFrame:
    """Return ``_carried`` per block: a map from each chunk to the decayed sum of earlier terms."""

    def compute_carry(name: str, decay: float) -> Column:
        def add_decayed(acc: Column, segment: Column) -> Column:
            row_offset = (col("_chunk") - segment["_chunk"]) * chunk_size
            return acc + segment[name] * F.pow(decay, row_offset)

        # Weights beyond the lookback underflow to zero in a double, so bounding it loses nothing.
        lookback = math.ceil(math.log(math.ulp(0.0), decay)) + chunk_size
        window = (
            Window.partitionBy(*keys).orderBy("position").rangeBetween(-lookback, -1)
        )
        return aggregate(
            collect_list(struct("_chunk", name)).over(window), lit(0.0), add_decayed
        )

    segment_sums = terms.groupBy(*keys, "block", "_chunk").agg(
        F.min("position").alias("position"),
        *[F.sum(name).alias(name) for name in averages],
    )
    carries_by_chunk = map_from_entries(
        collect_list(struct("_chunk", struct(*averages)))
    )
    return (
        segment_sums.withColumns(
            {name: compute_carry(name, averages[name].decay) for name in averages}
        )
        .groupBy(*keys, "block")
        .agg(carries_by_chunk.alias("_carried"))
    )
