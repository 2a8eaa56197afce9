"""Exact statistics computed from a histogram.

Spark's ``percentile`` holds a group's values in memory. Here rows are first counted per distinct
value with map-side aggregation, and only those counts are sorted, which can spill to disk.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, isnotnull, when

from barflow.operators.timeline import cumulative_frame


@dataclass(frozen=True)
class Histogram:
    """Describes a frequency table with grouping ``keys``, a ``value`` column and a ``rows`` count.

    A value may appear more than once. Null values are excluded from the statistics.
    """

    keys: Sequence[str]
    value: str

    def summarize(self, counts_df: DataFrame, *aggregates: Column) -> DataFrame:
        """Compute ``aggregates`` for each group. They may use ``mean`` and ``quantile``."""
        value_window = Window.partitionBy(*self.keys).orderBy(self.value)
        group_window = value_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        cumulative_df = counts_df.withColumns(
            {
                "_through": self._size().over(cumulative_frame(value_window)),
                "_size": self._size().over(group_window),
            }
        )
        return cumulative_df.groupBy(*self.keys).agg(*aggregates)

    def mean(self) -> Column:
        """Return an aggregate expression for the count-weighted mean."""
        return F.sum(col(self.value).cast("double") * col("rows")) / self._size()

    def quantile(self, fraction: float) -> Column:
        """Return a quantile aggregate, interpolated at zero-based position ``fraction * (n - 1)``."""
        position = (col("_size") - 1) * fraction
        lower = self._value_at(floor(position))
        upper = self._value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    def _size(self) -> Column:
        return F.sum(when(isnotnull(self.value), col("rows")))

    def _value_at(self, index: Column) -> Column:
        return F.min(when(col("_through") > index, col(self.value))).cast("double")
