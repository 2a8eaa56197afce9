"""Window functions over long series that avoid processing a whole series in one task.

Spark evaluates a window partition in a single task and cannot split it. A ``Timeline`` therefore
partitions each series into time blocks and evaluates the window per block. State from earlier
blocks is prepended to each block as *lookback rows*: the previous bar, the running total, or the
last few bars. These rows are derived from per-block summaries and dropped afterwards, so the result
is identical to a single window over the series, regardless of the length of its time gaps.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    explode,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from barflow.functions.clocks import interval_index
from barflow.functions.columns import ColumnOrName, unique_column_name
from barflow.market import DAY
from barflow.session import get_shuffle_partitions

# About 2,500 five-minute bars per block, and 1,141 blocks per century.
BLOCK_SECONDS = 32 * DAY
_NULL_TIME_BLOCK = 2**62

WindowColumns = Callable[[WindowSpec], dict[str, Column]]
Transform = Callable[[DataFrame], DataFrame]


def time_block(time: ColumnOrName, block_seconds: int = BLOCK_SECONDS) -> Column:
    """Return the block index for a time in epoch seconds. Null times map to a final block."""
    return coalesce(interval_index(time, block_seconds), lit(_NULL_TIME_BLOCK))


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class CarryAggregate:
    """A two-stage aggregation that reduces a column's earlier values to one lookback row.

    ``in_block`` aggregates the column within one block, given the row order. ``across_blocks``
    combines those partial aggregates up to the current block, given a window over a series' blocks.
    """

    in_block: Callable[[str, Column], Column]
    across_blocks: Callable[[str, WindowSpec], Column]


SUM = CarryAggregate(
    lambda name, _: F.sum(name),
    lambda name, window: F.sum(name).over(cumulative_frame(window)),
)
MAX = CarryAggregate(
    lambda name, _: F.max(name),
    lambda name, window: F.max(name).over(cumulative_frame(window)),
)
LAST_NON_NULL = CarryAggregate(
    lambda name, order: max_by(name, when(isnotnull(name), order)),
    lambda name, window: last(name, ignorenulls=True).over(cumulative_frame(window)),
)


class Timeline:
    """A block-wise window over rows partitioned by ``keys`` and sorted by ``order``, nulls last.

    ``block`` must be non-decreasing in the sort order. By default it buckets the first order
    column, read as epoch seconds, into intervals of ``BLOCK_SECONDS``. Results keep it as a
    ``block`` column, so later windows that also partition by it need no further shuffle. With
    ``in_ranges``, blocks are range-partitioned, so a result can also be written sorted without
    another shuffle. ``tasks`` overrides the session's number of shuffle partitions.
    """

    def __init__(
        self,
        keys: Sequence[str],
        order: Sequence[str] = ("time",),
        block: Column | None = None,
        *,
        in_ranges: bool = False,
        tasks: int | None = None,
    ) -> None:
        self._in_ranges = in_ranges
        self._tasks = tasks
        self._keys = tuple(keys)
        self._clock = order[0]
        self._order = col(order[0]) if len(order) == 1 else struct(*order)
        self._block = time_block(order[0]) if block is None else block
        sort_cols = [asc_nulls_last(name) for name in order]
        self._in_block = Window.partitionBy(*keys, "block").orderBy(*sort_cols)

    def scan(
        self,
        df: DataFrame,
        build_columns: WindowColumns,
        carry: Mapping[str, CarryAggregate] | None = None,
        *,
        carried_only: bool = False,
        along: Transform | None = None,
    ) -> DataFrame:
        """Add window columns that lag by one row or aggregate over all earlier rows.

        Any column that ``build_columns`` aggregates must be in ``carry`` with the matching
        aggregate. For every other column the lookback row holds the previous row's value, or null
        with ``carried_only``. That option keeps the block summaries of wide rows narrow and avoids
        a sort, but the block must then depend only on the first order column. See ``trailing`` for
        ``along``.
        """
        carry = carry or {}
        blocked_df = df.withColumn("block", self._block)
        value_cols = [
            name for name in blocked_df.columns if name not in (*self._keys, "block")
        ]
        agg_funcs = (
            {self._clock: MAX.in_block}
            if carried_only
            else dict.fromkeys(value_cols, max_by)
        )
        agg_funcs |= {name: agg.in_block for name, agg in carry.items()}
        block_summaries = blocked_df.groupBy(*self._keys, "block").agg(
            *[
                agg_func(name, self._order).alias(name)
                for name, agg_func in agg_funcs.items()
            ]
        )
        series_window = Window.partitionBy(*self._keys).orderBy("block")
        running_aggs = {
            name: agg.across_blocks(name, series_window) for name, agg in carry.items()
        }
        lookback_df = block_summaries.withColumns(
            {**running_aggs, "block": lead("block").over(series_window)}
        )
        lookback_df = lookback_df.filter("block IS NOT NULL")
        return self._evaluate(
            blocked_df, lookback_df, build_columns(self._in_block), along
        )

    def trailing(
        self,
        df: DataFrame,
        window_size: int,
        build_columns: WindowColumns,
        along: Transform | None = None,
    ) -> DataFrame:
        """Add columns over a rolling window of ``window_size`` rows, ending at the current row.

        ``along`` is an optional per-block transform that reuses this operation's shuffle.
        """
        lookback = window_size - 1
        blocked_df = df.withColumn("block", self._block)
        desc_window = Window.partitionBy(*self._keys, "block").orderBy(
            self._order.desc()
        )
        tail_df = blocked_df.withColumn("_place", row_number().over(desc_window))
        tail_df = tail_df.filter(col("_place") <= lookback).drop("_place")
        forward_window = (
            Window.partitionBy(*self._keys)
            .orderBy("block", self._order)
            .rowsBetween(0, lookback)
        )
        target_blocks = array_remove(
            collect_set("block").over(forward_window), col("block")
        )
        lookback_df = tail_df.withColumn("block", target_blocks).withColumn(
            "block", explode("block")
        )
        frame = self._in_block.rowsBetween(-lookback, 0)
        return self._evaluate(blocked_df, lookback_df, build_columns(frame), along)

    def with_previous(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add ``prev_<name>``, the previous row's value, for each column."""
        return self.scan(
            df, lambda w: {f"prev_{name}": lag(name).over(w) for name in columns}
        )

    def running_totals(self, df: DataFrame, **totals: str) -> DataFrame:
        """Add a cumulative sum for each ``output_column=source_column`` keyword argument."""
        return self.scan(
            df,
            lambda w: {
                name: F.sum(source).over(cumulative_frame(w))
                for name, source in totals.items()
            },
            dict.fromkeys(totals.values(), SUM),
        )

    def numbered(self, df: DataFrame, *lag_cols: str) -> DataFrame:
        """Add the 1-based row number ``position`` and any ``prev_<name>`` columns in one pass."""
        return self.scan(
            df.withColumn("position", lit(1).cast("long")),
            lambda w: {
                "position": F.sum("position").over(cumulative_frame(w)),
                **{f"prev_{name}": lag(name).over(w) for name in lag_cols},
            },
            {"position": SUM},
        )

    def fill_forward(self, df: DataFrame, *columns: str) -> DataFrame:
        """Forward-fill nulls in each column with its last non-null value."""
        return self.scan(
            df,
            lambda w: {
                name: last(name, ignorenulls=True).over(cumulative_frame(w))
                for name in columns
            },
            dict.fromkeys(columns, LAST_NON_NULL),
        )

    def _evaluate(
        self,
        df: DataFrame,
        lookback_df: DataFrame,
        columns: dict[str, Column],
        along: Transform | None = None,
    ) -> DataFrame:
        flag_col = unique_column_name(df, "_lead_in")
        flagged_df = df.withColumn(flag_col, lit(False))
        union_df = flagged_df.unionByName(
            lookback_df.withColumn(flag_col, lit(True)), allowMissingColumns=True
        )
        if self._in_ranges:
            num_partitions = self._tasks or get_shuffle_partitions(df.sparkSession)
            union_df = union_df.repartitionByRange(num_partitions, *self._keys, "block")
        elif self._tasks:
            union_df = union_df.repartition(self._tasks, *self._keys, "block")
        return (
            (along(union_df) if along else union_df)
            .withColumns(columns)
            .filter(f"NOT {flag_col}")
            .drop(flag_col)
        )
