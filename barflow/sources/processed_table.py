"""An incremental processed table that matches a full rebuild while writing only changed rows.

A new or revised bar also changes the gap features of the next bar, which may be years later. A
small index of each series' non-empty time blocks locates that neighbour, so a merge reads only
the affected blocks and the nearest non-empty block on either side.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from barflow.functions.clocks import interval_start
from barflow.functions.columns import any_of, null_safe_not_equal
from barflow.operators.gaps import clock_columns, gap_columns, with_previous_bar
from barflow.operators.timeline import BLOCK_SECONDS
from barflow.schemas import (
    BAR_KEY,
    LONG,
    PROCESSED_BARS,
    SERIES,
    SERIES_FIELDS,
    STRING,
    VALUES,
    build_schema,
)
from barflow.sources.storage import materialize
from barflow.sources.versioned import VersionedTable

# The other gap features are derived from these.
COMPARED_FEATURES = (
    "minutes_since_prev",
    "has_time_gap",
    "is_session_start",
    "gap_points",
    "gap_pct",
)
# Encoded as integers until written, since a string column would force a sort-based aggregation.
CHANGES = ("inserted", "revised", "repeated", "neighbour")
_INSERTED, _REVISED, _REPEATED, _NEIGHBOUR = range(len(CHANGES))


class ProcessedTable:
    """Processed bars with their source ``ingest_seq`` and ``change`` type."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = build_schema(PROCESSED_BARS, ingest_seq=LONG, change=STRING)
        self._bars = VersionedTable(
            spark,
            f"{path}/bars",
            schema,
            key=BAR_KEY,
            replaces=expr("change != 'inserted'"),
        )
        index_schema = build_schema(SERIES_FIELDS, block_start=LONG)
        self._blocks = VersionedTable(
            spark, f"{path}/blocks", index_schema, key=index_schema.names, time=lit(0)
        )

    def read(self) -> DataFrame:
        """Read the current bars."""
        return self._bars.read()

    def next_version(self) -> int:
        """Return the version number for the next merge, or 0 for a new table."""
        return self._bars.next_version()

    def merge(self, version: int, bars: DataFrame) -> DataFrame:
        """Upsert deduplicated bars with non-null times as one version and return the written rows.

        A bar replaces the stored one unless both have an ``ingest_seq`` and the incoming one is not
        higher. ``change`` is ``inserted``, ``revised`` (values changed), ``repeated`` (only a higher
        ``ingest_seq``) or ``neighbour`` (gap features changed because the previous bar did).
        """
        if "ingest_seq" not in bars.columns:
            bars = bars.withColumn("ingest_seq", lit(None).cast(LONG))
        return self._bars.commit(
            version, _find_changed_rows(bars, self._neighbourhood(bars))
        )

    def _occupied_blocks(self, df: DataFrame) -> DataFrame:
        """Index the latest merge if needed, then read the block index for the symbols in ``df``."""
        latest_version = self.next_version() - 1
        self._blocks.commit(
            latest_version,
            _get_block_keys(self._bars.changes(latest_version)).distinct(),
        )
        return self._blocks.read_near(df)

    def _neighbourhood(self, bars: DataFrame) -> DataFrame:
        """Read the stored bars in the blocks of ``bars`` and in the adjacent non-empty blocks."""
        if self.next_version() == 0:
            return self._bars.read()
        affected_blocks = materialize(_get_block_keys(bars).distinct()).withColumn(
            "touched", lit(True)
        )
        blocks = (
            affected_blocks.unionByName(
                self._occupied_blocks(affected_blocks), allowMissingColumns=True
            )
            .groupBy(*SERIES, "block_start")
            .agg(bool_or("touched").alias("touched"))
        )
        neighbour_window = (
            Window.partitionBy(*SERIES).orderBy("block_start").rowsBetween(-1, 1)
        )
        required_blocks = materialize(
            blocks.withColumn(
                "needed", bool_or("touched").over(neighbour_window)
            ).filter("needed")
        )
        block_bounds_expr = (
            f"explode(array(block_start, block_start + {BLOCK_SECONDS - 1})) AS time"
        )
        stored_bars = self._bars.read_near(
            required_blocks.selectExpr("symbol", block_bounds_expr)
        )
        bars_with_block = stored_bars.withColumn(
            "block_start", interval_start("time", BLOCK_SECONDS)
        )
        return bars_with_block.join(
            required_blocks, [*SERIES, "block_start"], "left_semi"
        )


def _get_block_keys(bars: DataFrame) -> DataFrame:
    return bars.select(
        *SERIES, interval_start("time", BLOCK_SECONDS).alias("block_start")
    )


def _find_changed_rows(bars: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Return the processed rows that change when ``bars`` is merged into ``stored_bars``.

    The first stored bar in a range of blocks may be missing its actual predecessor, so features
    are only compared for bars that follow a changed bar.
    """
    merged_df = with_previous_bar(
        _merge_with_stored(bars, stored_bars), "close", "change"
    )
    features_df = merged_df.withColumns(gap_columns())
    features_changed = any_of(
        null_safe_not_equal(name, f"was_{name}") for name in COMPARED_FEATURES
    )
    change_type = coalesce(
        "change", when(isnotnull("prev_change") & features_changed, _NEIGHBOUR)
    )
    changed_df = features_df.withColumn("change", change_type).filter(
        "change IS NOT NULL"
    )
    return changed_df.withColumns(
        {**clock_columns(), "change": get(lit(list(CHANGES)), "change")}
    )


def _merge_with_stored(bars: DataFrame, stored_bars: DataFrame) -> DataFrame:
    update_columns = (*VALUES, "ingest_seq")
    source_df = bars.select(*BAR_KEY, struct(*update_columns).alias("new"))
    target_df = stored_bars.select(
        *BAR_KEY, struct(*update_columns, *COMPARED_FEATURES).alias("old")
    )
    change_type = (
        when(isnull("old"), _INSERTED)
        .when(expr("new IS NULL OR new.ingest_seq <= old.ingest_seq"), None)
        .when(
            any_of(
                null_safe_not_equal(f"new.{name}", f"old.{name}") for name in VALUES
            ),
            _REVISED,
        )
        .when(isnotnull("new.ingest_seq"), _REPEATED)
    )
    return (
        source_df.join(target_df, list(BAR_KEY), "full")
        .withColumn("change", change_type)
        .selectExpr(
            *BAR_KEY,
            "change",
            *[
                f"if(change IS NULL, old.{name}, new.{name}) AS {name}"
                for name in update_columns
            ],
            *[f"old.{name} AS was_{name}" for name in COMPARED_FEATURES],
        )
    )
