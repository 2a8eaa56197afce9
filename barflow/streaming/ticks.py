"""Streaming tick jobs: live bar aggregation and gap-based sessionization."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    when,
)

from barflow import market, schemas
from barflow.functions import clocks
from barflow.operators import resample
from barflow.operators.joins import lookup_join
from barflow.operators.timeline import MAX, Timeline, preceding_frame, time_block
from barflow.schemas import BAR_KEY, BOOLEAN, LONG, STRING, WALL_CLOCK, build_schema
from barflow.sources.storage import materialize
from barflow.sources.versioned import VersionedTable
from barflow.streaming.job import StreamJob

MAX_PAUSE = 5 * market.MINUTE
TICK_SESSIONS = build_schema(
    symbol=STRING, first_ts=WALL_CLOCK, last_ts=WALL_CLOCK, ticks=LONG, volume=LONG
)


class TickJob(StreamJob):
    """Persists ticks, partitioned by trading day, to deduplicate them across micro-batches."""

    schema = schemas.TICKS
    arrival_order = "seq"

    def __init__(self, spark: SparkSession, inbox: str, out_dir: str) -> None:
        super().__init__(spark, inbox, out_dir)
        self.ticks = VersionedTable(
            spark, f"{out_dir}/ticks", schemas.TICKS, **_daily_partition_args("ts")
        )

    def admit(self, batch_df: DataFrame, version: int) -> DataFrame:
        """Deduplicate the batch against stored ticks, then commit and return the new ones."""
        existing_ticks = self.ticks.read_near(batch_df)
        new_ticks = resample.deduplicate_ticks(batch_df).join(
            existing_ticks, list(resample.TICK_KEY), "left_anti"
        )
        return self.ticks.commit(version, new_ticks)


class LiveBars(TickJob):
    """Maintains M15 and M5 bars, recomputing every bar affected by a new or late tick."""

    def __init__(self, spark: SparkSession, inbox: str, out_dir: str) -> None:
        super().__init__(spark, inbox, out_dir)
        self.bars = VersionedTable(spark, f"{out_dir}/bars", schemas.BARS, key=BAR_KEY)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return resample.filter_priced_ticks(stream_df)

    def store(self, batch_df: DataFrame, version: int) -> None:
        new_ticks = self.admit(batch_df, version)
        interval = clocks.interval_index(
            clocks.to_epoch_seconds("ts"), market.DECISION_BAR_SECONDS
        )
        affected_intervals = new_ticks.select(
            "symbol", interval.alias("interval")
        ).distinct()
        candidate_ticks = self.ticks.read_near(new_ticks).withColumn(
            "interval", interval
        )
        ticks = lookup_join(
            candidate_ticks, affected_intervals, affected_intervals.columns, "left_semi"
        )
        self.bars.commit(
            version, resample.aggregate_ticks_to_bars(ticks, market.TRADING_TIMEFRAMES)
        )

    def result(self) -> DataFrame:
        return self.bars.read()


class TradingSpells(TickJob):
    """Splits each symbol's ticks into sessions at gaps longer than five minutes.

    Sessions are keyed and partitioned by end time, and late ticks can merge them. When a session
    is extended or merged, the superseded row is marked ``absorbed`` and excluded from the result.
    """

    def __init__(self, spark: SparkSession, inbox: str, out_dir: str) -> None:
        super().__init__(spark, inbox, out_dir)
        self.spells = VersionedTable(
            spark,
            f"{out_dir}/spells",
            build_schema(TICK_SESSIONS, absorbed=BOOLEAN),
            key=("symbol", "last_ts"),
            **_daily_partition_args("last_ts"),
        )

    def store(self, batch_df: DataFrame, version: int) -> None:
        new_ticks = self.admit(batch_df, version)
        cutoff = F.min("ts") - expr(f"INTERVAL {MAX_PAUSE} SECONDS")
        symbol_cutoffs = materialize(
            new_ticks.groupBy("symbol").agg(cutoff.alias("reach"))
        )
        recent_sessions = self.spells.read_near(
            symbol_cutoffs.selectExpr("symbol", "reach AS last_ts"), onward=True
        )
        merge_candidates = lookup_join(
            recent_sessions, symbol_cutoffs, ["symbol"]
        ).filter("last_ts >= reach AND NOT absorbed")
        self.spells.commit(
            version,
            _compute_session_changes(
                merge_candidates.select(*TICK_SESSIONS.names), new_ticks
            ),
        )

    def result(self) -> DataFrame:
        sessions = (
            self.spells.read().filter("NOT absorbed").select(*TICK_SESSIONS.names)
        )
        gap = clocks.seconds_between("prev_last_ts", "first_ts").alias("pause_seconds")
        return (
            _build_start_timeline()
            .with_previous(sessions, "last_ts")
            .select(*TICK_SESSIONS.names, gap)
        )


def _daily_partition_args(time_col: str) -> dict[str, Column | int]:
    return {"time": clocks.to_epoch_seconds(time_col), "period_seconds": market.DAY}


def _build_start_timeline(*tiebreak_cols: str) -> Timeline:
    block = time_block(clocks.to_epoch_seconds("first_ts"))
    return Timeline(["symbol"], ["first_ts", *tiebreak_cols], block)


def _preaggregate_ticks(ticks: DataFrame) -> DataFrame:
    """Aggregate ticks into ``MAX_PAUSE`` intervals, which are too short to span a session gap."""
    interval = clocks.interval_index(clocks.to_epoch_seconds("ts"), MAX_PAUSE)
    partial_sessions = ticks.groupBy("symbol", interval).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        count("*").alias("ticks"),
        F.sum(coalesce("volume", lit(0))).alias("volume"),
    )
    return partial_sessions.select(*TICK_SESSIONS.names)


def _compute_session_changes(
    stored_sessions: DataFrame, new_ticks: DataFrame
) -> DataFrame:
    """Return new and updated sessions, plus tombstones for the stored sessions they supersede."""
    partial_sessions = stored_sessions.withColumn("stored", lit(True)).unionByName(
        _preaggregate_ticks(new_ticks).withColumn("stored", lit(False))
    )
    timeline = _build_start_timeline("stored")
    with_prev_end = timeline.scan(
        materialize(partial_sessions),
        lambda window: {"reach": F.max("last_ts").over(preceding_frame(window))},
        {"last_ts": MAX},
    )
    is_continuation = clocks.seconds_between("reach", "first_ts") <= MAX_PAUSE
    with_session_start = with_prev_end.withColumn(
        "spell", when(is_continuation, None).otherwise(col("first_ts"))
    )
    sessions = (
        timeline.fill_forward(with_session_start, "spell")
        .groupBy("symbol", col("spell").alias("first_ts"))
        .agg(
            F.max("last_ts").alias("spell_end"),
            F.sum("ticks").alias("ticks"),
            F.sum("volume").alias("volume"),
            collect_list(when(col("stored"), col("last_ts"))).alias("stored_ends"),
            bool_and("stored").alias("unchanged"),
        )
    )
    return (
        sessions.filter("NOT unchanged")
        .withColumn("last_ts", explode(array_union("stored_ends", array("spell_end"))))
        .withColumn("absorbed", expr("last_ts != spell_end"))
    )
