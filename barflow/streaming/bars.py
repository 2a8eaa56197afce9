"""Streaming jobs for completed bars, read from feed batches or new raw store rows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, struct, unix_date, when

from barflow import market, schemas
from barflow.functions import clocks, prices
from barflow.functions.columns import alias_columns
from barflow.operators import feed
from barflow.operators.bars import get_latest_bars, filter_timeframes
from barflow.research.sessions import close_time, decision_time, is_decision
from barflow.schemas import (
    BAR_KEY,
    DATE,
    DOUBLE,
    LONG,
    SERIES,
    STRING,
    WALL_CLOCK,
    build_schema,
)
from barflow.sources.processed_table import COMPARED_FEATURES, ProcessedTable
from barflow.sources.versioned import VersionedTable
from barflow.streaming.job import StreamJob

DELIVERED_BARS = build_schema(schemas.BARS, batch_id=LONG)
ENTRY_PAIRS = build_schema(
    symbol=STRING,
    decision_time=WALL_CLOCK,
    signal_close=DOUBLE,
    entry_time=WALL_CLOCK,
    entry_price=DOUBLE,
)
DAILY_COUNTERS = build_schema(
    schemas.SERIES_FIELDS,
    date=DATE,
    rows=LONG,
    out_of_session_rows=LONG,
    zero_volume_rows=LONG,
    high_low_anomalies=LONG,
    alert=STRING,
)


class BarIngest(StreamJob):
    """Stores each bar from the feed exactly once, keeping its first delivery."""

    schema = schemas.RATE_BATCHES
    arrival_order = "batch_id"

    def __init__(self, spark: SparkSession, input_dir: str, out_dir: str) -> None:
        super().__init__(spark, input_dir, out_dir)
        self.bars = VersionedTable(spark, f"{out_dir}/bars", DELIVERED_BARS)

    def store(self, batch_df: DataFrame, version: int) -> None:
        _append_new_bars(self.bars, version, feed.get_first_delivered_bars(batch_df))

    def result(self) -> DataFrame:
        return self.bars.read()


class DecisionEntries(StreamJob):
    """Pairs each decision with the first M5 bar opening within 15 minutes, in any arrival order."""

    schema = schemas.RATE_BATCHES
    arrival_order = "batch_id"

    def __init__(self, spark: SparkSession, input_dir: str, out_dir: str) -> None:
        super().__init__(spark, input_dir, out_dir)
        self.bars = VersionedTable(spark, f"{out_dir}/bars", DELIVERED_BARS)
        self.pairs = VersionedTable(
            spark,
            f"{out_dir}/pairs",
            ENTRY_PAIRS,
            key=("symbol", "decision_time"),
            time=clocks.to_epoch_seconds("decision_time"),
        )

    def store(self, batch_df: DataFrame, version: int) -> None:
        delivered_bars = feed.get_first_delivered_bars(
            batch_df, market.TRADING_TIMEFRAMES
        )
        new_bars = _append_new_bars(self.bars, version, delivered_bars)
        # A decision and its entry fall on the same day, so only recompute days with new bars.
        day = clocks.epoch_day("time").alias("day")
        affected_days = new_bars.select("symbol", day).distinct()
        bars = self.bars.read_near(new_bars).select("*", day)
        self.pairs.commit(
            version,
            _match_entry_pairs(
                bars.join(affected_days, affected_days.columns, "left_semi")
            ),
        )

    def result(self) -> DataFrame:
        return self.pairs.read()


class GapFeatures(StreamJob):
    """Incrementally updates gap features, including those of the bar after a late or revised bar."""

    schema = schemas.RAW_BARS
    arrival_order = "ingest_seq"

    def __init__(self, spark: SparkSession, input_dir: str, out_dir: str) -> None:
        super().__init__(spark, input_dir, out_dir)
        self.processed = ProcessedTable(spark, f"{out_dir}/processed")

    def store(self, batch_df: DataFrame, version: int) -> None:
        self.processed.merge(version, get_latest_bars(batch_df))

    def result(self) -> DataFrame:
        feature_columns = (*COMPARED_FEATURES, "gap_direction")
        return self.processed.read().select(*BAR_KEY, "ingest_seq", *feature_columns)


class QualityMonitor(StreamJob):
    """Counts data quality issues per series and day, adding each batch to the stored totals.

    The streaming query itself is stateless, so late rows are accepted for any day.
    """

    schema = schemas.RAW_BARS
    arrival_order = "ingest_seq"

    def __init__(self, spark: SparkSession, input_dir: str, out_dir: str) -> None:
        super().__init__(spark, input_dir, out_dir)
        self.counters = VersionedTable(
            spark,
            f"{out_dir}/counters",
            DAILY_COUNTERS,
            key=(*SERIES, "date"),
            time=unix_date("date").cast("long") * market.DAY,
        )

    def store(self, batch_df: DataFrame, version: int) -> None:
        is_session_timeframe = col("timeframe").isin(*market.SESSION_TIMEFRAMES)
        in_session = clocks.in_window("time", market.OFFICIAL_SESSION)
        counter_conditions = {
            "rows": lit(True),
            "out_of_session_rows": is_session_timeframe & ~in_session,
            "zero_volume_rows": prices.is_zero_or_null("real_volume"),
            "high_low_anomalies": prices.high_below_low(),
        }
        indicators = {
            name: when(condition, 1).otherwise(0)
            for name, condition in counter_conditions.items()
        }
        date = clocks.market_date("time").alias("date")
        increments = filter_timeframes(batch_df).select(
            *SERIES, date, *alias_columns(indicators)
        )
        totals = (
            increments.unionByName(
                self.counters.read_near(increments), allowMissingColumns=True
            )
            .groupBy(*SERIES, "date")
            .agg(
                *[F.sum(name).alias(name) for name in counter_conditions],
                expr("any(alert IS NULL) AS new"),
            )
        )
        self.counters.commit(
            version, totals.filter("new").withColumn("alert", _alert_level())
        )

    def result(self) -> DataFrame:
        return self.counters.read()


def _alert_level() -> Column:
    exceeds_out_of_session_limit = expr(
        f"100 * out_of_session_rows > {100 - market.MIN_SESSION_PCT} * rows"
    )
    exceeds_zero_volume_limit = expr(
        f"100 * zero_volume_rows > {market.MAX_ZERO_VOLUME_PCT} * rows"
    )
    is_blocker = expr("high_low_anomalies > 0") | exceeds_out_of_session_limit
    return (
        when(is_blocker, "blocker")
        .when(exceeds_zero_volume_limit, "warning")
        .otherwise("ok")
    )


def _append_new_bars(table: VersionedTable, version: int, bars: DataFrame) -> DataFrame:
    return table.commit(version, feed.filter_new_bars(bars, table.read_near(bars)))


def _match_entry_pairs(bars: DataFrame) -> DataFrame:
    is_signal = col("timeframe") == market.DECISION_TIMEFRAME
    entry_window = (
        Window.partitionBy("symbol", "day")
        .orderBy(when(is_signal, close_time()).otherwise(col("time")))
        .rangeBetween(0, market.DECISION_BAR_SECONDS - 1)
    )
    entry = F.min(when(~is_signal, struct("time", "open"))).over(entry_window)
    return (
        bars.withColumn("entry", entry)
        .filter(is_signal & is_decision() & isnotnull("entry"))
        .select(
            "symbol",
            decision_time(),
            col("close").alias("signal_close"),
            clocks.market_clock("entry.time").alias("entry_time"),
            col("entry.open").alias("entry_price"),
        )
    )
