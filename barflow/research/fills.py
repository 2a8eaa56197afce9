"""Compare logged fills with the last traded price to validate the assumed slippage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, max_by, when

from barflow import market
from barflow.functions import clocks
from barflow.functions.columns import explode_records, sum_where
from barflow.operators.joins import asof_join
from barflow.operators.quantiles import Histogram
from barflow.operators.resample import filter_priced_ticks
from barflow.research.trades import deduplicate_trades

MAX_TICK_AGE = 60


def compute_slippage_by_hour(
    trade_log: DataFrame, ticks: DataFrame, max_age_seconds: int = MAX_TICK_AGE
) -> DataFrame:
    """Aggregate fill counts and slippage by symbol, leg and hour.

    Slippage is in points, and positive values are adverse. A fill is ``matched`` to the latest
    tick at or before its timestamp, provided the tick is at most ``max_age_seconds`` old. Ticks
    with the same timestamp are deduplicated by keeping the last to arrive.
    """
    legs = explode_records(
        {"at": col(f"{leg}_time"), "paid": col(f"{leg}_price"), "way": direction}
        for leg, direction in (("entry", 1), ("exit", -1))
    )
    fills = (
        deduplicate_trades(trade_log)
        .select("symbol", "side", legs)
        .dropna()
        .select(
            "symbol",
            clocks.to_epoch_micros("at").alias("instant"),
            clocks.hour_of_day(clocks.to_epoch_seconds("at")).alias("hour"),
            "side",
            "way",
            "paid",
        )
    )
    last_prices = (
        filter_priced_ticks(ticks)
        .groupBy("symbol", clocks.to_epoch_micros("ts").alias("instant"))
        .agg(max_by("price", "seq").alias("price"))
        .withColumn("traded", col("instant"))
    )
    is_recent = (
        col("instant") - col("traded") <= max_age_seconds * clocks.MICROS_PER_SECOND
    )
    slippage = when(is_recent, expr("side * way * (double(paid) - price)"))
    counts = (
        asof_join(
            fills,
            last_prices,
            ["symbol"],
            "instant",
            market.HOUR * clocks.MICROS_PER_SECOND,
        )
        .withColumn("leg", expr("if(way = 1, 'entry', 'exit')"))
        .groupBy("symbol", "leg", "hour", slippage.alias("slippage"))
        .agg(count("*").alias("rows"))
    )
    histogram = Histogram(("symbol", "leg", "hour"), "slippage")
    return histogram.summarize(
        counts,
        F.sum("rows").alias("fills"),
        sum_where(isnotnull("slippage"), "rows").alias("matched"),
        histogram.mean().alias("mean_slippage"),
        histogram.quantile(0.95).alias("p95_slippage"),
        *[
            sum_where(col("slippage") > scenario.slippage, "rows").alias(
                f"over_{scenario.name}"
            )
            for scenario in (market.OPTIMISTIC, market.BASE, market.APPROVAL)
        ],
    )
