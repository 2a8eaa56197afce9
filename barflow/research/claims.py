"""Validate the setups claimed for logged trades against those detected in the stored bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, equal_null

from barflow.operators.joins import salted_join
from barflow.research import dataset
from barflow.research.trades import net_result
from barflow.schemas import MONEY

KNOWN_SETUPS = ("breakout", "pullback", "other")


def summarise_results_by_setup(
    trades: DataFrame, claims: DataFrame, raw: DataFrame
) -> DataFrame:
    """Aggregate closed-trade results by strategy and claimed setup, net of approval-scenario costs.

    A claim is ``confirmed`` if the same setup and side are detected at the trade's signal time.
    Missing or unrecognised claims are grouped as ``unknown``.
    """
    valid_claims = claims.filter(col("setup").isin(*KNOWN_SETUPS)).distinct()
    detected_setups = dataset.detect_setups(raw).toDF(
        "symbol", "signal_time", "shown", "side"
    )
    results = (
        trades.join(valid_claims, "trade_id", "left")
        .fillna({"setup": "unknown"})
        .withColumn("net", net_result())
        .select("trade_id", "strategy", "setup", "net", "symbol", "signal_time", "side")
    )
    return (
        salted_join(results, detected_setups, ["symbol", "signal_time", "side"], "left")
        .groupBy("strategy", "setup", equal_null("setup", "shown").alias("confirmed"))
        .agg(
            count("*").alias("trades"),
            count_if(col("net") > 0).alias("wins"),
            F.sum("net").cast(MONEY).alias("net_pnl"),
        )
    )
