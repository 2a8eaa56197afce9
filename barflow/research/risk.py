"""Risk controls evaluated on logged trades: daily limit simulation and run promotion checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when, zeroifnull

from barflow.functions.columns import alias_columns, explode_records, sum_where
from barflow.operators.joins import lookup_join
from barflow.research import conduct
from barflow.research.trades import (
    get_closed_trades,
    compute_drawdowns,
    net_result,
    build_trade_timeline,
    with_realised_pnl,
)
from barflow.schemas import MONEY
from barflow.sources.storage import materialize

# Candidate limits per run: maximum daily loss and maximum number of entries per day.
DAILY_STOPS = (100, 200, 400)
TRADE_CAPS = (1, 2, 4)


def simulate_daily_limits(trades_df: DataFrame) -> DataFrame:
    """Simulate net PnL per strategy with each candidate daily limit applied to every run.

    A daily stop skips entries made after the exit at which the day's realised loss reaches the
    stop. A trade cap keeps the first N entries of the day. Trades are grouped by entry date and
    priced under the approval cost scenario.
    """
    run_day_key = ("run_id", "date")
    stop_time_exprs = {
        f"daily_stop_{stop}": F.min(when(col("realised") <= -stop, col("exit_time")))
        for stop in DAILY_STOPS
    }
    realised_df = with_realised_pnl(trades_df, "entry_time", net_result())
    breaches_df = realised_df.filter(col("realised") <= -min(DAILY_STOPS))
    stops_df = materialize(
        breaches_df.groupBy(*run_day_key).agg(*alias_columns(stop_time_exprs))
    )
    limits = {
        "none": lit(True),
        **{
            name: expr(f"(entry_time > {name}) IS NOT TRUE") for name in stop_time_exprs
        },
        **{f"max_trades_{cap}": col("position") <= cap for cap in TRADE_CAPS},
    }
    exploded_limits = explode_records(
        {"daily_limit": name, "taken": taken} for name, taken in limits.items()
    )
    dated_df = trades_df.withColumns(
        {"date": col("entry_time").cast("date"), "net": net_result()}
    )
    daily_df = (
        lookup_join(
            build_trade_timeline(run_day_key, "entry_time").numbered(dated_df),
            stops_df,
            run_day_key,
            "left",
        )
        .select("strategy", *run_day_key, "net", exploded_limits)
        .groupBy("strategy", "daily_limit", *run_day_key)
        .agg(
            count_if("taken").alias("taken"),
            count_if(~col("taken")).alias("skipped"),
            sum_where(col("taken"), "net").cast(MONEY).alias("net"),
        )
    )
    return daily_df.groupBy("strategy", "daily_limit").agg(
        F.sum("taken").alias("trades_taken"),
        F.sum("skipped").alias("trades_skipped"),
        count_if(col("skipped") > 0).alias("days_limited"),
        F.sum("net").cast(MONEY).alias("net_pnl"),
        F.min("net").alias("worst_day"),
    )


def evaluate_promotion(
    trade_log_df: DataFrame, instruments_df: DataFrame, raw_df: DataFrame
) -> DataFrame:
    """Evaluate whether each run qualifies for promotion towards live trading.

    Any critical violation, missed exit or position held through a halt fails the run regardless of
    PnL. A run is ``unverified`` if a trade cannot be priced or spans a missing or invalid M5 bar.
    Otherwise it is promotable only if it is profitable under the approval cost scenario.
    """
    pnl_df = (
        compute_drawdowns(get_closed_trades(trade_log_df, instruments_df))
        .groupBy("run_id")
        .agg(
            F.sum("trades").alias("priced"),
            F.sum("net_pnl").cast(MONEY).alias("net_pnl"),
            F.max("drawdown").alias("max_drawdown"),
        )
    )
    exit_checks_df = (
        conduct.summarise_holding_bars(trade_log_df, raw_df)
        .groupBy("run_id")
        .agg(
            count("time").alias("missed_exits"),
            expr("count_if(bars_seen < bars_due) AS unchecked_trades"),
        )
    )
    verdict = (
        when(
            expr("critical_violations + missed_exits + held_through_halt > 0"),
            "operating_failure",
        )
        .when(expr("unchecked_trades + unpriced_trades > 0"), "unverified")
        .when(col("net_pnl") > 0, "promotable")
        .otherwise("unprofitable")
    )

    def count_per_run(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("run_id").agg(count("*").alias(output_col))

    critical_violations_df = conduct.find_rule_violations(trade_log_df).filter(
        "critical"
    )
    held_through_halt_df = conduct.find_trades_held_through_halts(trade_log_df)
    return (
        count_per_run(trade_log_df.select("run_id", "trade_id").distinct(), "trades")
        .join(
            count_per_run(critical_violations_df, "critical_violations"),
            "run_id",
            "left",
        )
        .join(
            count_per_run(held_through_halt_df, "held_through_halt"), "run_id", "left"
        )
        .join(exit_checks_df, "run_id", "left")
        .fillna(0)
        .join(pnl_df, "run_id", "left")
        .withColumn("priced", col("trades") - zeroifnull("priced"))
        .withColumnRenamed("priced", "unpriced_trades")
        .withColumn("verdict", verdict)
    )
