"""Contract rolls in continuous series, which splice successive contracts together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit

from barflow.functions.clocks import market_date
from barflow.functions.expiries import latest_expiry_date
from barflow.market import DAY, TIMEFRAMES
from barflow.operators.bars import get_valid_bars
from barflow.operators.gaps import with_previous_bar
from barflow.operators.joins import lookup_join
from barflow.operators.quantiles import Histogram
from barflow.operators.timeline import Timeline
from barflow.schemas import BAR_KEY, PRICES, SERIES
from barflow.sources.storage import materialize

ABNORMAL_JUMP_FACTOR = 5


def filter_continuous_symbols(
    raw_df: DataFrame, instruments_df: DataFrame
) -> DataFrame:
    """Filter raw bars to the symbols marked as continuous in the instruments table."""
    symbols_df = instruments_df.filter("kind = 'continuous'").select("symbol")
    return lookup_join(raw_df, symbols_df, ["symbol"], "left_semi")


def compute_daily_jumps(raw_df: DataFrame) -> DataFrame:
    """Compute the price gap and ``is_roll`` flag for each D1 bar after a symbol's first.

    A bar is a roll if an expiry falls after the previous bar's date and on or before its own, so
    an expiry on a holiday rolls on the next trading day.
    """
    bars_df = with_previous_bar(get_valid_bars(raw_df, ["D1"]), "close").filter(
        "prev_time IS NOT NULL"
    )
    return bars_df.withColumn(
        "expiry_date", latest_expiry_date(market_date("time"))
    ).select(
        "symbol",
        "time",
        "day",
        "expiry_date",
        expr("open - prev_close AS gap_points"),
        expr("(open - prev_close) / prev_close AS gap_pct"),
        (col("expiry_date") > market_date("prev_time")).alias("is_roll"),
    )


def compute_rollover_jumps(raw_df: DataFrame) -> DataFrame:
    """Compare each roll's price gap with the symbol's median absolute gap on non-roll days."""
    jumps_df = materialize(compute_daily_jumps(raw_df))
    non_roll_groups = jumps_df.filter("NOT is_roll").groupBy(
        "symbol", F.abs("gap_pct").alias("size")
    )
    histogram = Histogram(["symbol"], "size")
    median_gaps_df = histogram.summarize(
        non_roll_groups.agg(count("*").alias("rows")),
        histogram.quantile(0.5).alias("typical_gap_pct"),
    )
    is_abnormal = F.abs("gap_pct") > col("typical_gap_pct") * ABNORMAL_JUMP_FACTOR
    return (
        jumps_df.filter("is_roll")
        .join(median_gaps_df, "symbol", "left")
        .withColumn("abnormal", is_abnormal.eqNullSafe(True))
        .drop("day", "is_roll")
    )


def back_adjust(raw_df: DataFrame) -> DataFrame:
    """Back-adjust the prices of each valid bar by the sum of the roll gaps on later dates.

    Bars and rolls are unioned and ordered by descending date, which makes that sum a running total.
    A roll sorts after the bars of its own date, so it does not adjust them.
    """
    rolls_df = materialize(compute_daily_jumps(raw_df).filter("is_roll"))
    series_rolls_df = rolls_df.withColumn("timeframe", explode(lit(list(TIMEFRAMES))))
    bars_df = get_valid_bars(raw_df).selectExpr(
        *BAR_KEY, *PRICES, f"-day * {DAY} AS turn", "0D AS jump"
    )
    combined_df = bars_df.unionByName(
        series_rolls_df.selectExpr(
            *SERIES, f"-day * {DAY} + 1 AS turn", "gap_points AS jump"
        ),
        allowMissingColumns=True,
    )
    return (
        Timeline(SERIES, ["turn"])
        .running_totals(combined_df, adjustment="jump")
        .filter("time IS NOT NULL")
        .selectExpr(
            *BAR_KEY,
            "adjustment",
            *[f"{name} + adjustment AS {name}" for name in PRICES],
        )
    )
