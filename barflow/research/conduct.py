"""Check logged trades for compliance with the operating rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    array_size,
    bitwise_not,
    col,
    collect_list,
    element_at,
    explode_outer,
    expr,
    greatest,
    isnotnull,
    isnull,
    last,
    least,
    lit,
    min_by,
    sequence,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from barflow import market
from barflow.functions import clocks
from barflow.functions.columns import ColumnOrName, explode_records
from barflow.operators.bars import get_valid_bars, filter_timestamped_rows
from barflow.operators.joins import lookup_join, salted_join
from barflow.operators.timeline import (
    LAST_NON_NULL,
    MAX,
    SUM,
    Timeline,
    preceding_frame,
    cumulative_frame,
    time_block,
)
from barflow.quality.release import compute_series_spans
from barflow.research.trades import build_trade_timeline, deduplicate_trades
from barflow.sources.storage import materialize

HALT_REASONS = ("daily_stop", "kill_switch")
# Failing to close a position is an operational failure rather than a bad trade.
CRITICAL_RULES = ("past_flat_deadline", "overnight", "never_closed", "forced_close")
_HOUR_KEY = ("symbol", "hour")


def find_rule_violations(trade_log: DataFrame) -> DataFrame:
    """Return one row per trade and violated rule. A rule that evaluates to null is not violated."""
    trades = deduplicate_trades(trade_log).withColumn(
        "date", col("entry_time").cast("date")
    )
    halt_cutoffs = materialize(_get_halt_cutoffs(trade_log))
    enriched = lookup_join(
        _with_latest_prior_exit(trades), halt_cutoffs, ["run_id", "date"], "left"
    )
    rules = {
        "entry_too_early": col("entry_time")
        < _on_entry_date(market.DECISION_WINDOW.start),
        "entry_too_late": col("entry_time")
        > _on_entry_date(market.STOP_NEW_ENTRIES.start),
        "entry_not_after_signal": expr("entry_time <= signal_time"),
        "past_flat_deadline": col("exit_time")
        > _on_entry_date(market.FLAT_DEADLINE.start),
        "overnight": expr("CAST(exit_time AS DATE) > date"),
        "never_closed": isnull("exit_time"),
        "oversized": col("contracts") > market.MAX_CONTRACTS,
        "forced_close": expr("exit_reason = 'forced'"),
        "pyramiding": expr("latest_earlier_exit > entry_time"),
        "entry_after_halt": _entry_order_key("entry_time", col("trade_id"))
        > col("halted_after"),
    }
    rule_results = explode_records(
        {"rule": name, "critical": name in CRITICAL_RULES, "broken": is_violated}
        for name, is_violated in rules.items()
    )
    return (
        enriched.select("trade_id", "run_id", rule_results)
        .filter("broken")
        .drop("broken")
    )


def find_trades_held_through_halts(trade_log: DataFrame) -> DataFrame:
    """Return trades entered strictly before and exited strictly after a halt in their run.

    Each run's entry, halt and exit events are scanned once in reverse time order with a running
    count of halts. A trade's halt count is the difference between the counts at its entry and
    exit, which avoids a range join between trades and halts.
    """
    trade_id = col("trade_id")
    is_halt = col("exit_reason").isin(*HALT_REASONS)
    # Tie-break for equal timestamps: entries are scanned before halts, and exits after them.
    entry_step, halt_step, exit_step = range(3)
    event_records = explode_records(
        [
            {"step": entry_step, "at": col("entry_time")},
            {"step": halt_step, "at": when(is_halt, col("exit_time"))},
            {"step": exit_step, "at": col("exit_time")},
        ]
    )
    step = col("step")
    reasons = lit(list(HALT_REASONS))
    halt_columns = {
        "halt_trade_id": trade_id,
        "halt_time": col("at"),
        "halt_reason": array_position(reasons, col("exit_reason")).cast("int"),
    }
    events = (
        deduplicate_trades(trade_log)
        .select("run_id", "trade_id", "exit_time", "exit_reason", event_records)
        .filter("at IS NOT NULL")
        .withColumns(
            {
                name: when(step == halt_step, value)
                for name, value in halt_columns.items()
            }
        )
        .withColumns(
            {"back": -clocks.to_epoch_micros("at"), "id_back": bitwise_not(trade_id)}
        )
        .withColumn("passed", (step == halt_step).cast("long"))
        .drop("at", "exit_reason")
    )
    block = time_block("back", market.HOUR * clocks.MICROS_PER_SECOND)
    scanned_events = Timeline(["run_id"], ["back", "step", "id_back"], block).scan(
        events,
        lambda window: {
            "passed": F.sum("passed").over(cumulative_frame(window)),
            **{
                name: last(name, ignorenulls=True).over(cumulative_frame(window))
                for name in halt_columns
            },
        },
        {"passed": SUM, **dict.fromkeys(halt_columns, LAST_NON_NULL)},
    )
    held_trades = (
        scanned_events.filter(step != halt_step)
        .groupBy("trade_id", "run_id", "exit_time")
        .agg(
            F.sum(col("passed") * when(step == entry_step, 1).otherwise(-1)).alias(
                "halts"
            ),
            *[min_by(name, "step").alias(name) for name in halt_columns],
        )
        .filter("halts > 0")
    )
    return held_trades.withColumns(
        {
            "halt_reason": element_at(reasons, col("halt_reason")),
            "seconds_late": clocks.seconds_between("halt_time", "exit_time"),
        }
    ).drop("exit_time")


def summarise_holding_bars(trade_log: DataFrame, raw: DataFrame) -> DataFrame:
    """Summarise the M5 bars in the holding period of each closed trade that spans a full bar.

    ``bars_due`` is the expected bar count on the five-minute grid, and ``bars_seen`` is the number
    of valid bars stored. ``time`` is the start of the first bar to hit the stop or target, and
    ``stopped`` is true if it hit the stop. Each trade is joined to one array of bars per hour it
    was open, clipped to its symbol's available history.
    """
    bars = get_valid_bars(raw, [market.EXECUTION_TIMEFRAME])
    bars_by_hour = bars.groupBy("symbol", _hour_number("time").alias("hour")).agg(
        collect_list(struct("time", "high", "low")).alias("bars")
    )
    series_spans = materialize(
        compute_series_spans(filter_timestamped_rows(raw, [market.EXECUTION_TIMEFRAME]))
    )
    spans = lookup_join(_get_holding_spans(trade_log), series_spans, ["symbol"], "left")
    start = greatest("first_start", "first_time")
    end = least("last_start", "last_time")
    has_overlap = isnotnull("first_time") & (start <= end)
    open_hours = when(has_overlap, sequence(_hour_number(start), _hour_number(end)))
    holding_bars = expr(
        "filter(bars, bar -> bar.time >= first_start AND bar.time <= last_start)"
    )
    trigger_bars = expr("filter(bars, bar -> bar.low <= lower OR bar.high >= upper)")
    hit_stop = expr("if(side = 1, bar.low <= lower, bar.high >= upper)")
    return (
        salted_join(
            spans.withColumn("hour", explode_outer(open_hours)),
            bars_by_hour,
            _HOUR_KEY,
            "left",
        )
        .withColumn("bars", holding_bars)
        .withColumn("bar", array_min(trigger_bars))
        .groupBy("trade_id", "run_id", "exit_time", "bars_due")
        .agg(
            zeroifnull(F.sum(array_size("bars"))).alias("bars_seen"),
            F.min("bar.time").alias("time"),
            min_by(hit_stop, "bar.time").alias("stopped"),
        )
    )


def find_missed_exits(trade_log: DataFrame, raw: DataFrame) -> DataFrame:
    """Return trades that stayed open through a full M5 bar that hit their stop or target."""
    bar_end = clocks.market_clock(col("time") + market.EXECUTION_BAR_SECONDS)
    triggers = summarise_holding_bars(trade_log, raw).filter("time IS NOT NULL")
    return triggers.select(
        "trade_id",
        "run_id",
        clocks.market_clock("time").alias("trigger_time"),
        when(col("stopped"), "stop").otherwise("target").alias("trigger_kind"),
        clocks.seconds_between(bar_end, "exit_time").alias("seconds_late"),
    )


def _on_entry_date(time_of_day: int) -> Column:
    return clocks.market_clock(
        unix_date("date").cast("long") * market.DAY + time_of_day
    )


def _with_latest_prior_exit(trades: DataFrame) -> DataFrame:
    """Add the latest exit time among earlier trades with the same run and symbol."""
    return build_trade_timeline(("run_id", "symbol"), "entry_time").scan(
        trades,
        lambda window: {
            "latest_earlier_exit": F.max("exit_time").over(preceding_frame(window))
        },
        {"exit_time": MAX},
        carried_only=True,
    )


def _entry_order_key(time_col: str, trade_id: Column) -> Column:
    """Build the sort key for a run's entries. A null ID sorts before all trades at that time."""
    return struct(col(time_col).alias("time"), trade_id.cast("long").alias("trade_id"))


def _get_halt_cutoffs(trade_log: DataFrame) -> DataFrame:
    """Return the sort key after which no entry is allowed, per run and date.

    A halt applies to entries that sort after both the entry and the exit of the halting trade.
    """
    entry_key = _entry_order_key("entry_time", col("trade_id"))
    exit_key = _entry_order_key("exit_time", lit(None))
    return (
        trade_log.filter(col("exit_reason").isin(*HALT_REASONS))
        .groupBy("run_id", col("exit_time").cast("date").alias("date"))
        .agg(F.min(greatest(entry_key, exit_key)).alias("halted_after"))
    )


def _hour_number(time: ColumnOrName) -> Column:
    return clocks.interval_index(time, market.HOUR)


def _get_holding_spans(trade_log: DataFrame) -> DataFrame:
    """Return each trade's price levels and the start time range of the bars it fully spans."""
    spans = trade_log.select(
        "trade_id",
        "run_id",
        "symbol",
        "side",
        "exit_time",
        clocks.ceil_epoch_seconds("entry_time").alias("first_start"),
        (clocks.to_epoch_seconds("exit_time") - market.EXECUTION_BAR_SECONDS).alias(
            "last_start"
        ),
        expr("double(if(side = 1, stop_price, target_price)) AS lower"),
        expr("double(if(side = 1, target_price, stop_price)) AS upper"),
    )
    last_bar_index, preceding_bar_index = (
        clocks.interval_index(start, market.EXECUTION_BAR_SECONDS)
        for start in (col("last_start"), col("first_start") - 1)
    )
    non_empty_spans = spans.filter("first_start <= last_start").distinct()
    return non_empty_spans.withColumn("bars_due", last_bar_index - preceding_bar_index)
