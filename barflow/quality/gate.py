"""Quality gate: evaluate rules per series and decide whether each symbol is fit for research."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from barflow import market
from barflow.functions import prices
from barflow.functions.clocks import in_window
from barflow.functions.columns import concat_true_flags, explode_records
from barflow.functions.numbers import percent
from barflow.operators.bars import filter_timeframes
from barflow.schemas import BAR_KEY, SERIES

BLOCKER = "blocker"
WARNING = "warning"


@dataclass(frozen=True)
class Rule:
    """A quality rule that fails when the SQL predicate ``broken_when`` matches a series' metrics."""

    name: str
    severity: str
    broken_when: str


RULES = (
    Rule("missing_raw", BLOCKER, "NOT raw_exists"),
    Rule(
        "session_misfit",
        BLOCKER,
        f"timeframe IN {market.SESSION_TIMEFRAMES}"
        f" AND coalesce(processed_official_pct, 0) < {market.MIN_SESSION_PCT}",
    ),
    Rule("missing_raw_columns", BLOCKER, "missing_columns != ''"),
    Rule("high_below_low", BLOCKER, "high_low_anomalies > 0"),
    Rule("duplicate_times", WARNING, "duplicate_time_rows > 0"),
    Rule(
        "zero_real_volume",
        WARNING,
        f"real_volume_zero_pct > {market.MAX_ZERO_VOLUME_PCT}",
    ),
    Rule("missing_processed", WARNING, "coalesce(processed_rows, 0) = 0"),
    Rule("row_delta", WARNING, "processed_rows > 0 AND row_delta_vs_raw_unique != 0"),
)


def build_expected_series(df: DataFrame) -> DataFrame:
    """Return every combination of a symbol in ``df`` and one of the six timeframes."""
    timeframe = explode(lit(list(market.TIMEFRAMES))).alias("timeframe")
    return df.select("symbol").distinct().select("symbol", timeframe)


def compute_store_metrics(raw: DataFrame) -> DataFrame:
    """Compute the metrics the rules need from raw rows that have the full schema.

    No processed table is read, since processing leaves one row per distinct timestamp.
    """
    per_timestamp = (
        filter_timeframes(raw)
        .groupBy(*BAR_KEY)
        .agg(
            count("*").alias("copies"),
            count_if(prices.high_below_low()).alias("inverted"),
            count_if(prices.is_zero_or_null("real_volume")).alias("silent"),
        )
    )
    in_session_count = count_if(in_window("time", market.OFFICIAL_SESSION))
    per_series = per_timestamp.groupBy(*SERIES).agg(
        F.sum("inverted").alias("high_low_anomalies"),
        F.sum(col("copies") - 1).alias("duplicate_time_rows"),
        percent(F.sum("silent"), F.sum("copies")).alias("real_volume_zero_pct"),
        count("*").alias("processed_rows"),
        percent(in_session_count, count("time")).alias("processed_official_pct"),
        count_if(isnull("time")).alias("row_delta_vs_raw_unique"),
    )
    return (
        build_expected_series(raw)
        .join(per_series, list(SERIES), "left")
        .withColumns(
            {"raw_exists": isnotnull("processed_rows"), "missing_columns": lit("")}
        )
    )


def list_rule_failures(metrics: DataFrame) -> DataFrame:
    """Return one row per symbol and failed rule, listing the failing timeframes."""
    per_rule = explode_records(
        {"rule": rule.name, "severity": rule.severity, "timeframes": col(rule.name)}
        for rule in RULES
    )
    return (
        _collect_failing_timeframes(metrics)
        .select("symbol", per_rule)
        .filter("timeframes != ''")
    )


def compute_verdicts(metrics: DataFrame) -> DataFrame:
    """Return each symbol's verdict, with the count and names of its failed rules by severity."""

    def build_failure_flags(severity: str) -> dict[str, Column]:
        return {
            rule.name: col(rule.name) != ""
            for rule in RULES
            if rule.severity == severity
        }

    blockers = build_failure_flags(BLOCKER)
    warnings = build_failure_flags(WARNING)
    failure_counts = _collect_failing_timeframes(metrics).select(
        "symbol",
        sum(failed.cast("long") for failed in blockers.values()).alias("blockers"),
        sum(failed.cast("long") for failed in warnings.values()).alias("warnings"),
        concat_true_flags(blockers).alias("blocker_rules"),
        concat_true_flags(warnings).alias("warning_rules"),
    )
    verdict = (
        when(col("blockers") > 0, "blocked")
        .when(col("warnings") > 0, "approved_with_warnings")
        .otherwise("approved")
    )
    return failure_counts.withColumn("verdict", verdict)


def _collect_failing_timeframes(metrics: DataFrame) -> DataFrame:
    """Return one row per symbol, with a column per rule listing the failing timeframes."""
    ordered_timeframes = lit(list(market.TIMEFRAMES))

    def aggregate_failures(rule: Rule) -> Column:
        failing = collect_set(when(expr(rule.broken_when), col("timeframe")))
        return array_join(array_intersect(ordered_timeframes, failing), ";").alias(
            rule.name
        )

    return metrics.groupBy("symbol").agg(*[aggregate_failures(rule) for rule in RULES])
