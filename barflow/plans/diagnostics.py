"""Diagnostics for audit findings: invalid rows, time zones, calendar gaps, volume and spread."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from barflow.quality import (
    calendar_checks,
    clock_checks,
    estimates,
    faults,
    price_checks,
    profile,
    reliability,
)
from barflow.research import rolls
from barflow.schemas import BAR_KEY, VALUES
from barflow.sources.outputs import write_table
from barflow.sources.storage import resolve_output_folder
from barflow.sources.tables import Tables


def quarantine_bad_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate raw rows and return the quarantined ones with all their failure reasons.

    Writes all rows and columns to ``judged_bars`` in one pass, partitioned into ``status=usable``
    and ``status=quarantined``.
    """
    tables = Tables(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir, "quarantine")
    status = when(col("reasons") == "", "usable").otherwise("quarantined")
    validated_bars = faults.with_fault_reasons(tables.raw_bars(), tables.instruments())
    written_bars = write_table(
        validated_bars.withColumn("status", status),
        f"{out_dir}/judged_bars",
        folders=["status"],
    )
    return written_bars.filter("status = 'quarantined'").select(
        "ingest_seq", *BAR_KEY, "reasons"
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate bars with conflicting values, where keep-first and keep-last may differ."""
    return faults.find_duplicate_conflicts(Tables(spark, data_dir).raw_bars())


def frozen_price_runs(
    spark: SparkSession, data_dir: str, *, min_bars: int = price_checks.MIN_FROZEN_BARS
) -> DataFrame:
    """Find runs of consecutive bars with identical OHLC prices, which indicate a stale feed."""
    return price_checks.find_frozen_runs(Tables(spark, data_dir).raw_bars(), min_bars)


def price_spikes(
    spark: SparkSession,
    data_dir: str,
    *,
    max_wick_pct: float = price_checks.MAX_WICK_PCT,
) -> DataFrame:
    """Find outlier highs and lows that pass the quality gate but distort ranges and labels."""
    return price_checks.find_price_spikes(
        Tables(spark, data_dir).raw_bars(), max_wick_pct
    )


def tick_bar_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored five-minute bars with independently captured trade ticks."""
    tables = Tables(spark, data_dir)
    return price_checks.reconcile_bars_with_ticks(tables.raw_bars(), tables.ticks())


def clock_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the UTC interpretation's offset from market time, and how often the date differs."""
    return clock_checks.compute_clock_offsets(Tables(spark, data_dir).raw_bars())


def repair_utc_stamps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert bar timestamps to market wall time for the symbols that were recorded in true UTC.

    Writes the affected symbols to ``utc_symbols`` and their full rows to ``repaired_bars``. Returns
    the original and converted timestamps.
    """
    raw_bars = Tables(spark, data_dir).raw_bars()
    out_dir = resolve_output_folder(spark, out_dir, "repair")
    utc_symbols = write_table(
        clock_checks.find_utc_stamped_symbols(raw_bars), f"{out_dir}/utc_symbols"
    )
    return write_table(
        clock_checks.convert_to_market_time(raw_bars, utc_symbols),
        f"{out_dir}/repaired_bars",
    ).drop(*VALUES)


def hourly_gap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure peak spread, volume, time gaps and price gaps by market hour."""
    return profile.build_hourly_gap_profile(Tables(spark, data_dir).raw_bars())


def rollover_jump_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether continuous series jump abnormally when the underlying contract rolls."""
    tables = Tables(spark, data_dir)
    return rolls.compute_rollover_jumps(
        rolls.filter_continuous_symbols(tables.raw_bars(), tables.instruments())
    )


def classify_time_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify time gaps as normal market closures or suspected missing data."""
    tables = Tables(spark, data_dir)
    return calendar_checks.classify_time_gaps(
        tables.raw_bars(), tables.market_calendar()
    )


def session_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's actual bars with those expected from the trading calendar."""
    tables = Tables(spark, data_dir)
    return calendar_checks.compute_session_completeness(
        tables.raw_bars(), tables.market_calendar()
    )


def timeframe_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the feed's coarse bars match their underlying five-minute bars."""
    return reliability.check_timeframe_consistency(Tables(spark, data_dir).raw_bars())


def volume_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether traded volume is consistent with tick counts in each month."""
    return reliability.compute_volume_reliability(Tables(spark, data_dir).raw_bars())


def spread_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the reported spread varies enough to serve as a measure of trading cost."""
    return reliability.compute_spread_reliability(Tables(spark, data_dir).raw_bars())


def approx_hourly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of spread and volumes by market hour, per symbol and over all symbols."""
    return estimates.estimate_hourly_quantiles(Tables(spark, data_dir).raw_bars())


def approx_timestamp_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``sketches`` and estimate distinct timestamp counts per series, by year and overall."""
    sketches = estimates.build_yearly_time_sketches(Tables(spark, data_dir).raw_bars())
    out_dir = resolve_output_folder(spark, out_dir, "sketches")
    return estimates.estimate_timestamp_counts(
        write_table(sketches, f"{out_dir}/sketches")
    )
