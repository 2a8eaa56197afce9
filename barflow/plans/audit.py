"""Data quality jobs for stored bars: the full audit and its individual report tables."""

from pyspark.sql import DataFrame, SparkSession

from barflow.operators import feed
from barflow.operators.gaps import preprocess
from barflow.quality import gate, markdown, profile, summaries, windows
from barflow.quality.report import write_report
from barflow.quality.summaries import Source
from barflow.schemas import BAR_KEY, PROCESSED_BARS, SERIES
from barflow.sources.outputs import read_series, write_csv_report, write_table
from barflow.sources.storage import resolve_output_folder
from barflow.sources.tables import Tables


def audit_bars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    processed_dir: str | None = None,
) -> DataFrame:
    """Audit raw and processed bars, and return a research-readiness verdict for each symbol.

    The table in ``processed_dir`` is audited as is, so that stale data is detected. If omitted, a
    processed table is written to ``processed_for_audit``, read back and audited. The quality tables
    are written under ``report``.
    """
    report = _run_audit(
        Tables(spark, data_dir),
        resolve_output_folder(spark, out_dir, "audit"),
        processed_dir,
    )
    return report["verdicts"].select("symbol", "blockers", "warnings", "verdict")


def quality_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    processed_dir: str | None = None,
) -> DataFrame:
    """Run the audit and render it for people: a Markdown page per symbol, in ``report/pages``."""
    out_dir = resolve_output_folder(spark, out_dir, "audit")
    report = _run_audit(Tables(spark, data_dir), out_dir, processed_dir)
    return markdown.write_pages(report, f"{out_dir}/report/pages")


def quality_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's audit verdict and failed rules as a fast check that writes no output."""
    return gate.compute_verdicts(
        gate.compute_store_metrics(Tables(spark, data_dir).raw_bars(strict=True))
    )


def quality_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the blocker and warning rules that each symbol fails, with the affected timeframes."""
    return gate.list_rule_failures(
        gate.compute_store_metrics(Tables(spark, data_dir).raw_bars(strict=True))
    )


def reconcile_raw_processed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find stale or missing series by reconciling processed bars with the raw store plus the feed.

    Writes ``processed_for_audit`` and ``comparison``, which also lists missing processed columns.
    """
    tables = Tables(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir, "reconcile")
    raw_bars = tables.raw_bars()
    batches = tables.rate_batches()
    feed_bars = (
        feed.explode_batches(batches).select(*BAR_KEY, *feed.DELIVERY_ORDER).distinct()
    )
    counts = profile.count_timestamps(
        raw_bars.select(*BAR_KEY).union(feed_bars.select(*BAR_KEY))
    )
    expected_series = gate.build_expected_series(
        raw_bars.select("symbol").union(batches.select("symbol"))
    )
    processed_source = _write_processed_source(raw_bars, out_dir)
    comparison = summaries.compare_raw_to_processed(
        expected_series.join(counts, list(SERIES), "left"),
        summaries.build_processed_profile(processed_source),
        processed_source.location,
    )
    return write_table(comparison, f"{out_dir}/comparison").drop(
        "processed_file",
        "processed_columns",
        "missing_processed_columns",
        "processed_datetime_column",
    )


def timestamp_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and valid, duplicate and unique timestamps per series."""
    return profile.count_timestamps(Tables(spark, data_dir).raw_bars())


def time_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time range of each series under both the wall-clock and UTC interpretations."""
    return profile.compute_time_coverage(Tables(spark, data_dir).raw_bars())


def session_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each series fits trading hours, and infer whether it is wall time or UTC."""
    return profile.session_fit(Tables(spark, data_dir).raw_bars())


def gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the time gaps in each raw series and find the longest interval between bars."""
    return profile.compute_gap_stats(
        profile.time_steps(Tables(spark, data_dir).raw_bars())
    )


def zero_volume_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often traded volume and tick volume are zero or missing in each series."""
    return profile.compute_zero_volume_share(Tables(spark, data_dir).raw_bars())


def spread_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the quoted spread of each series."""
    return profile.compute_spread_stats(Tables(spark, data_dir).raw_bars())


def ohlc_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars with invalid OHLC prices in each series."""
    return profile.count_ohlc_anomalies(Tables(spark, data_dir).raw_bars())


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw bars per series and market date."""
    return profile.daily_counts(Tables(spark, data_dir).raw_bars())


def daily_counts_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the daily bar counts of each series."""
    return profile.daily_counts_summary(daily_counts(spark, data_dir))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile bar count, spread and volume by hour, under both timestamp interpretations."""
    return profile.hourly_profile(
        profile.compute_value_counts(Tables(spark, data_dir).raw_bars())
    )


def gap_extremes(
    spark: SparkSession, data_dir: str, *, limit: int = profile.LONGEST_GAPS_LIMIT
) -> DataFrame:
    """Find the longest time gaps in each series and the price jump across each gap."""
    return profile.gap_extremes(
        profile.time_steps(Tables(spark, data_dir).raw_bars()), limit
    )


def operational_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the trading windows to CSV, and return each intraday series' share of bars in them."""
    out_dir = resolve_output_folder(spark, out_dir, "windows")
    write_csv_report(
        windows.build_window_table(spark), f"{out_dir}/operational_windows"
    )
    return windows.compute_window_shares(Tables(spark, data_dir).raw_bars())


def tag_session_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each intraday bar with its trading windows, and flag out-of-session bars."""
    return windows.tag_windows(Tables(spark, data_dir).raw_bars())


def _run_audit(
    tables: Tables, out_dir: str, processed_dir: str | None
) -> dict[str, DataFrame]:
    stored_columns = tables.as_stored("raw_bars").columns
    raw_source = Source.table(
        tables.raw_bars(), tables.path("raw_bars"), stored_columns
    )
    if processed_dir:
        processed_bars = read_series(tables.spark, processed_dir, PROCESSED_BARS)
        return write_report(
            raw_source,
            Source.table(processed_bars, str(processed_dir)),
            f"{out_dir}/report",
        )
    processed_source = _write_processed_source(
        raw_source.rows, out_dir, *profile.STEP_DETAIL_COLUMNS
    )
    return write_report(
        raw_source,
        processed_source,
        f"{out_dir}/report",
        known_steps=processed_source.rows,
    )


def _write_processed_source(
    raw_bars: DataFrame, out_dir: str, *detail_cols: str
) -> Source:
    """Write processed bars without partitioning by series, as the audit only does full scans."""
    path = f"{out_dir}/processed_for_audit"
    return Source.table(
        write_table(preprocess(raw_bars, *detail_cols), path),
        path,
        PROCESSED_BARS.names,
    )
