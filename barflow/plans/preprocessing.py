"""Jobs that transform stored raw bars into processed bars, in full or incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barflow.market import TIMEFRAMES
from barflow.operators import feed
from barflow.operators.bars import get_latest_bars, count_rows_per_series
from barflow.operators.gaps import preprocess
from barflow.schemas import BAR_KEY
from barflow.session import run_concurrently
from barflow.sources.outputs import write_csv_report, write_series
from barflow.sources.processed_table import COMPARED_FEATURES, ProcessedTable
from barflow.sources.storage import resolve_output_folder
from barflow.sources.tables import Tables


def preprocess_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate raw bars by series and time, adding two timestamps and eight gap features.

    Fails fast if a raw column is missing. Overwrites ``processed`` (written per series, sorted by
    time), ``rows_written`` and ``rejected_rows`` (row counts for unknown timeframes). Returns the
    processed table read back from the output.
    """
    raw = Tables(spark, data_dir).raw_bars(strict=True)
    return write_processed(raw, resolve_output_folder(spark, out_dir, "preprocess"))


def preprocess_incremental(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the feed's new, late and revised bars into the processed table; return the changes.

    The table ``processed_current`` is built from ``raw_bars`` on the first run. Only changed bars
    and the adjacent bars whose gap features they affect are written. Reruns are idempotent.
    """
    tables = Tables(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir, "incremental")
    table = ProcessedTable(spark, f"{out_dir}/processed_current")
    if table.next_version() == 0:
        table.merge(0, get_latest_bars(tables.raw_bars()))
    updates = feed.get_last_delivered_bars(
        feed.filter_known_symbols(tables.rate_batches(), tables.instruments())
    )
    changed = table.merge(table.next_version(), updates)
    return changed.select(*BAR_KEY, "change", *COMPARED_FEATURES)


def time_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every processed bar that follows a time gap, with all its columns."""
    return preprocess(Tables(spark, data_dir).raw_bars()).filter("has_time_gap")


def write_processed(raw: DataFrame, out_dir: str) -> DataFrame:
    """Write the processed table and its two row count reports, then read the table back."""
    bars = preprocess(raw, rescan=True, in_ranges=True)
    rejected_counts = count_rows_per_series(
        raw.filter(~col("timeframe").isin(*TIMEFRAMES))
    )
    processed, _ = run_concurrently(
        raw.sparkSession,
        lambda: write_series(bars, f"{out_dir}/processed", in_ranges=True),
        lambda: write_csv_report(rejected_counts, f"{out_dir}/rejected_rows"),
    )
    write_csv_report(count_rows_per_series(processed), f"{out_dir}/rows_written")
    return processed
