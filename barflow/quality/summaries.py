"""Per-series audit summaries: the raw data profile and the raw-to-processed comparison.

Both return one row per expected series and support tables and CSV files. A missing source or
column is reported in the output and never raises an error.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    when,
)

from barflow.functions.clocks import to_epoch_seconds, is_valid_epoch, in_window
from barflow.functions.columns import sum_where
from barflow.functions.numbers import percent
from barflow.quality import profile
from barflow.quality.gate import build_expected_series
from barflow.schemas import LONG, PROCESSED_COLUMNS, RAW_COLUMNS, SERIES, WALL_CLOCK
from barflow.sources.bar_files import BarFiles, clock_column, missing_columns
from barflow.sources.file_names import PROCESSED_FILES, RAW_FILES

# Columns in the long-format table that are not present in per-series files.
_METADATA_COLUMNS = ("symbol", "ingest_seq")


@dataclass(frozen=True)
class Source:
    """A data source to audit.

    ``list_series`` returns one row per existing series, including empty ones, with its ``header``
    column names and ``file_size_bytes``. It takes any per-series aggregate of the rows, so table
    sources avoid a second scan. ``location`` is the expected path of a series. ``columnar`` marks
    sources where re-reading a few columns is cheap.
    """

    rows: DataFrame
    list_series: Callable[[DataFrame], DataFrame]
    location: Column
    columnar: bool = False

    @classmethod
    def table(
        cls, df: DataFrame, path: str, stored_columns: Sequence[str] = ()
    ) -> "Source":
        """Create a source from a raw or processed table with physical ``stored_columns``."""
        header = [
            name
            for name in stored_columns or df.columns
            if name not in _METADATA_COLUMNS
        ]
        manifest_columns = {
            "header": lit(header),
            "file_size_bytes": lit(None).cast(LONG),
        }
        return cls(
            df,
            lambda summary: summary.select(*SERIES)
            .distinct()
            .withColumns(manifest_columns),
            lit(path),
            columnar=True,
        )

    @classmethod
    def raw_files(cls, files: BarFiles) -> "Source":
        """Create a source from raw CSV files, parsed permissively."""
        return cls(
            files.raw_rows(), lambda _: files.bar_manifest(), RAW_FILES.file_name()
        )

    @classmethod
    def processed_files(cls, files: BarFiles) -> "Source":
        """Create a source from processed CSV files.

        Only ``time`` and the ``datetime_market`` string are audited.
        """
        unparsed = files.with_market_clock().cells(["time", "datetime_market"])
        timestamps = unparsed.withColumn("time", col("time").try_cast(LONG))
        return cls(
            timestamps, lambda _: files.bar_manifest(), PROCESSED_FILES.file_name()
        )


def raw_summary(raw: Source, intervals: DataFrame, counts: DataFrame) -> DataFrame:
    """Return every expected raw series with its metrics from ``build_series_profile``.

    Counts and percentages are 0 for an empty series and null for a missing one.
    """
    exists = isnotnull("header")

    def fill_zero(*names: str, where: Column = exists) -> list[Column]:
        return [when(where, coalesce(name, lit(0))).alias(name) for name in names]

    def zero_if_column_missing(column: str, metric_name: str) -> Column:
        metric = when(array_contains("header", column), col(metric_name))
        return when(exists, coalesce(metric, lit(0))).alias(metric_name)

    manifest = raw.list_series(counts).select(*SERIES, "header", "file_size_bytes")
    summary = (
        build_expected_series(manifest)
        .join(manifest, list(SERIES), "left")
        .join(profile.build_series_profile(intervals, counts), list(SERIES), "left")
    )
    return summary.select(
        *SERIES,
        exists.alias("raw_exists"),
        raw.location.alias("raw_file"),
        "file_size_bytes",
        coalesce("rows", lit(0)).alias("rows"),
        *fill_zero("valid_time_rows"),
        missing_columns(RAW_COLUMNS).alias("missing_columns"),
        zero_if_column_missing("time", "duplicate_time_rows"),
        *fill_zero("normalized_unique_time_rows"),
        "first_utc_to_market",
        "last_utc_to_market",
        "first_raw_clock",
        "last_raw_clock",
        *fill_zero("unique_days_raw_clock"),
        *fill_zero(
            "utc_market_official_pct",
            "raw_clock_official_pct",
            "utc_market_decision_pct",
            "raw_clock_decision_pct",
            where=exists & (col("timeframe") != "D1"),
        ),
        when(exists, profile.infer_clock()).alias("recommended_time_interpretation"),
        *fill_zero("gap_rows", "gap_rows_pct"),
        "max_minutes_since_prev",
        zero_if_column_missing("real_volume", "real_volume_zero_pct"),
        zero_if_column_missing("tick_volume", "tick_volume_zero_pct"),
        "spread_mean",
        "spread_p95",
        "spread_max",
        *fill_zero(
            "spread_negative_rows",
            "high_low_anomalies",
            "high_price_anomalies",
            "low_price_anomalies",
            "non_positive_price_rows",
        ),
        when(exists, "review").otherwise("block_missing_raw").alias("decision"),
    )


def build_processed_profile(processed: Source) -> DataFrame:
    """Profile each existing processed series: size, columns, time range, session fit, duplicates.

    Duplicates are counted on the stored timestamp value; other time metrics use the timestamps
    that parse. An out-of-range epoch, such as one in milliseconds, counts as outside trading hours.
    """
    timestamp_counts = (
        processed.rows.groupBy(*SERIES, "datetime_market")
        .agg(
            count("*").alias("copies"),
            count_if(~is_valid_epoch("time")).alias("clockless"),
        )
        .withColumn("clock", col("datetime_market").try_cast(WALL_CLOCK))
        .withColumn("time", to_epoch_seconds("clock"))
    )
    timestamped_count = expr("sum(if(clock IS NULL, clockless, copies))")
    metrics = timestamp_counts.groupBy(*SERIES).agg(
        F.sum("copies").alias("processed_rows"),
        F.min("clock").alias("first_processed_datetime"),
        F.max("clock").alias("last_processed_datetime"),
        *[
            percent(
                sum_where(in_window("time", window), "copies"), timestamped_count
            ).alias(name)
            for name, window in profile.FIT_WINDOWS.items()
        ],
        F.sum(col("copies") - 1).alias("repeats"),
    )
    has_datetime = array_contains("header", clock_column())
    has_intraday_times = has_datetime & (col("timeframe") != "D1")
    return (
        processed.list_series(metrics)
        .join(metrics, list(SERIES), "left")
        .select(
            *SERIES,
            coalesce("processed_rows", lit(0)).alias("processed_rows"),
            array_size("header").alias("processed_columns"),
            missing_columns(PROCESSED_COLUMNS).alias("missing_processed_columns"),
            clock_column().alias("processed_datetime_column"),
            "first_processed_datetime",
            "last_processed_datetime",
            when(has_intraday_times, col("official")).alias("processed_official_pct"),
            when(has_intraday_times, col("decision")).alias("processed_decision_pct"),
            when(has_datetime, coalesce("repeats", lit(0))).alias(
                "duplicate_datetime_rows"
            ),
        )
    )


def compare_raw_to_processed(
    raw_counts: DataFrame, processed_profile: DataFrame, location: Column
) -> DataFrame:
    """Compare each series in ``raw_counts`` with its ``build_processed_profile`` output.

    ``raw_counts`` must have ``rows`` and ``normalized_unique_time_rows``, which are null for a
    series with no data. A non-zero row delta means the processed data is stale or contains a row
    without a timestamp.
    """
    unique_time_count = coalesce("normalized_unique_time_rows", lit(0))
    return raw_counts.join(processed_profile, list(SERIES), "left").select(
        *SERIES,
        isnotnull("processed_rows").alias("processed_exists"),
        location.alias("processed_file"),
        "processed_rows",
        "processed_columns",
        "missing_processed_columns",
        coalesce("rows", lit(0)).alias("raw_rows"),
        unique_time_count.alias("raw_unique_time_rows"),
        (col("processed_rows") - unique_time_count).alias("row_delta_vs_raw_unique"),
        "first_processed_datetime",
        "last_processed_datetime",
        "processed_datetime_column",
        "processed_official_pct",
        "processed_decision_pct",
        "duplicate_datetime_rows",
    )
