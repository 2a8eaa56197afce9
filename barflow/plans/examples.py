"""Reproducible examples of the two jobs whose date range otherwise ends at the current time.

Their SQL definitions assume these arguments. In production, call the underlying jobs directly.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barflow.plans import ingestion


def ingest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest four years of bars up to noon on 15 December 2025."""
    return ingestion.ingest_bars(spark, data_dir, as_of=datetime(2025, 12, 15, 12))


def extract_bar_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract four years of M5 bars for one index future, up to noon on 20 October 2025."""
    return ingestion.extract_bar_range(
        spark, data_dir, "ZIDX$N", as_of=datetime(2025, 10, 20, 12)
    )
