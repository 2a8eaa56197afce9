"""Write the audit report: seven quality tables, the findings and a verdict per symbol."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, split, when

from barflow.quality import gate, profile, summaries
from barflow.quality.summaries import Source
from barflow.quality.windows import build_window_table
from barflow.schemas import SERIES
from barflow.session import run_concurrently
from barflow.sources.outputs import write_table
from barflow.sources.storage import materialize, scratch_scope


@scratch_scope()
def write_report(
    raw: Source,
    processed: Source,
    report_dir: str,
    file_format: str = "parquet",
    known_steps: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Overwrite the report tables, one directory each, and return them by name as read back.

    The raw rows are aggregated twice and the results are shared across tables. Pass ``known_steps``
    to reuse a precomputed ``profile.time_steps``. A blocked symbol is reported in the verdicts and
    does not fail the run.
    """
    spark = raw.rows.sparkSession
    tables: dict[str, DataFrame] = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        tables[name] = write_table(df, f"{report_dir}/{name}", file_format)
        return tables[name]

    def get_time_steps() -> DataFrame:
        if known_steps is not None:
            return known_steps
        return materialize(profile.time_steps(raw.rows, rescan=raw.columnar))

    steps, value_counts, processed_profile = run_concurrently(
        spark,
        get_time_steps,
        lambda: materialize(profile.compute_value_counts(raw.rows)),
        lambda: materialize(summaries.build_processed_profile(processed)),
    )

    def write_verdicts() -> None:
        summary = write("raw_summary", summaries.raw_summary(raw, steps, value_counts))
        comparison = summaries.compare_raw_to_processed(
            _get_comparable_counts(summary), processed_profile, processed.location
        )
        metrics = summary.join(comparison, list(SERIES))
        run_concurrently(
            spark,
            lambda: write("comparison", comparison),
            lambda: write("findings", gate.list_rule_failures(metrics)),
            lambda: write("verdicts", gate.compute_verdicts(metrics)),
        )

    def write_daily_counts() -> None:
        daily_counts = write("daily_counts", profile.daily_counts(steps))
        write("daily_counts_summary", profile.daily_counts_summary(daily_counts))

    run_concurrently(
        spark,
        write_verdicts,
        write_daily_counts,
        lambda: write("hourly_profile", profile.hourly_profile(value_counts)),
        lambda: write("gap_extremes", profile.gap_extremes(steps)),
        lambda: write("operational_windows", build_window_table(spark)),
    )
    return tables


def _get_comparable_counts(summary: DataFrame) -> DataFrame:
    """Set ``rows`` to null for sources with no ``time`` column, as processing keeps none of them."""
    is_time_missing = array_contains(split("missing_columns", ";"), "time")
    return summary.withColumn("rows", when(~is_time_missing, col("rows")))
