"""Render the audit report as one Markdown page per symbol."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    format_string,
    lit,
    sort_array,
    struct,
)

from barflow.market import TIMEFRAMES
from barflow.quality.gate import RULES
from barflow.sources.outputs import write_lines
from barflow.sources.storage import materialize

# Report table name -> (heading, columns to show). Each table has at most eight rows per symbol.
SECTIONS = {
    "findings": ("Findings", ("rule", "severity", "timeframes")),
    "raw_summary": (
        "Raw series",
        (
            "timeframe",
            "rows",
            "duplicate_time_rows",
            "first_raw_clock",
            "last_raw_clock",
            "gap_rows",
            "raw_clock_official_pct",
            "recommended_time_interpretation",
            "real_volume_zero_pct",
            "spread_p95",
        ),
    ),
    "daily_counts_summary": (
        "Bars per day",
        (
            "timeframe",
            "days",
            "min_rows_per_day",
            "median_rows_per_day",
            "max_rows_per_day",
        ),
    ),
    "comparison": (
        "Processed series",
        (
            "timeframe",
            "processed_rows",
            "row_delta_vs_raw_unique",
            "processed_official_pct",
        ),
    ),
}
_ROW_ORDER = (*TIMEFRAMES, *[rule.name for rule in RULES])


def write_pages(report: Mapping[str, DataFrame], output_dir: str) -> DataFrame:
    """Overwrite the ``<symbol>.md`` pages in ``output_dir`` and return them as a DataFrame."""
    pages = materialize(render(report))
    file_lines = pages.selectExpr(
        "symbol || '.md' AS file_name", "1L AS line_no", "markdown AS line"
    )
    write_lines(file_lines, output_dir)
    return pages


def render(report: Mapping[str, DataFrame]) -> DataFrame:
    """Return each symbol's ``verdict`` and ``markdown``, built from the ``write_report`` tables."""
    pages = report["verdicts"]
    for name, (heading, columns) in SECTIONS.items():
        pages = pages.join(
            _render_section(report[name], name, heading, columns), "symbol", "left"
        )
    title = format_string(
        "# Data quality of `%s`\n\nVerdict: **%s**", "symbol", "verdict"
    )
    page = concat_ws("\n\n", title, *SECTIONS)
    return pages.select("symbol", "verdict", page.alias("markdown"))


def _render_section(
    table: DataFrame, name: str, heading: str, columns: Sequence[str]
) -> DataFrame:
    cells = [coalesce(col(column).cast("string"), lit("")) for column in columns]
    sortable_row = struct(
        array_position(lit(list(_ROW_ORDER)), col(columns[0])),
        format_string("| %s |", concat_ws(" | ", *cells)).alias("text"),
    )
    header = f"## {heading}\n\n| {' | '.join(columns)} |\n|{' --- |' * len(columns)}"
    section = concat_ws(
        "\n", lit(header), sort_array(collect_list(sortable_row))["text"]
    )
    return table.groupBy("symbol").agg(section.alias(name))
