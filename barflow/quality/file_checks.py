"""File-level checks on raw CSV files: presence, headers and malformed cells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    min_by,
    when,
)

from barflow.functions.columns import explode_records
from barflow.functions.numbers import is_malformed, is_missing
from barflow.quality.gate import build_expected_series
from barflow.schemas import RAW_COLUMNS, SERIES
from barflow.sources.bar_files import BarFiles, extra_columns, missing_columns
from barflow.sources.file_names import RAW_FILES

ACCEPTED = "accepted"
IGNORED = "ignored"
MISSING_COLUMNS = "missing_columns"
BAD_TIME = "bad_time"


def check_source_presence(files: BarFiles) -> DataFrame:
    """Report the presence, size, row count and schema drift of each expected file.

    Only symbols with at least one file are included.
    """
    manifest = files.bar_manifest()
    return (
        build_expected_series(manifest)
        .join(manifest, list(SERIES), "left")
        .select(
            *SERIES,
            RAW_FILES.file_name().alias("raw_file"),
            isnotnull("header").alias("raw_exists"),
            "file_size_bytes",
            coalesce("rows", lit(0)).alias("rows"),
            missing_columns(RAW_COLUMNS).alias("missing_columns"),
            extra_columns(RAW_COLUMNS).alias("extra_columns"),
        )
    )


def validate(files: BarFiles) -> DataFrame:
    """Return each file's validation status for strict preprocessing.

    A bar file is accepted if it has all raw columns and no malformed ``time`` values.
    """
    bad_time_counts = (
        files.cells(["time"])
        .groupBy("file_name")
        .agg(
            count_if(is_malformed("time")).alias("bad_times"),
            F.min(when(is_malformed("time"), col("line_no"))).alias("first_bad_line"),
        )
    )
    is_bar_file = isnotnull("symbol")
    missing_cols = missing_columns(RAW_COLUMNS)
    status = (
        when(~is_bar_file, IGNORED)
        .when(missing_cols != "", MISSING_COLUMNS)
        .when(col("bad_times") > 0, BAD_TIME)
        .otherwise(ACCEPTED)
    )
    return files.manifest.join(bad_time_counts, "file_name", "left").select(
        "file_name",
        status.alias("status"),
        when(is_bar_file, missing_cols).alias("missing_columns"),
        when(is_bar_file, coalesce("bad_times", lit(0))).alias("bad_time_rows"),
        "first_bad_line",
    )


def filter_rejected(validation: DataFrame) -> DataFrame:
    """Return the bar files rejected by ``validate``."""
    return validation.filter(col("status").isin(MISSING_COLUMNS, BAD_TIME))


def raise_if_rejected(validation: DataFrame) -> None:
    """Raise ``ValueError`` with the name of the first rejected file and the reason, if any."""
    rejected = filter_rejected(validation).orderBy("file_name").first()
    if rejected is None:
        return
    if rejected.status == MISSING_COLUMNS:
        raise ValueError(
            f"{rejected.file_name} lacks required columns: {rejected.missing_columns}"
        )
    raise ValueError(
        f"{rejected.file_name} has a non-numeric time on line {rejected.first_bad_line}"
    )


def count_invalid_cells(files: BarFiles) -> DataFrame:
    """Count missing and malformed cells per file and raw column present in its header.

    Lenient parsing reads these cells as null.
    """
    unpivoted_cells = explode_records(
        {"column_name": name, "text": col(name)} for name in RAW_COLUMNS
    )
    bad_line_no = when(~is_missing("text"), col("line_no"))
    invalid_counts = (
        files.cells(RAW_COLUMNS)
        .select("file_name", "line_no", unpivoted_cells)
        .filter(is_missing("text") | is_malformed("text"))
        .groupBy("file_name", "column_name")
        .agg(
            count_if(is_missing("text")).alias("missing_cells"),
            count(bad_line_no).alias("bad_cells"),
            F.min(bad_line_no).alias("first_bad_line"),
            min_by("text", bad_line_no).alias("first_bad_text"),
        )
    )
    file_columns = files.bar_manifest().select(
        "file_name",
        explode(array_intersect("header", lit(list(RAW_COLUMNS)))).alias("column_name"),
        col("rows").alias("cells"),
    )
    return file_columns.join(
        invalid_counts, ["file_name", "column_name"], "left"
    ).fillna(0, ["missing_cells", "bad_cells"])
