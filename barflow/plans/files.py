"""Jobs that process folders of CSV files named ``SYMBOL_TIMEFRAME.csv``.

The ``*_folder`` jobs read folders directly from disk; with ``quoted``, they parse double-quoted
cells and headers. The other jobs use the ``bar_file_lines`` archive, either reading it directly
or first restoring it to the ``restored`` folder.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from barflow.operators.gaps import preprocess
from barflow.quality import file_checks, markdown, profile, summaries
from barflow.quality.report import write_report
from barflow.quality.summaries import Source
from barflow.schemas import PROCESSED_FIELDS
from barflow.session import run_concurrently
from barflow.sources import outputs
from barflow.sources.bar_files import BarFiles
from barflow.sources.file_names import PROCESSED_FILES, RAW_FILES
from barflow.sources.storage import materialize, resolve_output_folder, scratch_scope
from barflow.sources.tables import Tables
from barflow.sources.text_folder import TextFiles, read_folder

_VERDICT_COLUMNS = ("symbol", "blocker_rules", "warning_rules", "verdict")


def validate_folder(
    spark: SparkSession, raw_dir: str, *, strict: bool = False, quoted: bool = False
) -> DataFrame:
    """Validate each file in a folder for preprocessing; if ``strict``, raise on any rejection."""
    return _validate_files(BarFiles.from_folder(spark, raw_dir, quoted=quoted), strict)


@scratch_scope()
def preprocess_folder(
    spark: SparkSession,
    raw_dir: str,
    processed_dir: str,
    *,
    strict: bool = False,
    quoted: bool = False,
) -> DataFrame:
    """Preprocess a folder of raw CSV files into a folder of processed CSV files.

    A file with a missing raw column or non-numeric ``time`` is rejected entirely: it is listed in
    ``<processed_dir>/_rejected``, or fails the run if ``strict``. A missing ``raw_dir`` yields no
    rows. If a series no longer has any rows, its existing output file is truncated to the header.
    Returns the processed bars read back from the output.
    """
    return _preprocess(
        BarFiles.from_folder(spark, raw_dir, quoted=quoted), processed_dir, strict
    )


@scratch_scope()
def audit_folders(
    spark: SparkSession,
    raw_dir: str,
    processed_dir: str,
    report_dir: str,
    *,
    quoted: bool = False,
) -> DataFrame:
    """Audit folders of raw and processed CSV files, overwrite the CSV report and return verdicts.

    Missing files, missing columns and invalid cells are reported without failing the run. The
    report includes ``pages``, a Markdown summary per symbol.
    """
    report = _run_audit(
        BarFiles.from_folder(spark, raw_dir, quoted=quoted), processed_dir, report_dir
    )
    markdown.write_pages(report, f"{report_dir}/pages")
    return report["verdicts"].select(*_VERDICT_COLUMNS)


def read_raw_folder(
    spark: SparkSession, raw_dir: str, *, quoted: bool = False
) -> DataFrame:
    """Read a folder of raw CSV files permissively into one typed table, allowing header drift."""
    return BarFiles.from_folder(spark, raw_dir, quoted=quoted).bars()


def read_processed_folder(
    spark: SparkSession, processed_dir: str, *, quoted: bool = False
) -> DataFrame:
    """Read a folder of processed CSV files, in the current or a legacy schema, into a table."""
    return _read_processed_files(spark, processed_dir, quoted).processed_bars()


def profile_processed_folder(
    spark: SparkSession, processed_dir: str, *, quoted: bool = False
) -> DataFrame:
    """Profile each processed CSV file in a folder, in the current or a legacy schema."""
    files = _read_processed_files(spark, processed_dir, quoted)
    return summaries.build_processed_profile(Source.processed_files(files))


@scratch_scope()
def read_raw_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load raw CSV files permissively into the ``typed_bars`` table, allowing header drift."""
    out_dir = resolve_output_folder(spark, out_dir, "read")
    archive = Tables(spark, data_dir).bar_file_lines()
    files = BarFiles.from_text(
        _restore_archive(archive, out_dir).numbered_like(archive)
    )
    bars = materialize(files.bars())
    return outputs.write_series(bars, f"{out_dir}/typed_bars", order=["line_no"])


@scratch_scope()
def preprocess_bar_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore the archived CSV files and preprocess them into the folder ``processed_files``."""
    out_dir = resolve_output_folder(spark, out_dir, "preprocess-files")
    files = BarFiles.from_text(
        _restore_archive(Tables(spark, data_dir).bar_file_lines(), out_dir)
    )
    return _preprocess(files, f"{out_dir}/processed_files")


@scratch_scope()
def audit_bar_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore and preprocess the archived CSV files, then audit both into ``file_report``."""
    out_dir = resolve_output_folder(spark, out_dir, "audit-files")
    files = BarFiles.from_text(
        _restore_archive(Tables(spark, data_dir).bar_file_lines(), out_dir)
    )
    _preprocess(files, f"{out_dir}/processed_files")
    report = _run_audit(files, f"{out_dir}/processed_files", f"{out_dir}/file_report")
    return report["verdicts"].select(*_VERDICT_COLUMNS)


def source_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every expected raw file with its presence, size, row count and header drift."""
    return file_checks.check_source_presence(_read_archived_files(spark, data_dir))


def validate_bar_files(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Validate each archived file for preprocessing; if ``strict``, raise on any rejection."""
    return _validate_files(_read_archived_files(spark, data_dir), strict)


def bad_cell_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells that permissive parsing converts to null, per file and column."""
    return file_checks.count_invalid_cells(_read_archived_files(spark, data_dir))


@scratch_scope()
def raw_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the full quality profile of every expected raw file and write it as CSV."""
    raw = _parse_and_materialize(_read_archived_files(spark, data_dir))
    summary = summaries.raw_summary(
        raw, profile.time_steps(raw.rows), profile.compute_value_counts(raw.rows)
    )
    out_dir = resolve_output_folder(spark, out_dir, "summary")
    return outputs.write_table(summary, f"{out_dir}/raw_summary", "csv")


def _read_archived_files(spark: SparkSession, data_dir: str) -> BarFiles:
    return BarFiles.from_text(
        TextFiles.from_lines(Tables(spark, data_dir).bar_file_lines())
    )


def _read_processed_files(spark: SparkSession, folder: str, quoted: bool) -> BarFiles:
    return BarFiles.from_folder(spark, folder, PROCESSED_FILES, quoted=quoted)


def _restore_archive(archive: DataFrame, out_dir: str) -> TextFiles:
    outputs.write_lines(archive, f"{out_dir}/restored")
    return read_folder(archive.sparkSession, f"{out_dir}/restored", RAW_FILES.pattern)


def _parse_and_materialize(files: BarFiles) -> Source:
    raw = Source.raw_files(files)
    return replace(raw, rows=materialize(raw.rows))


def _validate_files(files: BarFiles, strict: bool) -> DataFrame:
    validation = file_checks.validate(files)
    if strict:
        validation = materialize(validation)
        file_checks.raise_if_rejected(validation)
    return validation


def _preprocess(files: BarFiles, processed_dir: str, strict: bool = False) -> DataFrame:
    rejected = materialize(file_checks.filter_rejected(_validate_files(files, strict)))
    accepted = replace(
        files, manifest=files.manifest.join(rejected, "file_name", "left_anti")
    )
    bars = preprocess(accepted.raw_rows())
    written = outputs.write_series_csv(
        bars, processed_dir, PROCESSED_FILES, PROCESSED_FIELDS
    )
    outputs.write_csv_report(rejected, f"{processed_dir}/_rejected")
    return written


def _run_audit(
    raw: BarFiles, processed_dir: str, report_dir: str
) -> dict[str, DataFrame]:
    spark = raw.lines.sparkSession
    raw_source, processed_source = run_concurrently(
        spark,
        lambda: _parse_and_materialize(raw),
        lambda: Source.processed_files(
            _read_processed_files(spark, processed_dir, raw.quoted)
        ),
    )
    return write_report(raw_source, processed_source, report_dir, "csv")
