"""Reader for bar CSV files whose headers differ from file to file.

Spark's CSV reader applies one schema to all files by position, so it would silently swap reordered
columns. This module splits each line on commas and resolves columns against that file's header, in
a single scan regardless of the number of layouts. Quotes are treated as literal characters unless
``quoted`` is set. Multiline values are not supported in either mode.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    expr,
    length,
    lit,
    regexp_extract_all,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import NumericType, StructType

from barflow.functions.numbers import numeric_string_or_null, to_double, to_long
from barflow.operators.joins import lookup_join
from barflow.schemas import (
    DOUBLE,
    PROCESSED_BARS,
    PROCESSED_FIELDS,
    RAW_COLUMNS,
    RAW_FIELDS,
    SERIES,
)
from barflow.sources.file_names import RAW_FILES, FileNaming
from barflow.sources.storage import materialize
from barflow.sources.text_folder import TextFiles, read_folder


def split_cells(line_col: str, quoted: bool) -> Column:
    """Split a CSV line into cells. If ``quoted``, quoted cells may contain commas and doubled quotes."""
    if not quoted:
        return split(line_col, ",")
    quoted_pattern = '"(?:[^"]++|"")*+"'
    cells = regexp_extract_all(
        concat(line_col, lit(",")), lit(f"({quoted_pattern}|[^,]*),"), 1
    )

    def unquote(cell: Column) -> Column:
        unescaped = F.replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
        return when(cell.rlike(rf"\A{quoted_pattern}\z"), unescaped).otherwise(cell)

    return transform(cells, unquote)


def build_file_manifest(
    files: TextFiles, naming: FileNaming, quoted: bool
) -> DataFrame:
    """Return one row per file with its series, ``header`` names, size and number of data ``rows``.

    The series columns are null if the file name does not match ``naming``.
    """
    return files.listing.withColumns(
        {
            **naming.series(),
            "rows": expr("filled_lines - if(header = '', 0, 1)"),
            "header": split_cells("header", quoted),
        }
    ).drop("filled_lines")


def missing_columns(required_cols: Sequence[str]) -> Column:
    """Return the required columns missing from ``header``, in order and joined by ``;``."""
    return array_join(array_except(lit(list(required_cols)), "header"), ";")


def extra_columns(required_cols: Sequence[str]) -> Column:
    """Return the ``header`` columns that are not required, in header order and joined by ``;``."""
    return array_join(F.filter("header", lambda name: ~name.isin(*required_cols)), ";")


def clock_column() -> Column:
    """Return a processed file's market timestamp column name; legacy files only have ``datetime``."""
    return expr(
        "if(array_contains(header, 'datetime_market'), 'datetime_market', 'datetime')"
    )


@dataclass(frozen=True)
class BarFiles:
    """The lines of a set of files together with their manifest from ``build_file_manifest``."""

    lines: DataFrame
    manifest: DataFrame
    quoted: bool = False

    @classmethod
    def from_text(
        cls, files: TextFiles, naming: FileNaming = RAW_FILES, *, quoted: bool = False
    ) -> "BarFiles":
        """Create an instance from text files, treating those that match ``naming`` as bar files."""
        return cls(
            files.lines, materialize(build_file_manifest(files, naming, quoted)), quoted
        )

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        naming: FileNaming = RAW_FILES,
        *,
        quoted: bool = False,
    ) -> "BarFiles":
        """Read the files under ``folder``, which does not have to exist."""
        return cls.from_text(
            read_folder(spark, folder, naming.pattern), naming, quoted=quoted
        )

    def bar_manifest(self) -> DataFrame:
        """Return the manifest rows for files that match the bar file naming convention."""
        return self.manifest.filter("symbol IS NOT NULL")

    def cells(self, columns: Sequence[str]) -> DataFrame:
        """Return one row per data line of each bar file, with the requested columns as strings.

        Each name resolves to its first exact match in the header. Missing columns and cells are null.
        """
        col_names = lit(list(columns))
        col_indices = transform(
            col_names, lambda name: array_position("header", name).cast("int") - 1
        )
        layouts_df = self.bar_manifest().select(
            "file_name", *SERIES, "header_line", col_indices.alias("places")
        )
        return (
            lookup_join(self.lines.filter("line != ''"), layouts_df, ["file_name"])
            .filter("line_no > header_line")
            .withColumn("cells", split_cells("line", self.quoted))
            .selectExpr(
                "file_name",
                *SERIES,
                "line_no",
                *[
                    f"get(cells, places[{index}]) AS `{name}`"
                    for index, name in enumerate(columns)
                ],
            )
        )

    def bars(self) -> DataFrame:
        """Parse raw files permissively into typed rows; non-numeric values become null."""
        return _cast_cells(self.cells(RAW_COLUMNS), RAW_FIELDS).drop("file_name")

    def processed_bars(self) -> DataFrame:
        """Parse processed files permissively into typed rows, applying ``with_market_clock``."""
        file_schema = StructType(
            [field for field in PROCESSED_FIELDS if field.name not in SERIES]
        )
        cells_df = self.with_market_clock().cells(file_schema.names)
        coalesced_df = cells_df.withColumn(
            "datetime", coalesce("datetime", "datetime_market")
        )
        return _cast_cells(coalesced_df, file_schema).select(*PROCESSED_BARS.names)

    def with_market_clock(self) -> "BarFiles":
        """Return a copy with ``datetime`` renamed to ``datetime_market`` in legacy headers."""
        renamed_header = transform(
            "header",
            lambda name: when(name == clock_column(), "datetime_market").otherwise(
                name
            ),
        )
        return replace(
            self, manifest=self.manifest.withColumn("header", renamed_header)
        )

    def raw_rows(self) -> DataFrame:
        """Return ``bars`` in the raw table schema, using the line number as ``ingest_seq``."""
        return self.bars().withColumnRenamed("line_no", "ingest_seq")


def _cast_cells(cells_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string cells to the types in ``schema``.

    Validating and casting in separate steps keeps the generated code small enough to compile.
    """
    validation_exprs, cast_exprs = {}, {}
    for field in schema:
        value = col(field.name)
        if isinstance(field.dataType, NumericType):
            validation_exprs[field.name] = numeric_string_or_null(value)
            value = to_double(value) if field.dataType == DOUBLE else to_long(value)
        cast_exprs[field.name] = value.try_cast(field.dataType)
    return cells_df.withColumns(validation_exprs).withColumns(cast_exprs)
