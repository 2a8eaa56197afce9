"""Output table I/O. The ``write_*`` functions return the table read back, to truncate lineage."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, lit
from pyspark.sql.types import StructType

from barflow.market import TIMEFRAMES
from barflow.schemas import SERIES, STRING, build_schema
from barflow.session import get_shuffle_partitions
from barflow.sources import storage, text_folder
from barflow.sources.file_names import FileNaming

_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# On local disk, Hadoop writes a hidden checksum per file and then rejects manually edited files.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": _CSV_DIALECT | _NO_CHECKSUM_OPTIONS,
    "text": _NO_CHECKSUM_OPTIONS,
}
# With a null marker that never occurs, an empty cell reads as null and a quoted one as "".
_READ_OPTIONS = {"parquet": {}, "csv": {**_CSV_DIALECT, "nullValue": "\0"}}
_FILE_PARTITION_COLUMNS = ("file_name",)


def read_table(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a table, or return an empty DataFrame with ``schema`` if the path does not exist."""
    if not storage.exists(spark, path):
        return storage.empty_table(spark, schema)
    reader = (
        spark.read.format(file_format)
        .schema(schema)
        .options(**_READ_OPTIONS[file_format])
    )
    return storage.load(spark, reader, path).select(*schema.names)


def write_table(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    *,
    folders: Sequence[str] = (),
) -> DataFrame:
    """Overwrite a table, partitioned by the columns in ``folders``."""
    _save(rows, path, file_format, folders)
    return read_table(rows.sparkSession, path, rows.schema, file_format)


def write_csv_report(rows: DataFrame, path: str) -> None:
    """Overwrite a human-readable CSV report with a header row, without reading it back."""
    _save(rows, path, "csv")


def write_lines(lines: DataFrame, folder: str) -> None:
    """Overwrite a folder with text files built from ``file_name``, ``line_no`` and ``line``."""
    sorted_lines = sorted_for_writing(lines, "file_name", "line_no")
    _save(
        sorted_lines.select("file_name", "line"),
        folder,
        "text",
        _FILE_PARTITION_COLUMNS,
    )


def read_series(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by ``write_series``."""
    # Partition paths do not distinguish empty strings from null, and symbols are never null.
    return read_table(spark, path, schema).fillna({"symbol": ""})


def write_series(
    rows: DataFrame,
    path: str,
    *,
    order: Sequence[str] = ("time",),
    in_ranges: bool = False,
) -> DataFrame:
    """Overwrite a Parquet table, partitioned by symbol and timeframe and sorted by ``order``.

    Set ``in_ranges`` if ``rows`` is already range-partitioned in that order.
    """
    sort_fn = _sort_within_partitions if in_ranges else sorted_for_writing
    _save(sort_fn(rows, *SERIES, *order), path, "parquet", SERIES)
    return read_series(rows.sparkSession, path, rows.schema)


def write_series_csv(
    rows: DataFrame,
    folder: str,
    naming: FileNaming,
    fields: StructType,
    *,
    order: Sequence[str] = ("time",),
    keep_others: bool = False,
) -> DataFrame:
    """Write each series as CSV with a header and exactly ``fields``, sorted by ``order``.

    Each series is a ``file_name=<name>`` partition of part files, so long series are written in
    parallel. An existing series with no rows in the input is truncated to its header, unless
    ``keep_others`` is set. Nothing else in the folder is modified or read.
    """
    spark = rows.sparkSession
    output_df = rows.select(naming.file_name().alias("file_name"), *fields.names)
    if not keep_others and (
        existing_files := _list_series_files(spark, folder, naming)
    ):
        stale_files = storage.create_file_name_table(spark, existing_files).subtract(
            output_df.select("file_name").distinct()
        )
        headers = stale_files.withColumn("line", lit(",".join(fields.names)))
        _save(headers, folder, "text", _FILE_PARTITION_COLUMNS, keep_others=True)
    _save(
        sorted_for_writing(output_df, "file_name", *order),
        folder,
        "csv",
        _FILE_PARTITION_COLUMNS,
        keep_others=True,
    )

    schema = build_schema(fields, file_name=STRING)
    if _list_series_files(spark, folder, naming):
        reader = spark.read.format("csv").schema(schema).options(**_READ_OPTIONS["csv"])
        partition_glob = f"{folder}/{text_folder.PARTS_PREFIX}*_{{{','.join(TIMEFRAMES)}}}{naming.suffix}"
        written_df = storage.load(
            spark, reader.option("basePath", str(folder)), partition_glob
        )
    else:
        written_df = storage.empty_table(spark, schema)
    series_columns = {
        name: expr for name, expr in naming.series().items() if name not in fields.names
    }
    return written_df.withColumns(series_columns).select(*series_columns, *fields.names)


def sorted_for_writing(rows: DataFrame, *order: str) -> DataFrame:
    """Range-partition evenly and sort, nulls last, so that part files are globally ordered.

    The partition count is fixed because write cost depends on file count as much as on data size,
    and adaptive coalescing only considers size.
    """
    sort_exprs = [asc_nulls_last(name) for name in order]
    return _sort_within_partitions(
        rows.repartitionByRange(get_shuffle_partitions(rows.sparkSession), *sort_exprs),
        *order,
    )


def _sort_within_partitions(rows: DataFrame, *order: str) -> DataFrame:
    return rows.sortWithinPartitions(*order[:-1], asc_nulls_last(order[-1]))


def _list_series_files(
    spark: SparkSession, folder: str, naming: FileNaming
) -> list[str]:
    _, multipart_names = text_folder.list_file_names(spark, folder)
    return [name for name in multipart_names if re.match(naming.pattern, name)]


def _save(
    rows: DataFrame,
    path: str,
    file_format: str,
    folders: Sequence[str] = (),
    keep_others: bool = False,
) -> None:
    # Dynamic overwrite moves partitions one at a time, which is unnecessary on the first write.
    dynamic_overwrite = keep_others and storage.exists(rows.sparkSession, path)
    (
        rows.write.format(file_format)
        .mode("overwrite")
        .options(**_WRITE_OPTIONS[file_format])
        .option("partitionOverwriteMode", "dynamic" if dynamic_overwrite else "static")
        .partitionBy(*folders)
        .save(str(path))
    )
