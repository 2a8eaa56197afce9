"""Read a folder of text files as a table of ``file_name``, ``line_no`` and ``line``.

Each file is either a plain file directly in the folder or a Spark-written ``file_name=<name>``
partition, which takes precedence. Part files are read in name order. Spark repeats the header in
every CSV part file, so only the first is kept. Large files are read in place by parallel tasks.
"""

import re
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    replace,
    row_number,
    substring_index,
    url_decode,
    when,
)

from barflow.operators.joins import lookup_join
from barflow.operators.timeline import Timeline, cumulative_frame
from barflow.schemas import BAR_FILE_LINES
from barflow.sources import storage

VISIBLE_FILE_PATTERN = r"\A[^_.]"
PARTS_PREFIX = "file_name="

_SPLIT_KEY = ("path", "split_start")


@dataclass(frozen=True)
class TextFiles:
    """The ``lines`` of a set of text files, and a ``listing`` with one row per file.

    The listing contains the ``header``, its line number (``header_line``), ``file_size_bytes`` and
    the non-empty line count (``filled_lines``). An empty file has an empty header.
    """

    lines: DataFrame
    listing: DataFrame

    @classmethod
    def from_lines(cls, lines: DataFrame) -> "TextFiles":
        """Build from a DataFrame of lines, using each file's lowest-numbered line as its header."""
        file_stats = lines.groupBy("file_name").agg(
            F.min("line_no").alias("line_no"), *_file_measures()
        )
        headers = lookup_join(
            lines, storage.materialize(file_stats), ["file_name", "line_no"]
        )
        return cls(
            lines,
            headers.withColumnsRenamed({"line_no": "header_line", "line": "header"}),
        )

    def numbered_like(self, archive: DataFrame) -> "TextFiles":
        """Apply the archive's line numbers to restored files where they are not just 1, 2, 3..."""
        numbering_checks = archive.groupBy("file_name").agg(
            expr("min(line_no) = 1 AND max(line_no) = count(*) AS regular")
        )
        irregular_files = numbering_checks.filter("NOT regular")
        if irregular_files.isEmpty():
            return self
        line_numbers = lookup_join(
            archive.drop("line"), irregular_files, ["file_name"], "left_semi"
        )
        positions = Timeline(["file_name"], ["line_no"]).numbered(line_numbers)
        return self.from_lines(
            self.lines.withColumnRenamed("line_no", "position")
            .join(positions, ["file_name", "position"], "left")
            .selectExpr("file_name", "coalesce(line_no, position) AS line_no", "line")
        )


def read_folder(
    spark: SparkSession, folder: str, name_pattern: str = VISIBLE_FILE_PATTERN
) -> TextFiles:
    """Read the files whose names match ``name_pattern``, numbering their lines from 1.

    Other files and subfolders are listed as empty and never opened. A missing folder has no files.
    """
    plain_names, multipart_names = list_file_names(spark, folder)
    names = {
        name
        for name in plain_names | multipart_names
        if re.match(name_pattern, name) or re.match(VISIBLE_FILE_PATTERN, name)
    }
    if not names:
        return TextFiles.from_lines(storage.empty_table(spark, BAR_FILE_LINES))
    # Spark ignores files whose names start with "_" or ".", so read those from scratch copies.
    hidden_names = [
        name
        for name in names - multipart_names
        if not re.match(VISIBLE_FILE_PATTERN, name)
    ]
    files_to_copy = {
        f"{PARTS_PREFIX}{quote(name)}/part": f"{folder}/{name}" for name in hidden_names
    }
    folders = (
        [folder, storage.copy_to_scratch(spark, files_to_copy)]
        if files_to_copy
        else [folder]
    )

    raw_lines = _scan(spark, folders, name_pattern)
    split_offsets = storage.materialize(_compute_split_offsets(raw_lines))
    lines = (
        lookup_join(raw_lines, split_offsets, _SPLIT_KEY)
        .filter("row_id >= first_id")
        .selectExpr("file_name", "row_id + shift AS line_no", "line")
    )
    file_stats = lines.groupBy("file_name").agg(
        expr("collect_list(if(line_no = 1, line, NULL))[0] AS header"),
        *_file_measures(),
    )
    listing = storage.create_file_name_table(spark, names).join(
        file_stats, "file_name", "left"
    )
    return TextFiles(
        lines, listing.fillna("").fillna(0).withColumn("header_line", lit(1))
    )


def list_file_names(spark: SparkSession, folder: str) -> tuple[set[str], set[str]]:
    """Return the names of a folder's plain entries and of its files stored as partitions."""
    entries = set(storage.list_child_names(spark, folder))
    partition_dirs = {entry for entry in entries if entry.startswith(PARTS_PREFIX)}
    return entries - partition_dirs, {
        unquote(entry.removeprefix(PARTS_PREFIX)) for entry in partition_dirs
    }


def _file_measures() -> list[Column]:
    return [
        F.sum(octet_length("line") + 1).alias("file_size_bytes"),
        count_if(col("line") != "").alias("filled_lines"),
    ]


def _scan(spark: SparkSession, folders: list[str], name_pattern: str) -> DataFrame:
    """Read matching files' lines, each with its input split and a per-split consecutive ``row_id``."""
    path = col("_metadata.file_path")
    roots_pattern = "|".join(
        re.escape(storage.get_absolute_path(spark, folder).rstrip("/"))
        for folder in folders
    )
    is_in_folder = _unescape(path).rlike(
        rf"(?:{roots_pattern})/(?:{PARTS_PREFIX}[^/]+/)?[^/]+\z"
    )
    reader = spark.read.format("text").options(recursiveFileLookup=True, lineSep="\n")
    # Spark pushes path filters down to the file listing, so excluded files are never opened.
    filtered_df = storage.load(spark, reader, *folders).filter(
        is_in_folder & _file_name(path).rlike(name_pattern)
    )
    lines = filtered_df.select(
        path.alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("row_id"),
        expr(r"trim(TRAILING '\r' FROM value) AS line"),
    )
    # Row IDs depend on how splits are assigned to tasks. Plan the scan once to keep them stable.
    return DataFrame(
        spark._jsparkSession.createDataFrame(lines._jdf.rdd(), lines._jdf.schema()),
        spark,
    )


def _compute_split_offsets(raw_lines: DataFrame) -> DataFrame:
    """Return each active split's file name, first row to keep and row-ID-to-line-number offset."""
    path = col("path")
    file_window = Window.partitionBy("file_name")
    ordered_window = file_window.orderBy(*_SPLIT_KEY)
    has_duplicate_header = (
        path.endswith(".csv")
        & (col("split_start") == 0)
        & (row_number().over(ordered_window) > 1)
    )
    line_offset = F.sum(expr("last_id - first_id + 1")).over(
        cumulative_frame(ordered_window)
    ) - col("last_id")
    return (
        raw_lines.groupBy(*_SPLIT_KEY)
        .agg(F.min("row_id").alias("first_id"), F.max("row_id").alias("last_id"))
        .withColumn("file_name", _file_name(path))
        .withColumn(
            "superseded", bool_or(_is_part(path)).over(file_window) & ~_is_part(path)
        )
        .filter("NOT superseded")
        .withColumn("first_id", col("first_id") + has_duplicate_header.cast("long"))
        .select(*_SPLIT_KEY, "file_name", "first_id", line_offset.alias("shift"))
    )


def _is_part(path: Column) -> Column:
    return path.rlike(rf"/{PARTS_PREFIX}[^/]+/[^/]+\z")


def _file_name(path: Column) -> Column:
    partition_value = regexp_extract(
        _unescape(path), rf"/{PARTS_PREFIX}([^/]+)/[^/]+\z", 1
    )
    return _unescape(
        when(_is_part(path), partition_value).otherwise(substring_index(path, "/", -1))
    )


def _unescape(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
