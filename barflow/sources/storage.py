"""Hadoop file system helpers and shared storage for intermediate tables."""

import logging
import tempfile
import threading
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import explode, lit, split
from pyspark.sql.types import StructType

from barflow.functions.columns import explode_records
from barflow.session import is_local

log = logging.getLogger(__name__)

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_LISTING_TASKS = 16
_listing_lock = threading.Lock()
_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().getPath()


def get_qualified_path(spark: SparkSession, path: str) -> str:
    """Return the path with scheme and host, so it is unambiguous across machines and libraries."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to avoid one Py4J call per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return [path.rpartition("/")[2] for path in listing.split("\0") if path]


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a small file."""
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(content)


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty marker file to record that a step has completed."""
    write_bytes(spark, path, b"")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session, whose executors share one disk, may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="barflow-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path in the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/barflow/{purpose}-{uuid.uuid4().hex}"
    )


def resolve_output_folder(
    spark: SparkSession, out_dir: str | None, purpose: str
) -> str:
    """Return a job's output folder: ``out_dir`` if given, otherwise a new shared path."""
    folder = str(out_dir).rstrip("/") if out_dir else new_shared_path(spark, purpose)
    log.info("%s output goes to %s", purpose, folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete a block's or function's ``materialize`` tables on exit. Save results before then."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def materialize(rows: DataFrame, *folders: str) -> DataFrame:
    """Compute ``rows`` once into a scratch table in shared storage that survives executor loss.

    The table is written to a unique path and partitioned by the columns in ``folders`` to allow
    partition pruning. It is deleted when the enclosing ``scratch_scope`` exits or, if there is
    none, when the application ends.
    """
    spark = rows.sparkSession
    path = new_shared_path(spark, "scratch")
    rows.write.partitionBy(*folders).parquet(path)
    _register_cleanup(spark, path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def copy_to_scratch(spark: SparkSession, sources: Mapping[str, str]) -> str:
    """Copy ``{relative path: source}`` files to a new folder, cleaned up as in ``materialize``."""
    folder = new_shared_path(spark, "scratch")
    copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
    hadoop_conf = spark._jsc.hadoopConfiguration()
    for name, source in sources.items():
        copy(
            *_resolve(spark, source),
            *_resolve(spark, f"{folder}/{name}"),
            False,
            hadoop_conf,
        )
    _register_cleanup(spark, folder)
    return folder


def _register_cleanup(spark: SparkSession, own_folder: str) -> None:
    file_system, hadoop_path = _resolve(spark, own_folder)
    if (scope := _scratch_scope.get()) is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        scope.callback(file_system.delete, hadoop_path, True)


def load(spark: SparkSession, reader: DataFrameReader, *paths: str) -> DataFrame:
    """Load heavily partitioned paths, limiting partition discovery to about one task per core.

    By default, Spark launches one task per subfolder, which takes longer than the listing itself.
    """
    with _listing_lock:
        original_parallelism = spark.conf.get(_LISTING_TASKS)
        max_tasks = max(spark.sparkContext.defaultParallelism, _MIN_LISTING_TASKS)
        spark.conf.set(_LISTING_TASKS, min(int(original_parallelism), max_tasks))
        try:
            return reader.load([str(path) for path in paths])
        finally:
            spark.conf.set(_LISTING_TASKS, original_parallelism)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).limit(0)


def create_file_name_table(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """Create a DataFrame with a ``file_name`` column from any number of names."""
    file_name_column = explode(split(lit("/".join(names)), "/")).alias("file_name")
    return (
        spark.range(1, numPartitions=1)
        .select(file_name_column)
        .filter("file_name != ''")
    )


def create_literal_table(
    spark: SparkSession, records: Iterable[Mapping[str, object]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from literals in the JVM, to avoid starting a Python worker."""
    typed_records = [
        {field.name: lit(record[field.name]).cast(field.dataType) for field in schema}
        for record in records
    ]
    if not typed_records:
        return empty_table(spark, schema)
    return spark.range(1, numPartitions=1).select(explode_records(typed_records))
