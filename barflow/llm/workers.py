"""Helpers for running Python on the executors over size-limited Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.types import StructType

import barflow
from barflow.llm import buffers
from barflow.llm.expressions import text_or_empty
from barflow.sources import storage

BATCH_BYTES = 2 << 20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors via a zip archive in shared storage."""
    package_dir = Path(barflow.__file__).parent
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{storage.new_shared_path(spark, 'package')}.zip"
    storage.write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def sanitize_text(column: str = "text") -> Column:
    """Make text safe for Python: replace null with an empty string, invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(text_or_empty(column))


def limit_batch_bytes(
    batches: Iterable[pa.RecordBatch], limit: int = BATCH_BYTES
) -> Batches:
    """Split batches at row boundaries so each one's last column holds about ``limit`` bytes."""
    for batch in batches:
        sizes = pc.binary_length(batch.columns[-1]).fill_null(0).to_numpy()
        slice_ids = (np.cumsum(sizes) - sizes) // limit
        for start, end in pairwise(buffers.run_offsets(slice_ids)):
            yield batch.slice(start, end - start)


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, Batches]]:
    """Lazily group sorted batches by key, without loading a whole group into memory."""

    def iter_runs() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
            for start, end in pairwise(buffers.run_offsets(*columns)):
                yield tuple(column[start] for column in columns), batch.slice(
                    start, end - start
                )

    for key, group in groupby(iter_runs(), itemgetter(0)):
        yield key, map(itemgetter(1), group)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that needs this package on the executors.

    Sets the session's Arrow batch size to ``BATCH_BYTES`` unless it is already configured. With
    Spark's default, the JVM and Python copies of a batch use about 200 MB per core.
    """
    spark = df.sparkSession
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, BATCH_BYTES)

    def process_partition(batches: Batches) -> Batches:
        # Share one allocator with NumPy so that each can reuse memory the other has freed.
        pa.set_memory_pool(pa.system_memory_pool())
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_column(
    df: DataFrame,
    source: Column,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    schema: str,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Return ``keep_cols`` plus the columns that ``func`` derives from a text or binary column.

    Produces one output row per input row, without a shuffle. A derived column replaces a
    passthrough column of the same name.
    """
    derived_schema = StructType.fromDDL(schema)
    passthrough_cols = [
        name for name in keep_cols if name.lower() not in derived_schema.names
    ]
    output_cols = [*passthrough_cols, *derived_schema.names]

    def process_partition(batches: Batches) -> Batches:
        for batch in limit_batch_bytes(batches):
            *passthrough_arrays, values = batch.columns
            yield pa.record_batch(
                [*passthrough_arrays, *func(values)], names=output_cols
            )

    projected = df.select(*passthrough_cols, source.alias("_source"))
    return map_batches(
        projected,
        process_partition,
        StructType([*projected.schema.fields[:-1], *derived_schema.fields]),
    )
