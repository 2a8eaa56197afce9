"""Token ids stored as Arrow IPC files of fixed-length sequences that a trainer can memory-map.

Documents are concatenated in ascending ``doc_id`` order across shards, which the executors write in
parallel. A shard is an Arrow stream with a footer, so it supports random access to batches. Each
row is one sequence:

- ``input_ids``: a fixed-size list of 16-bit ids, or 32-bit ones for a larger vocabulary
- ``attention_mask``: a fixed-size list, false on the padding at the end of a shard
- ``document_end``: a fixed-size list, true on the last id of each document
- ``doc_ids``: the documents that end in this sequence

The Parquet table ``manifest`` lists the shards. It is written last and serves as a success marker.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import chain
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from barflow.llm import buffers
from barflow.llm.vocabulary import ID_TYPE, broadcast_model
from barflow.llm.word_tokenizer import WordTokenizer
from barflow.llm.workers import Batches, limit_batch_bytes, map_batches, sanitize_text
from barflow.session import get_shuffle_partitions
from barflow.sources import storage

SEQUENCES_PER_BATCH = 512
PAD_ID = 0
_SHARD_SUMMARY_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, "
    "n_documents long, n_tokens long, n_sequences long"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each and write them to a new or empty ``folder``.

    The folder must be accessible to PyArrow on every executor. One shard is written per shuffle
    partition. Returns the manifest, with each shard's ``file``, document id range, counts, and
    ``start``, the total number of tokens in the preceding shards.

    A null or empty text produces only the end id, and a long text spans multiple sequences. Every
    row is written: null ids sort first, and duplicate ids are ordered by text. Other columns are
    ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    if storage.list_child_names(spark, folder):
        raise ValueError(f"{folder} is not empty")
    folder = storage.get_qualified_path(spark, folder)
    get_tokenizer = broadcast_model(spark, WordTokenizer, tokenizer_path)

    def write_partition(batches: Batches) -> Batches:
        slices = limit_batch_bytes(batches)
        if (first := next(slices, None)) is not None:
            yield _write_shard(
                chain([first], slices), folder, get_tokenizer(), end_id, sequence_length
            )

    partitioned = docs.select(col("doc_id").cast("long"), "text").repartitionByRange(
        "doc_id"
    )
    ordered = partitioned.withColumn("text", sanitize_text()).sortWithinPartitions(
        "doc_id", "text"
    )
    preceding_shards = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    start = coalesce(F.sum("n_tokens").over(preceding_shards), lit(0))
    shards = map_batches(ordered, write_partition, _SHARD_SUMMARY_SCHEMA)
    shards.withColumn("start", start).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per stored document: ``doc_id``, token offset ``start`` and packed ``ids``."""
    folder = storage.get_qualified_path(spark, folder)

    def read_shards(batches: Batches) -> Batches:
        for batch in batches:
            for entry in batch.to_pylist():
                with Shard(f"{folder}/{entry['file']}") as shard:
                    yield from shard.documents(entry["start"])

    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    repartitioned = manifest.repartition(get_shuffle_partitions(spark))
    return map_batches(
        repartitioned, read_shards, "doc_id long, start long, ids binary"
    )


class Shard:
    """Random-access reader for the sequences of one shard. Local files are memory-mapped."""

    def __init__(self, path: str):
        file_system, fs_path = _resolve_filesystem(path)
        self._source = file_system.open_input_file(fs_path)
        self._reader = pa.ipc.open_file(self._source)
        self._per_batch = int(self._reader.schema.metadata[b"sequences_per_batch"])
        last_index = self._reader.num_record_batches - 1
        self._size = last_index * self._per_batch + len(
            self._reader.get_batch(last_index)
        )

    def __enter__(self) -> "Shard":
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._source.close()

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, index: int) -> dict[str, pa.Array]:
        """Return the token ids, masks and document ids of one sequence as views of the file."""
        if not 0 <= index < self._size:
            raise IndexError(index)
        batch_index, row_index = divmod(index, self._per_batch)
        batch = self._reader.get_batch(batch_index)
        return {name: batch[name][row_index].values for name in batch.column_names}

    def documents(self, start: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield batches of ``doc_id``, ``start`` and packed ``ids``, with offsets from ``start``."""
        pending: list[np.ndarray] = []
        for batch_index in range(self._reader.num_record_batches):
            batch = self._reader.get_batch(batch_index)
            n_tokens = batch["attention_mask"].flatten().true_count
            is_end = batch["document_end"].flatten().to_numpy(zero_copy_only=False)
            ends = np.flatnonzero(is_end) + 1 + sum(map(len, pending))
            pending.append(batch["input_ids"].flatten().to_numpy()[:n_tokens])
            if len(ends):
                ids = np.concatenate(pending, dtype=ID_TYPE)
                offsets = np.append(0, ends)
                columns = [
                    batch["doc_ids"].flatten(),
                    start + offsets[:-1],
                    buffers.split(ids, offsets),
                ]
                yield pa.record_batch(columns, names=["doc_id", "start", "ids"])
                start = start + ends[-1]
                pending = [ids[ends[-1] :]]


class _SequenceWriter:
    """Packs a stream of documents into batches of fixed-length sequences."""

    def __init__(
        self, sink: pa.NativeFile, id_type: type[np.unsignedinteger], length: int
    ):
        columns = {
            "input_ids": pa.list_(pa.from_numpy_dtype(id_type), length),
            "attention_mask": pa.list_(pa.bool_(), length),
            "document_end": pa.list_(pa.bool_(), length),
            "doc_ids": pa.list_(pa.int64()),
        }
        self._schema = pa.schema(
            columns, {"sequences_per_batch": str(SEQUENCES_PER_BATCH)}
        )
        self._writer = pa.ipc.new_file(sink, self._schema)
        self._length = length
        self._ids = np.empty(0, id_type)
        self._ends = np.empty(0, np.int64)
        self._doc_ids = pa.array([], pa.int64())

    def append(self, doc_ids: pa.Array, ids: np.ndarray, ends: np.ndarray) -> None:
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._ends = np.append(self._ends, ends + len(self._ids))
        self._ids = np.append(self._ids, ids.astype(self._ids.dtype))
        while len(self._ids) >= SEQUENCES_PER_BATCH * self._length:
            self._write(SEQUENCES_PER_BATCH * self._length)

    def close(self) -> None:
        if len(self._ids):
            self._write(len(self._ids))
        self._writer.close()

    def _write(self, n_tokens: int) -> None:
        ids = np.pad(
            self._ids[:n_tokens], (0, -n_tokens % self._length), constant_values=PAD_ID
        )
        doc_offsets = np.searchsorted(
            self._ends, np.arange(0, len(ids) + 1, self._length), "right"
        )
        attention_mask, is_end = np.zeros((2, len(ids)), bool)
        attention_mask[:n_tokens] = True
        is_end[self._ends[: doc_offsets[-1]] - 1] = True
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(values), self._length)
            for values in (ids, attention_mask, is_end)
        ]
        doc_ids = pa.ListArray.from_arrays(
            doc_offsets, self._doc_ids[: doc_offsets[-1]]
        )
        self._writer.write_batch(
            pa.record_batch([*columns, doc_ids], schema=self._schema)
        )
        self._ids, self._doc_ids = (
            self._ids[n_tokens:],
            self._doc_ids[doc_offsets[-1] :],
        )
        self._ends = self._ends[doc_offsets[-1] :] - n_tokens


def _write_shard(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    tokenizer: WordTokenizer,
    end_id: int,
    sequence_length: int,
) -> pa.RecordBatch:
    """Write one task's documents to a hidden temporary file and rename it once complete."""
    task_context = TaskContext.get()
    file_system, output_dir = _resolve_filesystem(folder)
    file_name = f"shard-{task_context.partitionId():07d}.arrow"
    temp_path = f"{output_dir}/.{file_name}.{task_context.taskAttemptId()}"
    id_type = np.uint16 if max(tokenizer.size - 1, end_id) < 1 << 16 else np.uint32
    id_range, n_documents, n_tokens = [], 0, 0
    file_system.create_dir(output_dir)
    with file_system.open_output_stream(temp_path, compression=None) as sink:
        writer = _SequenceWriter(sink, id_type, sequence_length)
        for batch in batches:
            doc_ids = batch["doc_id"]
            data, offsets = buffers.flatten(tokenizer.encode(batch["text"]))
            ends = offsets[1:] // ID_TYPE.itemsize
            ids = np.insert(data.view(ID_TYPE), ends, end_id)
            writer.append(doc_ids, ids, ends + np.arange(1, len(ends) + 1))
            id_range = [*(id_range[:1] or [doc_ids[0].as_py()]), doc_ids[-1].as_py()]
            n_documents, n_tokens = n_documents + len(doc_ids), n_tokens + len(ids)
        writer.close()
    file_system.move(temp_path, f"{output_dir}/{file_name}")
    stats = [*id_range, n_documents, n_tokens, -(-n_tokens // sequence_length)]
    columns = [
        pa.array([file_name]),
        *(pa.array([value], pa.int64()) for value in stats),
    ]
    return pa.record_batch(
        columns, names=[field.split()[0] for field in _SHARD_SUMMARY_SCHEMA.split(",")]
    )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if urlparse(path).scheme in ("", "file"):
        return fs.LocalFileSystem(use_mmap=True), path.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))
