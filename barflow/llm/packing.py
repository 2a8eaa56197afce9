"""Harmonic bin packing of tokenized documents into training sequences.

A piece of ``n`` tokens has size class ``k = capacity // n``: it takes more than ``1 / (k + 1)`` and
at most ``1 / k`` of a sequence. Any ``k`` pieces of class ``k`` therefore fit together, so a worker
keeps one open bin per class and closes it at ``k`` pieces. Workers need no coordination, no tokens
are shuffled, and memory is bounded by one sequence per class.

With plain harmonic packing, about a fifth of all positions are padding. Since documents can be
split, a piece that would leave much of its slot empty is split to fit the next smaller slot exactly.
"""

import struct
from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
)
from pyspark.sql.pandas.types import from_arrow_schema

from barflow.llm.vocabulary import ID_TYPE, broadcast_model
from barflow.llm.word_tokenizer import WordTokenizer
from barflow.llm.workers import Batches, limit_batch_bytes, map_batches, sanitize_text

_SEQUENCES_PER_WORKER = 1 << 32
_PACKED_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "doc_tokens": pa.int64(),
        "start": pa.int64(),
        "ids": pa.binary(),
        "length": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "size_class": pa.int32(),
    }
)


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 2048,
    max_waste: float = 0.02,
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each and assign every token to exactly one sequence.

    Returns one row per piece: ``doc_id``, ``doc_tokens``, its ``start`` in the document, packed
    ``ids``, ``length``, ``sequence_id``, its ``offset`` in the sequence, and the sequence's
    ``size_class``. The class is null for the few sequences that each worker builds from its
    partially filled bins. Sequence ids are unique but not consecutive, and the layout depends on
    how ``docs`` is partitioned.

    A document wastes at most ``max_waste`` times its length in unused slot space. With a value of
    1, only documents longer than a sequence, and those in partially filled bins, are split.

    Null or empty text produces only the EOS token. Rows with a null or duplicate ``doc_id`` are
    still packed. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if capacity < 1 or max_waste < 0:
        raise ValueError("capacity must be positive and max_waste must not be negative")
    tokenizer = broadcast_model(docs.sparkSession, WordTokenizer, tokenizer_path)
    eos_bytes = struct.pack("<I", eos_id)

    def pack_partition(batches: Batches) -> Batches:
        packer = _BinPacker(
            capacity, TaskContext.get().partitionId() * _SEQUENCES_PER_WORKER
        )
        for batch in limit_batch_bytes(batches):
            encoded = tokenizer().encode(batch["text"]).to_pylist()
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
                remainder = _Piece(
                    doc_id, len(ids) // ID_TYPE.itemsize + 1, 0, ids + eos_bytes
                )
                for length in piece_lengths(remainder.doc_tokens, capacity, max_waste):
                    piece, remainder = remainder.divide(length)
                    packer.add(piece)
            yield packer.take_placed()
        packer.close_all()
        yield packer.take_placed()

    input_df = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    # Sort so that a task retried after an executor failure builds the same sequences.
    sorted_df = input_df.sortWithinPartitions("doc_id", "text")
    return map_batches(
        sorted_df, pack_partition, from_arrow_schema(_PACKED_PIECE_SCHEMA)
    )


def piece_lengths(n_tokens: int, capacity: int, max_waste: float) -> Iterator[int]:
    """Yield a document's piece lengths: full sequences first, then pieces within ``max_waste``."""
    n_full, remaining = divmod(n_tokens, capacity)
    yield from [capacity] * n_full
    while remaining:
        size_class = capacity // remaining
        unused = capacity // size_class - remaining
        length = (
            remaining
            if unused <= max_waste * n_tokens
            else capacity // (size_class + 1)
        )
        yield length
        remaining -= length


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: padded ``ids``, ``n_tokens``, ``doc_ids`` and ``lengths``."""
    parts = sort_array(collect_list(F.struct("offset", "doc_id", "length", "ids")))
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = lit(struct.pack("<I", pad_id))
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            rpad(token_ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
            "n_tokens",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


class _Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes | memoryview

    @property
    def length(self) -> int:
        return len(self.ids) // ID_TYPE.itemsize

    def divide(self, length: int) -> tuple["_Piece", "_Piece"]:
        """Split into a copy of the first ``length`` ids and a zero-copy view of the rest."""
        ids = memoryview(self.ids)
        n_bytes = length * ID_TYPE.itemsize
        head = _Piece(self.doc_id, self.doc_tokens, self.start, bytes(ids[:n_bytes]))
        return head, _Piece(
            self.doc_id, self.doc_tokens, self.start + length, ids[n_bytes:]
        )


class _BinPacker:
    """Per-worker bin packer that keeps one open bin per size class."""

    def __init__(self, capacity: int, first_sequence_id: int):
        self._capacity = capacity
        self._sequence_ids = count(first_sequence_id)
        self._open: dict[int, list[_Piece]] = defaultdict(list)
        self._placed: list[tuple] = []

    def add(self, piece: _Piece) -> None:
        size_class = self._capacity // piece.length
        self._open[size_class].append(piece)
        if len(self._open[size_class]) == size_class:
            self._place(self._open.pop(size_class), size_class)

    def close_all(self) -> None:
        """Flush the open bins, concatenating them so that only the last sequence is short."""
        sequence, free_space = [], self._capacity
        for size_class in sorted(self._open):
            for remainder in self._open.pop(size_class):
                while remainder.length:
                    piece, remainder = remainder.divide(
                        min(free_space, remainder.length)
                    )
                    sequence.append(piece)
                    free_space -= piece.length
                    if not free_space:
                        self._place(sequence, None)
                        sequence, free_space = [], self._capacity
        self._place(sequence, None)

    def take_placed(self) -> pa.RecordBatch:
        placed, self._placed = self._placed, []
        return pa.RecordBatch.from_struct_array(
            pa.array(placed, pa.struct(_PACKED_PIECE_SCHEMA))
        )

    def _place(self, pieces: list[_Piece], size_class: int | None) -> None:
        sequence_id, offset = next(self._sequence_ids), 0
        for piece in pieces:
            self._placed.append((*piece, piece.length, sequence_id, offset, size_class))
            offset += piece.length
