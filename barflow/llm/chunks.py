"""Split texts into chunks at word ends so a tokenizer processes each distinct word only once.

Words repeat so often that deduplicating them saves over 90% of the work. Texts are split before a
space or line feed that follows non-whitespace, and before common punctuation that follows an ASCII
letter. Splitting is lossless, and no token from a word-based tokenizer spans a chunk boundary.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barflow.llm import buffers

CACHE_MAX_BYTES = 32 << 20
_MAX_PARTS = 64


def _byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_SEPARATOR_MASK = _byte_mask(b" \n")
_SEPARATOR_OR_PUNCTUATION_MASK = _byte_mask(b' \n.,;:!?()"#$%&*')
_LETTER_MASK = _byte_mask(code for code in range(128) if chr(code).isalpha())
# In UTF-8, non-ASCII whitespace is two bytes with lead byte C2 or three with lead byte E1 to E3.
_TWO_BYTE_SPACE_LEAD_MASK = _byte_mask([0xC2])
_THREE_BYTE_SPACE_LEAD_MASK = _byte_mask([0xE1, 0xE2, 0xE3])


@dataclass(frozen=True)
class ChunkedTexts:
    """Dictionary-encoded texts. Text ``i`` is ``distinct[indices[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    indices: np.ndarray
    bounds: np.ndarray


def split_into_chunks(texts: pa.Array, at_word_ends: bool = True) -> ChunkedTexts:
    """Split non-null texts at word ends, or keep each as one chunk. Empty texts have no chunks."""
    data, offsets = buffers.flatten(texts)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[offsets] = True
    if at_word_ends:
        is_start[_find_word_ends(data)] = True
    starts = np.flatnonzero(is_start)
    encoded = buffers.split(data, starts, pa.string()).dictionary_encode()
    return ChunkedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


def any_spans_chunk_boundary(strings: list[str]) -> bool:
    """Check whether ``split_into_chunks`` would split any of the strings."""
    return bool(
        (np.diff(split_into_chunks(pa.array(strings, pa.string())).bounds) > 1).any()
    )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    positions = np.flatnonzero(_SEPARATOR_OR_PUNCTUATION_MASK[data])
    last, second_last, third_last = (
        data.take(positions - lag, mode="clip") for lag in (1, 2, 3)
    )
    maybe_space = (
        (last <= 0x20)
        | _TWO_BYTE_SPACE_LEAD_MASK[second_last]
        | _THREE_BYTE_SPACE_LEAD_MASK[third_last]
    )
    return positions[
        _LETTER_MASK[last] | (~maybe_space & _SEPARATOR_MASK[data[positions]])
    ]


class ChunkCache:
    """Cache a batch function's results by chunk, evicting earlier batches above ``capacity`` bytes.

    Entries are stored in Arrow arrays, which use a quarter of the memory of a ``dict``.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], Iterable],
        kind: pa.DataType,
        capacity: int = CACHE_MAX_BYTES,
    ):
        self._compute = compute
        self._capacity = capacity
        self._known = pa.schema({"chunk": pa.string(), "result": kind}).empty_table()

    def __call__(self, distinct_chunks: pa.Array) -> pa.Array:
        """Return the result for each distinct chunk, computing only the cache misses."""
        positions = pc.index_in(self._known["chunk"], distinct_chunks)
        cached = self._known["result"].filter(positions.is_valid())
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_chunks)), hit_indices)
        missing = distinct_chunks.take(miss_indices)
        computed = pa.array(
            self._compute(missing.to_numpy(False).tolist()), cached.type
        )

        order = np.empty(len(distinct_chunks), np.int64)
        order[np.append(hit_indices, miss_indices)] = np.arange(len(distinct_chunks))
        results = pa.concat_arrays([*cached.chunks, computed]).take(order)
        schema = self._known.schema
        self._known = pa.concat_tables(
            [self._known, pa.table([missing, computed], schema=schema)]
        )
        if self._known.nbytes > self._capacity:
            self._known = pa.table([distinct_chunks, results], schema=schema)
        elif self._known["chunk"].num_chunks > _MAX_PARTS:
            self._known = self._known.combine_chunks()
        return results
