"""Word shingle sets for a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

from barflow.llm import buffers

_PAD_WORD_ID = -1


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets, where text ``i`` has the sorted ids ``members[bounds[i]:bounds[i + 1]]``.

    Shingle ids come from dictionary encoding rather than hashing, so set sizes and overlaps are
    exact. Row ``j`` of ``spelling`` holds the words of shingle ``j`` as indices into ``words``.
    """

    members: np.ndarray
    bounds: np.ndarray
    spelling: np.ndarray
    words: pa.Array

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build shingle sets, lowercasing A-Z and splitting on ASCII whitespace.

        A text with at least one but fewer than ``width`` words produces a single shingle.
        """
        word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        is_word = pc.not_equal(word_lists.flatten(), "")
        words = word_lists.flatten().filter(is_word).dictionary_encode()
        text_ids = word_lists.value_parent_indices().filter(is_word).to_numpy()

        positions = np.arange(len(text_ids)) + text_ids * width
        padded = np.full(
            len(text_ids) + (len(texts) + 1) * width, _PAD_WORD_ID, np.int32
        )
        padded[positions] = words.indices.to_numpy()
        is_shingle_start = (padded[positions + width - 1] != _PAD_WORD_ID) | (
            padded[positions - 1] == _PAD_WORD_ID
        )
        windows = sliding_window_view(padded, width)[positions[is_shingle_start]]
        shingle_type = pa.binary(windows.itemsize * width)
        shingles = pa.Array.from_buffers(
            shingle_type, len(windows), [None, pa.py_buffer(windows.ravel())]
        )
        shingles = shingles.dictionary_encode()

        packed_pairs = np.sort(
            text_ids[is_shingle_start] << 32 | shingles.indices.to_numpy()
        )
        packed_pairs = packed_pairs[buffers.run_offsets(packed_pairs)[:-1]]
        bounds = np.searchsorted(packed_pairs, np.arange(len(texts) + 1) << 32)
        dictionary_buffer = shingles.dictionary.buffers()[1] or b""
        word_ids = np.frombuffer(
            dictionary_buffer, np.int32, len(shingles.dictionary) * width
        ).reshape(-1, width)
        return cls(packed_pairs.astype(np.int32), bounds, word_ids, words.dictionary)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each shingle that is stable across batches."""
        words = self.words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.array([*map(xxh3_64_intdigest, words), 0], np.uint64)
        hashes = np.zeros(len(self.spelling), np.uint64)
        for word_ids in self.spelling.T:
            hashes = (hashes ^ word_hashes[word_ids]) * np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> 29
        return hashes

    def overlap(self, left_index: int, right_index: int) -> int:
        """Return the number of shingles shared by the texts at the given indices."""
        left, right = (
            self.members[self.bounds[i] : self.bounds[i + 1]]
            for i in (left_index, right_index)
        )
        return len(np.intersect1d(left, right, assume_unique=True))
