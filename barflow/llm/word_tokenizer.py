"""Tokenization that matches the ``tokenizers`` library, with ids cached per distinct word."""

import os
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from barflow.llm import buffers, chunks
from barflow.llm.vocabulary import ID_TYPE

_WORDS_PER_CALL = 256
_SEPARATOR = " \x01 "
_PROBE_TEXT = "It's a \"test\", isn't it?  Yes: 12 (or 3.5%)!\n\nÉté etc... e.g.\n\tend; R&D#1 a* \n"


class WordTokenizer:
    """Applies a ``tokenizers`` JSON definition without adding special tokens, padding or truncation.

    Texts are encoded word by word if that leaves the ids of a probe text unchanged. Tokenizers that
    encode whitespace, or treat the start of a text specially, fall back to whole-text encoding.
    """

    def __init__(self, definition: bytes):
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._separator_ids = self._ids(_SEPARATOR)
        self._memo = chunks.ChunkCache(self._encode_words, pa.binary())
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array([" ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])])
        self.word_by_word = self._by_word(probe).equals(self._by_text(probe))

    @cached_property
    def size(self) -> int:
        """The vocabulary size, defined as the highest token id plus one."""
        return max(self._tokenizer.get_vocab().values()) + 1

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        return self._by_word(texts) if self.word_by_word else self._by_text(texts)

    def _by_text(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._ids(text).tobytes() for text in texts.to_pylist()], pa.binary()
        )

    def _by_word(self, texts: pa.Array) -> pa.Array:
        words = chunks.split_into_chunks(texts)
        return buffers.concat_segments(
            self._memo(words.distinct), words.indices, words.bounds
        )

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Encode words in separator-joined batches to amortize the per-call overhead."""
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            ids = self._ids(_SEPARATOR.join(batch))
            separator_indices = np.flatnonzero(
                np.isin(ids, self._separator_ids)
            ).tolist()
            if len(separator_indices) == len(batch) - 1:
                yield from (
                    ids[sep + 1 : end].tobytes()
                    for sep, end in pairwise([-1, *separator_indices, None])
                )
            else:
                yield from (self._ids(word).tobytes() for word in batch)

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)
