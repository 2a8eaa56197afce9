"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair re-encodes to
the same pair. So of the tokens ending at a given byte, exactly one can follow the last token of the
preceding prefix. The *prefix table* stores that token for every byte, and backtracking through it
yields the encoding. An entry depends only on earlier bytes of the same piece (pre-token), so an
append or edit only requires recomputing entries near the change.

Token IDs match ``tiktoken`` for the same rank file and split pattern, without special tokens.
"""

import base64
import struct
from collections.abc import Sequence
from functools import lru_cache
from itertools import pairwise
from os.path import commonprefix

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, length, lit

from barflow.llm import buffers, chunks
from barflow.llm.vocabulary import ID_TYPE, broadcast_model
from barflow.llm.workers import (
    Batches,
    limit_batch_bytes,
    map_batches,
    map_column,
    sanitize_text,
)

# Pre-tokenizes into separately encoded contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SPLIT_REGEX = regex.compile(SPLIT_PATTERN)
_NEXT_WORD_END = regex.compile(r"\S\s")
_PREVIOUS_WORD_END = regex.compile(r"\S\s", regex.REVERSE)
_START_TOKEN_ID = -1
_PAIR_CACHE_SIZE = 1 << 18


def encode(
    docs_df: DataFrame, ranks_path: str, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize each row's full ``text``, returning ``keep_cols`` and the packed token ``ids``.

    Null or empty text yields no IDs. Runtime is linear in text length, regardless of word length.
    Rows are processed independently, so null and duplicate keys pass through. Other columns are
    dropped, and empty input produces empty output.
    """
    codec = broadcast_model(docs_df.sparkSession, BytePairCodec, ranks_path)
    return map_column(
        docs_df,
        sanitize_text(),
        lambda texts: [codec().encode(texts)],
        "ids binary",
        keep_cols,
    )


def decode(
    encoded_df: DataFrame, ranks_path: str, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode ``ids`` into ``decoded`` bytes. Null yields empty bytes; an unknown ID is an error."""
    codec = broadcast_model(encoded_df.sparkSession, BytePairCodec, ranks_path)
    ids_col = coalesce("ids", lit(b""))
    return map_column(
        encoded_df,
        ids_col,
        lambda ids: [codec().decode(ids)],
        "decoded binary",
        keep_cols,
    )


def encode_and_decode(
    docs_df: DataFrame, ranks_path: str, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Run ``encode`` then ``decode`` in one Python worker, returning ``ids`` and ``decoded``."""
    codec = broadcast_model(docs_df.sparkSession, BytePairCodec, ranks_path)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = codec().encode(texts)
        return [ids, codec().decode(ids)]

    return map_column(
        docs_df, sanitize_text(), round_trip, "ids binary, decoded binary", keep_cols
    )


def build_prefix_tables(docs_df: DataFrame, ranks_path: str) -> DataFrame:
    """Return ``doc_id``, ``text`` and the prefix table ``last_tokens`` (one packed ID per byte)."""
    codec = broadcast_model(docs_df.sparkSession, BytePairCodec, ranks_path)

    def build_tables(texts: pa.Array) -> list[pa.Array]:
        return [texts, pa.array(map(codec().table, texts.to_pylist()), pa.binary())]

    return map_column(
        docs_df,
        sanitize_text(),
        build_tables,
        "text string, last_tokens binary",
        ["doc_id"],
    )


def apply_edits(tables_df: DataFrame, ranks_path: str) -> DataFrame:
    """Apply edits to the output of ``build_prefix_tables``, re-encoding only the affected words.

    Code points in ``[edit_start, edit_end)`` are replaced with ``replacement``. A null start
    appends, a null end inserts and a null replacement deletes. Out-of-range positions are clamped
    to the text. Returns ``doc_id`` and the updated ``text``, ``last_tokens`` and ``ids``.
    """
    codec = broadcast_model(tables_df.sparkSession, BytePairCodec, ranks_path)

    def edit_batches(batches: Batches) -> Batches:
        for batch in limit_batch_bytes(batches):
            edits = zip(*(column.to_pylist() for column in batch.columns[1:]))
            texts, updated_tables = zip(*(codec().edit(*edit) for edit in edits))
            ids = [codec().read_table(table) for table in updated_tables]
            columns = [
                batch["doc_id"],
                pa.array(texts),
                pa.array(updated_tables),
                pa.array(ids),
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "text", "last_tokens", "ids"]
            )

    text_length = length("text")
    start = greatest(least("edit_start", text_length), lit(0))
    end = least(greatest("edit_end", start), text_length)
    edits_df = tables_df.select(
        col("doc_id").cast("long"),
        "text",
        start.alias("start"),
        end.alias("end"),
        sanitize_text("replacement").alias("replacement"),
        "last_tokens",
    )
    return map_batches(
        edits_df,
        edit_batches,
        "doc_id long, text string, last_tokens binary, ids binary",
    )


class BytePairCodec:
    """BPE encoder and decoder built from a rank file with one base64 token and its rank per line.

    Bytes are stored internally as Latin-1 strings because the Aho-Corasick automaton matches text.
    """

    def __init__(self, rank_file: bytes):
        entries = (line.split() for line in rank_file.splitlines() if line.strip())
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in entries}
        tokens = [
            tokens_by_rank.get(rank, b"") for rank in range(max(tokens_by_rank) + 1)
        ]
        self._bytes = pa.array(tokens, pa.binary())
        self._tokens = [token.decode("latin-1") for token in tokens]
        self._sizes = [len(token) for token in tokens]
        self._longest = max(self._sizes)
        self._ranks = {token: rank for rank, token in enumerate(self._tokens) if token}
        if any(chr(byte) not in self._ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._matcher = ahocorasick.Automaton()
        for token, rank in self._ranks.items():
            self._matcher.add_word(token, rank)
        self._matcher.make_automaton()
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._memo = chunks.ChunkCache(
            lambda words: map(self._encode_chunk, words), pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text to packed token IDs."""
        chunked = chunks.split_into_chunks(texts)
        return buffers.concat_segments(
            self._memo(chunked.distinct), chunked.indices, chunked.bounds
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each sequence of packed token IDs to bytes."""
        data, offsets = buffers.flatten(ids)
        return buffers.concat_segments(
            self._bytes, data.view(ID_TYPE), offsets // ID_TYPE.itemsize
        )

    def table(self, text: str) -> bytes:
        """Build the packed prefix table for a text."""
        return b"".join(
            _pack_ids(self._extend([], piece)) for piece in _pretokenize(text)
        )

    def read_table(self, table: bytes) -> bytes:
        """Recover the packed token IDs from a packed prefix table."""
        return _pack_ids(self._walk_back(np.frombuffer(table, ID_TYPE).tolist()))

    def edit(
        self, text: str, start: int, end: int, replacement: str, table: bytes
    ) -> tuple[str, bytes]:
        """Replace ``text[start:end]`` and return the new text with its updated prefix table."""
        previous_match = _PREVIOUS_WORD_END.search(text, 0, start)
        next_match = _NEXT_WORD_END.search(text, end)
        span_start = previous_match.start() + 1 if previous_match else 0
        span_end = next_match.start() + 1 if next_match else len(text)
        old_pieces = _pretokenize(text[span_start:span_end])
        entries = np.frombuffer(table, ID_TYPE)
        start_byte = len(text[:span_start].encode())
        offsets = start_byte + buffers.sizes_to_offsets(
            np.array([len(piece) for piece in old_pieces], int)
        )

        parts = [entries[:start_byte].tobytes()]
        for index, piece in enumerate(
            _pretokenize(text[span_start:start] + replacement + text[end:span_end])
        ):
            reused_entries = []
            if index < len(old_pieces):
                prefix_length = len(commonprefix([piece, old_pieces[index][:-1]]))
                reused_entries = entries[
                    offsets[index] : offsets[index] + prefix_length
                ].tolist()
            parts.append(_pack_ids(self._extend(reused_entries, piece)))
        parts.append(entries[offsets[-1] :].tobytes())
        return text[:start] + replacement + text[end:], b"".join(parts)

    def _encode_chunk(self, chunk: str) -> bytes:
        last_tokens = []
        for piece in _pretokenize(chunk):
            last_tokens += self._extend([], piece)
        return _pack_ids(self._walk_back(last_tokens))

    def _extend(self, last_tokens: list[int], piece: str) -> list[int]:
        """Complete a piece's prefix table in place, resuming after any existing entries."""
        may_follow, sizes = self._may_follow, self._sizes
        next_index = len(last_tokens)
        for end, token in self._matcher.iter(piece, max(0, next_index - self._longest)):
            if end == next_index:
                previous_end = end - sizes[token]
                if may_follow(
                    last_tokens[previous_end] if previous_end >= 0 else _START_TOKEN_ID,
                    token,
                ):
                    last_tokens.append(token)
                    next_index += 1
        # A piece found in the vocabulary is encoded as one token, even if no merges produce it.
        last_tokens[-1] = self._ranks.get(piece, last_tokens[-1])
        return last_tokens

    def _walk_back(self, last_tokens: list[int]) -> list[int]:
        ids, end = [], len(last_tokens) - 1
        while end >= 0:
            ids.append(token := last_tokens[end])
            end -= self._sizes[token]
        return ids[::-1]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check whether merging a token pair's bytes, lowest rank first, yields the same pair."""
        expected = [
            self._tokens[token] for token in (left, right) if token != _START_TOKEN_ID
        ]
        parts = list("".join(expected))
        while merges := [
            (self._ranks[first + second], index)
            for index, (first, second) in enumerate(pairwise(parts))
            if first + second in self._ranks
        ]:
            _, index = min(merges)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == expected


def _pretokenize(text: str) -> list[str]:
    return [piece.encode().decode("latin-1") for piece in _SPLIT_REGEX.findall(text)]


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
