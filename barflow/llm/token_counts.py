"""Count unigram tokens without materializing them.

An Aho-Corasick automaton finds every vocabulary piece that occurs in a word. A Viterbi pass then
tracks just two numbers per position, the best score and the token count on that path, so it needs
no lattice, backpointers or token list.

Segmentation follows the unigram tokenizer rules: ties go to the path with the longest last piece,
and an out-of-vocabulary character scores ten below the lowest-scoring piece. With byte fallback,
such a character counts as one token per UTF-8 byte; otherwise a run of them counts as one token.
"""

from collections.abc import Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from barflow.llm import buffers, chunks
from barflow.llm.vocabulary import broadcast_model
from barflow.llm.workers import map_column, sanitize_text

UNKNOWN_PENALTY = 10.0
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


def count_tokens(
    docs: DataFrame, model_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and ``n_tokens`` for the best segmentation of each row's ``text``.

    ``model_path`` is a SentencePiece model file, which supplies the pieces, their scores and the
    text normalizer. It is always treated as a unigram model, so counts for a BPE model differ
    somewhat from those of its merge-based tokenization.

    Null or empty text has 0 tokens, and runtime is linear in the text length. Rows are processed
    independently, so null and duplicate keys pass through. Other columns are ignored, and empty
    input returns an empty DataFrame.
    """
    counter = broadcast_model(docs.sparkSession, UnigramCounter, model_path)
    return map_column(
        docs,
        sanitize_text(),
        lambda texts: [counter().count(texts)],
        "n_tokens long",
        keep,
    )


class UnigramCounter:
    """Count tokens using the pieces and scores of a SentencePiece model."""

    def __init__(self, model_bytes: bytes):
        self._model = model = SentencePieceProcessor(model_proto=model_bytes)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(piece_id).replace(_SPACE_MARKER, " "): model.get_score(
                piece_id
            )
            for piece_id in range(len(model))
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        self._byte_fallback = any(map(model.is_byte, range(len(model))))
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._alphabet = frozenset(piece for piece in scores if len(piece) == 1)
        self._word_by_word = not chunks.any_spans_chunk_boundary(list(scores))
        self._matcher = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._matcher.add_word(piece, (len(piece), score, True))
        self._matcher.make_automaton()
        self._memo = chunks.ChunkCache(
            lambda words: map(self._count_chunk, words), pa.int64()
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        normalized = [
            self._model.normalize(text).replace(_SPACE_MARKER, " ")
            for text in texts.to_pylist()
        ]
        words = chunks.split_into_chunks(
            pa.array(normalized, pa.string()), self._word_by_word
        )
        counts = self._memo(words.distinct).to_numpy()
        totals = np.diff(buffers.sizes_to_offsets(counts[words.indices])[words.bounds])
        if not self._byte_fallback:
            # A run of unknown characters is one token even across chunks, so recount the full text.
            for index, text in enumerate(normalized):
                if not self._alphabet.issuperset(text):
                    totals[index] = self._count_chunk(text)
        return pa.array(totals)

    def _count_chunk(self, chunk: str) -> int:
        # Matches are ordered by end offset, longest first, so the longest piece wins ties.
        matches = self._matcher.iter(chunk)
        if not self._alphabet.issuperset(chunk):
            unknown_matches = [
                (position, (1, self._unknown_score, False))
                for position, character in enumerate(chunk)
                if character not in self._alphabet
            ]
            matches = sorted([*matches, *unknown_matches], key=lambda match: match[0])

        # Entry i is the best path over the first i + 1 characters; entry -1 is the empty path.
        best_scores = [-np.inf] * len(chunk) + [0.0]
        counts = [0] * len(best_scores)
        ends_in_vocab = [True] * len(best_scores)
        for end, (length, score, in_vocab) in matches:
            prev_end = end - length
            if (path_score := best_scores[prev_end] + score) > best_scores[end]:
                if in_vocab:
                    n_added = 1
                else:
                    n_added = (
                        len(chunk[end].encode())
                        if self._byte_fallback
                        else ends_in_vocab[prev_end]
                    )
                best_scores[end], counts[end], ends_in_vocab[end] = (
                    path_score,
                    counts[prev_end] + n_added,
                    in_vocab,
                )
        return counts[len(chunk) - 1]
