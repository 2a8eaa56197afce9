"""Span-level language identification for mixed-language text.

Each word's script limits the candidate languages to those written in it, and the candidates are
scored on the word's character n-grams. Viterbi decoding then picks the best language sequence for
the whole text. A penalty on each switch smooths over isolated words but not foreign passages.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from barflow.llm import buffers
from barflow.llm.sampling import bounded_sample
from barflow.llm.scripts import N_SCRIPTS, WordBatch, find_words
from barflow.llm.workers import (
    Batches,
    limit_batch_bytes,
    map_batches,
    map_column,
    sanitize_text,
)

UNDETERMINED = "und"
DOCUMENTS_PER_LANGUAGE = 1000
SWITCH_PENALTY = 12.0
# Cap, in nats, on the evidence a single word contributes against any language that uses its script.
MAX_WORD_EVIDENCE = 6.0
MIN_SCRIPT_SHARE = 0.02
SEGMENT_WORDS = 2048

_NGRAM_ORDERS = 4
_FEATURE_BITS = 17
_N_FEATURES = 1 << _FEATURE_BITS
_SMOOTHING_WEIGHT = 0.01
_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start:long,end:long,lang:string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log probabilities of hashed n-grams, and a mask of the scripts each one uses."""

    languages: tuple[str, ...]
    weights: np.ndarray
    writes: np.ndarray

    def score_words(self, words: WordBatch) -> np.ndarray:
        """Score each distinct word for each language, relative to the word's best language.

        A word in a script that no language uses scores 0 for all of them.
        """
        features, word_offsets = _hash_ngrams(words)
        scores = np.empty((len(word_offsets), len(self.languages)), np.float32)
        for language, weights in enumerate(self.weights):
            scores[:, language] = np.add.reduceat(
                weights[features].mean(axis=0), word_offsets
            )
        is_candidate = self.writes.T[words.scripts]
        best = scores.max(axis=1, where=is_candidate, initial=-np.inf, keepdims=True)
        log_ratios = np.where(
            is_candidate, np.maximum(scores - best, -MAX_WORD_EVIDENCE), -np.inf
        )
        log_ratios[~is_candidate.any(axis=1)] = 0
        return log_ratios


def train(
    labelled: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` of up to ``per_language`` documents per language.

    Rows with no language or no letters are ignored. The model takes half a megabyte per language
    and supports up to 256 languages.
    """
    with_letters = labelled.select("doc_id", "lang", "text").filter(
        col("text").rlike(r"\p{L}")
    )
    sample = bounded_sample(with_letters, per_language, "lang").select(
        "lang", sanitize_text().alias("text")
    )
    partial_counts = map_batches(
        sample, _count_features, "lang string, feature long, n double"
    )
    table = (
        partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    )

    languages = sorted(pc.unique(table["lang"]).to_pylist())
    counts = np.zeros((len(languages), _N_FEATURES + N_SCRIPTS))
    lang_indices = pc.index_in(
        table["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[lang_indices, table["feature"].to_numpy()] = table["n"].to_numpy()
    ngram_share, script_share = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts, [_N_FEATURES])
    )
    weights = np.log(
        (1 - _SMOOTHING_WEIGHT) * ngram_share + _SMOOTHING_WEIGHT / _N_FEATURES
    )
    script_mask = script_share >= MIN_SCRIPT_SHARE
    return LanguageModel(tuple(languages), weights.astype(np.float32), script_mask)


def predict_languages(
    docs: DataFrame,
    model: LanguageModel,
    switch_penalty: float = SWITCH_PENALTY,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and the languages predicted for each row's full ``text``.

    ``spans`` lists the single-language spans as end-exclusive code point offsets. ``lang_pred`` is
    the language whose spans contain the most letters, with ties broken by name, and ``score`` is
    its share of all letters. Letters in a script that no language uses count towards no language.

    A text that is null or has no letters gets ``und``, score 0 and no spans, as does every text if
    the model has no languages. Runtime is linear in text length. Rows are processed independently,
    so null and duplicate keys pass through. Other columns are ignored, and empty input produces
    empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    # Decoding is vectorised across the texts of a batch, so it is fastest when lengths are similar.
    by_length = docs.sortWithinPartitions(octet_length("text"))

    def predict_batch(texts: pa.Array) -> list[pa.Array]:
        return classify_texts(texts, broadcast_model.value, switch_penalty)

    return map_column(
        by_length, sanitize_text(), predict_batch, _PREDICTION_SCHEMA, keep
    )


def classify_texts(
    texts: pa.Array, model: LanguageModel, switch_penalty: float
) -> list[pa.Array]:
    """Return each text's dominant language, that language's share of letters, and the spans."""
    names = pa.array([*model.languages, UNDETERMINED])
    words = find_words(texts if model.languages else pa.repeat("", len(texts)))
    labels = viterbi_decode(
        model.score_words(words), words.indices, words.bounds, switch_penalty
    )

    text_ids = buffers.offsets_to_segment_ids(words.bounds)
    word_lengths = words.ends - words.starts
    known_letters = (
        word_lengths * model.writes.any(axis=0)[words.scripts][words.indices]
    )
    letter_counts = np.bincount(
        text_ids * len(names) + labels, known_letters, len(texts) * len(names)
    )
    letter_counts = letter_counts.reshape(len(texts), len(names))
    total_letters = np.bincount(text_ids, word_lengths, len(texts))
    dominant = np.where(
        total_letters > 0, letter_counts.argmax(axis=1), len(model.languages)
    )
    share = letter_counts.max(axis=1) / np.maximum(total_letters, 1)

    run_offsets = buffers.run_offsets(text_ids, labels)
    first_words = run_offsets[:-1]
    last_words = run_offsets[1:] - 1
    spans = pa.StructArray.from_arrays(
        [
            words.starts[first_words],
            words.ends[last_words],
            names.take(labels[first_words]),
        ],
        ["start", "end", "lang"],
    )
    spans_by_text = pa.ListArray.from_arrays(
        np.searchsorted(run_offsets, words.bounds), spans
    )
    return [names.take(dominant), pa.array(share), spans_by_text]


def viterbi_decode(
    scores: np.ndarray,
    indices: np.ndarray,
    offsets: np.ndarray,
    switch_penalty: float,
    piece_words: int = SEGMENT_WORDS,
) -> np.ndarray:
    """Return each word's state on the Viterbi path of its text, decoding all texts at once.

    The emission scores of word ``i`` are ``scores[indices[i]]``. Ties favour staying over switching,
    and the lower state over the higher. Long texts are split into segments of ``piece_words`` words
    that are decoded in parallel; the segment size does not affect the result.
    """
    labels = np.zeros(len(indices), np.uint8)
    if not len(indices):
        return labels
    states = np.arange(scores.shape[1])
    backpointers = np.empty((len(indices), len(states)), np.uint8)

    def forward(positions: np.ndarray, path_scores: np.ndarray) -> np.ndarray:
        relative_scores = path_scores - path_scores.max(axis=1, keepdims=True)
        best_state = path_scores.argmax(axis=1, keepdims=True)
        backpointers[positions] = np.where(
            relative_scores >= -switch_penalty, states, best_state
        )
        return np.maximum(relative_scores, -switch_penalty) + scores[indices[positions]]

    def backward(positions: np.ndarray, state: np.ndarray) -> np.ndarray:
        labels[positions] = state[:, 0]
        return backpointers[positions[:, None], state]

    pos_in_text = (
        np.arange(len(indices)) - offsets[buffers.offsets_to_segment_ids(offsets)]
    )
    starts = np.flatnonzero(pos_in_text % piece_words == 0)
    lengths = np.diff(starts, append=len(indices))
    has_prev = pos_in_text[starts] > 0
    initial_scores = np.zeros((len(starts), len(states)))
    path_scores = _sweep_segments(
        forward, initial_scores, starts, lengths, np.roll(has_prev, -1), 1
    )
    _sweep_segments(
        backward,
        path_scores.argmax(axis=1)[:, None],
        starts + lengths - 1,
        lengths,
        has_prev,
        -1,
    )
    return labels


def _sweep_segments(
    step_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    inputs: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    has_next: np.ndarray,
    direction: int,
) -> np.ndarray:
    """Fold ``step_fn`` over each segment's words from its row of ``inputs``, and return the outputs.

    Where ``has_next`` is set, a segment's output is the correct input for the next segment in
    ``direction``. Segments that started from a different input are recomputed until none changes.
    A few unambiguous words make the state independent of the input, so two passes usually suffice.
    """
    outputs = inputs.copy()
    pending = np.arange(len(starts))
    while len(pending):
        pending = pending[np.argsort(-lengths[pending])]
        state = inputs[pending]
        positions = starts[pending]
        active_counts = np.searchsorted(
            -lengths[pending], -np.arange(lengths[pending[0]])
        )
        for step, n_active in enumerate(active_counts):
            state[:n_active] = step_fn(
                positions[:n_active] + direction * step, state[:n_active]
            )
        outputs[pending] = state
        upstream = pending[has_next[pending]]
        upstream = upstream[
            (outputs[upstream] != inputs[upstream + direction]).any(axis=1)
        ]
        pending = upstream + direction
        inputs[pending] = outputs[upstream]
    return outputs


def _hash_ngrams(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct words' hashed n-grams, one row per order, and each word's start offset."""
    symbols = np.insert(words.letters, words.letter_bounds[1:], 0)
    features = np.empty((_NGRAM_ORDERS, len(symbols)), np.int32)
    context = np.zeros_like(symbols)
    for order in range(_NGRAM_ORDERS):
        hashes = (context ^ (context >> 15) ^ symbols) * np.uint32(
            0x9E3779B1
        ) + np.uint32(order)
        features[order] = hashes >> (32 - _FEATURE_BITS)
        start_marker = np.uint32((order + 1) << 24)
        context = np.roll(np.where(symbols == 0, start_marker, hashes), 1)
    return features, words.letter_bounds[:-1] + np.arange(len(words.scripts))


def _count_features(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield each language's feature counts: n-grams first, followed by letters per script."""
    counts = defaultdict(lambda: np.zeros(_N_FEATURES + N_SCRIPTS))
    for batch in limit_batch_bytes(batches):
        for language in pc.unique(batch["lang"]).to_pylist():
            words = find_words(batch["text"].filter(pc.equal(batch["lang"], language)))
            word_counts = np.bincount(words.indices, minlength=len(words.scripts))
            word_lengths = np.diff(words.letter_bounds)
            ngram_counts, script_counts = np.split(counts[language], [_N_FEATURES])
            script_counts += np.bincount(
                words.scripts, word_counts * word_lengths, N_SCRIPTS
            )
            for features in _hash_ngrams(words)[0]:
                ngram_counts += np.bincount(
                    features, np.repeat(word_counts, word_lengths + 1), _N_FEATURES
                )
    for language, row in counts.items():
        nonzero = np.flatnonzero(row)
        yield pa.record_batch(
            {"lang": [language] * len(nonzero), "feature": nonzero, "n": row[nonzero]}
        )
