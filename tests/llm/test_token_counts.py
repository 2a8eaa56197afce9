"""Count-only Viterbi returns the same token counts as full unigram tokenizers."""

import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from barflow.llm import jobs, token_counts
from barflow.llm.vocabulary import resolve_vocabulary_path
from tests.llm.corpus import (
    to_multiset,
    make_edge_case_documents,
    read_documents,
    table,
)


def build_unigram_model_file(scores):
    """Serialize the given piece scores as a SentencePiece model protobuf."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, kind):
        body = (
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, kind])
        )
        return encode_field(1, body)

    pieces = [
        encode_piece("<unk>", 0, kind=2),
        *(encode_piece(*entry, kind=1) for entry in scores.items()),
    ]
    identity_normalizer = encode_field(
        3, encode_field(1, b"identity") + b"\x18\x00\x20\x00"
    )
    return b"".join(pieces) + identity_normalizer


def count_tokens(scores, *texts):
    counter = token_counts.UnigramCounter(build_unigram_model_file(scores))
    return counter.count(pa.array(texts, pa.string())).to_pylist()


@pytest.fixture(scope="module")
def model_path():
    return resolve_vocabulary_path(jobs.PIECE_MODEL)


@pytest.fixture(scope="module")
def expected_count(model_path):
    """Return a reference token counter that fully encodes text with the same unigram vocabulary."""
    model = SentencePieceProcessor(model_proto=Path(model_path).read_bytes())
    pieces = [
        (model.id_to_piece(piece_id), model.get_score(piece_id))
        for piece_id in range(len(model))
    ]
    tokenizer = Tokenizer(Unigram(pieces, unk_id=0, byte_fallback=True))
    return lambda text: len(tokenizer.encode(model.normalize(text or "")).ids)


def test_prefers_highest_score_over_fewest_pieces():
    assert count_tokens({"a": -1, "b": -1, "ab": -3}, "ab") == [2]
    assert count_tokens({"a": -1, "b": -1, "ab": -1.5}, "ab") == [1]


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    scores = {"a": -1, "b": -1, "c": -9, "d": -1, "cd": -1, "abc": -2}
    assert count_tokens(scores, "abcd") == [3]


def test_consecutive_unknown_characters_are_one_token_without_byte_fallback():
    assert count_tokens({"a": -1}, "axyza", "x y", "") == [3, 1, 0]


@settings(deadline=None, max_examples=300)
@given(
    scores=st.dictionaries(
        st.text("ab▁.", min_size=1, max_size=3), st.integers(-4, -1), min_size=1
    ),
    text=st.text("ab .é", max_size=25),
)
def test_counts_match_sentencepiece_with_tied_scores(scores, text):
    reference_tokenizer = SentencePieceProcessor(
        model_proto=build_unigram_model_file(scores)
    )
    assert count_tokens(scores, text) == [len(reference_tokenizer.encode(text))]


def test_counts_match_reference_on_edge_case_documents(
    spark, model_path, expected_count
):
    documents = make_edge_case_documents()
    counts_df = token_counts.count_tokens(table(spark, documents), model_path)
    assert to_multiset(counts_df) == to_multiset(
        (doc_id, expected_count(text)) for doc_id, text in documents
    )


def test_job_matches_reference_on_sample_data(spark, sample_data, expected_count):
    documents = read_documents(sample_data["medium"])
    counts_df = jobs.count_document_tokens(spark, sample_data["medium"])
    assert to_multiset(counts_df) == to_multiset(
        (doc_id, expected_count(text)) for doc_id, text in documents
    )


def test_empty_input_returns_no_rows(spark, model_path):
    assert token_counts.count_tokens(table(spark, []), model_path).collect() == []
