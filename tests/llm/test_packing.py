"""Harmonic bin packing places every token exactly once, in sequences with little padding."""

from collections import defaultdict
from itertools import accumulate
from zlib import crc32

import pytest
from hypothesis import given
from hypothesis import strategies as st

from barflow.llm import jobs, packing
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_edge_case_documents,
    pack_token_ids,
    generate_text,
    read_documents,
    table,
)


def group_pieces(pieces, group_col, sort_col):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[sort_col]):
        groups[piece[group_col]].append(piece)
    return groups


def assert_contiguous(pieces, offset_col):
    ends = list(accumulate(piece.length for piece in pieces))
    assert [piece[offset_col] for piece in pieces] == [0, *ends[:-1]]
    return ends[-1]


def test_piece_lengths_fit_slot_sizes():
    assert list(packing.piece_lengths(1500, 2048, 0.03)) == [1024, 476]
    assert list(packing.piece_lengths(1500, 2048, 1)) == [1500]
    assert list(packing.piece_lengths(4096 + 1020, 2048, 0.02)) == [2048, 2048, 1020]
    assert list(packing.piece_lengths(2048, 2048, 0)) == [2048]


@given(st.integers(1, 5000), st.integers(1, 2048), st.floats(0, 1))
def test_piece_lengths_sum_to_token_count_and_respect_max_waste(
    n_tokens, capacity, max_waste
):
    lengths = list(packing.piece_lengths(n_tokens, capacity, max_waste))
    assert sum(lengths) == n_tokens
    assert (
        sum(capacity // (capacity // size) - size for size in lengths)
        <= max_waste * n_tokens
    )


@pytest.mark.parametrize("max_waste", [0.02, 1])
def test_bins_match_size_class_and_documents_round_trip(
    spark, tokenizer_path, library_ids, max_waste
):
    documents = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *(generate_text(seed, seed % 40) for seed in range(300))]
        )
    )
    pieces = packing.pack(
        table(spark, documents), tokenizer_path, 1, 64, max_waste
    ).collect()
    for sequence in group_pieces(pieces, "sequence_id", "offset").values():
        assert assert_contiguous(sequence, "offset") <= 64
        if size_class := sequence[0].size_class:
            assert [64 // piece.length for piece in sequence] == [
                size_class
            ] * size_class
    pieces_by_doc = group_pieces(pieces, "doc_id", "start")
    for doc_id, text in documents:
        doc_pieces = pieces_by_doc[doc_id]
        assert b"".join(piece.ids for piece in doc_pieces) == pack_token_ids(
            [*library_ids(text), 1]
        )
        assert {piece.doc_tokens for piece in doc_pieces} == {
            assert_contiguous(doc_pieces, "start")
        }


def test_rows_with_null_or_duplicate_ids_are_all_packed(
    spark, tokenizer_path, library_ids
):
    documents = make_edge_case_documents()
    first_pieces_df = packing.pack(table(spark, documents), tokenizer_path, 1).filter(
        "start = 0"
    )
    expected = [(doc_id, len(library_ids(text)) + 1) for doc_id, text in documents]
    assert to_multiset(first_pieces_df.select("doc_id", "doc_tokens")) == to_multiset(
        expected
    )


def test_layout_is_independent_of_row_order_within_partition(spark, tokenizer_path):
    documents = [(seed, generate_text(seed, 30)) for seed in range(50)]
    forward_df, reversed_df = (
        packing.pack(table(spark, rows, partitions=1), tokenizer_path, 1, 128)
        for rows in (documents, documents[::-1])
    )
    assert to_multiset(forward_df) == to_multiset(reversed_df)


def test_sequences_are_assembled_and_padded(spark, tokenizer_path, library_ids):
    pieces_df = packing.pack(
        table(spark, [(1, "a b"), (2, "c d")], 1), tokenizer_path, 1, 8, 1
    )
    (sequence,) = packing.assemble_sequences(
        pieces_df, capacity=8, pad_id=300
    ).collect()
    assert sequence.ids == pack_token_ids(
        [*library_ids("a b"), 1, *library_ids("c d"), 1, 300, 300]
    )
    assert (sequence.n_tokens, sequence.doc_ids, sequence.lengths) == (
        6,
        [1, 2],
        [3, 3],
    )


def test_job_packs_sample_data_with_little_padding(spark, sample_data, library_ids):
    pieces = jobs.pack_documents(spark, sample_data["medium"]).collect()
    pieces_by_doc = group_pieces(pieces, "doc_id", "start")
    for doc_id, text in read_documents(sample_data["medium"]):
        ids = [*library_ids(text), 1]
        assert assert_contiguous(pieces_by_doc[doc_id], "start") == len(ids)
        for piece in pieces_by_doc[doc_id]:
            assert piece.ids_crc32 == crc32(
                pack_token_ids(ids[piece.start : piece.start + piece.length])
            )
    sequences = group_pieces(pieces, "sequence_id", "offset").values()
    sequence_lengths = [assert_contiguous(sequence, "offset") for sequence in sequences]
    assert max(sequence_lengths) <= 2048
    assert sum(sequence_lengths) > 0.98 * 2048 * len(sequence_lengths)


def test_empty_input_returns_no_pieces(spark, tokenizer_path):
    assert packing.pack(table(spark, []), tokenizer_path, 1).collect() == []
