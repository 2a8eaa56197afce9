"""Token files round-trip exactly, whether read by document or by sequence."""

from pathlib import Path
from zlib import crc32

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from barflow.llm import jobs, token_files
from barflow.llm.vocabulary import resolve_vocabulary_path
from barflow.llm.word_tokenizer import WordTokenizer
from tests.llm.corpus import (
    to_multiset,
    make_edge_case_documents,
    pack_token_ids,
    generate_text,
    read_documents,
    table,
)


def reference_token_layout(documents, library_ids, end_id=2):
    offset = 0
    sorted_documents = sorted(
        documents, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    )
    for doc_id, text in sorted_documents:
        ids = [*library_ids(text), end_id]
        yield doc_id, offset, pack_token_ids(ids)
        offset += len(ids)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_path):
    return WordTokenizer(Path(tokenizer_path).read_bytes())


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(st.text("aB 's\n.,#1éΣ́ <|>\x01") | st.text(), max_size=4))
def test_per_word_encoding_matches_full_text_encoding(tokenizer, library_ids, texts):
    assert tokenizer.word_by_word
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [pack_token_ids(library_ids(text)) for text in texts]


def test_prepend_normalizer_falls_back_to_full_text_encoding():
    reference_tokenizer = Tokenizer.from_file(
        resolve_vocabulary_path("byte_bpe_50k.json")
    )
    reference_tokenizer.normalizer = normalizers.Prepend("^")
    (ids,) = (
        WordTokenizer(reference_tokenizer.to_str().encode())
        .encode(pa.array(["two words"]))
        .to_pylist()
    )
    assert ids == pack_token_ids(
        reference_tokenizer.encode("two words", add_special_tokens=False).ids
    )


@pytest.mark.parametrize(("length", "end_id"), [(7, 2), (2048, 70_000)])
def test_edge_case_documents_round_trip(
    spark, tmp_path, tokenizer_path, library_ids, length, end_id
):
    documents = make_edge_case_documents()
    output_dir = str(tmp_path / "with space")
    token_files.write_token_files(
        table(spark, documents), output_dir, tokenizer_path, end_id, length
    )
    loaded_df = token_files.read_documents(spark, output_dir)
    assert to_multiset(loaded_df) == to_multiset(
        reference_token_layout(documents, library_ids, end_id)
    )


def test_shard_supports_zero_copy_random_access(
    spark, tmp_path, tokenizer_path, library_ids
):
    text = generate_text(1, 3000)
    docs_df = table(spark, [(8, text), (3, "a")])
    (manifest_row,) = token_files.write_token_files(
        docs_df, str(tmp_path), tokenizer_path, 2, 5
    ).collect()
    ids = [*library_ids("a"), 2, *library_ids(text), 2]
    assert (
        manifest_row.first_doc_id,
        manifest_row.last_doc_id,
        manifest_row.n_tokens,
    ) == (3, 8, len(ids))
    with token_files.Shard(str(tmp_path / manifest_row.file)) as shard:
        allocated_before = pa.total_allocated_bytes()
        first = shard[0]
        middle = shard[700]
        last = shard[manifest_row.n_sequences - 1]
        assert pa.total_allocated_bytes() == allocated_before
        assert len(shard) == manifest_row.n_sequences
        assert first["document_end"].to_pylist() == [False, True, False, False, False]
        assert (first["doc_ids"].to_pylist(), last["doc_ids"].to_pylist()) == ([3], [8])
        assert middle["input_ids"].to_pylist() == ids[3500:3505]
        assert last["attention_mask"].true_count == (len(ids) - 1) % 5 + 1
        with pytest.raises(IndexError):
            shard[len(shard)]


def test_write_rejects_non_empty_output_directory(spark, tmp_path, tokenizer_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(ValueError, match="not empty"):
        token_files.write_token_files(
            table(spark, [(1, "a")]), str(tmp_path), tokenizer_path, 2
        )


def test_job_lists_exported_documents_across_shards(
    spark, sample_data, tmp_path, library_ids
):
    exported_df = jobs.export_token_files(spark, sample_data["medium"], str(tmp_path))
    expected = reference_token_layout(
        read_documents(sample_data["medium"]), library_ids
    )
    assert to_multiset(exported_df) == to_multiset(
        (doc_id, offset, len(ids) // 4, crc32(ids)) for doc_id, offset, ids in expected
    )


def test_empty_input_returns_empty_manifest(spark, tmp_path, tokenizer_path):
    manifest_df = token_files.write_token_files(
        table(spark, []), str(tmp_path), tokenizer_path, 2
    )
    assert (
        manifest_df.collect()
        == token_files.read_documents(spark, str(tmp_path)).collect()
        == []
    )
