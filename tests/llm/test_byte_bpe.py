"""Tests that the prefix-table encoder matches tiktoken, including after appends and edits."""

import base64
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from barflow.llm import byte_bpe, chunks, jobs
from barflow.llm.vocabulary import resolve_vocabulary_path
from tests.llm.corpus import (
    to_multiset,
    make_edge_case_documents,
    pack_token_ids,
    read_documents,
    table,
)

EDGE_CASE_TEXT_STRATEGY = st.text("ab e't'sll\n\t.,!1é日  \x1c🙂", max_size=40)


def load_reference_encoder(path):
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: pack_token_ids(encoding.encode_ordinary(text or ""))


@pytest.fixture(scope="module")
def ranks():
    return resolve_vocabulary_path(jobs.BYTE_BPE_RANKS)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return load_reference_encoder(ranks)


@pytest.fixture(
    scope="module", params=[jobs.BYTE_BPE_RANKS, "byte_bpe_multi_50k.tiktoken"]
)
def codecs(request):
    path = resolve_vocabulary_path(request.param)
    return byte_bpe.BytePairCodec(Path(path).read_bytes()), load_reference_encoder(path)


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        EDGE_CASE_TEXT_STRATEGY | st.text(st.characters(max_codepoint=0x52F)),
        max_size=4,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(codecs, texts):
    codec, reference_encode = codecs
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference_encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None, max_examples=300)
@given(
    head=EDGE_CASE_TEXT_STRATEGY,
    old=EDGE_CASE_TEXT_STRATEGY,
    tail=EDGE_CASE_TEXT_STRATEGY,
    new=EDGE_CASE_TEXT_STRATEGY,
)
def test_incremental_edit_matches_rebuilt_prefix_table(codecs, head, old, tail, new):
    codec, reference_encode = codecs
    text = head + old + tail
    edited_text, prefix_table = codec.edit(
        text, len(head), len(head + old), new, codec.table(text)
    )
    assert edited_text == head + new + tail
    assert prefix_table == codec.table(edited_text)
    assert codec.read_table(prefix_table) == reference_encode(edited_text)


def test_edge_case_documents_round_trip(spark, ranks, expected_ids):
    documents = make_edge_case_documents()
    encoded = byte_bpe.encode(table(spark, documents), ranks)
    assert to_multiset(encoded) == to_multiset(
        (doc_id, expected_ids(text)) for doc_id, text in documents
    )
    decoded = byte_bpe.decode(encoded, ranks)
    assert to_multiset(decoded) == to_multiset(
        (doc_id, (text or "").encode()) for doc_id, text in documents
    )


def test_edits_append_insert_delete_and_replace(spark, ranks, expected_ids):
    cases = [
        (0, "the unbeliev", None, None, "able end", "the unbelievable end"),
        (1, "a b c", 2, None, "new ", "a new b c"),
        (2, "déjà vu  again", 4, 8, None, "déjà again"),
        (3, "one two", -5, 99, "three", "three"),
        (4, None, None, None, None, ""),
    ]
    edits = spark.createDataFrame(
        [case[:5] for case in cases],
        "doc_id long, text string, edit_start int, edit_end int, replacement string",
    )
    prefix_tables = byte_bpe.build_prefix_tables(edits, ranks).join(
        edits.drop("text"), "doc_id"
    )
    edited = byte_bpe.apply_edits(prefix_tables, ranks).select("doc_id", "text", "ids")
    assert to_multiset(edited) == to_multiset(
        (case[0], case[5], expected_ids(case[5])) for case in cases
    )


def test_encode_documents_returns_digests_for_every_document(
    spark, sample_data, expected_ids
):
    expected = [
        (
            doc_id,
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in read_documents(sample_data["medium"])
        for ids in [expected_ids(text)]
    ]
    assert to_multiset(
        jobs.encode_documents(spark, sample_data["medium"])
    ) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark, ranks):
    assert byte_bpe.encode_and_decode(table(spark, []), ranks).collect() == []


def test_chunk_cache_resets_when_full_and_returns_correct_results():
    cache_misses = []
    cache = chunks.ChunkCache(
        lambda words: cache_misses.extend(words) or map(len, words), pa.int64(), 35
    )
    results = [
        cache(pa.array(words)).to_pylist()
        for words in (["a", "bb"], ["ccc", "bb"], ["a"])
    ]
    assert results == [[1, 2], [3, 2], [1]]
    assert cache_misses == ["a", "bb", "ccc", "a"]
