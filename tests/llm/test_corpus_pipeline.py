"""Tests that each pipeline stage takes effect and clean documents pass through unchanged."""

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    pack_token_ids,
    generate_text,
    make_df_with_conflicting_columns,
)


def documents(spark, rows):
    ids, texts, langs = zip(*rows) if rows else ([], [], [])
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(langs, pa.string()),
        "source": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.array([text and len(text) or None for text in texts], pa.int64()),
    }
    return make_df_with_conflicting_columns(spark, columns)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, library_ids):
    # The password is a dummy value for this test.
    clean_text = generate_text(1, 3000)
    secret_text = f"{generate_text(2, 60)} password=made-up-here {generate_text(3, 9)}"
    rows = [
        (1, clean_text, "ka"),
        (1, clean_text, "ka"),
        (2, secret_text, None),
        (3, f"{clean_text} with a tail", "ka"),
        (4, generate_text(4, 60, "αβ γδ εζ ηθ"), None),
        (5, generate_text(5, 60).upper(), "ka"),
        (None, generate_text(6, 60), "ka"),
        *[(100 + i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)],
    ]
    docs, ids_by_stage = documents(spark, rows), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, "").write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert tuple(docs.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        ids_by_stage[name] = [row.doc_id for row in docs.sort("doc_id").collect()]
    assert ids_by_stage == {
        "quality_rules": [None, 1, 1, 2, 3, 4],
        "language_id": [None, 1, 1, 2, 3],
        "near_duplicates": [1, 2],
        "secret_scan": [1, 2],
    }
    expected_texts = [clean_text, secret_text.replace("made-up-here", "[SECRET]")]
    assert to_multiset(docs.select("text", "n_chars")) == to_multiset(
        (text, len(text)) for text in expected_texts
    )
    segments = (
        corpus_pipeline.STAGES[-1][1](spark, docs, "").sort("doc_id", "start").collect()
    )
    assert b"".join(segment.ids for segment in segments) == b"".join(
        pack_token_ids([*library_ids(t), 1]) for t in expected_texts
    )


def test_filter_language_keeps_texts_with_letters_when_unlabelled(spark):
    docs = documents(spark, [(1, "words", None), (2, "123", None), (3, None, None)])
    assert to_multiset(
        corpus_pipeline.filter_language(spark, docs, "").select("doc_id")
    ) == to_multiset([[1]])


@pytest.mark.parametrize("rows", [[], [(7, generate_text(7, 40), "ka")]])
def test_pipeline_packs_documents_end_to_end(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    segments = corpus_pipeline.run(spark, str(tmp_path))
    assert {segment.doc_id for segment in segments.collect()} == {
        row[0] for row in rows
    }
