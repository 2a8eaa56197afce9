"""Tests for language identification: training, filtering by script and span-level labelling."""

from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from barflow.llm import jobs, language_id
from barflow.llm.sampling import bounded_sample
from tests.llm.corpus import to_multiset, make_edge_case_documents, generate_text, table

# Synthetic languages: two in the Latin script, one in Cyrillic and one in Han and Kana.
SYLLABLES = {
    "ka": "ta ko mi ne su ra lo",
    "ur": "bur gef zwä öch plu dri",
    "ru": "да ко ми не су ра",
    "ja": "日本 語 の は です 学",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, lang, generate_text(seed, 80, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(20)
    ]
    rows += [(None, None, "unlabelled"), (7, "none", None), (8, "digits", "123")]
    return language_id.train(
        spark.createDataFrame(rows, "doc_id long, lang string, text string")
    )


def labelled(spark, model, *texts):
    docs_df = table(spark, list(enumerate(texts)))
    return language_id.predict_languages(docs_df, model).sort("doc_id").collect()


def test_viterbi_matches_brute_force_optimum():
    rng, penalty = np.random.default_rng(0), 2.0
    offsets = np.cumsum([0, *rng.integers(0, 7, 40)])
    scores = -rng.integers(0, 5, (offsets[-1], 3)).astype(float)
    labels = language_id.viterbi_decode(
        scores, np.arange(len(scores)), offsets, penalty
    )
    for start, end in pairwise(offsets):
        path_scores = {
            path: scores[np.arange(start, end), list(path)].sum()
            - penalty * sum(prev != curr for prev, curr in pairwise(path))
            for path in product(range(3), repeat=end - start)
        }
        assert path_scores[tuple(labels[start:end])] == max(path_scores.values())


@pytest.mark.parametrize("piece_words", [1, 3, 64])
def test_viterbi_path_is_independent_of_chunk_size(piece_words):
    rng = np.random.default_rng(1)
    offsets = np.cumsum([0, 0, 1, 64, 65, 0, 700, 300, 0])
    scores = -rng.integers(0, 4, (offsets[-1], 3)).astype(float)
    # Tied scores carry the previous state forward unchanged; -inf rules out a language.
    scores[200:500] = 0
    scores[600::50, 1] = -np.inf
    decode_args = (scores, np.arange(len(scores)), offsets, 5.0)
    unchunked_labels = language_id.viterbi_decode(*decode_args, piece_words=len(scores))
    assert np.array_equal(
        language_id.viterbi_decode(*decode_args, piece_words), unchunked_labels
    )


def test_training_uses_only_labelled_texts_with_letters(model):
    assert model.languages == ("ja", "ka", "ru", "ur")


def test_foreign_passage_gets_own_span_but_single_word_does_not(spark, model):
    prefix, passage, suffix = (
        generate_text(99, n, SYLLABLES[lang])
        for n, lang in ((30, "ka"), (10, "ur"), (30, "ka"))
    )
    with_passage, with_word = labelled(
        spark, model, f"🙂 {prefix}. {passage} {suffix}", f"{prefix} burgef {suffix}"
    )
    start = len(prefix) + 4
    end = start + len(passage)
    assert with_passage.spans == [
        (2, start - 2, "ka"),
        (start, end, "ur"),
        (end + 1, end + 1 + len(suffix), "ka"),
    ]
    primary_chars, foreign_chars = (
        len(text.replace(" ", "")) for text in (prefix + suffix, passage)
    )
    assert (with_passage.lang_pred, with_passage.score) == (
        "ka",
        primary_chars / (primary_chars + foreign_chars),
    )
    assert (len(with_word.spans), with_word.score) == (1, 1.0)


def test_unseen_letters_fall_back_to_script(spark, model):
    cyrillic, han, greek, tie = labelled(
        spark, model, "ЖЮЛЬ щёлк", "漢字", "αβγ", "дако tako"
    )
    assert (cyrillic.lang_pred, han.lang_pred) == ("ru", "ja")
    assert (greek.lang_pred in model.languages, greek.score) == (True, 0)
    assert (tie.lang_pred, tie.score) == ("ka", 0.5)


def test_edge_case_documents_are_undetermined_only_without_letters(spark, model):
    documents = [*make_edge_case_documents(), (50, "12 + 3 = 15"), (51, "\u0301")]
    rows = language_id.predict_languages(table(spark, documents), model).collect()
    expected = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in documents
    ]
    assert to_multiset(
        (row.doc_id, row.lang_pred == "und") for row in rows
    ) == to_multiset(expected)
    assert all(0 <= row.score <= 1 for row in rows)


def test_job_is_accurate_on_held_out_documents(spark, sample_data):
    documents = pq.read_table(f"{sample_data['medium']}/documents.parquet").to_pylist()
    predictions = {
        row.doc_id: row
        for row in jobs.identify_languages(spark, sample_data["medium"]).collect()
    }
    held_out = [doc for doc in documents if crc32(str(doc["doc_id"]).encode()) % 5 == 0]
    assert len(predictions) == len(documents)
    assert {doc_id for doc_id, row in predictions.items() if row.held_out} == {
        doc["doc_id"] for doc in held_out
    }
    assert (
        np.mean(
            [predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out]
        )
        > 0.98
    )


def test_untrained_model_predicts_undetermined(spark):
    empty_df = spark.createDataFrame([], "doc_id long, lang string, text string")
    untrained_model = language_id.train(empty_df)
    assert labelled(spark, untrained_model, "some words") == [(0, "und", 0.0, [])]
    assert language_id.predict_languages(empty_df, untrained_model).collect() == []


def test_sample_is_capped_per_class_and_independent_of_partitioning(spark):
    df = spark.range(2000).selectExpr(
        "id", "CASE WHEN id < 5 THEN 'rare' WHEN id > 9 THEN 'usual' END AS kind"
    )
    single_partition, multi_partition = (
        bounded_sample(df.repartition(n), 50, "kind").collect() for n in (1, 7)
    )
    assert to_multiset(single_partition) == to_multiset(multi_partition)
    assert to_multiset([row.kind] for row in single_partition) == {
        ("rare",): 5,
        ("usual",): 50,
    }
