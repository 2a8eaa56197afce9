"""Tests for Hilbert curve nearest-neighbour search: recall, exact scores and tie-breaking."""

from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barflow.llm import jobs, nearest
from barflow.llm.hilbert import hilbert_keys
from tests.llm.corpus import make_df_with_conflicting_columns


def make_embeddings_df(spark, rows):
    columns = {
        "vec_id": pa.array([vec_id for vec_id, _ in rows], pa.int64()),
        "embedding": pa.array([vector for _, vector in rows], pa.list_(pa.float32())),
    }
    return make_df_with_conflicting_columns(spark, columns).repartition(3)


def compute_recall(neighbours, matrix, query_ids, k):
    """Check scores and return recall@k against brute force. Vector ids must be row indices."""
    ground_truth = {
        (query_id, int(neighbour_id))
        for query_id in query_ids
        for ranked_ids in [np.argsort(-(matrix @ matrix[query_id]), kind="stable")]
        for neighbour_id in ranked_ids[ranked_ids != query_id][:k]
    }
    assert len(neighbours) == len(ground_truth)
    for row in neighbours:
        assert row.score == pytest.approx(
            matrix[row.query_id] @ matrix[row.vec_id], rel=1e-12
        )
    return len(ground_truth & {(row.query_id, row.vec_id) for row in neighbours}) / len(
        ground_truth
    )


@pytest.mark.parametrize(("axes", "bits"), [(1, 3), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_search_handles_invalid_vectors_and_duplicate_ids(spark):
    valid_rows = [
        (0, [1, 1]),
        (1, [5, 0]),
        (1, [5, 0]),
        (3, [2, 0]),
        (2, [0, 2]),
        (4, [-1]),
        (4, [9, 9]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    embeddings_df = make_embeddings_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 20), (None, [1, 1])]
    )
    neighbours_df = nearest.search(
        embeddings_df, embeddings_df.filter("vec_id = 0 OR vec_id >= 20")
    )
    assert sorted(neighbours_df.collect()) == [
        (0, 1, 1, 5.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, 2.0),
        (0, 4, 4, -1.0),
    ]
    assert [dtype for _, dtype in neighbours_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]


def test_small_window_has_high_recall_on_clustered_vectors(spark):
    rng = np.random.default_rng(0)
    matrix = (
        rng.normal(size=(150, 24)).repeat(20, axis=0) + rng.normal(size=(3000, 24)) / 20
    )
    matrix = (
        (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
        .astype("f")
        .astype(float)
    )
    embeddings_df = make_embeddings_df(spark, list(enumerate(matrix)))
    neighbours_df = nearest.search(
        embeddings_df,
        embeddings_df.filter("vec_id % 20 = 0"),
        10,
        window=20,
        block_rows=64,
    )
    assert (
        compute_recall(neighbours_df.collect(), matrix, range(0, 3000, 20), 10) > 0.95
    )


def test_window_adapts_to_unequal_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(1)
    matrix = np.round(rng.normal(size=(1500, 8)) * rng.uniform(2, 30, (1500, 1)))
    matrix[::3] = matrix[0]
    embeddings_df = make_embeddings_df(spark, list(enumerate(matrix)))
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    neighbours_df = nearest.search(embeddings_df, queries_df, 5, block_rows=100)
    recall = compute_recall(neighbours_df.collect(), matrix, range(0, 1500, 20), 5)
    assert recall >= 0.9
    assert nearest.measure_recall(neighbours_df, embeddings_df, queries_df, 5) == recall


def test_duplicate_vectors_return_lowest_ids_excluding_query(spark):
    embeddings_df = make_embeddings_df(
        spark, [(vec_id, [1.0, 2.0]) for vec_id in range(300)]
    )
    queries_df = embeddings_df.filter("vec_id IN (0, 2, 3, 299)")
    neighbours_df = nearest.search(
        embeddings_df, queries_df, k=3, window=400, block_rows=128
    )
    expected_ids = {0: (1, 2, 3), 2: (0, 1, 3), 3: (0, 1, 2), 299: (0, 1, 2)}
    assert sorted(neighbours_df.collect()) == [
        (query_id, rank, neighbour_id, 5.0)
        for query_id in expected_ids
        for rank, neighbour_id in enumerate(expected_ids[query_id], 1)
    ]


def test_job_meets_recall_target_on_sample_data(spark, sample_data):
    embeddings = pq.read_table(f"{sample_data['large']}/embeddings.parquet").sort_by(
        "vec_id"
    )
    matrix = np.array(embeddings["embedding"].to_pylist())
    neighbours = sorted(jobs.find_neighbours(spark, sample_data["large"]).collect())
    assert compute_recall(neighbours, matrix, range(0, len(matrix), 20), 20) >= 0.9
    assert neighbours == sorted(
        neighbours, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    assert [row.rank for row in neighbours] == [*range(1, 21)] * (len(neighbours) // 20)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    assert (
        nearest.search(
            make_embeddings_df(spark, rows), make_embeddings_df(spark, rows)
        ).collect()
        == []
    )
