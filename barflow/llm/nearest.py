"""Approximate nearest neighbour search by inner product, using shifted space-filling curves.

Vectors and queries are sorted along several Hilbert curves by range partitioning on their keys.
Each query is compared with the vectors in a window around its position on each curve, and the
candidates from all windows are merged and ranked by exact score.

The window size is calibrated from the data: a sample of queries is answered by brute force, and the
smallest window that reaches the target recall on them is used. It is small for vectors with real
structure, and approaches the whole table for uniformly random ones.
"""

import logging
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    exists,
    explode,
    floor,
    forall,
    greatest,
    hypot,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    size,
    when,
)

from barflow.llm.hilbert import Curves
from barflow.llm.sampling import bounded_sample
from barflow.llm.workers import Batches, group_sorted_batches, map_batches
from barflow.sources import storage

log = logging.getLogger(__name__)

FIT_SAMPLE_ROWS = 4096
PROBE_QUERIES = 256
BLOCK_ROWS = 8192

_QUERIES_PER_STEP = 128
_ROW_NUMBER_BITS = 33
_HITS_SCHEMA = "query_id long, vec_id long, score double"


def search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    n_curves: int = 8,
    target_recall: float = 0.96,
    window: int | None = None,
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. The score is the inner product in double
    precision; ties go to the smaller id, and a query never matches its own id. Every vector is
    indexed, and the curves are fitted on ``FIT_SAMPLE_ROWS`` of them. ``window`` is the number of
    positions to search on either side of a query. If omitted, it is calibrated for
    ``target_recall`` on ``PROBE_QUERIES`` queries.

    A row is skipped if its id is null, or its vector is null, zero, or has a null or non-finite
    component. Duplicate ids are deduplicated, keeping the lexicographically smallest vector. Shorter
    vectors are zero-padded. Other columns are ignored, and the result is empty if either input is.
    """
    points = storage.materialize(_union_points(vectors, queries))
    index_points = points.filter(~col("is_query"))
    query_points = points.filter("is_query")
    norm = aggregate("vector", lit(0.0), lambda acc, x: hypot(acc, x))
    n_points, n_queries, dimension, max_norm = points.agg(
        count("*"),
        count_if("is_query"),
        F.max(size("vector")),
        F.max(when(~col("is_query"), least(norm, lit(sys.float_info.max)))),
    ).first()
    if n_queries in (0, n_points):
        return _top_k(points.sparkSession.createDataFrame([], _HITS_SCHEMA), k)

    sample = bounded_sample(index_points, FIT_SAMPLE_ROWS).toArrow().sort_by("id")
    curves = Curves.fit(
        _to_matrix(sample["vector"], dimension), max_norm, n_curves, seed
    )
    positions = _curve_positions(points, curves, dimension, n_points)
    if window is None:
        exact_knn = _brute_force_knn(
            index_points,
            bounded_sample(query_points, PROBE_QUERIES).toArrow(),
            dimension,
            k,
        )
        # Use at least 4k: queries also occupy positions, and the window is one-sided at a curve's ends.
        window = max(_calibrate_window(exact_knn, positions, target_recall), 4 * k)
        log.info(
            "searching %d of %d places on either side of each query", window, n_points
        )
    return _top_k(
        _search_windows(points, positions, dimension, n_points, window, block_rows, k),
        k,
    )


def measure_recall(
    results: DataFrame,
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    n_queries: int = 1000,
) -> float:
    """Return recall@k of ``results``, measured against brute force on ``n_queries`` sampled queries."""
    points = _union_points(vectors, queries)
    (dimension,) = points.agg(F.max(size("vector"))).first()
    probes = bounded_sample(
        points.filter("is_query").select("vector", "id"), n_queries
    ).toArrow()
    exact_knn = _brute_force_knn(
        points.filter(~col("is_query")), probes, dimension or 0, k
    )
    joined = exact_knn.drop("rank").join(results, ["query_id", "vec_id"], "left")
    n_found, n_true = joined.agg(count("rank"), count("*")).first()
    return n_found / n_true if n_true else 1.0


def _union_points(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """Union and deduplicate the valid rows of both inputs as ``id``, ``is_query`` and ``vector``."""

    def to_points(rows: DataFrame, is_query: bool) -> DataFrame:
        columns = [col("vec_id").cast("long"), lit(is_query), "embedding"]
        return rows.select(*columns).toDF("id", "is_query", "vector")

    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )
    points = (
        to_points(vectors, False).unionByName(to_points(queries, True)).filter(is_valid)
    )
    return points.groupBy("id", "is_query").agg(F.min("vector").alias("vector"))


def _curve_positions(
    points: DataFrame, curves: Curves, dimension: int, n_points: int
) -> DataFrame:
    """Return each point's position (``place``) on each ``curve``.

    Ties are broken by id, so identical vectors can be spread across partitions.
    """

    def add_keys(batches: Batches) -> Batches:
        for batch in batches:
            is_query = batch["is_query"].to_numpy(zero_copy_only=False)
            vectors = _to_matrix(batch["vector"], dimension)
            for curve, keys in enumerate(curves.keys(vectors, is_query)):
                columns = [
                    np.full(len(batch), curve),
                    keys,
                    batch["id"],
                    batch["is_query"],
                ]
                yield pa.record_batch(columns, names=["curve", "key", "id", "is_query"])

    keyed = map_batches(
        points, add_keys, "curve long, key long, id long, is_query boolean"
    )
    row_id = col("serial")
    ordered = storage.materialize(
        keyed.repartitionByRange(*keyed.columns)
        .sortWithinPartitions(*keyed.columns)
        .select(
            "curve", "id", "is_query", monotonically_increasing_id().alias("serial")
        )
    ).withColumn("part", shiftright(row_id, _ROW_NUMBER_BITS))
    # The unpartitioned window only sees one row per range partition.
    rows_before = F.sum("count").over(Window.orderBy("part")) - col("count")
    partition_offsets = (
        ordered.groupBy("part").count().select("part", rows_before.alias("before"))
    )
    position = (
        col("before") + row_id % (1 << _ROW_NUMBER_BITS) - col("curve") * n_points
    )
    return ordered.join(broadcast(partition_offsets), "part").select(
        "curve", "id", "is_query", position.alias("place")
    )


def _calibrate_window(
    exact_knn: DataFrame, positions: DataFrame, target_recall: float
) -> int:
    """Return the smallest window that covers ``target_recall`` of the true pairs on their best curve."""
    query_positions, index_positions = (
        positions.filter(col("is_query") == is_query).select(
            "curve", col("id").alias(f"{side}_id"), col("place").alias(f"{side}_place")
        )
        for side, is_query in (("query", True), ("vec", False))
    )
    # Both broadcasts are bounded by (probe queries * k * curves) rows.
    probe_positions = query_positions.join(broadcast(exact_knn), "query_id")
    pairs = index_positions.join(broadcast(probe_positions), ["curve", "vec_id"])
    distance = F.min(F.abs(col("query_place") - col("vec_place"))).alias("distance")
    distances = (
        pairs.groupBy("query_id", "vec_id")
        .agg(distance)
        .toArrow()["distance"]
        .to_numpy()
    )
    return (
        int(np.quantile(distances, target_recall, method="higher"))
        if len(distances)
        else 0
    )


def _search_windows(
    points: DataFrame,
    positions: DataFrame,
    dimension: int,
    n_points: int,
    window: int,
    block_rows: int,
    k: int,
) -> DataFrame:
    """Partition the curves into blocks and search each with the queries whose window overlaps it."""

    def search_blocks(batches: Batches) -> Batches:
        loaded_key, vector_block = None, None
        for (curve, block, is_query), rows in group_sorted_batches(
            batches, "curve", "block", "is_query"
        ):
            if not is_query:
                loaded_key = (curve, block)
                vector_block = _VectorBlock(pa.Table.from_batches(rows), dimension)
            elif loaded_key == (curve, block):
                for query_batch in rows:
                    yield from vector_block.nearest(query_batch, k, window)

    def to_block_id(position: Column) -> Column:
        return floor(least(greatest(position, lit(0)), lit(n_points - 1)) / block_rows)

    position = col("place")
    radius = when(col("is_query"), window).otherwise(0)
    block_ids = sequence(to_block_id(position - radius), to_block_id(position + radius))
    partitioned = (
        points.join(positions, ["id", "is_query"])
        .withColumn("block", explode(block_ids))
        .repartition("curve", "block")
        .sortWithinPartitions("curve", "block", "is_query", "place")
    )
    return map_batches(partitioned, search_blocks, _HITS_SCHEMA)


def _brute_force_knn(
    index_points: DataFrame, probes: pa.Table, dimension: int, k: int
) -> DataFrame:
    """Return the exact ``k`` nearest neighbours for a query table small enough to broadcast."""
    broadcast_probes = index_points.sparkSession.sparkContext.broadcast(probes)

    def search_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield from _VectorBlock(batch, dimension).nearest(broadcast_probes.value, k)

    return _top_k(map_batches(index_points, search_batches, _HITS_SCHEMA), k)


def _top_k(hits: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct hits per query. Each task shuffles only its local top hits."""
    nearest_first = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = hits.withColumn("rank", dense_rank().over(nearest_first)).filter(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score").distinct()


class _VectorBlock:
    """An in-memory block of vectors. Windowed search requires rows sorted by ``place``."""

    def __init__(self, rows: pa.Table | pa.RecordBatch, dimension: int):
        self._rows = rows
        self._ids = rows["id"].to_numpy()
        self._vectors = _to_matrix(rows["vector"], dimension)
        self._largest = np.abs(self._vectors).max(initial=0)
        is_duplicate = (self._vectors[1:] == self._vectors[:-1]).all(axis=1)
        # A run is a sequence of consecutive identical vectors with ascending ids.
        self._runs = np.append(
            0, np.cumsum(~is_duplicate | (self._ids[1:] < self._ids[:-1]))
        )

    def nearest(
        self, queries: pa.Table | pa.RecordBatch, k: int, window: int | None = None
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query's top ``k`` vectors in the block, within ``window`` positions if given."""
        for start in range(0, len(queries), _QUERIES_PER_STEP):
            chunk = queries.slice(start, _QUERIES_PER_STEP)
            query_ids = chunk["id"].to_numpy()
            row_slice = slice(None)
            in_window = True
            if window is not None:
                query_pos = chunk["place"].to_numpy()[:, None]
                vec_pos = self._rows["place"].to_numpy()
                row_slice = slice(
                    *np.searchsorted(
                        vec_pos,
                        [query_pos.min() - window, query_pos.max() + window + 1],
                    )
                )
                in_window = (vec_pos[row_slice] >= query_pos - window) & (
                    vec_pos[row_slice] <= query_pos + window
                )
            eligible = in_window & (query_ids[:, None] != self._ids[row_slice])
            # Ties go to the smaller id, so only a run's first k vectors other than the query can rank.
            runs, lag = self._runs[row_slice], k + 1
            eligible[:, lag:] &= ~(eligible[:, :-lag] & (runs[lag:] == runs[:-lag]))
            if eligible.any():
                query_vectors = _to_matrix(chunk["vector"], self._vectors.shape[1])
                yield self._best(query_ids, query_vectors, row_slice, eligible, k)

    def _best(
        self,
        query_ids: np.ndarray,
        query_vectors: np.ndarray,
        row_slice: slice,
        eligible: np.ndarray,
        k: int,
    ) -> pa.RecordBatch:
        # Rounding in a matrix product varies by position, so it is only used to select candidates.
        # These are rescored with a fixed summation order, so that identical vectors tie exactly.
        vec_ids = self._ids[row_slice]
        vectors = self._vectors[row_slice]
        approx_scores = np.where(eligible, query_vectors @ vectors.T, -np.inf)
        kth = max(len(vectors) - k, 0)
        tolerance = 1e-12 * self._largest * np.abs(query_vectors).sum(axis=1)
        threshold = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance
        query_idx, vec_idx = np.nonzero(
            eligible & (approx_scores >= threshold[:, None])
        )
        scores = np.zeros(len(query_idx))
        for query_coords, vec_coords in zip(query_vectors.T, vectors.T):
            scores += query_coords[query_idx] * vec_coords[vec_idx]

        order = np.lexsort((vec_ids[vec_idx], -scores, query_idx))
        top_idx = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        columns = [
            query_ids[query_idx[top_idx]],
            vec_ids[vec_idx[top_idx]],
            scores[top_idx],
        ]
        return pa.record_batch(columns, names=["query_id", "vec_id", "score"])


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimension))
    value_mask = (
        np.arange(dimension) < pc.list_value_length(vectors).to_numpy()[:, None]
    )
    matrix[value_mask] = pc.list_flatten(vectors).to_numpy()
    return matrix
