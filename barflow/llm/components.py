"""Connected components of a large graph.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): large-star and
small-star steps alternate until every component is a star centered on its minimum node. This takes
a logarithmic number of iterations even for long chains. Before each iteration, tasks contract the
edges within their own partition, which eliminates most of those iterations.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from barflow.functions.columns import explode_records
from barflow.llm.workers import Batches, map_batches
from barflow.operators.joins import join_aggregate
from barflow.sources import storage

EDGES_PER_CONTRACTION = 1_000_000


def connected_components(
    edges_df: DataFrame, at_once: int = EDGES_PER_CONTRACTION
) -> DataFrame:
    """Map each ``node`` of a two-column integer edge list to ``root``, its component's minimum.

    Root nodes have no row of their own. Each task buffers about ``at_once`` edges at a time.
    """
    edges_df = edges_df.toDF("node", "root")
    while True:
        contracted_df = map_batches(
            edges_df.distinct(),
            lambda batches: _contract_edges(batches, at_once),
            "node long, root long",
        )
        edges_df = storage.materialize(contracted_df)
        if _is_star_forest(edges_df):
            return edges_df
        edges_df = _small_star(_large_star(edges_df))


def _is_star_forest(edges_df: DataFrame) -> bool:
    endpoints_df = edges_df.select(
        explode_records([{"id": col("node"), "up": 1}, {"id": col("root"), "up": 0}])
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        F.sum("up").alias("up"), count("*").alias("all")
    )
    return degrees_df.filter((col("up") > 0) & (col("all") > 1)).count() == 0


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "root")
    joined_df = join_aggregate(edges_df, min_neighbours_df, "root", "left")
    return joined_df.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined_df = join_aggregate(edges_df, _min_neighbours(edges_df), "node")
    return joined_df.select(source_node, "least").toDF("node", "root")


def _contract_edges(batches: Batches, at_once: int) -> Batches:
    buffered, n_buffered = [], 0
    for batch in batches:
        for start in range(0, len(batch), at_once):
            buffered.append(
                np.stack(
                    [
                        column.to_numpy()
                        for column in batch.slice(start, at_once).columns
                    ]
                )
            )
            n_buffered += buffered[-1].shape[1]
            if n_buffered >= at_once:
                yield _local_star_edges(np.hstack(buffered))
                buffered, n_buffered = [], 0
    if buffered:
        yield _local_star_edges(np.hstack(buffered))


def _local_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to the minimum node of its local component."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
    is_non_root = nodes[roots] != nodes
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots][is_non_root]}
    )
