"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014.

The edge count never increases, and the number of iterations is polylogarithmic in component size. Adjacency lists
are never collected: each node's minimum neighbor is computed with partial aggregation before the shuffle, then
attached with a join that adaptive query execution can split. Between these iterations, each task contracts
bounded chunks of edges locally, which resolves the many small components without a shuffle per hop.
"""

from collections.abc import Iterator
from functools import partial
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from millwright.operators.keyed import join_lookup
from millwright.scratch import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    input_edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes have no row of their own. Each iteration is materialized to shared storage, so losing an executor
    requires recomputing at most one iteration.
    """
    endpoints = greatest(*input_edges.columns).alias("node"), least(
        *input_edges.columns
    ).alias("other")
    edges = materialize(
        _drop_self_loops_and_duplicates(input_edges.select(*endpoints)), "links"
    )
    steps = cycle(
        [
            partial(_contract_edges, links_per_task=links_per_task),
            lambda df: _small_star(_large_star(df)),
        ]
    )
    while not _is_star_forest(edges):
        edges = materialize(next(steps)(edges), "links")
    return edges.withColumnRenamed("other", "root")


def _drop_self_loops_and_duplicates(edges: DataFrame) -> DataFrame:
    return edges.where(col("node") != col("other")).distinct()


def _contract_edges(edges: DataFrame, links_per_task: int) -> DataFrame:
    """Replace each chunk of edges with a star forest that preserves its connectivity."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_task:
                yield _compute_local_components(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _compute_local_components(pa.Table.from_batches(buffer))

    return edges.coalesce(edges.count() // links_per_task + 1).mapInArrow(
        contract_partition, edges.schema
    )


def _compute_local_components(edges: pa.Table) -> pa.RecordBatch:
    """Compute connected components in memory with a vectorized union-find.

    Attaches each edge's larger root to its smaller root and compresses paths until no edge spans two trees.
    """
    nodes, endpoint_indices = np.unique(
        [column.to_numpy() for column in edges.columns], return_inverse=True
    )
    roots = np.arange(len(nodes))
    while ((root_pairs := roots[endpoint_indices])[0] != root_pairs[1]).any():
        np.minimum.at(roots, root_pairs.max(axis=0), root_pairs.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return pa.record_batch({"node": nodes, "other": nodes[roots]}).filter(
        nodes != nodes[roots]
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _with_min_neighbor(edges: DataFrame, edges_to_smaller: DataFrame) -> DataFrame:
    """Add ``lowest``: each node's minimum neighbor, or the node itself if it has no smaller neighbor."""
    min_neighbors = edges_to_smaller.groupBy("node").agg(F.min("other").alias("lowest"))
    return join_lookup(edges, min_neighbors, ["node"]).withColumn(
        "lowest", coalesce("lowest", "node")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    reversed_edges = edges.select("other", "node").toDF("node", "other")
    return _drop_self_loops_and_duplicates(
        _with_min_neighbor(reversed_edges, edges)
        .select("other", "lowest")
        .toDF("node", "other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    src = when(col("other") == col("lowest"), col("node")).otherwise(col("other"))
    return _drop_self_loops_and_duplicates(
        _with_min_neighbor(edges, edges).select(src, "lowest").toDF("node", "other")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("other").alias("lowest"))
    )
    return nodes.where((col("lowest") < col("node")) & (col("degree") > 1)).count() == 0
