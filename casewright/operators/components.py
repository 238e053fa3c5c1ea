"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is
logarithmic in the length of the longest chain, and no task holds more than one chunk of edges. Leaves are pruned
in each iteration to shrink the graph, and are assigned to their parents' components at the end.
An edge always points from a ``node`` to a smaller ``parent``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, least

from casewright.operators.joins import skew_join
from casewright.scratch import Workspace, materialize

# Number of edges a task holds in memory at a time.
EDGES_PER_CHUNK = 500_000


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, for an in-memory graph with edges ``(src, dst)``."""
    root = np.arange(num_nodes)
    while ((src_root := root[src]) != (dst_root := root[dst])).any():
        np.minimum.at(
            root, np.maximum(src_root, dst_root), np.minimum(src_root, dst_root)
        )
        while ((grandparent := root[root]) != root).any():
            root = grandparent
    return root


def _contract_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Point each node at the smallest node it is connected to within this batch."""
    node_ids = pc.unique(pa.concat_arrays(edges.columns)).sort()
    root = find_component_roots(
        len(node_ids),
        *(pc.index_in(column, node_ids).to_numpy() for column in edges.columns),
    )
    non_roots = np.flatnonzero(root != np.arange(len(node_ids)))
    return pa.record_batch(
        [node_ids.take(non_roots), node_ids.take(root[non_roots])], schema=edges.schema
    )


def _contract_chunks(edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    """Contract the edges chunk by chunk within each partition.

    Like a map-side combine, this is only an optimization: it saves iterations without changing the components.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= edges_per_chunk:
                yield _contract_edges(pa.concat_batches(chunk))
                chunk = []
        if chunk:
            yield _contract_edges(pa.concat_batches(chunk))

    return edges.mapInArrow(contract_partition, edges.schema)


def _jump_pointers(edges: DataFrame, pointers: DataFrame) -> DataFrame:
    """Replace each parent with its own parent in ``pointers``, if any. ``pointers`` has at most one edge per node."""
    joined = skew_join(
        edges,
        pointers.selectExpr("node AS parent", "parent AS above"),
        ["parent"],
        "left",
    )
    return joined.select("node", coalesce("above", "parent").alias("parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    return _jump_pointers(
        edges, edges.groupBy("node").agg(F.min("parent").alias("parent"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined = skew_join(
        edges, edges.groupBy("node").agg(F.min("parent").alias("smallest")), ["node"]
    )
    return joined.selectExpr(
        "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    )


def _non_leaf_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that have a parent and at least one other edge. All other nodes with a parent are leaves."""
    endpoints = edges.select(
        expr("stack(2, node, true, parent, false) AS (node, has_parent)")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("has_parent").alias("has_parent"), count("*").alias("edges")
    )
    return degrees.filter("has_parent AND edges > 1").select("node")


def connected_components(
    links: DataFrame, src_col: str, dst_col: str, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return ``(node, root)`` for every node linked to another, where ``root`` is the smallest in its component."""
    endpoints = greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias(
        "parent"
    )
    with Workspace() as workspace:
        edges = workspace.store(
            links.filter(col(src_col) != col(dst_col)).select(*endpoints)
        )
        pruned_leaves = []
        while edges.count() > edges_per_chunk:
            # Sorting co-locates nearby ids. It also makes chunk boundaries deterministic across task retries;
            # mixing the output of two different contractions could lose edges.
            sorted_edges = edges.distinct().orderBy("parent", "node")
            edges = workspace.store(
                _contract_chunks(sorted_edges, edges_per_chunk).distinct(),
                replacing=edges,
            )
            inner_nodes = workspace.store(_non_leaf_nodes(edges))
            if inner_nodes.isEmpty():
                break
            pruned_leaves.append(
                workspace.store(skew_join(edges, inner_nodes, ["node"], "left_anti"))
            )
            inner_edges = skew_join(edges, inner_nodes, ["node"], "left_semi")
            edges = workspace.store(
                _large_star(inner_edges).distinct(), replacing=edges
            )
            edges = workspace.store(_small_star(edges), replacing=edges)
            workspace.discard(inner_nodes)
        else:
            # The remaining edges fit in one chunk, so a single contraction reduces them to stars.
            edges = workspace.store(
                _contract_chunks(edges.coalesce(1), edges_per_chunk), replacing=edges
            )
        for leaves in reversed(pruned_leaves):
            edges = workspace.store(
                edges.unionByName(_jump_pointers(leaves, edges)), replacing=edges
            )
        roots = edges.select(col("parent").alias("node"), "parent").distinct()
        return materialize(edges.unionByName(roots).withColumnRenamed("parent", "root"))
