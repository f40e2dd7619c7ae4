"""Distributed connected components over an edge list. No component or node's edges need to fit in one task."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from martloom.llm.tasks import Columns, map_batches
from martloom.operators.lookup import lookup_dimension
from martloom.sources.scratch import materialize_to_parquet


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """For nodes 0 to ``num_nodes - 1``, return the smallest node reachable over the undirected edges ``src[i]``-``dst[i]``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _to_star_edges(batch: pa.RecordBatch) -> Columns:
    """Replace a batch's edges with one edge from each non-root node to the smallest node reachable within the batch."""
    nodes, endpoint_indices = np.unique(
        np.concatenate([column.to_numpy() for column in batch.columns]),
        return_inverse=True,
    )
    parents = nodes[find_local_roots(len(nodes), *endpoint_indices.reshape(2, -1))]
    return nodes[parents < nodes], parents[parents < nodes]


def _find_min_parents(edges_df: DataFrame) -> DataFrame:
    """Return each non-root node's ``least_parent``. ``is_settled`` is true if the node has a single parent and no children."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, parent, parent, null) as (node, parent)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.min("parent").alias("least_parent"),
        expr("min(parent) = max(parent) and count(parent) = count(*) as is_settled"),
    )
    return nodes_df.where("least_parent is not null")


def _compress_paths(edges_df: DataFrame, min_parents_df: DataFrame) -> DataFrame:
    """Point each node at its grandparent, and reattach its other parents to its minimum parent."""
    edges_df = lookup_dimension(
        lookup_dimension(edges_df, min_parents_df, "node"),
        min_parents_df.toDF("parent", "grandparent"),
        "parent",
    )
    return edges_df.selectExpr(
        "if(parent = least_parent, node, least_parent) as a",
        "coalesce(grandparent, parent) as b",
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, the smallest node it is connected to. Root nodes are omitted.

    ``edges_df`` has two non-null long columns. Each iteration halves the depth of every tree, never increases the edge
    count, and is materialized to the shared scratch directory, so executor loss only recomputes part of one iteration.
    """
    while True:
        star_edges_df = materialize_to_parquet(
            map_batches(edges_df, _to_star_edges, "node long, parent long")
        )
        nodes_df = materialize_to_parquet(_find_min_parents(star_edges_df))
        min_parents_df = nodes_df.drop("is_settled")
        if nodes_df.where("not is_settled").isEmpty():
            return min_parents_df.toDF("node", "component")
        edges_df = _compress_paths(star_edges_df, min_parents_df)
