"""Connected components of a graph of any size and shape.

Each task first computes the components of its own partition, leaving only cross-partition edges.
While too many remain, they are reduced by randomized contraction (Bögeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020). Each iteration is expected to remove a
constant fraction of the nodes and never adds edges, so long chains take O(log n) iterations.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, when, xxhash64

from fieldtoll.core.distribution import cluster_for_write, prepare_lookup_side
from fieldtoll.core.workspace import materialize

# Pickle this module by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# 16 MB of node IDs. Below this many edges, further iterations cost more than they save.
EDGES_PER_TASK = 1_000_000


def with_components(
    nodes: DataFrame,
    node_col: str,
    edges: DataFrame,
    edges_per_task: int = EDGES_PER_TASK,
    connected_only: bool = False,
) -> DataFrame:
    """Add a `component` column that identifies each node's connected component.

    `node_col` names a bigint column, and the first two columns of `edges` are bigint node IDs.
    Edges are initially partitioned by any remaining columns, or else by the first; this affects
    only performance. A component ID is the ID of one of its members. Isolated nodes get their own
    ID, or are dropped if `connected_only` is set. Every iteration is written to shared storage.
    """
    src_col, dst_col, *partition_cols = edges.columns
    clustered_edges = cluster_for_write(
        edges.filter(col(src_col) != col(dst_col)), partition_cols or [src_col]
    )
    local_components = _find_local_components(
        clustered_edges.select(src_col, dst_col), edges_per_task
    )
    contractions = [
        local_components.groupBy("member").agg(F.min("leader").alias("leader"))
    ]
    edges = _distinct_edges(star_edges(local_components, "leader", ["member"]))
    while (edge_count := edges.count()) > edges_per_task:
        representatives = materialize(
            _pick_min_hash_representatives(edges, seed=len(contractions))
        )
        contractions.append(representatives)
        edges = _distinct_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "low", representatives), "high", representatives
            )
        )
    if edge_count:
        contractions.append(_find_local_components(edges.coalesce(1), edges_per_task))
    roots = contractions.pop()
    for representatives in reversed(contractions):
        roots = materialize(_relabel_nodes(representatives, "leader", roots))
    if connected_only:
        return nodes.join(
            prepare_lookup_side(roots.toDF(node_col, "component")), node_col
        )
    return _relabel_nodes(
        nodes.withColumn("component", col(node_col)), "component", roots
    )


def star_edges(nodes: DataFrame, node_col: str, keys: list[str]) -> DataFrame:
    """Connect all nodes with equal keys to a hub, using one edge per node rather than per pair."""
    hubs = nodes.groupBy(*keys).agg(
        F.min(node_col).alias("hub"), F.max(node_col).alias("last")
    )
    multi_node_hubs = hubs.filter("hub != last").drop("last")
    return nodes.join(prepare_lookup_side(materialize(multi_node_hubs)), keys).select(
        "hub", node_col
    )


def _pick_min_hash_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours."""

    def hash_node(node: Column | str) -> Column:
        return xxhash64(lit(seed), node)

    symmetric_edges = edges.selectExpr(
        "stack(2, low, high, high, low) AS (member, other)"
    )
    min_neighbours = symmetric_edges.groupBy("member").agg(
        min_by("other", hash_node("other")).alias("other")
    )
    representative = when(hash_node("other") < hash_node("member"), col("other"))
    return min_neighbours.select(
        "member", representative.otherwise(col("member")).alias("leader")
    )


def _relabel_nodes(
    df: DataFrame, node_col: str, representatives: DataFrame
) -> DataFrame:
    """Replace each node in `node_col` with its representative, if it has one."""
    node_mapping = prepare_lookup_side(representatives.toDF("moved_from", "moved_to"))
    return (
        df.join(node_mapping, col(node_col) == col("moved_from"), "left")
        .withColumn(node_col, coalesce("moved_to", node_col))
        .drop("moved_from", "moved_to")
    )


def _distinct_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.toDF("one", "other").filter("one != other")
    canonical_edges = non_loop_edges.selectExpr(
        "least(one, other) AS low", "greatest(one, other) AS high"
    )
    return materialize(canonical_edges.distinct())


def _find_local_components(edges: DataFrame, chunk_size: int) -> DataFrame:
    """Map each `member` to its `leader`, the smallest node connected to it within a partition.

    Edges are processed in chunks, so a member gets one row for each chunk it appears in.
    """

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(
                np.column_stack([column.to_numpy() for column in batch.columns])
            )
            if sum(map(len, chunk)) > chunk_size:
                yield _label_components(np.concatenate(chunk))
                chunk = []
        if chunk:
            yield _label_components(np.concatenate(chunk))

    return materialize(
        edges.mapInArrow(label_partition, "member bigint, leader bigint")
    )


def _label_components(edges: np.ndarray) -> pa.RecordBatch:
    """Label components with a vectorized union-find (union by smallest root, path compression)."""
    node_ids, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    parent = np.arange(len(node_ids))
    while len(endpoints):
        np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    return pa.record_batch({"member": node_ids, "leader": node_ids[parent]})
