"""Connected components for graphs of any size and diameter, with bigint node ids."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, posexplode, when

from logloom.llm.batches import map_tasks, stored
from logloom.operators.skew import salted_join

EDGES_PER_TASK = 500_000


def build_spanning_stars(edges: np.ndarray) -> np.ndarray:
    """Connect each non-root node to its component's minimum node. Edge arrays have shape (2, n)."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
    star_edges = np.stack([nodes, nodes[parents]])
    return star_edges[:, star_edges[0] != star_edges[1]]


def _contract_partitions(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Contract each partition's edges into stars, buffering a bounded number of edges at a time."""

    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        buffer, edge_count = [], 0
        for batch in batches:
            buffer.append(np.stack([batch["high"], batch["low"]]))
            edge_count += batch.num_rows
            if edge_count >= edges_per_task:
                yield build_spanning_stars(np.hstack(buffer))
                buffer, edge_count = [], 0
        if buffer:
            yield build_spanning_stars(np.hstack(buffer))

    num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
    return map_tasks(
        edges.coalesce(num_partitions), contract_partition, "high bigint, low bigint"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("high", "low")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), count("*").alias("links")
    )
    return degrees.where((col("end") == 0) & (col("links") > 1)).count() == 0


def _with_min_neighbour(edges: DataFrame, join_key: str) -> DataFrame:
    min_neighbours = edges.groupBy(col("high").alias(join_key)).agg(
        F.min("low").alias("least")
    )
    return salted_join(edges, min_neighbours, [join_key])


def _run_star_steps(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step (Kiveris et al., 2014). Neither adds edges."""
    large_star_df = _with_min_neighbour(edges, "low")
    large_star_df = stored(
        large_star_df.select("high", coalesce("least", "low").alias("low"))
    )
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    small_star_df = _with_min_neighbour(large_star_df, "high")
    return small_star_df.select(
        new_high.alias("high"), col("least").alias("low")
    ).distinct()


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` connected by a `(high, low)` edge with its component's minimum as `root`.

    Every iteration is materialised, so losing an executor only recomputes part of one iteration.
    """
    while True:
        edges = stored(_contract_partitions(stored(edges), edges_per_task))
        if _is_star_forest(edges):
            break
        edges = _run_star_steps(edges)
    members = edges.select(explode(array("high", "low")).alias("node"), "low")
    return members.withColumnRenamed("low", "root").distinct()


def propagate_component_min(
    nodes: DataFrame, edges: DataFrame, node_col: str, value_col: str
) -> DataFrame:
    """Replace each distinct node's `value_col` with the minimum in its connected component."""
    roots = connected_components(edges).withColumnRenamed("node", node_col)
    joined_df = stored(nodes.select(node_col, value_col).join(roots, node_col, "left"))
    connected_df = joined_df.where(col("root").isNotNull())
    component_mins = connected_df.groupBy("root").agg(F.min(value_col).alias(value_col))
    labelled_df = salted_join(
        connected_df.drop(value_col), component_mins, ["root"], "inner"
    )
    return joined_df.where(col("root").isNull()).unionByName(labelled_df).drop("root")
