"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, posexplode, when

from epilake.runtime import materialize

EDGE_SCHEMA = "node long, other long"
_EDGE_BATCH_SIZE = 1 << 20


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return an edge from each non-root ``node`` to its component's smallest node, ``other``.

    Each iteration first merges edges within partitions. Every node then hooks its smaller
    neighbours onto the smallest and shortcuts to that node's parent, so paths shrink geometrically.
    Iterations are materialized, which truncates the lineage and lets Spark split skewed joins on
    high-degree nodes.
    """
    while True:
        merged_df = (
            edges_df.select("node", "other")
            .hint("rebalance", "node")
            .mapInArrow(_merge_partition_edges, EDGE_SCHEMA)
        )
        edges_df = materialize(merged_df)
        if _is_star_forest(edges_df):
            return edges_df
        edges_df = _hook_and_shortcut(edges_df)


def with_component_min(
    nodes_df: DataFrame, components_df: DataFrame, value_col: str
) -> DataFrame:
    """Replace ``value_col`` with its minimum over the component of each ``node``."""
    labelled_df = materialize(with_component(nodes_df, components_df))
    min_df = materialize(
        labelled_df.groupBy("component").agg(F.min(value_col).alias(value_col))
    )
    return labelled_df.drop(value_col).join(min_df, "component").drop("component")


def with_component(nodes_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add a ``component`` column holding each ``node``'s root from `connected_components`."""
    joined_df = nodes_df.join(components_df, "node", "left")
    return joined_df.withColumn("component", coalesce("other", "node")).drop("other")


def spanning_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each non-root node of an in-memory graph and the smallest node in its component."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _merge_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def merge_batches(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(buffer).columns
        )
        return pa.record_batch(list(spanning_edges(*endpoints)), ["node", "other"])

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _EDGE_BATCH_SIZE:
            yield merge_batches(buffer)
            buffer = []
    if buffer:
        yield merge_batches(buffer)


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that each node has at most one parent and no node is both a parent and a child."""
    endpoints_df = edges_df.select(
        posexplode(array("node", "other")).alias("is_lower", "end")
    )
    counts_df = endpoints_df.groupBy("end").agg(
        (F.sum(1 - col("is_lower")) + F.max("is_lower")).alias("n")
    )
    return counts_df.filter(col("n") > 1).isEmpty()


def _hook_and_shortcut(edges_df: DataFrame) -> DataFrame:
    parents_df = materialize(
        edges_df.groupBy("node").agg(F.min("other").alias("parent"))
    )
    joined_df = edges_df.join(parents_df, "node").join(
        parents_df.toDF("other", "above"), "other", "left"
    )
    src = when(col("other") == col("parent"), col("node")).otherwise(col("parent"))
    return joined_df.select(
        src.alias("node"), coalesce("above", "other").alias("other")
    ).distinct()
