"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulewright.operators.common.lookup import Lookup
from rulewright.sources.scratch import materialize_to_parquet
from rulewright.sources.shipping import ship_library

# At or below this edge count, finishing in a single task is faster than further contraction.
MAX_TASK_EDGES = 500_000


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `component` id to `nodes` (a bigint `node`), given undirected `edges` (`a`, `b`)."""
    return _remap_merged_ids(
        nodes.withColumn("component", F.col("node")),
        "component",
        _build_merge_lookup(linked_components(edges)),
    )


def linked_components(edges: DataFrame, iteration: int = 0) -> DataFrame:
    """Return the `component` of every `node` that has an edge to another node.

    A component is identified by the id of one of its nodes. Each iteration merges every node into
    its neighbour with the smallest hash, which removes a constant fraction of the nodes regardless
    of the graph's diameter. Edges are never collected to the driver.
    """
    canonical_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    edges = materialize_to_parquet(canonical_edges.distinct())
    if edges.count() <= MAX_TASK_EDGES:
        ship_library(edges.sparkSession)
        return materialize_to_parquet(
            edges.coalesce(1).mapInArrow(
                _find_partition_components, "node bigint, component bigint"
            )
        )
    neighbours = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
    )
    merge_target = F.min_by(
        "neighbour", F.xxhash64("neighbour", F.lit(iteration))
    ).alias("component")
    node_mapping = materialize_to_parquet(neighbours.groupBy("node").agg(merge_target))
    merge_lookup = _build_merge_lookup(node_mapping)
    contracted_edges = _remap_merged_ids(
        _remap_merged_ids(edges, "a", merge_lookup), "b", merge_lookup
    )
    return materialize_to_parquet(
        _remap_merged_ids(
            node_mapping,
            "component",
            _build_merge_lookup(linked_components(contracted_edges, iteration + 1)),
        )
    )


def local_connected_components(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an in-memory edge list and the smallest id in each node's component."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
    return nodes, nodes[parents]


def _find_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        edges = pa.Table.from_batches(edge_batches)
        nodes, components = local_connected_components(
            edges["a"].to_numpy(), edges["b"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "component": components})


def _build_merge_lookup(node_mapping: DataFrame) -> Lookup:
    return Lookup(node_mapping.toDF("merged", "target"), ["merged"])


def _remap_merged_ids(df: DataFrame, node: str, merge_lookup: Lookup) -> DataFrame:
    """Replace the ids in column `node` with their merge targets, leaving unmatched ids unchanged."""
    joined = merge_lookup.attach_to(df.withColumnRenamed(node, "merged"), "left")
    return joined.withColumn(node, F.coalesce("target", "merged")).drop(
        "merged", "target"
    )
