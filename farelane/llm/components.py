"""Connected components for near-duplicate graphs, which have many components, most of them tiny."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, pmod, xxhash64

from farelane.operators.joins import lookup_join
from farelane.sources.scratch import materialize


def find_component_roots(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an edge list and, for each, the index of the smallest node in its component."""
    nodes, endpoints = np.unique(
        np.concatenate([sources, targets]), return_inverse=True
    )
    parent = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, parent


def spanning_forest(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to its component root, preserving connectivity."""
    nodes, roots = find_component_roots(sources, targets)
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def component_labels(
    links: DataFrame, block_links: int = 1 << 19, depth: int = 0
) -> DataFrame:
    """Return each ``node`` and its component ``label``, given edges with bigint ``source`` and ``target``.

    Nodes are hash-partitioned into blocks of about ``block_links`` edges, with a hub's edges assigned to its
    neighbours' blocks. Each block computes its local components, these are contracted to single nodes, and
    the function recurses on the remaining edges. Since a block sees whole paths rather than just direct
    neighbours, this converges in very few passes, each over a much smaller table.
    """
    links = materialize(links.select("source", "target"))
    num_blocks = math.ceil(links.count() / block_links)
    adjacency = links.selectExpr(
        "stack(2, source, target, target, source) AS (node, neighbour)"
    )
    if num_blocks > 1:
        adjacency = _prune_hub_edges(adjacency, block_links)
    block_edges = adjacency.withColumn(
        "block", pmod(xxhash64("node"), max(num_blocks, 1))
    )
    local_labels = block_edges.groupBy("block").applyInArrow(
        _merge_block, "node bigint, label bigint"
    )
    if num_blocks <= 1:
        return local_labels

    # Picking labels by a hash that varies per pass shrinks even a path graph by a constant fraction.
    selected_label = min_by("label", xxhash64("label", lit(depth))).alias("label")
    labels = materialize(local_labels.groupBy("node").agg(selected_label))
    for endpoint in ("source", "target"):
        labelled_edges = lookup_join(
            links, labels.withColumnRenamed("node", endpoint), [endpoint], "inner"
        )
        links = labelled_edges.withColumn(endpoint, col("label")).drop("label")
    contracted_edges = links.selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    )
    next_labels = component_labels(
        contracted_edges.filter("source != target").distinct(), block_links, depth + 1
    )
    merged = lookup_join(labels, next_labels.toDF("label", "later"), ["label"])
    return merged.select("node", coalesce("later", "label").alias("label"))


def with_component_id(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in the connected component of each ``node``."""
    labelled = materialize(nodes.join(component_labels(links), "node", "left"))
    component_ids = (
        labelled.filter("label IS NOT NULL")
        .groupBy("label")
        .agg(F.min("first_id").alias("component_id"))
    )
    isolated_nodes = labelled.filter("label IS NULL").withColumn(
        "component_id", col("first_id")
    )
    connected_nodes = lookup_join(
        labelled.filter("label IS NOT NULL"), component_ids, ["label"], "inner"
    )
    return isolated_nodes.unionByName(connected_nodes).drop("label")


def _prune_hub_edges(adjacency: DataFrame, block_links: int) -> DataFrame:
    """Drop edges from hubs to lower-degree neighbours, whose blocks already hold the reverse edge."""
    degrees = (
        adjacency.groupBy("node").count().filter(col("count") > math.isqrt(block_links))
    )
    hubs = materialize(degrees)
    with_degrees = lookup_join(
        lookup_join(adjacency, hubs, ["node"]),
        hubs.toDF("neighbour", "theirs"),
        ["neighbour"],
    )
    return with_degrees.filter("count IS NULL OR count <= theirs").select(
        "node", "neighbour"
    )


def _merge_block(links: pa.Table) -> pa.Table:
    """Label each node with the smallest node in its component, using only this block's edges."""
    nodes, roots = find_component_roots(
        links["node"].to_numpy(), links["neighbour"].to_numpy()
    )
    return pa.table({"node": nodes, "label": nodes[roots]})
