"""Graph algorithms over an edge table with bigint ``source`` and ``target`` columns.

Every step is a join and an aggregation, so the edges of a high-degree node are distributed and pre-aggregated
like any other hot key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    get,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from farelane.operators.joins import lookup_join
from farelane.sources.scratch import materialize

_STEPS_PER_CHECKPOINT = 5


def _choose_representatives(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum hash among itself and its neighbours. The hash is collision-free on bigints."""
    endpoints = edges.select(
        explode(array("source", "target")).alias("node"),
        least(xxhash64("source"), xxhash64("target")).alias("leader"),
    )
    return endpoints.groupBy("node").agg(F.min("leader").alias("leader"))


def _to_simple_graph(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    canonical_edges = edges.selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    )
    return canonical_edges.filter("source != target").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, the minimum node id in its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
    2020): nodes merge into a neighbour chosen by hash. Each iteration shrinks the graph by a constant fraction,
    so even a long chain converges in a logarithmic number of progressively cheaper iterations.
    """
    mappings = []
    remaining_edges = materialize(_to_simple_graph(edges))
    while not mappings or not remaining_edges.isEmpty():
        mappings.append(_choose_representatives(remaining_edges))
        for endpoint in ("source", "target"):
            joined = lookup_join(
                remaining_edges,
                mappings[-1].withColumnRenamed("node", endpoint),
                [endpoint],
                "inner",
            )
            remaining_edges = joined.withColumn(endpoint, col("leader")).drop("leader")
        remaining_edges = materialize(_to_simple_graph(remaining_edges))

    # Label each component with the iteration in which it contracted to a single node, and that node's id.
    labels = None
    for iteration, mapping in reversed(list(enumerate(mappings))):
        label = struct(lit(iteration).alias("iteration"), "leader")
        if labels is not None:
            mapping = lookup_join(
                mapping, labels.withColumnRenamed("node", "leader"), ["leader"]
            )
            label = coalesce("label", label)
        labels = mapping.select("node", label.alias("label"))
    labels = materialize(labels)
    component_ids = labels.groupBy("label").agg(F.min("node").alias("component"))
    return lookup_join(labels, component_ids, ["label"], "inner").drop("label")


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run ``iterations`` steps of weighted PageRank and return ``node``, ``score``, ``weight_in`` and ``weight_out``.

    Scores start uniform, and a dangling node (no outgoing ``weight``) distributes its score over all nodes.

    A naive implementation needs a global sum of the dangling mass at every step. However, a score is the mass of
    random walks that restarted k steps ago and have followed edges since, summed over k. The loop therefore
    propagates one uniform distribution along the edges, and each step's restart mass is computed afterwards.
    """
    edges = materialize(edges.select("source", "target", "weight"))
    endpoints = edges.selectExpr(
        "stack(2, source, 0L, weight, target, weight, 0L) AS (node, weight_in, weight_out)"
    )
    nodes = materialize(
        endpoints.groupBy("node").agg(
            *(F.sum(name).alias(name) for name in ("weight_in", "weight_out"))
        )
    )
    out_edges = lookup_join(
        edges.withColumnRenamed("source", "node"), nodes, ["node"], "inner"
    ).select(
        "node", "target", (damping * col("weight") / col("weight_out")).alias("share")
    )
    # The added self-loops have a null share: they only carry each node's history into the next iteration.
    transitions = materialize(out_edges.union(nodes.selectExpr("node", "node", "NULL")))

    # reach[k] is the mass at the node after k steps, starting from one unit per node.
    node_mass = nodes.select("node", array(lit(1.0)).alias("reach"))
    history = any_value(when(isnull("share"), col("reach")), ignoreNulls=True)
    incoming_mass = coalesce(F.sum(element_at("reach", -1) * col("share")), lit(0.0))
    for step in range(1, iterations + 1):
        contributions = lookup_join(transitions, node_mass, ["node"], "inner").groupBy(
            col("target").alias("node")
        )
        node_mass = contributions.agg(
            concat(history, array(incoming_mass)).alias("reach")
        )
        if step % _STEPS_PER_CHECKPOINT == 0 or step == iterations:
            node_mass = materialize(node_mass)

    # Mass that doesn't follow an edge in a step restarts uniformly, so the scores always sum to 1.
    totals = node_mass.agg(
        *(F.sum(get("reach", k)) for k in range(iterations + 1))
    ).first()
    restart_weights: list[float] = []
    for _ in totals:
        propagated_mass = sum(
            weight * (total or 0) for weight, total in zip(restart_weights, totals[1:])
        )
        restart_weights.insert(0, (1 - propagated_mass) / (totals[0] or 1))
    score = sum(get("reach", k) * weight for k, weight in enumerate(restart_weights))
    return node_mass.select("node", score.alias("score")).join(nodes, "node")
