"""Connected components and PageRank, implemented as joins and aggregations over an edge table.

No step collects a node's adjacency list, and every iteration is checkpointed to shared storage,
so neither a high-degree node nor a lost executor stalls the job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from metricboard.session import checkpoint, with_known_size


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked ``node`` to ``root``, the minimum node of its component. Roots have no row of their own.

    ``links`` has two columns of nodes. The algorithm alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which halve long paths
    instead of traversing them. It runs until every component is a star centred on its minimum node.
    """
    links = links.toDF("one", "other").where("one != other")
    edges = checkpoint(
        links.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS root"
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that node's minimum neighbour, if it has a smaller one."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return edges.join(min_neighbours, "root", "left").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges)
    return (
        edges.join(min_neighbours, "node")
        .selectExpr("IF(root = least, node, root) AS node", "least AS root")
        .distinct()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Materialize each node's minimum neighbour, as Spark does not split a skewed join directly after an aggregation."""
    return with_known_size(edges.groupBy("node").agg(F.min("root").alias("least")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has two smaller neighbours, or both a smaller and a larger one."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, lower)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("lower").alias("lower"), count("*").alias("degree")
    )
    return degrees.where("lower > 0 AND degree > 1").isEmpty()


def page_rank(
    edges: DataFrame, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from (``source``, ``target``, ``weight``) edges.

    Scores sum to 1. Each iteration propagates a node's score along its edges in proportion to their weights.
    Mass lost to damping or to dangling nodes is redistributed uniformly over all nodes (teleportation).

    Every uniform redistribution propagates identically, just from a later iteration. So one unit per node is
    propagated through all iterations and the steps are weighted at the end, avoiding a global sum per iteration.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("out_weight"))
    transition_weight = (col("weight") / col("out_weight") * damping).alias("share")
    transitions = with_known_size(
        edges.join(out_weights, "source").select(
            col("source").alias("node"), "target", transition_weight
        )
    )
    nodes = edges.selectExpr("explode(array(source, target)) AS node").distinct()
    step_scores = [checkpoint(nodes.selectExpr("node", "1D AS amount", "0 AS age"))]
    for step in range(1, iterations + 1):
        incoming = transitions.join(step_scores[-1], "node").groupBy(
            expr("target AS node")
        )
        step_scores.append(
            checkpoint(
                incoming.agg(
                    expr("sum(amount * share) AS amount"), expr(f"{step} AS age")
                )
            )
        )
    step_scores = reduce(DataFrame.union, step_scores)

    # Each teleport weight restores the total to 1, given the mass remaining from earlier ones. Ordered newest first.
    mass_by_step = dict(step_scores.groupBy("age").sum("amount").collect())
    teleport_weights = []
    for _ in range(iterations + 1):
        remaining_mass = sum(
            weight * mass_by_step.get(step, 0)
            for step, weight in enumerate(teleport_weights, 1)
        )
        teleport_weights.insert(0, (1 - remaining_mass) / mass_by_step.get(0, 1))
    return step_scores.groupBy("node").agg(
        F.sum(col("amount") * lit(teleport_weights)[col("age")]).alias("score")
    )
