"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least

from termlens.operators.materialize import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each `node` of a two-column edge list a `component`: its minimum reachable node.

    Each step links a node's neighbours to the minimum node in its neighbourhood, until every
    component is a star. The edge count never grows, and long chains converge in a logarithmic
    number of steps. Edges of high-degree nodes are aggregated map-side and then joined, so they
    never have to be collected in a single task.
    """
    current_edges = edges.toDF("node", "neighbour")
    min_node = least("node", F.min("neighbour")).alias("lowest")
    while True:
        current_edges = materialize(current_edges.where("node != neighbour").distinct())
        symmetric_edges = current_edges.selectExpr(
            "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
        )
        nodes, metrics = materialize_with_metrics(
            symmetric_edges.groupBy("node").agg(
                min_node, F.max("neighbour").alias("highest")
            ),
            unsettled=expr("count_if(lowest < node AND highest != lowest)"),
        )
        if not metrics["unsettled"]:
            return nodes.selectExpr("node", "lowest AS component")

        large_star = (
            symmetric_edges.where("neighbour > node")
            .join(nodes, "node")
            .selectExpr("neighbour AS node", "lowest AS neighbour")
        )
        current_edges = large_star.join(
            large_star.groupBy("node").agg(min_node), "node"
        ).selectExpr("explode(array(node, neighbour)) AS node", "lowest AS neighbour")
