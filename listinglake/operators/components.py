"""Connected components by randomised contraction, using only joins and aggregations.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
Each iteration merges every node into its lowest-hash neighbour, which shrinks any graph, including
long paths, by a constant factor. Iteration stops when no edges remain. Joins on high-degree nodes
are salted to spread their edges across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.operators.joins import SkewedKeys
from listinglake.runtime import scratch_scope, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with its ``component``.

    Nodes are numbers or strings. Each component is identified by one of its nodes. Self-loops and
    edges with a null endpoint are ignored.
    """
    with scratch_scope() as keep:
        edges = materialize(edges.select("a", "b").where("a != b"))
        iterations = []
        while not edges.isEmpty():
            nodes = materialize(_find_min_neighbours(edges, seed=len(iterations)))
            mapping, skewed_nodes = nodes.drop("degree"), SkewedKeys(
                nodes, ["node"], "degree"
            )
            iterations.append((mapping, skewed_nodes))
            edges = materialize(_contract_edges(edges, mapping, skewed_nodes))
        labels = (iterations.pop()[0] if iterations else edges).toDF(
            "node", "component"
        )
        for mapping, skewed_nodes in reversed(iterations):
            joined = skewed_nodes.join(
                mapping, labels.toDF("target", "component"), ["target"], "left"
            )
            labels = joined.selectExpr(
                "node", "coalesce(component, target) AS component"
            )
        return keep(labels)


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's degree and the lowest-ranked node among itself and its neighbours.

    The first iteration ranks by value instead of hash, so any star centred on its minimum node
    contracts in one step.
    """
    rank = (f"xxhash64({seed}, {{}})" if seed else "{}").format
    min_endpoint = f"if({rank('a')} < {rank('b')}, a, b)"
    return (
        edges.selectExpr("explode(array(a, b)) AS node", f"{min_endpoint} AS lower_end")
        .groupBy("node")
        .agg(
            F.expr(f"min_by(lower_end, {rank('lower_end')}) AS target"),
            F.expr("count(*) AS degree"),
        )
    )


def _contract_edges(
    edges: DataFrame, mapping: DataFrame, skewed_nodes: SkewedKeys
) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = skewed_nodes.join(
            edges, mapping.toDF(endpoint, f"new_{endpoint}"), [endpoint]
        )
    return (
        edges.where("new_a != new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )
