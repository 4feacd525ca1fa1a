"""Chain resolution and connected components, in a logarithmic number of iterations.

Every iteration is staged in the shared scratch directory. This truncates the lineage, so plans
stay small and a lost executor costs at most one iteration.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slipwatch.sources.scratch import stage_result


def resolve_chains(edges: DataFrame) -> DataFrame:
    """For each ``node``, find the ``target`` at the end of its chain and the ``hops`` to it.

    ``edges`` has one row per node, with its direct ``target`` and a ``payload`` that describes
    that target; the result has the final target's payload. The graph must be acyclic. Uses pointer
    jumping: each iteration advances to the target's own target, doubling the distance covered.
    """
    initial = edges.selectExpr(
        "node", "target", "payload", "1L AS hops", "false AS arrived"
    )
    unresolved = stage_result(initial, "chains")
    resolved_dfs = []
    while True:
        all_nodes = reduce(DataFrame.unionByName, resolved_dfs, unresolved)
        next_hops = all_nodes.selectExpr("node AS target", "struct(*) AS onward")
        updated = unresolved.join(next_hops, "target", "left").selectExpr(
            "node",
            "coalesce(onward.target, target) AS target",
            "if(onward IS NULL, payload, onward.payload) AS payload",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.arrived, true) AS arrived",
        )
        updated = stage_result(updated, "chains")
        resolved_dfs.append(updated.filter("arrived"))
        unresolved = updated.filter("NOT arrived")
        if unresolved.isEmpty():
            return reduce(DataFrame.unionByName, resolved_dfs).drop("arrived")


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge from ``node`` to ``other`` along with its reverse."""
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with its ``component``, the id of a member node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into its
    neighbour with the lowest hash. Each iteration eliminates a constant fraction of the nodes,
    even on long paths, and a high-degree node is only ever an aggregation or join key. Each hash
    seed is used for two iterations, so that the node which absorbed a high-degree node also
    absorbs all of its other neighbours.
    """
    mappings = []
    for iteration in count():
        seed = iteration // 2
        mapping = (
            symmetrize_edges(edges)
            .selectExpr("node", "explode(array(node, other)) AS candidate")
            .groupBy("node")
            .agg(expr(f"min(struct(xxhash64(candidate, {seed}), candidate)) AS lowest"))
            .selectExpr("node", "lowest.candidate AS component")
        )
        mappings.append(stage_result(mapping, "components"))
        edges = (
            edges.join(mappings[-1], "node")
            .join(mappings[-1].toDF("other", "other_component"), "other")
            .selectExpr("component AS node", "other_component AS other")
        )
        edges = stage_result(edges.filter("node != other").distinct(), "components")
        if edges.isEmpty():
            return reduce(_relabel_components, reversed(mappings))


def _relabel_components(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = earlier.join(later.toDF("component", "final"), "component", "left")
    return joined.selectExpr("node", "coalesce(final, component) AS component")
