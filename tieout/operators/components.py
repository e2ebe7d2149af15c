"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count
never increases, and the number of iterations is logarithmic in component size, even for a long chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tieout.operators.groups import Grouping, detect_skew
from tieout.workspace import scratch_table


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each ``node`` with the minimum node of its component as ``root``. Root nodes are omitted."""
    endpoints = f"{src_col}, {dst_col}"
    edges = edges.selectExpr(
        f"greatest({endpoints}) AS node", f"least({endpoints}) AS root"
    ).filter("node <> root")
    while True:
        edges = scratch_table(edges.distinct())
        if _has_converged(edges):
            return edges
        root_grouping, node_grouping = detect_skew(edges, ["root"], ["node"])
        edges = _small_star(_large_star(edges, root_grouping), node_grouping)


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame, root_grouping: Grouping) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    return root_grouping.join(edges, min_neighbours, "left").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame, node_grouping: Grouping) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    return node_grouping.join(edges, _find_min_neighbours(edges)).selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    return (
        edges.selectExpr("stack(2, node, true, root, false) AS (id, is_upper_end)")
        .groupBy("id")
        .agg(expr("bool_or(is_upper_end) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )
