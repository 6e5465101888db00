"""Join-based graph algorithms. Each iteration is materialized to limit the cost of executor loss.

`group` lists the columns that scope node ids, such as the employer.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr, greatest, row_number

from tieout.operators.columns import union_by_name
from tieout.operators.skew import join_aggregate
from tieout.workspace import materialize


def connected_components(edges: DataFrame, group: Sequence[str]) -> DataFrame:
    """Given edges (`a`, `b`), return each `node` with the smallest node in its component as `root`.

    Root nodes are omitted. This alternates the large-star and small-star steps of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never grows,
    and a chain of n nodes takes about log n iterations.
    """
    directed_edges = edges.filter("a != b").selectExpr(
        *group, "greatest(a, b) node", "least(a, b) root"
    )
    forest = materialize(directed_edges.distinct())
    while not _is_star_forest(forest, group):
        forest = materialize(_small_star(_large_star(forest, group), group))
    return forest


def _large_star(edges: DataFrame, group: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_roots = _min_root_per_node(edges, group).withColumnRenamed("node", "root")
    joined = join_aggregate(edges, min_roots, [*group, "root"], "left")
    return joined.selectExpr(
        *group, "node", "coalesce(lowest, root) AS root"
    ).distinct()


def _small_star(edges: DataFrame, group: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_aggregate(edges, _min_root_per_node(edges, group), [*group, "node"])
    return joined.selectExpr(
        *group, "IF(root = lowest, node, root) node", "lowest root"
    ).distinct()


def _min_root_per_node(edges: DataFrame, group: Sequence[str]) -> DataFrame:
    return edges.groupBy(*group, "node").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges: DataFrame, group: Sequence[str]) -> bool:
    """Check whether every node with an outgoing edge has exactly one edge."""
    endpoints = edges.selectExpr(
        *group, "posexplode(array(root, node)) AS (points, node)"
    )
    nodes = endpoints.groupBy(*group, "node").agg(
        expr("max(points) = 1 AND count(*) > 1 AS is_inner")
    )
    return not nodes.agg(bool_or("is_inner")).first()[0]


def match_greedily(
    candidates: DataFrame, group: Sequence[str], node_cols: Sequence[str], cost: Column
) -> DataFrame:
    """Select one-to-one matches greedily by ascending `cost`, breaking ties by `node_cols`.

    A candidate that ranks first for both of its nodes would also be accepted by the sequential
    algorithm, so each iteration accepts all such candidates at once and drops conflicting ones.
    """
    windows = [Window.partitionBy(*group, node_col) for node_col in node_cols]
    ranks = (row_number().over(window.orderBy(cost, *node_cols)) for window in windows)
    is_best = greatest(*ranks) == 1
    is_blocked = greatest(*(F.max("best").over(window) for window in windows))
    accepted = []
    while True:
        ranked = materialize(
            candidates.withColumn("best", is_best).withColumn("blocked", is_blocked)
        )
        accepted.append(ranked.filter("best").drop("best", "blocked"))
        candidates = ranked.filter("NOT blocked").drop("best", "blocked")
        if candidates.isEmpty():
            return union_by_name(*accepted)
