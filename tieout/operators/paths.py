"""Multi-source shortest paths: each node's distance to its nearest sources, and their count.

All steps are joins, materialized on each iteration. Long chains take a logarithmic number of
iterations, and a source set shared by many nodes is stored once, regardless of size. `group_cols`
lists the columns, such as the employer, that scope the node IDs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from tieout.operators.columns import union_by_name
from tieout.operators.graphs import connected_components
from tieout.operators.skew import join_aggregate
from tieout.workspace import materialize


def find_nearest_sources(
    edges: DataFrame, sources: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Traverse distinct, undirected `edges` (`a`, `b`) from each `node` in `sources`.

    Returns every reachable `node` with its `distance`, the number `n_sources` of sources at exactly
    that distance, and one of them as `source`. There is no depth limit.
    """
    node_keys = [*group_cols, "node"]
    directed_edges = materialize(
        edges.unionByName(edges.selectExpr(*group_cols, "b AS a", "a AS b"))
    )
    distances = _shortest_distances(directed_edges, sources, group_cols)
    # `place` is a topological sort key: a node sorts before every node reached through it.
    sort_keys = distances.selectExpr(*node_keys, "struct(distance, node) AS place")
    dag_edges = (
        directed_edges.join(
            sort_keys.toDF(*group_cols, "a", "parent"), [*group_cols, "a"]
        )
        .join(sort_keys.toDF(*group_cols, "b", "child"), [*group_cols, "b"])
        .filter("child.distance = parent.distance + 1")
        .select(*group_cols, "parent", "child")
    )
    owners, dag_edges = _contract_single_parent_nodes(
        sort_keys.toDF(*node_keys, "owner"), materialize(dag_edges), group_cols
    )
    base_counts = sort_keys.filter("place.distance = 0").selectExpr(
        *group_cols, "place AS owner", "1L AS n_sources", "node AS source"
    )
    counts = base_counts.unionByName(_count_sources(dag_edges, group_cols))
    return (
        join_aggregate(owners, counts, [*group_cols, "owner"])
        .join(distances, node_keys)
        .drop("owner")
    )


def _shortest_distances(
    edges: DataFrame, sources: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Relax distances until convergence, using the edges and shortcuts across degree-2 chains."""
    node_keys = [*group_cols, "node"]
    chain_nodes = (
        edges.groupBy(*group_cols, "b").count().filter("count = 2").drop("count")
    )
    jumps = edges.selectExpr(
        *group_cols, "a", "b AS entered", "a AS left_by", "b", "1L AS length"
    )
    jump_levels, length_limit = [jumps], edges.count()
    distances = sources.selectExpr(*node_keys, "0L AS distance", "true AS improved")
    while not (
        frontier := distances.filter("improved").withColumnRenamed("node", "a")
    ).isEmpty():
        outgoing = union_by_name(*jump_levels).join(frontier, [*group_cols, "a"])
        candidates = outgoing.selectExpr(
            *group_cols, "b AS node", "distance + length AS offer"
        )
        relaxed = (
            union_by_name(distances, candidates)
            .groupBy(*node_keys)
            .agg(
                expr("least(min(distance), min(offer)) AS distance"),
                expr("min(distance) IS NULL OR min(offer) < min(distance) AS improved"),
            )
        )
        distances = materialize(relaxed)
        if not jumps.isEmpty():
            jumps = materialize(
                _double_jumps(jumps, chain_nodes, group_cols).filter(
                    col("length") < length_limit
                )
            )
            jump_levels.append(jumps)
    return distances.drop("improved")


def _double_jumps(
    jumps: DataFrame, chain_nodes: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Extend each jump that ends inside a chain with the next jump forward (pointer doubling)."""
    next_jumps = jumps.toDF(*group_cols, "b", "next", "last", "target", "more")
    return (
        join_aggregate(jumps, chain_nodes, [*group_cols, "b"], "semi")
        .join(next_jumps, [*group_cols, "b"])
        .filter("next != left_by")
        .selectExpr(
            *group_cols,
            "a",
            "entered",
            "last left_by",
            "target b",
            "length + more AS length",
        )
    )


def _contract_single_parent_nodes(
    owners: DataFrame, dag_edges: DataFrame, group_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Contract single-parent nodes into their parents, whose sources they share, until none remain.

    Returns each node's `owner` (a source or a node where paths merge) and the edges between owners.
    """
    while True:
        by_child = dag_edges.groupBy(*group_cols, col("child").alias("a"))
        single_parent_edges = by_child.agg(
            F.min("parent").alias("b"), expr("count(*) n")
        ).filter("n = 1")
        if single_parent_edges.isEmpty():
            return owners, dag_edges
        roots = connected_components(single_parent_edges, group_cols)
        owners = materialize(_replace_with_roots(owners, "owner", roots, group_cols))
        dag_edges = _replace_with_roots(
            _replace_with_roots(dag_edges, "parent", roots, group_cols),
            "child",
            roots,
            group_cols,
        )
        dag_edges = materialize(dag_edges.filter("parent != child").distinct())


def _replace_with_roots(
    df: DataFrame, column: str, roots: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    joined = df.join(
        roots.withColumnRenamed("node", column), [*group_cols, column], "left"
    )
    return joined.withColumn(column, coalesce("root", column)).select(df.columns)


def _count_sources(dag_edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the distinct sources upstream of each node where paths merge.

    Each source set is a union of *pools*: single sources, and nodes with several children. A pool's
    sources are stored once. An owner's largest pool contributes its size without being expanded,
    and the sources of its other pools are anti-joined against it.
    """
    owner_keys = [*group_cols, "owner"]
    pool_keys = [*group_cols, "pool"]
    parent_edges = dag_edges.selectExpr(*group_cols, "child AS pool", "parent")
    shared_nodes = (
        dag_edges.groupBy(*group_cols, col("parent").alias("pool"))
        .count()
        .filter("count > 1")
    )
    unshared_edges = materialize(
        join_aggregate(parent_edges, shared_nodes, pool_keys, "anti")
    )
    owner_pools = _replace_with_ancestors(
        parent_edges.toDF(*owner_keys, "pool"), unshared_edges, group_cols
    )
    pools = owner_pools.selectExpr(*group_cols, "pool AS owner", "pool").distinct()
    pool_sources = _replace_with_ancestors(pools, parent_edges, group_cols).selectExpr(
        *group_cols, "owner pool", "pool.node source"
    )

    pool_sizes = pool_sources.groupBy(*pool_keys).agg(
        expr("count(*) size"), expr("min(source) source")
    )
    by_owner = join_aggregate(owner_pools, pool_sizes, pool_keys).groupBy(*owner_keys)
    largest_pools = materialize(
        by_owner.agg(expr("max(struct(size, pool, source)) AS largest"))
    )
    extra_counts = (
        owner_pools.join(largest_pools, owner_keys)
        .filter("pool != largest.pool")
        .join(pool_sources, pool_keys)
        .selectExpr(*owner_keys, "largest.pool", "source")
        .distinct()
        .join(pool_sources, pool_sources.columns, "anti")
        .groupBy(*owner_keys)
        .count()
    )
    return largest_pools.join(extra_counts, owner_keys, "left").selectExpr(
        *owner_keys, "largest.size + zeroifnull(count) AS n_sources", "largest.source"
    )


def _replace_with_ancestors(
    pairs: DataFrame, parent_edges: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Repeatedly replace each owner's `pool` with its parents until `parent_edges` has none."""
    resolved_dfs = []
    while True:
        joined = materialize(pairs.join(parent_edges, [*group_cols, "pool"], "left"))
        resolved_dfs.append(
            joined.filter("parent IS NULL").select(*group_cols, "owner", "pool")
        )
        unresolved = joined.filter("parent IS NOT NULL")
        if unresolved.isEmpty():
            return materialize(union_by_name(*resolved_dfs).distinct())
        pairs = unresolved.selectExpr(*group_cols, "owner", "parent AS pool").distinct()
