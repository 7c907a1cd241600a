"""Connected components and greedy matching on an edge list with columns ``a``, ``b`` and ``place``.

``place`` is a locality key: any sortable value that is similar for edges likely to share a node. Edges are
range-partitioned on it into partition-sized blocks. Each task resolves its blocks locally, so only cross-block
dependencies need another pass. Poor locality adds passes but never changes the result.
"""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    first,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tieout.plans.blocks import scan_blocks
from tieout.plans.frames import union_all
from tieout.plans.lineage import checkpoint_to_storage
from tieout.plans.skew import salted_lookup_join, with_group_totals

# Target number of edges per block when repartitioning the edges deferred by a pass.
BLOCK_EDGES = 500_000


def _assign_blocks(edges: DataFrame, num_blocks: int | None = None) -> DataFrame:
    """Assign each edge a ``block`` (out of ``num_blocks``, if given) and map ``place`` to an order-preserving id."""
    keys = ["place", "a", "b"]
    df = (
        edges.repartitionByRange(num_blocks, *keys).sortWithinPartitions(*keys)
        if num_blocks
        else edges.orderBy(*keys)
    )
    id_columns = {"block": spark_partition_id(), "place": monotonically_increasing_id()}
    return checkpoint_to_storage(df.withColumns(id_columns))


def _find_local_roots(edges: Iterator[tuple]) -> Iterator[tuple]:
    """Run union-find on the edges and pair each node with the smallest node in its component."""
    parent: dict = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in edges:
        min_root, max_root = sorted((find_root(a), find_root(b)))
        parent[max_root] = min_root
    return ((node, find_root(node)) for node in parent)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node points to a single root and no root has an outgoing edge."""
    endpoints_df = union_all(
        [
            edges.select("node", lit(1).alias("out")),
            edges.select(col("root").alias("node")),
        ]
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        count("out").alias("out"), count("*").alias("all")
    )
    return degrees_df.filter((col("out") > 0) & (col("all") > 1)).isEmpty()


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewire edges from ``node`` to a smaller ``root`` until each points to the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which shorten paths geometrically and never increase the edge count.
    """
    node = col("node")
    root = col("root")
    min_id = col("least")
    while not _is_star_forest(edges):
        symmetric_df = edges.unionByName(
            edges.select(root.alias("node"), node.alias("root"))
        )
        large_star_df = with_group_totals(
            symmetric_df, ["node"], {"least": F.min(least(node, root))}
        )
        edges = checkpoint_to_storage(
            large_star_df.filter(root > node)
            .select(root.alias("node"), min_id.alias("root"))
            .distinct()
        )

        small_star_df = with_group_totals(edges, ["node"], {"least": F.min(root)})
        new_node = when(root == min_id, node).otherwise(root)
        edges = checkpoint_to_storage(
            small_star_df.select(
                new_node.alias("node"), min_id.alias("root")
            ).distinct()
        )
    return edges


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's smallest node."""
    schema = edges.select(col("a").alias("node"), col("a").alias("root")).schema
    roots_df = checkpoint_to_storage(
        scan_blocks(
            _assign_blocks(edges), ["block"], ["a", "b"], _find_local_roots, schema
        )
    )

    # A node has at most one row per block, so this window is small even for a high-degree node.
    min_roots_df = roots_df.withColumn(
        "least", F.min("root").over(Window.partitionBy("node"))
    )
    cross_block_df = min_roots_df.filter("root != least").selectExpr(
        "root AS node", "least AS root"
    )
    merged_roots_df = _contract_to_stars(
        checkpoint_to_storage(cross_block_df.distinct())
    ).toDF("root", "merged_root")

    labelled_df = salted_lookup_join(roots_df, merged_roots_df, ["root"], "left")
    return labelled_df.select(
        "node", coalesce("merged_root", "root").alias("component")
    ).distinct()


def _match_block_edges(steps: Iterator[tuple]) -> Iterator[tuple]:
    """Greedily match a block's edges in order, deferring those that cannot be decided locally.

    A node becomes undecided once the scan reaches one of its edges in another block, or defers one of its edges.
    """
    matched_nodes, undecided_nodes = set(), set()
    for cost, a, b, place, boundary_node in steps:
        if boundary_node is not None:
            undecided_nodes.add(boundary_node)
        elif a not in matched_nodes and b not in matched_nodes:
            accepted = a not in undecided_nodes and b not in undecided_nodes
            (matched_nodes if accepted else undecided_nodes).update((a, b))
            yield cost, a, b, place, accepted


def _find_first_external_edges(blocks_df: DataFrame) -> DataFrame:
    """For each node and each block containing it, find the node's lowest-cost edge in any other block."""
    min_edges_df = (
        blocks_df.withColumn("doubted_node", explode(array("a", "b")))
        .groupBy("doubted_node", "block")
        .agg(F.min(struct("cost", "a", "b")).alias("edge"))
    )
    by_edge = Window.partitionBy("doubted_node").orderBy("edge")
    is_first = row_number().over(by_edge) == 1
    external_edge = when(is_first, lead("edge").over(by_edge)).otherwise(
        first("edge").over(by_edge)
    )
    return (
        min_edges_df.withColumn("edge", external_edge)
        .filter("edge IS NOT NULL")
        .select("block", "doubted_node", "edge.*")
    )


def _find_isolated_edges(edges: DataFrame) -> DataFrame:
    """Find the edges whose endpoints both have degree 1."""
    endpoints_df = edges.select(
        explode(array("a", "b")).alias("node"), struct("a", "b", "cost").alias("edge")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        count("*").alias("degree"), F.min("edge").alias("edge")
    )
    return (
        degrees_df.filter("degree = 1")
        .groupBy("edge")
        .count()
        .filter("count = 2")
        .select("edge.*")
    )


def greedy_matching(edges: DataFrame, edges_per_block: int = BLOCK_EDGES) -> DataFrame:
    """Match edges greedily in ``cost``, ``a``, ``b`` order, accepting each edge whose endpoints are both unmatched.

    Each pair of nodes may have at most one edge. The result is identical to the sequential algorithm for paths of
    any length: every pass accepts at least the edges that rank first at both endpoints, and advances along a path by
    a whole block. Most edges are isolated and are accepted without reaching a Python worker.
    """
    columns = ["cost", "a", "b", "place"]
    edges = checkpoint_to_storage(edges.select(*columns))
    matched_dfs = [checkpoint_to_storage(_find_isolated_edges(edges))]
    blocks_df = _assign_blocks(edges.join(matched_dfs[0], ["a", "b"], "left_anti"))
    if blocks_df.isEmpty():
        return matched_dfs[0]
    schema = blocks_df.select(*columns, lit(True).alias("accepted")).schema
    while True:
        input_df = union_all([blocks_df, _find_first_external_edges(blocks_df)])
        result_df = checkpoint_to_storage(
            scan_blocks(
                input_df,
                ["block"],
                [*columns, "doubted_node"],
                _match_block_edges,
                schema,
            )
        )
        accepted_df = result_df.filter("accepted")
        edges = result_df.filter(~col("accepted"))
        matched_dfs.append(accepted_df.select("a", "b", "cost"))
        num_deferred = edges.count()
        if not num_deferred:
            return union_all(matched_dfs)
        for endpoint in ("a", "b"):
            matched_nodes_df = accepted_df.select(
                explode(array("a", "b")).alias(endpoint)
            )
            edges = checkpoint_to_storage(
                salted_lookup_join(edges, matched_nodes_df, [endpoint], "left_anti")
            )
        blocks_df = _assign_blocks(
            edges.select(*columns), math.ceil(num_deferred / edges_per_block)
        )
