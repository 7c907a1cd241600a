"""Connected components of a graph whose edges have no locality, using hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least

from tieout.llm.corpus import stored


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the node in ``column`` with its root, if it has one, and flag the replaced rows in ``moved``.

    Both join sides come from materialized tables, which lets adaptive execution split a hot node's skewed partition.
    """
    joined = df.join(
        roots.select(col("node").alias(column), col("root").alias("onward")),
        column,
        "left",
    )
    return joined.withColumns(
        {column: coalesce("onward", column), "moved": isnotnull("onward")}
    ).drop("onward")


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Point every node directly at the root of its tree, halving the depth on each iteration."""
    while True:
        forest = stored(_replace_with_roots(forest, "root", forest))
        if forest.filter("moved").isEmpty():
            return forest.select("node", "root")


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``a``, ``b``, map every non-root ``node`` to its ``root``, the smallest node in its component.

    Each iteration hooks every node to its smallest neighbour and contracts the resulting trees. A node is merged at
    least every second iteration, so the iteration count is logarithmic. No step collects a whole component or a node's
    adjacency list.
    """
    edges = stored(edges.filter("a != b"))
    labels = edges.selectExpr("a AS node", "b AS root").limit(0)
    while not edges.isEmpty():
        parents = edges.groupBy(greatest("a", "b").alias("node")).agg(
            F.min(least("a", "b")).alias("root")
        )
        roots = _compress_paths(stored(parents))
        labels = (
            _replace_with_roots(labels, "root", roots)
            .select("node", "root")
            .unionByName(roots)
        )
        contracted = _replace_with_roots(
            _replace_with_roots(edges, "a", roots), "b", roots
        )
        edges = stored(contracted.filter("a != b").select("a", "b").distinct())
    return labels
