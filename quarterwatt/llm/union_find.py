"""Union-find over an edge table, using only DataFrame operations.

A forest is a table of ``node`` and ``root``; an unlisted node is its own root. Each iteration
attaches every root to its smallest neighbour, compresses paths by pointer jumping, and relabels
the edges with the new roots. Any two iterations at least halve the number of roots with edges.
Skewed root keys only reach partial aggregations and joins that adaptive query execution can split.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterwatt.llm.lineage import stored


def union(edges: DataFrame, forest: DataFrame | None = None) -> DataFrame:
    """Merge the components of ``a`` and ``b`` for every edge, rooting each at its smallest node.

    If an initial ``forest`` is given, the edges must connect its roots.
    """
    forests = [] if forest is None else [forest]
    edges = _orient_edges(edges)
    while not edges.isEmpty():
        parents = _compress_paths(
            edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
        )
        forests.append(parents)
        edges = _orient_edges(find(find(edges, "a", parents, "a"), "b", parents, "b"))

    merged = edges.toDF("node", "root").limit(0)
    for parents in forests:
        merged = merged.unionByName(parents)
    return _compress_paths(merged) if len(forests) > 1 else merged


def find(
    df: DataFrame, node_col: str, forest: DataFrame, output_col: str = "root"
) -> DataFrame:
    """Look up the root of each node in ``node_col`` and store it in ``output_col``."""
    joined = df.join(forest.toDF(node_col, "found_root"), node_col, "left")
    return joined.withColumn(output_col, F.coalesce("found_root", node_col)).drop(
        "found_root"
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    return stored(oriented.filter(F.col("a") != F.col("b")), "links")


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Replace each node's parent with its grandparent until every node points to a root."""
    while True:
        updated = stored(find(forest, "root", forest, "next_root"), "forest")
        forest = updated.select("node", F.col("next_root").alias("root"))
        if not updated.filter(F.col("root") != F.col("next_root")).count():
            return forest
