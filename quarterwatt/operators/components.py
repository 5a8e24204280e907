"""Connected components of a graph, computed by randomised contraction.

Each iteration maps every node to the member of its neighbourhood with the smallest hash and
contracts the graph accordingly. The graph never grows, and the expected number of iterations is
logarithmic even for long chains (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterwatt.storage.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with a representative node as its ``component``.

    Nodes with no edge to another node are excluded.
    """
    mappings = []
    edges = _materialize_distinct_edges(edges)
    while not edges.isEmpty():
        mapping = materialize(
            _build_contraction_mapping(edges, seed=len(mappings)), "moves"
        )
        mappings.append(mapping)
        edges = _materialize_distinct_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
        )

    labels = edges.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = _relabel_nodes(mapping, "component", labels)
    return labels


def _materialize_distinct_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, deduplicate edges regardless of direction and materialize the result."""
    undirected = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(undirected.filter(F.col("a") != F.col("b")).distinct(), "edges")


def _build_contraction_mapping(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(node_col, F.lit(seed)).alias("rank"),
            F.col(node_col).alias("node"),
        )

    return (
        edges.withColumn("lower_end", F.least(build_sort_key("a"), build_sort_key("b")))
        .withColumn("node", F.explode(F.array("a", "b")))
        .groupBy("node")
        .agg(F.min("lower_end")["node"].alias("component"))
    )


def _relabel_nodes(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its component, leaving unmapped nodes unchanged."""
    joined = df.join(
        mapping.select("node", "component").toDF(node_col, "target"), node_col, "left"
    )
    return joined.withColumn(node_col, F.coalesce("target", node_col)).drop("target")
