"""Connected components of a link graph, as DataFrame jobs.

Used to group contacts that are probably one person. Links come from shared
keys (a normalised email, a phone); a key held by k contacts is linked as a
star to its smallest id (k - 1 edges) rather than as all k(k-1)/2 pairs, so
a key shared by a third of the table still yields a linear edge list.

Components are found with the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014):
each round is a few aggregations and joins on the node id, the number of
rounds grows with the logarithm of the component size rather than with the
length of the longest chain, and the edge list never grows. Each round's
edges are checkpointed to the shared folder, which cuts the lineage and lets
a lost executor's work be recomputed from the last round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.session import checkpoint


def star_edges(nodes: DataFrame, node: str, key: str) -> DataFrame:
    """Edges (a, b) linking every node that shares a non-null ``key`` to the key's smallest node."""
    keyed = nodes.where(F.col(key).isNotNull()).select(F.col(node).alias("a"), F.col(key).alias("_k"))
    roots = keyed.groupBy("_k").agg(F.min("a").alias("b"))
    return keyed.join(roots, "_k").where(F.col("a") != F.col("b")).select("a", "b")


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    nbrs = _both_ways(edges)
    low = nbrs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (nbrs.join(low, "a").where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = down.groupBy("a").agg(F.min("b").alias("m"))
    linked = down.join(low, "a")
    out = (linked.select(F.col("b").alias("a"), F.col("m").alias("b"))
           .unionByName(linked.select("a", F.col("m").alias("b"))))
    return out.where(F.col("a") != F.col("b")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every edge joins a node to its component's one smallest node.

    True when, with edges oriented from the larger to the smaller end, each
    node has at most one smaller neighbour and no such neighbour has one.
    """
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    many = down.groupBy("a").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    if not many.isEmpty():
        return False
    chained = down.join(down.select(F.col("a").alias("b")).distinct(), "b", "left_semi")
    return chained.isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge: (node, root, size), root = smallest node.

    ``edges`` has long columns a and b (undirected; self-loops and repeats
    are ignored).
    """
    current = (edges.where(F.col("a") != F.col("b"))
               .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
               .distinct())
    current = checkpoint(current)
    while not _is_star_forest(current):
        current = checkpoint(_small_star(_large_star(current)))
    members = current.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    roots = members.select(F.col("root").alias("node"), "root").distinct()
    everyone = members.unionByName(roots)
    sizes = everyone.groupBy("root").agg(F.count(F.lit(1)).alias("size"))
    return everyone.join(sizes, "root").select("node", "root", "size")
