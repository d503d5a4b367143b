"""Connected components of an undirected graph given as an edge DataFrame.

Uses the alternating Large-Star / Small-Star algorithm (Kiveris et al.,
"Connected Components in MapReduce and Beyond", SoCC 2014): every round is a
grouped minimum and a join, the number of rounds grows with the logarithm of
the component size, and the result is a star around each component's
smallest node.  Each round's edges are written as a reliable checkpoint, so
lineage stays short and a lost executor recomputes one round at most.

Building the input never emits all pairs of a group: nodes sharing a key are
linked as a star to the key's smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import checkpointed


def star_edges(memberships: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """Edges ``(src, dst)`` linking every node of a key to the key's smallest node."""
    m = memberships.select(F.col(node).alias("node"), F.col(key).alias("key")).where(
        F.col("node").isNotNull() & F.col("key").isNotNull()).distinct()
    roots = m.groupBy("key").agg(F.min("node").alias("root"))
    return m.join(roots, "key").where(F.col("node") != F.col("root")).select(
        F.col("node").alias("src"), F.col("root").alias("dst"))


def _normalize(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("src") != F.col("dst")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    sym = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    m = sym.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    out = sym.join(m, "src").where(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    return _normalize(out)


def _small_star(edges: DataFrame) -> DataFrame:
    # orient every edge from the larger to the smaller node
    oriented = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    m = oriented.groupBy("src").agg(F.min("dst").alias("m"))
    linked = oriented.join(m, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    self_link = m.select("src", F.col("m").alias("dst"))
    return _normalize(linked.unionByName(self_link))


def _digest(edges: DataFrame) -> tuple:
    """Equal for equal edge sets, in one pass: their number and two sums of hashes."""
    hashes = [F.sum(F.xxhash64(F.lit(seed), "src", "dst").cast("decimal(38,0)")) for seed in (1, 2)]
    return tuple(edges.agg(F.count("*"), *hashes).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node on an edge; ``component`` is the
    smallest node of its component.  Rounds go on until the edges stay the same."""
    e, last = checkpointed(_normalize(edges.select("src", "dst"))), None
    while (found := _digest(e)) != last:
        e, last = checkpointed(_small_star(_large_star(e))), found
    roots = e.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    leaves = e.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return leaves.unionByName(roots).distinct()
