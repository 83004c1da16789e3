"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlake.session import written


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Each edge (node, other) with the smallest of the node and its neighbours."""
    least = edges.groupBy("node").agg(F.min("other").alias("least"))
    return edges.join(least, "node").withColumn("least", F.least("node", "least"))


def _large_stars(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("other", "node"))
    return _smallest_neighbour(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))


def _small_stars(edges: DataFrame) -> DataFrame:
    near = _smallest_neighbour(edges)
    return (near.select(F.col("other").alias("node"), F.col("least").alias("other")).where("node <> other")
            .union(near.select("node", F.col("least").alias("other"))).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: (node, root), root being its smallest node.

    ``links`` has two columns of node numbers, in any order and repeated at
    will. In turn every node hands its larger and its smaller neighbours to the
    smallest one it knows, until nothing changes; each round about halves the
    longest path. Rounds are written, so a lost executor never unwinds them.
    """
    a, b = links.columns
    edges = written(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
                    .where("node <> other").distinct(), "links")
    state = None
    while True:
        checked = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if checked == state or checked[0] == 0:
            roots = edges.select("other").distinct()
            return edges.select("node", F.col("other").alias("root")).union(roots.select("other", "other"))
        state = checked
        edges = written(_small_stars(_large_stars(edges)), "links")
