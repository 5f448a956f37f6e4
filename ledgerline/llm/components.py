"""Connected components of a graph held in a DataFrame.

Two steps alternate until nothing changes: every node links its larger
neighbours to its smallest one, then every node links its smaller neighbours
to the smallest of them.  Each component ends as a star around its smallest
node.  The number of rounds grows with the logarithm of the longest chain, and
the edges of a busy node stay separate rows, so a component of any size is
spread over the tasks.  Tables with a row per node are joined by merging, since
broadcasts of them would pile up in the driver's memory round after round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.sinks import stage


def _lowest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def _large_star(edges: DataFrame, job: str) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # Written first, so that the join can split the edges of a busy node.
    low = stage(_lowest_neighbour(both).withColumn("low", F.least("a", "low")), job)
    return (both.filter(F.col("b") > F.col("a")).join(low.hint("merge"), "a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    low = _lowest_neighbour(edges)
    moved = (edges.join(low.hint("merge"), "a").filter(F.col("b") != F.col("low"))
             .select(F.col("b").alias("a"), F.col("low").alias("b")))
    return moved.unionByName(low.select("a", F.col("low").alias("b"))).distinct()


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def connected_components(edges: DataFrame, left: str, right: str, job: str) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node reachable) for every
    node that has a link to another node.

    Links have no direction; repeated links, links of a node to itself and
    links with a NULL end change nothing.  A table without links gives no row.
    """
    links = edges.filter(F.col(left) != F.col(right)).select(
        F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).distinct()
    links = stage(links, job)
    seen = _signature(links)
    while seen[0]:
        links = stage(_small_star(_large_star(links, job)), job)
        now = _signature(links)
        if now == seen:
            break
        seen = now
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return nodes.unionByName(centres)
