"""Totals over whole subtrees of a hierarchy held as (node, parent) rows.

Listing every pair of a node and one of its ancestors would take rows times
depth.  Here every node keeps a pointer to the ancestor 1, 2, 4, 8, ... levels
above it, and totals of its subtree down to that many levels.  Each round adds
the totals of the nodes that point at a node to that node's own, and doubles
the reach.  The number of rounds is the logarithm of the depth, and each round
handles every row once.

A loop among the parents keeps pointers alive for ever.  When they reach
further than the table is long, they point at exactly the nodes on loops; those
are cut loose, rolled up as roots, and joined again around each loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources.sinks import stage


def _roll_up(nodes: DataFrame, count: int) -> tuple[DataFrame, DataFrame | None]:
    """(``node``, ``size``, ``total``, ``depth``) with the node itself counted, and
    the nodes on loops, if there are any (the totals are wrong then)."""
    level = nodes.select("node", F.col("parent").alias("above"), F.lit(1).cast("bigint").alias("size"),
                         F.col("value").alias("total"), F.lit(0).alias("depth"))
    reach = 1
    while not level.filter(F.col("above").isNotNull()).isEmpty():
        if reach >= count:
            return level, level.select(F.col("above").alias("node")).dropna().distinct()
        below = (level.filter(F.col("above").isNotNull()).groupBy(F.col("above").alias("node"))
                 .agg(F.sum("size").alias("more"), F.sum("total").alias("more_total"),
                      (F.max("depth") + reach).alias("deeper")))
        further = level.select(F.col("node").alias("above"), F.col("above").alias("next"))
        level = stage(level.join(below, "node", "left").join(further, "above", "left").select(
            "node", F.col("next").alias("above"),
            (F.col("size") + F.coalesce("more", F.lit(0))).alias("size"),
            (F.col("total") + F.coalesce("more_total", F.lit(0))).alias("total"),
            F.greatest("depth", "deeper").alias("depth")), "hierarchy_level")
        reach *= 2
    return level, None


def _around_loops(loops: DataFrame) -> DataFrame:
    """Totals of nodes on loops, from those of the trees that hang on each.

    ``loops`` has ``node``, ``parent`` and the tree's ``size``, ``total`` and
    ``depth``.  A loop is named by its smallest node, and a node's place is its
    number of steps to that one.
    """
    count, reach = loops.count(), 1
    places = loops.select("node", F.col("parent").alias("above"),
                          F.struct(F.col("node").alias("loop"), F.lit(0).alias("place")).alias("low"))
    while reach < count:
        further = places.select(F.col("node").alias("above"), F.col("above").alias("next"), F.struct(
            F.col("low.loop").alias("loop"), (F.col("low.place") + reach).alias("place")).alias("other"))
        places = stage(places.join(further, "above").select(
            "node", F.col("next").alias("above"), F.least("low", "other").alias("low")), "hierarchy_loops")
        reach *= 2
    placed = loops.join(places.select("node", "low.*"), "node")
    whole = placed.groupBy("loop").agg(F.count("*").alias("length"), F.sum("size").alias("all"),
                                       F.sum("total").alias("all_total"))
    order = Window.partitionBy("loop").orderBy("place")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("loop").orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, -1)
    lowest = F.col("depth") + F.col("place")  # steps from the deepest node of a tree to place 0
    return (placed.withColumns({"before": F.max(lowest).over(before), "after": F.max(lowest).over(after)})
            .join(whole, "loop")
            .select("node", F.col("all").alias("size"), F.col("all_total").alias("total"), F.greatest(
                "depth", F.col("after") - F.col("place"),
                F.col("before") + F.col("length") - F.col("place")).cast("int").alias("depth")))


def subtree_totals(table: DataFrame, node: str, parent: str, value: str) -> DataFrame:
    """(``node``, ``children``, ``size``, ``total``, ``depth``) of every node with another below it.

    ``size`` counts all nodes below, ``total`` sums their ``value`` (a NULL adds
    nothing), ``depth`` is the longest way up from any of them.  The node itself
    is never counted, not even on a loop.  Parents that are NULL, missing from
    the table or the node itself end a chain.  ``node`` must be unique.
    """
    rows = table.filter(F.col(node).isNotNull()).select(
        F.col(node).alias("node"), F.nullif(F.col(parent), F.col(node)).alias("parent"),
        F.coalesce(F.col(value).cast("bigint"), F.lit(0)).alias("value"))
    known = rows.select(F.col("node").alias("known"))
    rows = stage(rows.join(known, F.col("parent") == F.col("known"), "left")
                 .select("node", F.col("known").alias("parent"), "value"), "hierarchy")
    count = rows.count()
    totals, on_loops = _roll_up(rows, count)
    if on_loops is not None:
        on_loops = stage(on_loops.withColumn("on_loop", F.lit(True)), "hierarchy_loop_nodes")
        marked = rows.join(on_loops, "node", "left")
        cut = marked.withColumn("parent", F.when(F.col("on_loop").isNull(), F.col("parent")))
        trees, _ = _roll_up(stage(cut.drop("on_loop"), "hierarchy"), count)
        loops = rows.select("node", "parent").join(on_loops.select("node"), "node").join(trees, "node")
        totals = (trees.join(on_loops, "node", "left_anti").select("node", "size", "total", "depth")
                  .unionByName(_around_loops(stage(loops.drop("above"), "hierarchy_loops"))))
    children = rows.dropna(subset=["parent"]).groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("children"))
    return (totals.join(children, "node").join(rows.select("node", "value"), "node")
            .select("node", "children", (F.col("size") - 1).alias("size"),
                    (F.col("total") - F.col("value")).alias("total"), "depth"))
