"""Items that are often bought together.

All pairs of a basket are counted only in baskets of ordinary size.  In a large
one (a wholesaler's standing order, a faulty import) the pairs would outgrow any
cluster, but its items differ little there: items that lie in exactly the same
large baskets share as many of them with any third item.  So large baskets are
counted per class of such items, and only the lowest few ids of a class can be
anyone's best partners.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources.sinks import stage

# Lines and pairs aimed at one task, so that its memory stays the same however many there are.
PAIRS_PER_TASK = 1_000_000
FEWEST_TASKS = 8


def _best(df: DataFrame, key: str, order: list[str | Column], take: int, rank: str = "rank") -> DataFrame:
    # Spark keeps each task's first rows of a key before the shuffle, so a hot key stays small.
    return df.withColumn(rank, F.row_number().over(Window.partitionBy(key).orderBy(*order))).filter(F.col(rank) <= take)


def _ordinary_pairs(lines: DataFrame, tasks: int) -> DataFrame:
    """(first, second, together) with first < second, over baskets that fit in a row."""
    baskets = lines.repartition(tasks, "basket").groupBy("basket").agg(F.sort_array(F.collect_list("item")).alias("items"))
    firsts = baskets.select("items", F.posexplode("items").alias("place", "first"))
    later = F.slice("items", F.col("place") + 2, F.size("items"))
    return (firsts.select("first", F.explode(later).alias("second")).repartition(tasks, "first", "second")
            .groupBy("first", "second").agg(F.count("*").alias("together")))


def _classes(lines: DataFrame) -> DataFrame:
    """(item, class): items of the same baskets share a class, named by its lowest item.

    Sets of baskets are compared by their size and two sums of 64-bit hashes, so
    an item that lies in most baskets is never gathered in one place.
    """
    hashes = [F.sum(F.xxhash64("basket", F.lit(seed)).cast("decimal(20,0)")).alias(f"hash_{seed}") for seed in (1, 2)]
    sets = lines.groupBy("item").agg(F.count("*").alias("baskets"), *hashes)
    same = ["baskets", "hash_1", "hash_2"]
    return sets.join(sets.groupBy(*same).agg(F.min("item").alias("class")), same).select("item", "class")


def bought_together(lines: DataFrame, basket: str, item: str, take: int = 5, large: int = 500) -> DataFrame:
    """The ``take`` items that share the most baskets with each item.

    Returns item, partner_rank (from 1), partner, together (baskets that hold
    both) and baskets (those that hold the item).  Ties go to the lower partner.
    Repeated lines count once, lines without a basket or an item not at all.
    Baskets of more than ``large`` different items are counted per class of
    items; the result does not depend on ``large``.
    """
    lines = stage(lines.select(F.col(basket).alias("basket"), F.col(item).alias("item")).dropna().distinct(),
                  "basket_lines")
    sizes = stage(lines.groupBy("basket").agg(F.count("*").alias("size")), "basket_sizes")
    # Written first: Spark then knows how few they are and leaves the lines where they lie.
    big = stage(sizes.filter(F.col("size") > large).select("basket"), "large_baskets")
    big_lines = stage(lines.join(big, "basket", "left_semi"), "large_basket_lines")
    rows = sizes.filter(F.col("size") <= large).agg(F.sum(F.expr("size + size * (size - 1) div 2"))).first()[0] or 0
    tasks = max(FEWEST_TASKS, -(-rows // PAIRS_PER_TASK))
    pairs = _ordinary_pairs(lines.join(big, "basket", "left_anti"), tasks)

    # Large baskets: classes share as many of them as their lowest items do.
    classes = stage(_classes(big_lines), "item_classes")
    held = big_lines.join(classes.filter("item = class").select("item"), "item", "left_semi")
    shared = (held.select("basket", F.col("item").alias("class")).join(
        held.select("basket", F.col("item").alias("other_class")), "basket")
        .groupBy("class", "other_class").agg(F.count("*").alias("in_large")))
    lowest = _best(classes, "class", ["item"], take + 1).select(
        F.col("item").alias("partner"), F.col("class").alias("other_class"))
    partners = _best(shared.join(lowest, "other_class"), "class", [F.desc("in_large"), "partner"], take + 1)
    through_large = classes.join(partners, "class").filter("item <> partner").select(
        "item", "partner", F.col("in_large").alias("together"))

    # Pairs that also meet in ordinary baskets get both counts.
    first = classes.select(F.col("item").alias("first"), "class")
    second = classes.select(F.col("item").alias("second"), F.col("class").alias("other_class"))
    counted = (pairs.join(first, "first", "left").join(second, "second", "left")
               .join(shared, ["class", "other_class"], "left")
               .withColumn("together", F.col("together") + F.coalesce("in_large", F.lit(0))))
    both_ways = F.array(F.struct(F.col("first").alias("item"), F.col("second").alias("partner")),
                        F.struct(F.col("second").alias("item"), F.col("first").alias("partner")))
    order = [F.desc("together"), "partner"]
    listed = counted.select(F.explode(both_ways).alias("pair"), "together").select("pair.*", "together")
    near = _best(listed.repartition(2 * tasks, "item"), "item", order, take).drop("rank")

    # A pair on both lists counts with its whole, larger number.
    found = near.unionByName(through_large).groupBy("item", "partner").agg(F.max("together").alias("together"))
    totals = lines.groupBy("item").agg(F.count("*").alias("baskets"))
    return _best(found, "item", order, take, "partner_rank").join(totals, "item").select(
        "item", "partner_rank", "partner", "together", "baskets")
