"""How filters of a corpus interact: what each removes, wherever it stands in line.

Every filter gets a sorted list of the documents that fail it, per part of the
corpus and range of row numbers.  A galloping merge walks all lists of a range
at once and counts how many documents are in exactly which lists: while one
list runs ahead of the others, its whole stretch is found by doubling steps and
counted in one go.  Those sizes add up over the ranges, and every union and
difference of the lists, so every order of the filters, follows from their sums
without another look at the documents.

A range holds at most ``RANGE_ROWS`` rows, so a part with a third of the corpus
is spread over many tasks.
"""

from __future__ import annotations

from bisect import bisect_left
from functools import reduce
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.sinks import stage

RANGE_ROWS = 1 << 16


def _gallop(ids: np.ndarray, at: int, target: int) -> int:
    """The first place after ``at`` whose id is ``target`` or more."""
    step = 1
    while at + step < len(ids) and ids[at + step] < target:
        step *= 2
    return bisect_left(ids, target, at + step // 2, min(at + step, len(ids)))


def merge_sizes(lists: list[np.ndarray]) -> list[int]:
    """Entry m: how many ids are in exactly the lists whose bits are set in m.

    The lists are sorted and hold no id twice.
    """
    sizes = [0] * (1 << len(lists))
    heads = {n: 0 for n, ids in enumerate(lists) if len(ids)}
    while heads:
        low = min(lists[n][at] for n, at in heads.items())
        holders = [n for n, at in heads.items() if lists[n][at] == low]
        if len(holders) == 1:
            n = holders[0]
            others = [lists[k][at] for k, at in heads.items() if k != n]
            stop = _gallop(lists[n], heads[n], min(others)) if others else len(lists[n])
            sizes[1 << n] += stop - heads[n]
            heads[n] = stop
        else:
            sizes[sum(1 << n for n in holders)] += 1
            for n in holders:
                heads[n] += 1
        for n in holders:
            if heads[n] == len(lists[n]):
                del heads[n]
    return sizes


def failing_lists(docs: DataFrame, part: str, columns: list[str]) -> DataFrame:
    """Per part and range of rows: ``documents`` and, for each of the Boolean
    ``columns``, the sorted row numbers where it is true."""
    numbered = stage(docs.select(F.coalesce(F.col(part), F.lit("")).alias("part"),
                                 F.monotonically_increasing_id().alias("row"), *columns), "filter_rows")
    range_number = F.floor(F.col("row") / RANGE_ROWS).alias("rows_from")
    return numbered.groupBy("part", range_number).agg(
        F.count("*").alias("documents"),
        *[F.sort_array(F.collect_list(F.when(F.col(name), F.col("row")))).alias(name) for name in columns])


def overlap_sizes(lists: DataFrame, columns: list[str]) -> DataFrame:
    """(``part``, ``held``, ``n``): documents in exactly the lists whose bits
    ``held`` sets; a part's documents in no list are those with ``held`` 0."""
    @F.pandas_udf("array<long>")
    def merged(batch: pd.DataFrame) -> pd.Series:
        return pd.Series([merge_sizes(list(row)) for row in batch.itertuples(index=False, name=None)])

    sizes = lists.select("part", "documents", merged(F.struct(*columns)).alias("sizes"))
    in_none = F.col("documents") - F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)
    return (sizes.select("part", F.posexplode(F.transform(
                "sizes", lambda n, held: F.when(held == 0, in_none).otherwise(n))).alias("held", "n"))
            .filter((F.col("n") > 0) | (F.col("held") == 0))
            .groupBy("part", "held").agg(F.sum("n").alias("n")))


def audit(docs: DataFrame, part: str, filters: list[str], marks: list[str]) -> DataFrame:
    """What every filter removes in every order of ``filters``, per value of ``part``.

    ``docs`` has a string column ``part`` (NULL counts as empty), a Boolean column
    for each filter, true where a document fails it, and one for each of
    ``marks``; NULL counts as false.  One row per part, ``filter_order`` (the
    names joined) and ``step``, zeros included: ``filter``, ``kept`` after the
    step, ``removed`` in it, ``redundant`` (failing, but removed before),
    ``unique_fails`` (failing no other filter), ``shapley`` (removed by the
    filter, summed over all orders) and ``<mark>_lost`` (removed and marked).

    Every row of ``docs`` counts, repeated ones too; an empty table gives no row.
    The result has n! x n rows a part, so ``filters`` is a short list.
    """
    flags = [*filters, *marks]
    plain = docs.select(part, *[F.coalesce(F.col(name), F.lit(False)).alias(name) for name in flags])
    sizes = stage(overlap_sizes(failing_lists(plain, part, flags), flags), "filter_overlaps")

    count, all_filters = len(filters), (1 << len(filters)) - 1
    turns = [(before, n) for n in range(count) for before in range(1 << count) if not before >> n & 1]
    turn = F.explode(F.array(*[F.struct(F.lit(b).alias("before"), F.lit(n).alias("filter_number"))
                               for b, n in turns])).alias("turn")
    held, before = F.col("held"), F.col("before")
    own = F.element_at(F.array(*[F.lit(1 << n) for n in range(count)]), F.col("filter_number") + 1)

    def number(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    fails, gone = held.bitwiseAND(own) != 0, held.bitwiseAND(before) != 0
    marked = {mark: held.bitwiseAND(F.lit(1 << (count + k))) != 0 for k, mark in enumerate(marks)}
    taken = (sizes.select("part", "held", "n", turn).select("part", "held", "n", "turn.*")
             .groupBy("part", "filter_number", "before").agg(
                 number(~fails & ~gone).alias("kept"), number(fails & ~gone).alias("removed"),
                 number(fails & gone).alias("redundant"),
                 number(held.bitwiseAND(F.lit(all_filters)) == own).alias("unique_fails"),
                 *[number(fails & ~gone & flag).alias(f"{mark}_lost") for mark, flag in marked.items()]))
    # As many orders put exactly the filters of ``before`` ahead of this one.
    orders_with = F.element_at(F.array(*[F.lit(factorial(k) * factorial(count - 1 - k)) for k in range(count)]),
                               F.bit_count(before) + 1)
    shares = taken.groupBy("part", "filter_number").agg(F.sum(F.col("removed") * orders_with).alias("shapley"))

    orders = [("".join(filters[n] for n in order), step + 1, filters[n], n,
               reduce(lambda bits, k: bits | 1 << k, order[:step], 0))
              for order in permutations(range(count)) for step, n in enumerate(order)]
    steps = docs.sparkSession.createDataFrame(
        orders, "filter_order string, step int, filter string, filter_number int, before int")
    return (steps.join(taken.join(shares, ["part", "filter_number"]), ["filter_number", "before"])
            .select("part", "filter_order", "step", "filter", "kept", "removed", "redundant", "unique_fails",
                    *[f"{mark}_lost" for mark in marks], "shapley"))
