"""Ordered look-backs within a key that stay balanced when a key is hot.

``lag(c) OVER (PARTITION BY key ORDER BY order)`` runs every row of a key in
one task, so a key holding a third of the table holds a third of the work in
one place.  ``previous_in_key`` returns the same values with every window
bounded:

1. the ``order`` values (unique integers) are cut into blocks of ``width``
   consecutive values, and the look-back runs within (key, block): at most
   ``width`` rows per window;
2. each (key, block) is summarised by its last row (a ``max_by``, a partial
   aggregate), and a look-back over the summaries gives each block the last
   row of the nearest earlier block of its key: at most ``span / width``
   summaries per key;
3. the first row of each block takes that carried row; the others keep their
   in-block look-back.

With ``width`` about the square root of the span of ``order`` both bounds are
about that square root, whatever the distribution of keys.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def block_width(df: DataFrame, order: str) -> tuple[int, int]:
    """(lowest order value, block width ~ sqrt of the span) for ``order``."""
    lo, hi = df.agg(F.min(order), F.max(order)).first()
    if lo is None:
        return 0, 1
    return int(lo), max(1, math.isqrt(int(hi) - int(lo) + 1))


def previous_in_key(df: DataFrame, key: str, order: str, columns: list[str],
                    prefix: str = "_prev_", width: int | None = None,
                    low: int | None = None) -> DataFrame:
    """Add ``prefix + c`` for each of ``columns``: the value on the row of the
    same ``key`` with the next smaller ``order`` (NULL for a key's first row).

    ``order`` must be an integer column, unique within a key.
    """
    if width is None or low is None:
        low, width = block_width(df, order)
    blk, first = "_seq_block", "_seq_first"
    staged = df.withColumn(blk, F.expr(f"(`{order}` - {low}) div {width}"))
    within = Window.partitionBy(key, blk).orderBy(order)
    inner = staged.withColumns({f"_seq_in_{c}": F.lag(c).over(within) for c in columns})
    inner = inner.withColumn(first, F.row_number().over(within) == 1)
    last = (staged.groupBy(key, blk)
            .agg(F.max_by(F.struct(*columns), F.col(order)).alias("_seq_last")))
    carried = last.select(key, blk, F.lag("_seq_last").over(Window.partitionBy(key).orderBy(blk))
                          .alias("_seq_carry"))
    joined = inner.join(carried, [key, blk], "left")
    out = joined.withColumns({
        f"{prefix}{c}": F.when(F.col(first), F.col(f"_seq_carry.{c}")).otherwise(F.col(f"_seq_in_{c}"))
        for c in columns
    })
    return out.drop(blk, first, "_seq_carry", *[f"_seq_in_{c}" for c in columns])


def number_in_key(df: DataFrame, key: str, order: str, name: str) -> DataFrame:
    """Add ``name``: the row's number within its ``key`` by ascending ``order``, from 1.

    Rows are numbered in blocks, as in ``previous_in_key``, and the sizes of a
    key's earlier blocks are added.
    """
    low, width = block_width(df, order)
    staged = df.withColumn("_seq_block", F.expr(f"(`{order}` - {low}) div {width}"))
    inner = staged.withColumn(name, F.row_number().over(Window.partitionBy(key, "_seq_block").orderBy(order)))
    earlier = Window.partitionBy(key).orderBy("_seq_block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = staged.groupBy(key, "_seq_block").agg(F.count("*").alias("_seq_size"))
    before = sizes.select(key, "_seq_block", F.coalesce(F.sum("_seq_size").over(earlier), F.lit(0)).alias("_seq_before"))
    return (inner.join(before, [key, "_seq_block"])
            .withColumn(name, F.col(name) + F.col("_seq_before")).select(*df.columns, name))


def page(df: DataFrame, key: str, skip: int, take: int, after: object = None) -> DataFrame:
    """Rows ``skip + 1`` to ``skip + take`` of ``df`` in ascending ``key`` order.

    A sorted limit: each task keeps its first ``skip + take`` rows and one task
    merges them.  To read far into a table, pass the last key of the page
    before as ``after`` instead of skipping rows; the filter reaches the scan.
    """
    if after is not None:
        df = df.filter(F.col(key) > F.lit(after))
    return df.orderBy(key).offset(skip).limit(take)
