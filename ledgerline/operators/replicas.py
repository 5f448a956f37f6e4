"""Finding where two copies of a table differ without comparing every row.

Each copy stores a digest per block of ids.  Equal digests mean equal blocks, so
only the rows of the other blocks are joined, and a stored digest spares the
copy it belongs to from being read again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_IDS = 100


def _block(key: str, width: int):
    return F.floor(F.col(key) / width).cast("long")


def block_digests(table: DataFrame, key: str, width: int = BLOCK_IDS) -> DataFrame:
    """(``block``, ``row_count``, ``digest``) for each block of ``width`` ids.

    The digest adds up two hashes of every row, NULLs told apart, so the order of
    the rows doesn't matter and repeated rows do.
    """
    values = [c for name in table.columns for c in (F.col(name), F.col(name).isNull())]
    hashes = [F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)") for seed in (1, 2)]
    return table.groupBy(_block(key, width).alias("block")).agg(
        F.count("*").alias("row_count"), F.array(*[F.sum(h) for h in hashes]).alias("digest"))


def differing_blocks(original: DataFrame, replica: DataFrame) -> DataFrame:
    """(``block``, ``original_rows``, ``replica_rows``) of the blocks whose digests differ."""
    a = original.select("block", F.col("row_count").alias("original_rows"), F.col("digest").alias("_a"))
    b = replica.select("block", F.col("row_count").alias("replica_rows"), F.col("digest").alias("_b"))
    none = F.lit(0).cast("long")
    return (a.join(b, "block", "full").filter(~F.col("_a").eqNullSafe(F.col("_b")))
            .select("block", F.coalesce("original_rows", none).alias("original_rows"),
                    F.coalesce("replica_rows", none).alias("replica_rows")))


def compare_blocks(original: DataFrame, replica: DataFrame, blocks: DataFrame, key: str,
                   width: int = BLOCK_IDS) -> DataFrame:
    """``blocks`` with ``missing_rows``, ``extra_rows`` and ``changed_rows``, from a
    join of the rows in these blocks alone.  ``key`` is unique in both tables."""
    values = [name for name in original.columns if name != key]

    def rows(table: DataFrame, side: str) -> DataFrame:
        keyed = table.select(_block(key, width).alias("block"), key, F.struct(*values).alias(side))
        return keyed.join(blocks.select("block"), "block", "left_semi")

    a, b = F.col("a"), F.col("b")
    changed = reduce(lambda x, y: x | y, [~a[name].eqNullSafe(b[name]) for name in values])
    found = rows(original, "a").join(rows(replica, "b"), ["block", key], "full").groupBy("block").agg(
        F.count_if(b.isNull()).alias("missing_rows"), F.count_if(a.isNull()).alias("extra_rows"),
        F.count_if(a.isNotNull() & b.isNotNull() & changed).alias("changed_rows"))
    return blocks.join(found, "block").select("block", "original_rows", "replica_rows",
                                              "missing_rows", "extra_rows", "changed_rows")
