"""Running totals and row numbers that no single task has to see whole.

``sum(x) OVER (PARTITION BY key ORDER BY ...)`` runs a key's rows in one task.
Here each key's rows are first cut into ordered chunks; windows run inside a
chunk and over one summary row per chunk, never over the rows of a whole key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources.sinks import stage


def running_total(df: DataFrame, key: str, chunk: str, order: list[str], value: str,
                  total: str) -> DataFrame:
    """Add ``total``: the sum of ``value`` over the earlier rows of the same key.

    Rows are ordered by ``chunk`` first and by ``order`` within a chunk; the
    two together must be unique within a key, or ties get an arbitrary but
    consistent order.  A NULL key is a key of its own.  ``df`` is read twice,
    so pass a staged table.
    """
    before = "_chunk_before"
    chunks = df.groupBy(key, chunk).agg(F.sum(value).alias("_chunk_sum"))
    earlier = Window.partitionBy(key).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(F.col(key).alias("_key"), F.col(chunk).alias("_chunk"),
                           F.coalesce(F.sum("_chunk_sum").over(earlier), F.lit(0)).alias(before))
    within = (Window.partitionBy(key, chunk).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    inner = df.withColumn(total, F.coalesce(F.sum(value).over(within), F.lit(0)))
    joined = inner.join(chunks, inner[key].eqNullSafe(chunks["_key"])
                        & (inner[chunk] == chunks["_chunk"]))
    return joined.withColumn(total, F.col(total) + F.col(before)).drop("_key", "_chunk", before)


def number_rows(df: DataFrame, order: list[str | Column], position: str, base: int = 0,
                job: str = "number_rows") -> DataFrame:
    """Add ``position``: ``base + 1, base + 2, ...`` in ascending ``order``.

    Rows are dealt to sorted, range-partitioned files that record their part
    and their place in it; a part's numbers then start after the rows of the
    parts before it.  Every size takes the same path, and no task sees more
    than one part.
    """
    placed = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumns({"_part": F.spark_partition_id(),
                            "_place": F.monotonically_increasing_id()}))
    placed = stage(placed, job)
    # The upper bits of the generated id hold the partition, the lower 33 the row.
    parts = placed.groupBy("_part").agg(F.count("*").alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    number = (F.lit(base) + F.col("_before") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + 1)
    return (placed.join(parts, "_part").withColumn(position, number.cast("bigint"))
            .drop("_part", "_place", "_before"))
