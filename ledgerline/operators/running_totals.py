"""Totals per key that are stored and kept current from changes alone.

The stored table has one part for the rows it started from and one for each batch
of changes: per key, the number of rows and the sum that the batch adds or takes
away.  Bringing the totals up to date reads the batch and nothing else.  A batch
that arrives again finds its part and changes nothing.  Once ``MERGED`` parts have
gathered, they become one, so a reader opens few folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.parts import live_parts, new_part, publish, read_parts

MERGED = 8
START = "start"
_TOTALS = "key long, row_count long, total decimal(29,2)"


def _write(totals: DataFrame, table: str) -> str:
    folder = new_part(table)
    totals.select("key", F.col("row_count").cast("long"), F.col("total").cast("decimal(29,2)")).write.parquet(folder)
    return folder


def _summed(layers: DataFrame) -> DataFrame:
    return layers.groupBy("key").agg(F.sum("row_count").alias("row_count"), F.sum("total").alias("total"))


def start_totals(rows: DataFrame, key: str, value: str, table: str) -> None:
    """Store the totals of ``value`` per ``key`` over ``rows`` at ``table``."""
    totals = rows.groupBy(F.col(key).alias("key")).agg(F.count("*").alias("row_count"), F.sum(value).alias("total"))
    publish(rows.sparkSession, table, {START: _write(totals, table)})


def change_digest(changes: DataFrame) -> str:
    """A name for a batch of changes that depends on its rows alone."""
    columns = [c for name in sorted(changes.columns) for c in (F.col(name), F.col(name).isNull())]
    found = changes.distinct().agg(F.count("*").alias("n"), F.sum(F.xxhash64(*columns).cast("decimal(20,0)")).alias("d")).first()
    return f"{found['n']}:{found['d']}"


def apply_changes(changes: DataFrame, table: str, batch: str | None = None) -> None:
    """Bring the totals at ``table`` up to date with a batch of changed rows.

    ``changes`` has one row per inserted, updated or deleted row: its ``row_id``,
    ``old_key`` and ``old_value`` as they were, ``new_key`` and ``new_value`` as
    they are now; a NULL key stands for no row on that side.  Repeated rows count
    once.  ``batch`` names the delivery (default: a digest of its rows); a batch
    that was applied before is left out.
    """
    spark = changes.sparkSession
    parts = live_parts(spark, table)
    batch = batch or change_digest(changes)
    if batch in parts:
        return

    def side(name: str, sign: int) -> Column:
        return F.struct(F.col(f"{name}_key").alias("key"), F.lit(sign).alias("row_count"),
                        (F.col(f"{name}_value") * sign).alias("total"))

    moved = (changes.distinct().select(F.explode(F.array(side("old", -1), side("new", 1))).alias("side"))
             .select("side.*").filter("key IS NOT NULL"))
    parts[batch] = _write(_summed(moved), table)
    if len(set(parts.values())) > MERGED:
        merged = _write(_summed(read_parts(spark, _TOTALS, list(parts.values()))), table)
        parts = dict.fromkeys(parts, merged)
    publish(spark, table, parts)


def read_totals(spark: SparkSession, table: str) -> DataFrame:
    """(``key``, ``row_count``, ``total``) of every key that still has a row."""
    layers = read_parts(spark, _TOTALS, list(live_parts(spark, table).values()))
    return _summed(layers).filter(F.col("row_count") > 0)
