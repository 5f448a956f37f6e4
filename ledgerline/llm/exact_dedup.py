"""Exact duplicates by content hash, confirmed by comparing the texts.

Documents are grouped by a 128-bit hash of their normalised text.  A second
aggregation over (hash, text) counts the different texts behind each hash;
should two texts ever share one, the text itself joins the group key for that
hash, so a collision never merges documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import ascii_lower, keep_rows, row_key
from ledgerline.sources.sinks import stage


def content_hash(text: Column) -> Column:
    return F.unhex(F.md5(text))


def find_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                keep: str = "smallest", normalise: Callable[[Column], Column] = ascii_lower,
                hashed: Callable[[Column], Column] = content_hash,
                digests: dict[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id`` (the id of the copy that
    stays), ``group_size``, ``kept``, ``text_key`` and one column per entry of
    ``digests``, each computed from the normalised text.

    ``keep`` is "smallest" or "largest" id.  A NULL text counts as empty, and
    all empty texts are copies of each other.  A NULL id stays only if no copy
    has an id.  Of repeated rows with one id, exactly one is kept.  An empty
    table gives no row; other columns of ``docs`` are ignored.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    text = F.coalesce(F.col(text_column), F.lit(""))
    source = docs.select(F.col(id_column).alias("_id"), text.alias("_raw"),
                         normalise(text).alias("_text"))
    source = source.withColumn("_group", hashed(F.col("_text")))

    texts = source.select("_group", "_text").distinct()
    collided = stage(texts.groupBy("_group").count().filter("count > 1").select("_group"),
                     "copy_collisions")
    if not collided.isEmpty():
        hit = collided.withColumn("_hit", F.lit(True))
        whole = F.concat(F.col("_group").cast("binary"), F.lit("\0").cast("binary"),
                         F.col("_text").cast("binary"))
        source = (source.join(hit, "_group", "left")
                  .withColumn("_group", F.when(F.col("_hit"), whole)
                              .otherwise(F.col("_group").cast("binary"))))

    rows = source.select("_id", "_group", row_key(F.col("_raw")).alias("text_key"),
                         F.monotonically_increasing_id().alias("_row"),
                         *[digest(F.col("_text")).alias(name)
                           for name, digest in (digests or {}).items()])
    rows = stage(rows, "copy_hashes")
    if keep == "smallest":
        best = F.min(F.struct(F.col("_id").isNull().alias("missing"), "_id", "_row"))
    else:
        best = F.max(F.struct(F.col("_id").isNotNull().alias("present"), "_id", "_row"))
    # Written first, so that the join can split a large group of copies.
    groups = stage(rows.groupBy("_group").agg(best.alias("_best"), F.count("*").alias("group_size")), "copy_groups")
    return rows.join(groups, "_group").select(
        F.col("_id").alias(id_column), F.col("_best._id").alias("keep_id"), "group_size",
        (F.col("_row") == F.col("_best._row")).alias("kept"), "text_key", *(digests or {}))


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                keep: str = "smallest") -> DataFrame:
    """``docs`` with one row left of each group of equal texts (see ``find_copies``)."""
    found = find_copies(docs, id_column, text_column, keep).filter("kept")
    kept = found.select(F.col(id_column).alias("_id"), F.col("text_key").alias("_text_key"))
    return keep_rows(docs, kept, id_column, text_column)
