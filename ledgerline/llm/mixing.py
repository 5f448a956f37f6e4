"""Mixing sources to target weights on a low-discrepancy schedule.

Each source's documents are shuffled and cut into blocks of equal length in
words.  The mix is a row of slots, one block each.  Slot ``i`` takes the van
der Corput point of ``i`` (its bits reversed, as a fraction) and the source in
whose stretch of the cumulative weights that point falls, so every stretch of
the mix, however short, holds the sources close to their weights.  A source's
n-th slot takes its n-th block, starting over once all are used.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import number_columns, restore_columns, row_key, word_count
from ledgerline.operators.totals import number_rows, running_total
from ledgerline.sources.sinks import stage

BLOCK_WORDS = 4096
# Slots written out by one step of the schedule.
RUN_SLOTS = 4096


def share_targets(sizes: DataFrame, most: float = 3.0) -> DataFrame:
    """Add ``target``: the total of ``size`` shared out by ``weight``.

    No source gets more than ``most`` times its size; what it cannot take is
    shared again among the others by weight until none is above.  Each round
    sums over the table; only the sums reach the driver.
    """
    total = sizes.agg(F.sum("size")).first()[0] or 0
    share, above = 0.0, F.lit(False)
    while True:
        taken, weight = sizes.agg(F.sum(F.when(above, F.col("size") * most).otherwise(0.0)),
                                  F.sum(F.when(above, 0).otherwise(F.col("weight")))).first()
        now = (total - taken) / weight if weight else 0.0
        if now <= share:
            break
        share = now
        above = F.col("weight") * share > F.col("size") * most
    return sizes.withColumn("target", F.least(F.col("weight") * F.lit(share), F.col("size") * F.lit(most)))


def weigh_in_turn(sources: DataFrame, weights: list[int], source_column: str = "source") -> DataFrame:
    """Give the sources, in code point order with NULL last, ``weights`` in turn."""
    numbered = number_rows(sources, [F.col(source_column).isNull(), F.col(source_column)], "number",
                           job="mix_sources")
    turn = ((F.col("number") - 1) % len(weights) + 1).cast("int")
    return numbered.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn))


def _schedule(sources: DataFrame, block_words: int) -> DataFrame:
    """(slot, source_no, block, until): the blocks in mix order; ``until`` is the
    end, in the source's words, of what the slot takes of its block."""
    size, target = F.col("size"), F.floor("target").cast("long")
    plan = sources.filter((size > 0) & (target > 0)).select(
        F.col("number").alias("source_no"), size, F.expr(f"(size + {block_words - 1}) div {block_words}").alias("blocks"),
        F.floor(target / size).alias("passes"), (target % size).alias("rest"))
    plan = plan.withColumn("slots", F.col("passes") * F.col("blocks")
                           + F.expr(f"(rest + {block_words - 1}) div {block_words}"))
    plan = stage(plan.withColumns({"everything": F.lit(0),
                                   "chunk": F.sqrt("source_no").cast("long")}), "mix_plan")
    plan = running_total(plan, "everything", "chunk", ["source_no"], "slots", "first")
    bits = max(1, int(plan.agg(F.sum("slots")).first()[0] or 0).bit_length())

    # The points of a source are the fractions point / 2^bits in its stretch.
    runs = plan.withColumn("run", F.explode(F.sequence(F.lit(0), F.col("slots") - 1, F.lit(RUN_SLOTS))))
    runs = runs.repartition("source_no", "run")
    last = F.least(F.col("run") + RUN_SLOTS, F.col("slots")) - 1
    points = (runs.withColumn("step", F.explode(F.sequence("run", last)))
              .withColumn("point", F.col("first") + F.col("step")))
    reversed_bits = F.conv(F.reverse(F.lpad(F.bin("point"), bits, "0")), 2, 10).cast("long")
    slots = stage(points.select("source_no", "size", "blocks", "passes", "rest", F.lit(1).alias("one"),
                                reversed_bits.alias("slot"))
                  .withColumn("chunk", F.shiftright("slot", bits // 2)), "mix_slots")
    ranked = running_total(slots, "source_no", "chunk", ["slot"], "one", "rank")
    end = F.least((F.col("block") + 1) * block_words, F.col("size"))
    return (ranked.withColumns({"block": F.expr("rank % blocks"), "pass": F.expr("rank div blocks")})
            .select("slot", "source_no", "block",
                    F.when(F.col("pass") < F.col("passes"), end).otherwise(F.least(end, "rest")).alias("until")))


def mix(docs: DataFrame, weights: list[int], most: float = 3.0, block_words: int = BLOCK_WORDS,
        id_column: str = "doc_id", text_column: str = "text",
        source_column: str = "source") -> tuple[DataFrame, DataFrame]:
    """(documents, mix).

    ``mix`` has a row per piece of a document in the mix, in the order of
    ``slot``: ``row``, ``start`` (words of the document before it), ``words``.
    ``documents`` has a row per row of ``docs``: ``row``, id, ``text_key``,
    ``size`` in words, ``source_size`` and ``target`` of its source.

    ``weights`` go to the sources in code point order, in turn; NULL is the
    last source.  Documents without words are never taken.  Repeated rows are
    documents of their own.  The shuffle follows a hash of id and text, so a
    rerun gives the same mix.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("_id"),
                       row_key(F.col(text_column)).alias("text_key"), F.col(source_column).alias("_source"),
                       word_count(F.col(text_column)).alias("size"))
    rows = stage(rows, "mix_sizes")
    # As many chunks as rows in each: no window orders more than about that many.
    chunks = max(1, math.isqrt(rows.count()))
    sizes = rows.groupBy("_source").agg(F.sum("size").alias("size"))
    sources = stage(share_targets(stage(weigh_in_turn(sizes, weights, "_source"), "mix_weights"), most),
                    "mix_targets")
    named = sources.select(F.col("_source").alias("_name"), F.col("number").alias("source_no"),
                           F.col("size").alias("source_size"), "target")
    mixed = F.xxhash64("_id", "text_key")
    documents = stage(rows.join(named, F.col("_source").eqNullSafe(F.col("_name")))
                      .withColumns({"order": mixed, "chunk": F.pmod(mixed, F.lit(chunks))})
                      .drop("_source", "_name"), "mix_documents")

    placed = running_total(documents.filter("size > 0"), "source_no", "chunk", ["order", "row"], "size", "begin")
    pieces = placed.select("source_no", "row", "begin", "size", F.explode(F.sequence(
        F.expr(f"begin div {block_words}"), F.expr(f"(begin + size - 1) div {block_words}"))).alias("block"))
    used = pieces.join(_schedule(sources, block_words), ["source_no", "block"])
    low = F.greatest(F.col("begin"), F.col("block") * block_words)
    high = F.least(F.col("begin") + F.col("size"), "until")
    taken = (used.filter(high > low)
             .select("slot", "row", (low - F.col("begin")).alias("start"), (high - low).alias("words")))
    return documents.drop("order", "chunk", "source_no").withColumnRenamed("_id", id_column), taken


def taken_words(documents: DataFrame, taken: DataFrame) -> DataFrame:
    """Add ``taken``: the words that the mix takes of each document, repeats counted."""
    sums = taken.groupBy("row").agg(F.sum("words").alias("taken"))
    return documents.join(sums, "row", "left").fillna(0, ["taken"]).drop("row")


def repeat_documents(docs: DataFrame, weights: list[int], most: float = 3.0,
                     id_column: str = "doc_id", text_column: str = "text",
                     source_column: str = "source") -> DataFrame:
    """``docs`` as whole documents in the proportions of the mix.

    A document appears once for each time that the mix takes it, a part of
    half or more counting as one; one without words appears once.
    """
    counted = taken_words(*mix(docs, weights, most, BLOCK_WORDS, id_column, text_column, source_column))
    times = F.when(F.col("size") == 0, 1).otherwise(F.round(F.col("taken") / F.col("size"))).cast("int")
    times = counted.select(F.col(id_column).alias("_id"), F.col("text_key").alias("_text_key"),
                           times.alias("_times"))
    # Repeated rows share their times: each brings its own, so only one of them is joined.
    times = times.groupBy("_id", "_text_key").agg(F.sum("_times").alias("_times")).filter("_times > 0")
    keyed = number_columns(docs, row_id=F.col(id_column), row_key=row_key(F.col(text_column)))
    joined = keyed.dropDuplicates(["row_id", "row_key"]).join(
        times, F.col("row_id").eqNullSafe(F.col("_id")) & (F.col("row_key") == F.col("_text_key")))
    repeated = joined.withColumn("_time", F.explode(F.sequence(F.lit(1), F.col("_times").cast("int"))))
    return restore_columns(repeated, docs.columns)
