"""Near duplicates by SimHash fingerprints that differ in a few bits.

A text's 64-bit fingerprint takes, bit by bit, the majority over the hashes of
its word shingles.  Fingerprints within ``MAX_BITS`` = 2 bits differ in at most two of
their eight bytes, so they share at least six positional bytes.

The inverted index lists every fingerprint under each choice of six of its bytes
with their positions, 28 in all.  Two fingerprints that meet in a posting have the
guaranteed number of bytes in common, whatever their other bytes; pairs below
that count never meet.

A posting may hold near copies in their thousands, so it is not paired up.  Its
fingerprints are listed under themselves and under every value one bit away in
the two free bytes.  Two of them are within two bits exactly when these lists
meet, and each entry is held by at most 17 fingerprints.  Linking all of those to the
smallest reaches every component with work in proportion to the posting, and each
link is verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.text import keep_rows, row_key
from ledgerline.sources.sinks import stage

MAX_BITS = 2
_SHINGLES_AT_ONCE = 1 << 18


def simhash(text: bytes | None, shingle_words: int = 3) -> int:
    """Fingerprint of a UTF-8 text as a signed 64-bit integer.

    A-Z are lower-cased; words are split at ASCII white space.  Every shingle
    counts, repeats included.  A text of fewer words is one shingle; NULL and
    a text without words give 0.  A bit is 1 if set in over half the hashes.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[min(shingle_words, len(words)) - 1:]
    total = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(last), _SHINGLES_AT_ONCE):
        stop = last[at:at + _SHINGLES_AT_ONCE]
        hashes = [digest(joined[a:b], 42)
                  for a, b in zip(starts[at:at + len(stop)].tolist(), stop.tolist())]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        total += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = (2 * total > len(last)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """``simhash`` as a column expression over a string column."""
    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text.cast("binary"))


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


# Pairs of bytes that a posting leaves free; the other six are its key.
FREE_BYTES = list(combinations(range(8), 2))


def _postings(prints: DataFrame) -> DataFrame:
    """(``free``, ``held``, ``fp``): each fingerprint under every choice of six of its bytes.
    ``free`` is the place in ``FREE_BYTES`` of the two bytes left out."""
    masks = [_signed(~(0xFF << 8 * i | 0xFF << 8 * j) % (1 << 64)) for i, j in FREE_BYTES]
    entries = F.array(*[F.struct(F.lit(n).alias("free"), F.col("fp").bitwiseAND(F.lit(mask).cast("long")).alias("held"))
                        for n, mask in enumerate(masks)])
    return prints.select("fp", F.explode(entries).alias("p")).select("p.free", "p.held", "fp")


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) between distinct fingerprints ``fp`` that differ in 1 to
    ``MAX_BITS`` bits.  Every returned link is a true one, and any two
    fingerprints within the distance are connected through returned links."""
    postings = _postings(prints)
    sizes = postings.groupBy("free", "held").agg(F.count("*").alias("size")).filter("size > 1")
    # Spark's size estimate misses the 28 postings of a fingerprint, so it would broadcast millions of them.
    shared = stage(postings.join(sizes.hint("merge"), ["free", "held"]).select("free", "held", "fp"), "simhash_shared")

    flips = F.array(*[F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << bit)).cast("long")
                                                       for byte in free for bit in range(8 * byte, 8 * byte + 8)])
                      for free in FREE_BYTES])
    listed = shared.select("free", "held", "fp", F.explode(F.transform(
        F.element_at(flips, F.col("free") + 1), lambda flip: F.col("fp").bitwiseXOR(flip))).alias("neighbour"))
    # At most 17 distinct fingerprints lie within one free bit of a value.
    lowest = F.min("fp").over(Window.partitionBy("free", "held", "neighbour"))
    return (listed.select(F.col("fp").alias("a"), lowest.alias("b")).filter(F.col("a") != F.col("b"))
            .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS).distinct())


def find_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     shingle_words: int = 3) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (long), ``component_id``
    (the smallest id reachable over links, its own included), ``group`` (the
    smallest fingerprint reachable) and ``text_key``.

    Equal fingerprints are linked, 0 among them.  NULL ids are reached only if
    no document of the group has an id.  Repeated rows are kept.
    """
    rows = stage(docs.select(F.col(id_column).alias("_id"), row_key(F.col(text_column)).alias("text_key"),
                             fingerprint(F.col(text_column), shingle_words).alias("fp")),
                 "simhash_prints")
    prints = stage(rows.groupBy("fp").agg(F.min("_id").alias("low")), "simhash_distinct")
    labels = connected_components(near_links(prints.select("fp")), "a", "b", "simhash_components")
    # Every table below has a row per fingerprint or group, so none is broadcast.
    groups = (prints.join(labels.hint("merge"), prints["fp"] == labels["node"], "left")
              .select("fp", "low", F.coalesce("component", "fp").alias("group")))
    # Written first, so that the join below can split a group of many fingerprints.
    reached = stage(groups.groupBy("group").agg(F.min("low").alias("component_id")), "simhash_groups")
    named = groups.join(reached.hint("merge"), "group").select("fp", "component_id", "group")
    return rows.join(named.hint("merge"), "fp").select(
        F.col("_id").alias(id_column), F.col("fp").alias("fingerprint"), "component_id", "group", "text_key")


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     shingle_words: int = 3) -> DataFrame:
    """``docs`` with the smallest id left of each group of near copies.

    Where an id repeats within a group, the text with the smallest key stays.
    """
    found = find_near_copies(docs, id_column, text_column, shingle_words)
    first = (found.filter(F.col(id_column).eqNullSafe(F.col("component_id")))
             .groupBy("group").agg(F.min(F.struct("component_id", "text_key")).alias("row")))
    kept = first.select(F.col("row.component_id").alias("_id"), F.col("row.text_key").alias("_text_key"))
    return keep_rows(docs, kept, id_column, text_column)
