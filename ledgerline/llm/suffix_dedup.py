"""Removes byte strings that stand earlier in the corpus too.

Every byte that a repeated string of ``width`` bytes covers is removed, but for
the string's first occurrence.  The work narrows in steps:

1. Texts are cut into segments that equal passages share (see ``passages``).  A
   segment equal to an earlier one is a repeat as a whole.
2. Segments that share an anchor but differ, mostly the ends of repeated
   passages, are gathered in shards, and their suffixes are sorted by induction
   (see ``suffix_order``).  Equal strings then lie side by side.
3. A few anchors may stand in a large share of all texts.  A sample names
   them; their segments are spread by content instead, and their strings meet by
   digest.  Which anchors the sample names changes the way, not the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.passages import cut_segments
from ledgerline.llm.suffix_order import sort_suffixes
from ledgerline.sources.sinks import stage

WIDTH = 100
SHARD_BYTES = 16 << 20
# Anchors are counted in one text of this many to find the busy ones.
SAMPLED = 64
BUSY_ANCHORS = 1000
BUSY_SEGMENTS = 50

_PLACE = ["doc", "text_key", "start"]
_SEGMENTS = "anchor long, content long, doc long, text_key int, start long, windows int, repeated boolean"
_RANGES = "doc long, text_key int, start long, windows int"


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of true values begin and stop."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], flags, [False]))))
    return edges[::2], edges[1::2]


def _segment_texts(width: int):
    """A function for ``mapInArrow`` from (doc, text_key, text) to segments.

    Of equal segments in one batch only the first goes on; the others are
    marked as repeated, so a passage in every text yields a row per batch.
    """
    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, keys = (batch.column(n).to_numpy(zero_copy_only=False) for n in (0, 1))
            order = np.lexsort((keys, docs))
            docs, keys = docs[order], keys[order]
            texts = batch.column(2).take(pa.array(order)).to_pylist()
            ends = np.cumsum([len(text) for text in texts])
            parts = list(cut_segments(b"".join(texts), ends, width))
            if not parts:
                continue
            start, windows, anchor, content = (np.concatenate([getattr(part, name) for part in parts])
                                               for name in ("start", "windows", "anchor", "content"))
            owner = np.searchsorted(ends, start, side="right")
            start = start - np.concatenate(([0], ends))[owner]
            alike = np.argsort(anchor ^ (content * 31), kind="stable")
            new = np.ones(len(alike), bool)
            new[1:] = (np.diff(anchor[alike]) != 0) | (np.diff(content[alike]) != 0)
            first = alike[np.maximum.accumulate(np.where(new, np.arange(len(alike)), 0))]
            repeated = np.zeros(len(alike), bool)
            # Rows repeated in the table are one text and no repeats of each other.
            repeated[alike] = ((start[alike] != start[first]) | (docs[owner[alike]] != docs[owner[first]])
                               | (keys[owner[alike]] != keys[owner[first]]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (anchor, content, docs[owner], keys[owner], start, windows.astype(np.int32), repeated)],
                ["anchor", "content", *_PLACE, "windows", "repeated"])

    return segment


def repeated_windows(segments: list[bytes], windows: np.ndarray, width: int) -> np.ndarray:
    """Which of the ``windows`` first strings of ``width`` bytes of each segment,
    taken in turn, are equal to an earlier one."""
    lengths = np.array([len(s) for s in segments])
    octets = np.frombuffer(b"".join(segments), np.uint8)
    segment = np.repeat(np.arange(len(segments)), lengths)
    text = np.zeros(len(octets) + len(segments), np.uint16)
    text[np.arange(len(octets)) + segment] = octets.astype(np.uint16) + 1
    begins = np.cumsum(lengths) - lengths
    asked = np.zeros(len(text), bool)
    asked[np.arange(len(octets)) + segment] = np.arange(len(octets)) - begins[segment] < windows[segment]
    order = sort_suffixes(text, width)
    order = order[asked[order]]
    # A place in ``octets`` is one in ``text`` less the ends before it.
    places = order - np.searchsorted(begins + np.arange(len(segments)), order, side="right") + 1
    words = np.ndarray(len(octets) - 7, "<u8", octets, strides=(1,))
    same = np.ones(len(places) - 1, bool)
    for at in [*range(0, width - 8, 8), width - 8]:
        same &= words[places[1:] + at] == words[places[:-1] + at]
    groups = np.flatnonzero(np.concatenate(([True], ~same)))
    lowest = np.repeat(np.minimum.reduceat(places, groups), np.diff(np.append(groups, len(places))))
    repeated = np.zeros(len(octets), bool)
    repeated[places] = places != lowest
    return repeated[asked[np.arange(len(octets)) + segment]]


def _sort_shards(width: int):
    """A function for ``mapInArrow`` from segments, sorted by anchor and place, to repeated ranges."""
    def repeats(rows: pd.DataFrame) -> pa.RecordBatch:
        rows = rows.drop_duplicates(["anchor", *_PLACE]).reset_index(drop=True)
        windows = rows["windows"].to_numpy()
        flags = repeated_windows(rows["octets"].tolist(), windows, width)
        # A gap between segments keeps their runs apart.
        owner = np.repeat(np.arange(len(rows)), windows)
        spaced = np.zeros(len(flags) + len(rows), bool)
        spaced[np.arange(len(flags)) + owner] = flags
        begins, stops = _runs(spaced)
        offsets = np.cumsum(windows + 1) - windows - 1
        found = np.searchsorted(offsets, begins, side="right") - 1
        kept = rows.iloc[found]
        return pa.RecordBatch.from_arrays(
            [pa.array(kept["doc"].to_numpy()), pa.array(kept["text_key"].to_numpy()),
             pa.array(kept["start"].to_numpy() + begins - offsets[found]), pa.array((stops - begins).astype(np.int32))],
            [*_PLACE, "windows"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            rows = batch.to_pandas()
            held.append(rows)
            size += rows["octets"].str.len().sum()
            if size > SHARD_BYTES:
                rows = pd.concat(held)
                # The last anchor may go on in the next batch.
                last = (rows["anchor"] == rows["anchor"].iloc[-1]).to_numpy()
                if not last.all():
                    yield repeats(rows[~last])
                held = [rows[last]]
                size = held[0]["octets"].str.len().sum()
        if size:
            yield repeats(pd.concat(held))

    return sort


def busy_anchors(segments: DataFrame) -> list[int]:
    """Up to ``BUSY_ANCHORS`` anchors of many segments, by a sample of the texts."""
    counts = (segments.groupBy("anchor").count().filter(F.col("count") >= BUSY_SEGMENTS)
              .orderBy(F.desc("count"), "anchor").limit(BUSY_ANCHORS))
    return [row["anchor"] for row in counts.collect()]


def _repeats_by_digest(segments: DataFrame, width: int) -> DataFrame:
    """The repeated ranges of segments whose strings may stand in any number of others."""
    place = F.struct(*_PLACE)
    strings = segments.select("doc", "text_key", F.explode(F.transform(
        F.sequence(F.lit(0), F.col("windows") - 1), lambda i: F.struct(
            (F.col("start") + i).alias("start"),
            F.unhex(F.md5(F.substring("octets", i + 1, F.lit(width)))).alias("digest")))).alias("string"))
    strings = stage(strings.select("doc", "text_key", "string.*"), "passage_strings")
    firsts = stage(strings.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                   .filter(F.col("first") != F.col("last")), "passage_firsts")
    return (strings.join(firsts, "digest").filter(place != F.col("first"))
            .select(*_PLACE, F.lit(1).alias("windows")))


def repeated_ranges(texts: DataFrame, width: int = WIDTH) -> DataFrame:
    """(``doc``, ``text_key``, ``start``, ``windows``): runs of places in ``texts``
    (``doc``, ``text_key``, binary ``text``) whose ``width`` bytes stand earlier too."""
    segment = _segment_texts(width)
    sampled = texts.filter(F.pmod(F.xxhash64("doc", "text_key"), F.lit(SAMPLED)) == 0)
    busy = F.col("anchor").isin(busy_anchors(sampled.mapInArrow(segment, _SEGMENTS)))

    # Repeats found in a batch and busy anchors are spread; equal segments still meet.
    spread = F.when(F.col("repeated"), F.xxhash64(*_PLACE)).when(busy, F.col("content")).otherwise(0)
    segments = texts.mapInArrow(segment, _SEGMENTS).withColumn("spread", spread)
    anchor = Window.partitionBy("anchor", "spread")
    place = F.rank().over(Window.partitionBy("anchor", "spread", "content").orderBy(*_PLACE))
    found = segments.withColumn("place", place).withColumn(
        "differ", busy | (F.min("content").over(anchor) != F.max("content").over(anchor)))
    found = found.withColumn("repeated", F.col("repeated") | (F.col("place") > 1)).filter("repeated OR differ")
    found = stage(found.select("anchor", *_PLACE, "windows", "repeated", busy.alias("busy")), "passage_segments")

    asked = (found.filter("NOT repeated").groupBy("doc", "text_key")
             .agg(F.collect_set(F.struct("anchor", "start", "windows", "busy")).alias("segments")))
    cut = texts.join(asked, ["doc", "text_key"]).select("doc", "text_key", F.explode(F.transform(
        "segments", lambda s: F.struct(s["anchor"].alias("anchor"), s["start"].alias("start"), s["windows"].alias("windows"),
                                       s["busy"].alias("busy"), F.substring(
            F.col("text"), (s["start"] + 1).cast("int"), s["windows"] + width - 1).alias("octets")))).alias("s"))
    cut = stage(cut.select("doc", "text_key", "s.*"), "passage_texts")
    shards = (cut.filter("NOT busy").select("anchor", *_PLACE, "windows", "octets")
              .repartition("anchor").sortWithinPartitions("anchor", *_PLACE))
    return (found.filter("repeated").select(*_PLACE, "windows")
            .unionByName(shards.mapInArrow(_sort_shards(width), _RANGES))
            .unionByName(_repeats_by_digest(cut.filter("busy"), width)))


def _remove(text: Column, starts: Column, windows: Column, width: int) -> Column:
    """``removed`` (spans of bytes) and ``kept`` (the bytes left) of a text."""
    @F.pandas_udf("struct<removed: array<struct<start: long, stop: long>>, kept: binary>")
    def remove(texts: pd.Series, all_starts: pd.Series, all_windows: pd.Series) -> pd.DataFrame:
        rows = []
        for octets, begin, count in zip(texts, all_starts, all_windows):
            if begin is None or not len(begin):
                rows.append(([], octets))
                continue
            stop = np.maximum.accumulate(begin + count + width - 1)
            new = np.flatnonzero(np.concatenate(([True], begin[1:] > stop[:-1])))
            spans = list(zip(begin[new].tolist(), stop[np.append(new[1:] - 1, len(stop) - 1)].tolist()))
            ends = [0, *(place for span in spans for place in span), len(octets)]
            rows.append(([{"start": a, "stop": b} for a, b in spans],
                         b"".join(octets[a:b] for a, b in zip(ends[::2], ends[1::2]))))
        return pd.DataFrame(rows, columns=["removed", "kept"])

    return remove(text, starts, windows)


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = WIDTH) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes``, ``removed`` (the spans of
    bytes removed, apart from each other) and ``kept`` (the UTF-8 bytes left, which
    may be no whole characters).

    A byte goes if a string of ``width`` bytes covers it that also starts earlier:
    in a smaller id or further ahead in the same text.  Strings are judged in the
    texts as they are.  NULL counts as empty, a NULL id comes before all others,
    different texts with one id are ordered by their hash, and equal rows are one
    text.  An empty table gives no row.
    """
    if width < 64:
        raise ValueError("width must be 64 or more")
    octets = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    texts = docs.select(F.col(id_column).alias("_id"), F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63))).alias("doc"),
                        F.hash(octets).alias("text_key"), octets.alias("text"))
    ranges = repeated_ranges(texts.select("doc", "text_key", "text"), width)
    ranges = ranges.groupBy("doc", "text_key").agg(F.sort_array(F.collect_list(F.struct("start", "windows"))).alias("ranges"))
    result = texts.join(ranges, ["doc", "text_key"], "left").select(
        "_id", F.octet_length("text").cast("long").alias("n_bytes"),
        _remove(F.col("text"), F.col("ranges.start"), F.col("ranges.windows"), width).alias("left"))
    return result.select(F.col("_id").alias(id_column), "n_bytes", "left.removed", "left.kept")
