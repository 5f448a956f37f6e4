"""Packing tokenised documents into training sequences of a fixed length.

Documents are tokenised and cut into pieces no longer than a sequence.  Each
partition packs its pieces best-fit: longest first, each into the fullest
sequence that still has room.  Nearly full sequences are done.  The others are
merged from several partitions into one and packed again as items, round by
round, until one partition holds what is left or a round saves nothing.
"""

from __future__ import annotations

import math
import zlib
from array import array
from collections.abc import Callable, Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.sources.sinks import stage

# Items that one task packs at a time.
ITEMS_AT_ONCE = 10_000
# A sequence with at most this share of its room left is done.
NEARLY_FULL = 1 / 128
_WORDS_KEPT = 700_000
_LONGEST_KEPT = 100
_encoders: dict[int, WordIds] = {}


class WordIds(dict):
    """Token ids of words as bytes (unsigned 32-bit integers), remembered by word.

    For tokenizers that drop white space, words are tokenised on their own, so
    a text's ids are those of its words in a row.  The memory is emptied when
    ``_WORDS_KEPT`` words are in it; longer ones than ``_LONGEST_KEPT`` bytes are
    not kept.  A text that holds one of the tokenizer's added tokens, such as an
    end-of-text mark, is tokenised whole.
    """

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.added = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters: dict[str, str | None] = {}
        probe = "Ab c.\n\td, Éé 1"
        self.by_word = self._whole(probe) == b"".join(self._whole(w) for w in probe.split())
        self.any_case = self._whole("AB Cd") == self._whole("ab cd")
        self.ends_apart = self._whole("ab.") == self._whole("ab") + self._whole(".")

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _letter(self, letter: str) -> str | None:
        """How the model spells a letter, None if it isn't left as it is, in one piece."""
        if letter not in self.letters:
            around = self.tokenizer.normalizer.normalize_str(f"a{letter}a")
            pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(around)
            whole = around == f"a{letter}a" and len(pieces) == 1
            self.letters[letter] = pieces[0][0][1:-1] if whole else None
        return self.letters[letter]

    def _spelled(self, text: str) -> str | None:
        """How the model spells a word of letters, None if it has to be tokenised whole."""
        if not (self.by_word and self.any_case and text.isalpha()):
            return None
        letters = [self._letter(letter) for letter in text]
        # Letters that are left alone one by one may still be composed with others (Hangul).
        return "".join(letters) if None not in letters and is_normalized("NFC", text) else None

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= _WORDS_KEPT:
            self.clear()
        text = word.decode()
        if (self.ends_apart and len(word) > 1 and word[-1] in b".,"
                and text[-2].isalpha() and self._letter(text[-2])):
            ids = self[word[:-1]] + self[word[-1:]]
        elif spelled := self._spelled(text):
            ids = array("I", [t.id for t in self.tokenizer.model.tokenize(spelled)]).tobytes()
        else:
            ids = self._whole(text)
        if len(word) <= _LONGEST_KEPT:
            self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        if not self.by_word or any(token in text for token in self.added):
            return self._whole(text.decode())
        return b"".join(map(self.__getitem__, (text.lower() if self.any_case else text).split()))


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: longest items first, each into the bin with the
    least room that still takes it, or else a new one."""
    bins = np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, count = 0, 0  # bit r of rooms: some bin has room r
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, count = capacity, count, count + 1
        bins[item] = chosen
        if room > length:
            by_room[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return bins


def _bins(fills: np.ndarray, items: pa.ListArray, capacity: int) -> pa.RecordBatch:
    """One row per bin, with the pieces of all its items and their places in it."""
    bins = best_fit(fills, capacity)
    order = np.argsort(bins, kind="stable")
    pieces = items.take(pa.array(order)).flatten()
    counts = np.bincount(bins, weights=np.asarray(items.value_lengths()).astype(float)).astype(np.int64)
    ends = np.cumsum(counts)
    lengths = np.asarray(pieces.field("length"))
    before = np.cumsum(lengths) - lengths
    offsets = before - np.repeat(before[ends - counts], counts)
    fields = {f.name: pieces.field(f.name) for f in pieces.type} | {"offset": pa.array(offsets)}
    pieces = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    filled = np.bincount(bins, weights=fills).astype(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(filled), pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), pieces)],
        ["filled", "pieces"])


def _pack_texts(tokenizer_json: str, capacity: int, end_id: int) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(tokenizer_json)
        if key not in _encoders:
            _encoders[key] = WordIds(tokenizer_json)
        encode, end = _encoders[key].encode, array("I", [end_id]).tobytes()
        waiting: list[pa.StructArray] = []
        held = 0

        def packed() -> pa.RecordBatch:
            pieces = pa.concat_arrays(waiting)
            single = pa.ListArray.from_arrays(pa.array(np.arange(len(pieces) + 1), pa.int32()), pieces)
            return _bins(np.asarray(pieces.field("length")), single, capacity)

        for batch in batches:
            rows, numbers, starts, lengths, sums = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = encode(text.as_py() or b"") + end
                total = len(ids) // 4
                for number, start in enumerate(range(0, total, capacity)):
                    piece = ids[4 * start:4 * (start + capacity)]
                    rows.append(row)
                    numbers.append(number)
                    starts.append(start)
                    lengths.append(len(piece) // 4)
                    sums.append(zlib.crc32(piece))
            waiting.append(pa.StructArray.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()),
                 *(pa.array(values, pa.int64()) for values in (starts, lengths, sums, [0] * len(rows)))],
                ["id", "piece", "start", "length", "ids_crc32", "offset"]))
            held += len(rows)
            if held >= ITEMS_AT_ONCE:
                yield packed()
                waiting, held = [], 0
        if held:
            yield packed()

    return pack


def _pack_again(capacity: int) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if parts:
            items = pa.concat_arrays([part.column(1) for part in parts])
            yield _bins(np.concatenate([part.column(0) for part in parts]), items, capacity)

    return pack


def pack(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 0,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece: id, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length``, ``ids_crc32`` (of its ids as little-endian unsigned
    32-bit integers), ``sequence_id`` and ``offset`` (its place there).

    A document is its token ids and then ``end_id``; only one longer than
    ``capacity`` is cut.  A NULL text is an empty document.  Repeated rows are
    documents of their own.  An empty table gives no row.
    """
    id_type = dict(docs.dtypes)[id_column]
    schema = (f"filled bigint, pieces array<struct<id:{id_type},piece:int,start:bigint,"
              "length:bigint,ids_crc32:bigint,offset:bigint>>")
    done = capacity - int(capacity * NEARLY_FULL)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    level = stage(texts.mapInArrow(_pack_texts(tokenizer_json, capacity, end_id), schema), "packed")
    full = level.filter(F.col("filled") >= done)
    rest = level.filter(F.col("filled") < done)
    count = rest.count()
    while count:
        tasks = math.ceil(count / ITEMS_AT_ONCE)
        level = stage(rest.repartition(tasks).mapInArrow(_pack_again(capacity), schema), "packed")
        left = level.filter(F.col("filled") < done)
        before, count = count, left.count()
        if tasks == 1 or count > 0.98 * before:
            full, rest = full.unionByName(level), None
            break
        full, rest = full.unionByName(level.filter(F.col("filled") >= done)), left
    numbered = full.withColumn("sequence_id", F.monotonically_increasing_id())
    return (numbered.select("sequence_id", F.explode("pieces").alias("p"))
            .select(F.col("p.id").alias(id_column), "p.piece", "p.start", "p.length", "p.ids_crc32",
                    "sequence_id", "p.offset"))
