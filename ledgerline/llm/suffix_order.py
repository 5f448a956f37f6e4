"""Sorting the suffixes of many short texts by induction.

A suffix is S if it is smaller than the one that begins a character later, and
L otherwise.  Only the leftmost S suffixes of each run are compared byte by
byte.  All others follow: taken in ascending order, every suffix puts the L
suffix before it behind those already waiting under its first character; taken
in descending order, the S suffixes fall into place likewise.

The suffixes wait in one queue per character.  A queue moves to disk when they
together hold more than a set number of bytes, so a shard needs memory for its
text and little more.
"""

from __future__ import annotations

import tempfile
from collections import defaultdict

import numpy as np

# Waiting suffixes kept in memory, in bytes.
QUEUED_BYTES = 64 << 20
# Stands behind every text, below all bytes.
END = 0


class Queues:
    """First-in first-out queues of places, by character, on disk beyond ``limit`` bytes."""

    def __init__(self, limit: int) -> None:
        self.limit, self.held = limit, 0
        self.memory: dict[int, list[np.ndarray]] = defaultdict(list)
        self.disk: dict[int, object] = {}

    def add(self, places: np.ndarray, characters: np.ndarray) -> None:
        """Put each place behind those that wait under its character."""
        order = np.argsort(characters, kind="stable")
        places, characters = places[order], characters[order]
        cuts = np.flatnonzero(np.diff(characters)) + 1
        for part, first in zip(np.split(places, cuts), characters[np.concatenate(([0], cuts))] if len(places) else ()):
            self.memory[int(first)].append(part)
            self.held += part.nbytes
        if self.held > self.limit:
            for character, parts in self.memory.items():
                file = self.disk.setdefault(character, tempfile.TemporaryFile())
                for part in parts:
                    part.tofile(file)
            self.memory.clear()
            self.held = 0

    def take(self, character: int) -> np.ndarray:
        """Empty the queue of ``character``."""
        parts = self.memory.pop(character, [])
        self.held -= sum(part.nbytes for part in parts)
        if file := self.disk.pop(character, None):
            file.seek(0)
            parts.insert(0, np.fromfile(file, np.int64))
            file.close()
        return np.concatenate(parts) if parts else np.empty(0, np.int64)


def _sort_directly(text: np.ndarray, places: np.ndarray, left: np.ndarray, depth: int) -> np.ndarray:
    """``places`` sorted by the up to ``depth`` characters that follow; ``left``
    is how many there are before the text's end.  Only ties read on."""
    padded = np.concatenate((text, np.zeros(depth + 8, text.dtype)))
    order = np.arange(len(places))
    groups = np.zeros(len(places), np.int64)
    open_ = np.arange(len(places))
    for at in range(0, depth + 4, 4):
        if not len(open_):
            break
        held = order[open_]
        word = np.zeros(len(held), np.int64)
        for n in range(at, at + 4):
            inside = n < left[held]
            word = word << 9 | np.where(inside, padded[places[held] + n], END)
        by_word = np.lexsort((word, groups[open_]))
        order[open_], word = held[by_word], word[by_word]
        group = groups[open_]
        new = np.concatenate(([True], (group[1:] != group[:-1]) | (word[1:] != word[:-1])))
        groups[open_] = open_[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        group = groups[open_]
        tied = np.concatenate((~new[1:], [False])) | ~new
        open_ = open_[tied & (left[order[open_]] >= at + 4)]
    return places[order]


def sort_suffixes(text: np.ndarray, depth: int, queued_bytes: int = QUEUED_BYTES) -> np.ndarray:
    """All places of ``text`` but the ends, sorted by the text from there on.

    ``text`` holds characters from 1 to 256 and ``END`` behind each of its texts.
    Places that agree in ``depth`` characters, or up to an end, come in any order.
    """
    steps = np.sign(np.diff(text.astype(np.int16)))
    # Where characters repeat, the next change decides.
    nearest = np.where(steps != 0, np.arange(len(steps)), len(steps))
    nearest = np.minimum.accumulate(nearest[::-1])[::-1]
    small = np.append(np.append(steps, 1)[nearest] > 0, True)
    starred = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    ends = np.flatnonzero(text == END)
    starred = _sort_directly(text, starred, ends[np.searchsorted(ends, starred)] - starred, depth)
    firsts = text[starred]
    present = np.unique(text)

    large: dict[int, list[np.ndarray]] = defaultdict(list)
    waiting = Queues(queued_bytes)

    def put_before(places: np.ndarray, keep) -> None:
        before = places[places > 0] - 1
        characters = text[before]
        kept = keep(characters) & (characters != END)
        waiting.add(before[kept], characters[kept])

    for character in present:
        while len(batch := waiting.take(int(character))):
            large[int(character)].append(batch)
            put_before(batch, lambda c: c >= character)
        begin, stop = np.searchsorted(firsts, [character, character + 1])
        put_before(starred[begin:stop], lambda c: c > character)

    found: list[np.ndarray] = []
    for character in present[::-1]:
        while len(batch := waiting.take(int(character))):
            found.append(batch)
            put_before(batch, lambda c: c <= character)
        for batch in reversed(large.pop(int(character), [])):
            found.append(batch[::-1])
            put_before(batch[::-1], lambda c: c < character)
    return np.concatenate(found)[::-1] if found else np.empty(0, np.int64)
