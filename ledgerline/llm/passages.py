"""Segments of texts, cut so that equal passages are cut alike.

Every window of ``width`` bytes is assigned to an anchor: the run of ``GRAM``
bytes within it that has the lowest hash, the first one on a tie.  Consecutive
windows with one anchor form a segment.  Equal windows have equal anchors,
wherever they stand, so all places of a repeated window meet in the segments of
one anchor hash, and a long repeated passage gives the same segments each time
but for its ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import xxhash

GRAM = 32
# Windows looked at together, so that a long text needs no more memory than a short one.
WINDOWS_AT_ONCE = 1 << 21
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


@dataclass
class Segments:
    """Parallel arrays: where each segment's first window starts, its number of
    windows, the hash of its anchor and the hash of all its bytes."""
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def _gram_hashes(octets: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from every place on."""
    words = np.ndarray(len(octets) - 7, "<u8", octets, strides=(1,))
    count = len(octets) - GRAM + 1
    hashes = words[:count] * _FACTORS[0]
    for n in range(1, GRAM // 8):
        hashes ^= hashes >> np.uint64(29)
        hashes += words[8 * n:8 * n + count] * _FACTORS[n]
    hashes ^= hashes >> np.uint64(32)
    hashes *= _FACTORS[1]
    hashes ^= hashes >> np.uint64(29)
    return hashes


def _first_lowest(values: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` values, the place of its lowest, the first on a tie."""
    lowest, place, span = values, np.arange(len(values), dtype=np.int32), 1

    def merge(step: int) -> tuple[np.ndarray, np.ndarray]:
        later = lowest[step:] < lowest[:-step]
        return (np.where(later, lowest[step:], lowest[:-step]), np.where(later, place[step:], place[:-step]))

    while 2 * span <= width:
        lowest, place = merge(span)
        span *= 2
    return merge(width - span)[1] if width > span else place


def cut_segments(text: bytes, ends: np.ndarray, width: int) -> Iterator[Segments]:
    """Segments of texts that stand one after the other in ``text`` and stop at ``ends``."""
    octets = np.frombuffer(text, np.uint8)
    for at in range(0, len(octets) - width + 1, WINDOWS_AT_ONCE):
        piece = octets[at:at + WINDOWS_AT_ONCE + width - 1]
        hashes = _gram_hashes(piece)
        anchors = _first_lowest(hashes, width - GRAM + 1)
        # The last windows that begin in a text would reach into the next one.
        inside = np.ones(len(anchors) + 1, bool)
        inside[-1] = False
        for end in ends[(ends > at) & (ends < at + len(piece))] - at:
            inside[max(0, end - width + 1):end] = False
        changed = np.flatnonzero(np.diff(anchors)) + 1
        # A text of exactly ``width`` bytes has one window, between two that are outside.
        edges = np.flatnonzero(np.diff(inside)) + 1
        starts = np.unique(np.concatenate(([0], changed, edges)))
        stops = np.append(starts[1:], len(anchors))
        kept = inside[starts] & (stops > starts)
        starts, stops = starts[kept], stops[kept]
        digest = xxhash.xxh3_64_intdigest
        content = np.array([digest(text[a:b]) for a, b in zip((starts + at).tolist(), (stops + at + width - 1).tolist())],
                           np.uint64)
        yield Segments(starts + at, stops - starts, hashes[anchors[starts]].view(np.int64), content.view(np.int64))
