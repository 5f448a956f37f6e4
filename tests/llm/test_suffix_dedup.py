"""Repeated passages against a set of every string of 100 bytes."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from ledgerline.llm import queries, suffix_dedup, suffix_order
from tests.llm.tables import write_tables


def test_suffixes_sort_like_strings():
    rng = random.Random(3)
    for trial in range(60):
        texts = [bytes(rng.choices(b"ab\0\xff" if trial % 2 else b"a", k=rng.randint(1, 30))) for _ in range(rng.randint(1, 8))]
        held = [c for text in texts for c in [*(b + 1 for b in text), suffix_order.END]]
        order = suffix_order.sort_suffixes(np.array(held, np.uint16), 40, queued_bytes=rng.choice([1, 1 << 20]))
        expected = sorted(text[i:] for text in texts for i in range(len(text)))
        assert [bytes(c - 1 for c in held[i:held.index(0, i)]) for i in order] == expected


def plain_removal(docs, width=100):
    seen, rows = set(), []
    for doc_id, text in sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0)):
        octets = (text or "").encode()
        gone = bytearray(len(octets))
        for i in range(len(octets) - width + 1):
            if octets[i:i + width] in seen:
                gone[i:i + width] = b"\1" * width
            seen.add(octets[i:i + width])
        kept = bytes(b for b, g in zip(octets, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        rows.append((doc_id, len(octets), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("busy", [10_000, 1])
def test_removal_against_every_string(spark, tmp_path, monkeypatch, busy):
    monkeypatch.setattr(suffix_dedup, "BUSY_SEGMENTS", busy)
    monkeypatch.setattr(suffix_dedup, "SAMPLED", 2)
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 3000)
    rng = random.Random(11)

    def words(n):
        return " ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 9))) for _ in range(n))

    shared = [words(n) for n in (16, 30, 60, 200)]
    docs = [(i, words(rng.randint(0, 60)) + rng.choice(shared)[rng.randint(0, 40):] + words(rng.randint(0, 60))) for i in range(0, 240, 2)]
    docs += [(1, docs[9][1]), (3, "x" * 99), (5, "x" * 100), (7, "x" * 450), (9, "xy\0" * 200), (11, None), (13, ""),
             (15, docs[3][1][:130]), (501, docs[0][1] * 3), (None, shared[3]), (503, shared[3].upper())]
    folder = write_tables(spark, tmp_path, documents=([(i, t, "k") for i, t in docs], "doc_id long, text string, start string"))
    assert sorted(map(tuple, queries.repeated_passages(spark, folder).collect()), key=str) == plain_removal(docs)


def test_repeated_rows_are_one_text(spark):
    text = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(4, text), (4, text), (6, text)], "doc_id long, text string")
    found = suffix_dedup.remove_repeats(docs)
    assert sorted((r["doc_id"], len(r["kept"])) for r in found.collect()) == [(4, len(text)), (4, len(text)), (6, 0)]
    assert suffix_dedup.remove_repeats(docs.limit(0)).count() == 0
