"""Filter interactions against a plain walk through every order."""

from __future__ import annotations

import random
from itertools import permutations

import numpy as np
import pytest

from ledgerline.llm import filter_audit, queries
from tests.llm.tables import write_tables


def test_merge_counts_what_sets_count():
    rng = random.Random(1)
    for sizes in [(0, 0), (5, 0, 900), (400, 400, 3, 1), (1000, 2, 700)]:
        sets = [set(rng.sample(range(1000), n)) for n in sizes]
        expected = [0] * (1 << len(sets))
        for i in set().union(*sets):
            expected[sum(1 << n for n, one in enumerate(sets) if i in one)] += 1
        assert filter_audit.merge_sizes([np.array(sorted(s), dtype=np.int64) for s in sets]) == expected


def expected_rows(docs, labels):
    first = {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    rows = []
    for doc_id, text, source in docs:
        text = text or ""
        words = text.split()
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text), "D": any(c in "#$%&*|" for c in text),
                 "E": doc_id is not None and doc_id > first[text]}
        rows.append((source or "", {f for f in fails if fails[f]}, labels.get(doc_id, (0, 0))))
    found, shapley = [], {}
    for part in {r[0] for r in rows}:
        for order in permutations("ABCDE"):
            left = [r for r in rows if r[0] == part]
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                own = [r for r in rows if r[0] == part and f in r[1]]
                shapley[part, f] = shapley.get((part, f), 0) + len(gone)
                found.append((part, "".join(order), step, len(left), len(gone), len(own) - len(gone),
                              sum(r[1] == {f} for r in own), sum(r[2][0] == 1 for r in gone),
                              sum(r[2][1] == 1 for r in gone)))
    return sorted((*r, shapley[r[0], r[1][r[2] - 1]]) for r in found)


@pytest.mark.parametrize("range_rows", [1 << 16, 2])
def test_every_order_against_a_plain_walk(spark, tmp_path, monkeypatch, range_rows):
    monkeypatch.setattr(filter_audit, "RANGE_ROWS", range_rows)
    varied = " ".join(f"w{i}" for i in range(250))
    texts = [varied, varied, varied + " #", "a " * 300, "SHOUT " + varied, "LOUD", None, "", "short", varied, "LOUD %", "É " * 210]
    docs = [(i, t, [None, "x", "y"][i % 3]) for i, t in enumerate(texts)] + [(1, varied, "x"), (None, varied, "y")]
    labels = {0: (1, 0), 1: (1, 1), 3: (0, 1), 6: (None, 1), 99: (1, 1)}
    folder = write_tables(spark, tmp_path, documents=(docs, "doc_id long, text string, source string"),
                          labels=([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int"))
    got = queries.filter_interactions(spark, folder)
    assert sorted(map(tuple, got.collect())) == expected_rows(docs, labels)
    empty = write_tables(spark, tmp_path / "none", documents=([], "doc_id long, text string, source string"),
                         labels=([], "doc_id long, quality int, toxic int"))
    assert queries.filter_interactions(spark, empty).count() == 0
