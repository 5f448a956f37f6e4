"""Subtree totals equal a walk up from every node, loops included."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from ledgerline.operators.hierarchy import subtree_totals


def _walk(rows):
    parents = {node: parent for node, parent, _ in rows}
    values = {node: value or 0 for node, _, value in rows}
    below = defaultdict(dict)
    for start in parents:
        at, steps, seen = parents[start], 1, {start}
        while at in parents and at not in seen:
            below[at][start] = steps
            seen.add(at)
            at, steps = parents[at], steps + 1
    return sorted((node, sum(parents[m] == node for m in members), len(members),
                   sum(values[m] for m in members), max(members.values()))
                  for node, members in below.items())


# Made-up staff: (id, manager, salary).
CASES = {
    "empty": [],
    "alone": [(1, None, 5), (2, 99, 5), (3, 3, 5)],
    "chain": [(n, n - 1, n) for n in range(1, 40)],
    "pair": [(1, 2, 10), (2, 1, None)],
    "loop_with_trees": [(1, 2, 1), (2, 3, 2), (3, 4, 3), (4, 1, 4), (5, 3, 5), (6, 5, 6), (7, 6, 7), (8, 1, 8),
                        (9, 9, 9), (10, 9, 10), (11, None, 11), (12, 11, 12)],
}


def _random(seed: int, size: int):
    pick = random.Random(seed)
    return [(n, pick.choice([None, size + 5, *range(size)]), pick.choice([None, 1, 20, 300]))
            for n in range(size)]


@pytest.mark.parametrize("rows", [*CASES.values(), _random(1, 30), _random(2, 60)],
                         ids=[*CASES, "random_30", "random_60"])
def test_equals_a_walk_from_every_node(spark, rows):
    table = spark.createDataFrame(rows, "id long, boss long, pay int")
    got = sorted(map(tuple, subtree_totals(table, "id", "boss", "pay").collect()))
    assert got == _walk(rows)
