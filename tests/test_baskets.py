"""Items bought together, against counting every pair of every basket."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from ledgerline.operators import baskets
from ledgerline.operators.baskets import bought_together


def every_pair(lines, take):
    baskets = {}
    for basket, item in lines:
        if basket is not None and item is not None:
            baskets.setdefault(basket, set()).add(item)
    held = Counter(item for items in baskets.values() for item in items)
    together = Counter(pair for items in baskets.values() for pair in permutations(items, 2))
    found = []
    for item in held:
        best = sorted((-n, partner) for (one, partner), n in together.items() if one == item)[:take]
        found += [(item, rank, partner, -n, held[item]) for rank, (n, partner) in enumerate(best, 1)]
    return sorted(found)


def mixed_baskets(seed):
    """Small baskets, some large ones that overlap, one with every item, repeated and NULL rows."""
    pick = random.Random(seed)
    lines = [(0, item) for item in range(40)] + [(1, item) for item in range(0, 40, 2)]
    lines += [(basket, pick.randrange(40)) for basket in range(2, 6) for _ in range(15)]
    lines += [(basket, min(pick.randrange(50), pick.randrange(50))) for basket in range(6, 60) for _ in range(3)]
    return lines + lines[:30] + [(None, 3), (7, None), (99, 77)]


@pytest.mark.parametrize("seed,take,large", [(1, 5, 6), (2, 3, 12), (3, 5, 500), (4, 1, 1)])
def test_equals_counting_every_pair(spark, seed, take, large):
    lines = mixed_baskets(seed)
    df = spark.createDataFrame(lines, "order_id long, product_id long")
    got = bought_together(df, "order_id", "product_id", take, large).collect()
    assert sorted(map(tuple, got)) == every_pair(lines, take)


def test_tasks_follow_the_number_of_pairs(spark, monkeypatch):
    """40 baskets of 10 items have 400 lines and 1,800 pairs, so 22 tasks of about 100 count them."""
    monkeypatch.setattr(baskets, "PAIRS_PER_TASK", 100)
    lines = [(basket, item) for basket in range(40) for item in range(basket, basket + 10)]
    got = bought_together(spark.createDataFrame(lines, "b long, i long"), "b", "i")
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(first#\d+L, second#\d+L, 22\)", plan)
    assert sorted(map(tuple, got.collect())) == every_pair(lines, 5)


def test_no_lines(spark):
    assert bought_together(spark.createDataFrame([], "b long, i long"), "b", "i").collect() == []


def test_a_basket_of_many_items_is_not_paired_up(spark):
    """200,000 items on one order have 20 billion pairs; each still finds its lowest partners."""
    one = spark.range(200_000).selectExpr("1L AS b", "id AS i")
    got = bought_together(one, "b", "i")
    assert got.count() == 1_000_000
    assert [r.partner for r in got.filter("item = 2").orderBy("partner_rank").collect()] == [0, 1, 3, 4, 5]
