"""Exact and near duplicates and connected components against plain Python."""

from __future__ import annotations

import random

import xxhash
from pyspark.sql import functions as F

from ledgerline.llm import exact_dedup, simhash
from ledgerline.llm.components import connected_components

SCHEMA = "doc_id long, text string, kept string, size int"


def groups_of(links, nodes):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_cycles(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(1, i) for i in range(200, 240)]
    links = chain + star + [(5, 6), (6, 7), (7, 5), (5, 6), (9, 9), (4, None)]
    found = connected_components(spark.createDataFrame(links, "x long, y long"), "x", "y", "test")
    real = [(a, b) for a, b in links if b is not None and a != b]
    assert dict(found.collect()) == groups_of(real, {n for link in real for n in link})
    assert connected_components(spark.createDataFrame([], "x long, y long"), "x", "y", "test").count() == 0


def test_exact_copies(spark):
    rows = [(3, "A b", "x", 1), (1, "a B", "x", 1), (2, "É", "x", 1), (5, "é", "x", 1), (7, None, "x", 1),
            (8, "", "x", 1), (None, "a b", "x", 1), (4, "z", "x", 1), (4, "z", "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = exact_dedup.find_copies(docs).select("doc_id", "keep_id", "group_size", "kept").collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        (3, 1, 3, False), (1, 1, 3, True), (None, 1, 3, False), (2, 2, 1, True), (5, 5, 1, True),
        (7, 7, 2, True), (8, 7, 2, False), (4, 4, 2, True), (4, 4, 2, False)], key=str)
    largest = exact_dedup.find_copies(docs, keep="largest").filter("kept").select("doc_id").collect()
    assert sorted(r[0] for r in largest) == [2, 3, 4, 5, 8]
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns and sorted(r[0] for r in left.collect()) == [1, 2, 4, 5, 7]
    assert exact_dedup.find_copies(docs.limit(0)).count() == 0


def test_colliding_hashes_do_not_merge_texts(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2] * (1 + i % 3), "", 0) for i in range(30)], SCHEMA)
    weak = exact_dedup.find_copies(docs, hashed=lambda text: F.length(text).cast("string"))
    strong = exact_dedup.find_copies(docs)
    columns = ["doc_id", "keep_id", "group_size", "kept"]
    assert sorted(weak.select(columns).collect()) == sorted(strong.select(columns).collect())


def test_simhash_by_definition():
    for text in ["", " \n", "one", "One two", "a b c d a b c é", "x " * 50]:
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.simhash(text.encode()) % (1 << 64) == expected
    assert simhash.simhash(None) == 0


def test_near_links_connect_like_all_pairs(spark):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(200)}
    for start in list(prints)[:3]:  # crowds around one value, which share postings by the hundred
        for _ in range(150):
            flipped = start
            for bit in rng.sample(range(64), rng.choice([1, 2, 3, 4])):
                flipped ^= 1 << bit
            prints.add(flipped)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fp long")).collect()
    assert all(1 <= ((a ^ b) % (1 << 64)).bit_count() <= 2 for a, b in links)
    near = [(a, b) for i, a in enumerate(signed) for b in signed[:i] if ((a ^ b) % (1 << 64)).bit_count() <= 2]
    assert groups_of(links, signed) == groups_of(near, signed)


def test_links_of_many_fingerprints_are_found_without_broadcasts(spark):
    """A broadcast passes whole through the driver, so none may hold a row per fingerprint."""
    prints = spark.range(4000).selectExpr("xxhash64(id div 2) ^ (id % 2) AS fp")
    limit = "spark.sql.maxBroadcastTableSize"
    spark.conf.set(limit, "20k")
    try:
        links = simhash.near_links(prints)
        assert links.count() == 2000
        assert connected_components(links, "a", "b", "test").count() == 4000
    finally:
        spark.conf.unset(limit)


def test_near_copies_of_odd_rows(spark):
    words = [f"word{i}" for i in range(400)]
    rows = [(9, " ".join(words)), (4, " ".join(words).upper()), (6, None), (2, " \n"), (5, "other text here"),
            (5, "other text here"), (None, "nobody knows this one")]
    docs = spark.createDataFrame([(i, t, "k", 0) for i, t in rows], SCHEMA)
    found = simhash.find_near_copies(docs).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(9, 4), (4, 4), (6, 2), (2, 2), (5, 5), (5, 5), (None, None)], key=str)
    left = simhash.drop_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r[0] for r in left.collect()), key=str) == [2, 4, 5, None]
    assert simhash.find_near_copies(docs.limit(0)).count() == 0
