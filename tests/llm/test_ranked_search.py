"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
import string

import pytest

from ledgerline.llm import queries, ranked_search
from tests.llm.tables import write_tables

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def terms_of(text):
    return TERM.findall((text or "").translate(LOWER))


def plain_ranking(docs, items, most=10):
    texts = [(i, terms_of(t)) for i, t in docs]
    n_docs, total = sum(bool(t) for _, t in texts), sum(len(t) for _, t in texts)
    rows = []
    for item, asked in items:
        scored = []
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in held for _, held in texts) + 1)))
                   for t in set(terms_of(asked))}
        for doc_id, held in texts:
            if held and doc_id is not None:
                m = 100 - 90 + (90 * len(held) * n_docs) // total
                score = sum(w * ((1000000000 * held.count(t)) // (1000 * held.count(t) + 8 * m)) for t, w in weights.items())
                if score > 0:
                    scored.append((-score, doc_id))
        rows += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:most], 1)]
    return sorted(rows, key=str)


@pytest.mark.parametrize("cells,terms_at_once", [(8_000_000, 20_000), (3_000, 40)])
def test_best_documents_equal_those_of_all_scores(spark, tmp_path, monkeypatch, cells, terms_at_once):
    monkeypatch.setattr(ranked_search, "SHARD_CELLS", cells)
    monkeypatch.setattr(ranked_search, "TERMS_AT_ONCE", terms_at_once)
    monkeypatch.setattr(ranked_search, "BLOCK_DOCUMENTS", 4)
    rng = random.Random(7)
    words = [f"w{i}" for i in range(150)] + ["Été", "ÉTÉ", "x-y", "A_b", "日本"]
    docs = [(i, " ".join(rng.choices(words, weights=range(1, len(words) + 1), k=rng.choice([1, 5, 40, 300])))) for i in range(300)]
    docs += [(400 + i, docs[3][1]) for i in range(30)] + [(900, None), (901, " .;"), (None, docs[5][1]), (7, docs[7][1])]
    items = [(i, " ".join(rng.choices(words, k=20))) for i in range(25)] + [
        (50, docs[3][1]), (51, None), (52, "?"), (53, "never seen"), (50, docs[3][1]), (None, "w1 w2")]
    folder = write_tables(spark, tmp_path, documents=([(i, t, 1) for i, t in docs], "doc_id long, text string, score int"),
                          benchmark=(items, "item_id long, text string"))
    got = queries.benchmark_matches(spark, folder).collect()
    assert sorted(map(tuple, got), key=str) == plain_ranking(docs, list(dict.fromkeys(items)))
    empty = write_tables(spark, tmp_path / "none", documents=([], "doc_id long, text string"),
                         benchmark=(items, "item_id long, text string"))
    assert queries.benchmark_matches(spark, empty).count() == 0
