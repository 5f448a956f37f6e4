"""The highest-scoring documents of every query, through blocked posting lists.

A document's score is a sum over the query's terms of the term's weight times
its impact in the document, which saturates with the term's occurrences and
falls with the document's length.  All scores are exact integers.

``index_terms`` reads every text once and keeps, per document, the occurrences
of the terms that some query asks for.  ``search`` then works on shards of
documents, each held in memory by one task:

* A term's posting list is clustered: documents go to the most similar of a few
  pivots, and each cluster is cut into blocks of similar documents.
* Each block stores a summary, the largest impact of every term over the block's
  documents.  The weights of a query times the summary bound the score of each
  document in the block, so a block is skipped only if that bound is below
  the lowest score among the best documents so far.
* A query walks its lists from the highest potential to the lowest, and stops
  when the remaining lists together can't lift a new document into the best.

Nothing is skipped on an estimate, so the result equals that of scoring every
document.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources.sinks import stage

# Impacts held at once: documents of a shard times terms of the queries.
SHARD_CELLS = 8_000_000
PIVOTS = 24
BLOCK_DOCUMENTS = 48
# Terms of the queries that are answered in one pass over the documents.
TERMS_AT_ONCE = 20_000

_KEPT = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def split_terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters; only A-Z are lower-cased."""
    return (text or "").encode().translate(_KEPT).split()


@dataclass(frozen=True)
class Query:
    """A query's number and the distinct terms it holds."""
    number: int
    terms: frozenset[bytes]


def query_blocks(texts: Iterator[tuple[int, str | None]]) -> Iterator[list[Query]]:
    """Queries in blocks that together hold about ``TERMS_AT_ONCE`` terms at most."""
    block, held = [], 0
    for number, text in texts:
        query = Query(number, frozenset(split_terms(text)))
        if block and held + len(query.terms) > TERMS_AT_ONCE:
            yield block
            block, held = [], 0
        block.append(query)
        held += len(query.terms)
    if block:
        yield block


def index_terms(docs: DataFrame, id_column: str, text_column: str, vocabulary: list[bytes]) -> DataFrame:
    """(``doc_id``, ``n_terms``, ``terms``, ``counts``) for each document with a
    term: places in ``vocabulary`` of the terms it holds and their occurrences."""
    places = {term: n for n, term in enumerate(vocabulary)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = split_terms(text.as_py())
                if found:
                    known = {places[t]: n for t, n in Counter(found).items() if t in places}
                    rows.append((doc_id, len(found), list(known), list(known.values())))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())))],
                ["doc_id", "n_terms", "terms", "counts"])

    return docs.select(F.col(id_column).cast("long"), text_column).mapInArrow(
        count, "doc_id long, n_terms long, terms array<int>, counts array<int>")


def term_weight(documents: int, with_term: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * with_term + 1)))


class Best:
    """A query's best documents so far; equal scores go to the smaller id."""

    def __init__(self, most: int) -> None:
        self.most = most
        self.scores = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """A document below this score is not among the best."""
        return int(self.scores[-1]) if len(self.scores) == self.most else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        found = scores >= self.least
        scores, ids = np.concatenate((self.scores, scores[found])), np.concatenate((self.ids, ids[found]))
        order = np.lexsort((ids, -scores))[:self.most]
        self.scores, self.ids = scores[order], ids[order]


class Shard:
    """Documents held in memory with their blocked posting lists.

    ``near[t]`` lists the terms that share a query with term t: only these can
    meet t in a score, so the summaries of t's blocks cover them alone.
    """

    def __init__(self, ids: np.ndarray, impacts: np.ndarray, near: list[np.ndarray]) -> None:
        self.ids, self.impacts, self.near = ids, impacts, near
        self.highest = impacts.max(axis=0)
        pivots = impacts[np.linspace(0, len(ids) - 1, min(PIVOTS, len(ids))).astype(int)]
        lengths = np.sqrt((pivots * pivots).sum(axis=1, keepdims=True))
        self.cluster = (impacts @ (pivots / np.maximum(lengths, 1)).T).argmax(axis=1)
        self.lists: dict[int, tuple] = {}

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A term's documents by cluster, where its blocks begin, and their summaries."""
        if term not in self.lists:
            held = np.flatnonzero(self.impacts[:, term])
            held = held[np.argsort(self.cluster[held], kind="stable")]
            clusters = self.cluster[held]
            begins = np.flatnonzero(np.diff(clusters, prepend=-1))
            lengths = np.diff(np.append(begins, len(held)))
            starts = np.concatenate([np.arange(b, b + n, BLOCK_DOCUMENTS) for b, n in zip(begins, lengths)])
            summaries = np.maximum.reduceat(self.impacts[np.ix_(held, self.near[term])], starts, axis=0)
            self.lists[term] = held, starts, summaries
        return self.lists[term]

    def search(self, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
        """Add the documents of this shard that are among a query's best."""
        potential = weights * self.highest[terms]
        order = np.argsort(-potential, kind="stable")
        remaining = np.cumsum(potential[order][::-1])[::-1]
        seen = np.zeros(len(self.ids), bool)
        for n, left in zip(order, remaining):
            if left < best.least:
                break
            held, starts, summaries = self.blocks(int(terms[n]))
            bounds = summaries[:, np.searchsorted(self.near[terms[n]], terms)] @ weights
            stops = np.append(starts[1:], len(held))
            # The block with the highest bound comes first, so that the others face its scores.
            for b in np.argsort(-bounds):
                if bounds[b] < best.least:
                    break
                new = held[starts[b]:stops[b]]
                new = new[~seen[new]]
                if len(new):
                    seen[new] = True
                    scores = self.impacts[np.ix_(new, terms)] @ weights
                    best.add(scores.astype(np.int64), self.ids[new])


def impact(counts: np.ndarray, n_terms: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """What ``counts`` occurrences in a text of ``n_terms`` terms are worth."""
    length = 100 - 90 + (90 * n_terms * documents) // all_terms
    return (1_000_000_000 * counts) // (1000 * counts + 8 * length)


def _search_shards(queries: list[tuple[int, list[int], list[int]]], size: int, documents: int, all_terms: int, most: int):
    """A function for ``mapInArrow`` over indexed documents: each task's best of every query."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = [(number, np.array(terms), np.array(weights, float)) for number, terms, weights in queries]
        together: list[set[int]] = [set() for _ in range(size)]
        for _, terms, _ in queries:
            for term in terms:
                together[term].update(terms)
        near = [np.array(sorted(terms), dtype=np.int64) for terms in together]
        best = [Best(most) for _ in asked]
        rows = max(1, SHARD_CELLS // size)
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                ids, n_terms = (part.column(c).to_numpy(zero_copy_only=False) for c in (0, 1))
                lengths = np.diff(part.column(2).offsets.to_numpy())
                counts = part.column(3).flatten().to_numpy().astype(np.int64)
                # Impacts are below 2**20 and so exact; sums of weighted ones are below 2**53.
                impacts = np.zeros((part.num_rows, size), np.float32)
                impacts[np.repeat(np.arange(part.num_rows), lengths), part.column(2).flatten().to_numpy()] = impact(
                    counts, np.repeat(n_terms, lengths), documents, all_terms)
                shard = Shard(ids, impacts, near)
                for (_, terms, weights), top in zip(asked, best):
                    shard.search(terms, weights, top)
        for (number, _, _), top in zip(asked, best):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(top.ids), number), pa.int64()), pa.array(top.ids), pa.array(top.scores)],
                ["query", "doc_id", "score"])

    return search


def rank_documents(docs: DataFrame, queries: DataFrame, query_id: str, query_text: str, id_column: str = "doc_id",
                   text_column: str = "text", most: int = 10) -> DataFrame:
    """(``query_id``, ``rank``, ``doc_id``, ``score``): the ``most`` highest scores
    above 0 of each query, equal ones by ascending id.

    Every distinct row of ``queries`` is a query of its own; one without terms, or
    with terms that no document holds, has no rows.  Repeated documents are
    ranked one by one.  A document without an id is counted in the statistics but
    never ranked.  An empty table gives no row.  Long lists of queries are
    answered in blocks, each with its own pass over the documents.
    """
    spark = docs.sparkSession
    numbered = stage(queries.select(F.col(query_id).alias("item"), F.col(query_text).alias("asked")).distinct()
                     .withColumn("query", F.monotonically_increasing_id()), "search_queries")
    texts = ((row["query"], row["asked"]) for row in numbered.select("query", "asked").toLocalIterator())
    found = []
    for block in query_blocks(texts):
        vocabulary = sorted(set().union(*[query.terms for query in block]))
        index = stage(index_terms(docs, id_column, text_column, vocabulary), "search_index")
        documents, all_terms = index.agg(F.count("*"), F.sum("n_terms")).first()
        # At most one row for each term of the block.
        with_term = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        places = {term: n for n, term in enumerate(vocabulary) if n in with_term}
        asked = [(query.number, held, [term_weight(documents, with_term[n]) for n in held])
                 for query in block if (held := sorted(places[t] for t in query.terms if t in places))]
        if asked:
            tops = index.filter("doc_id IS NOT NULL").mapInArrow(
                _search_shards(asked, len(vocabulary), documents, all_terms, most),
                "query long, doc_id long, score long")
            found.append(stage(tops, "search_best"))
    schema = "query long, doc_id long, score long"
    tops = spark.createDataFrame([], schema)
    for part in found:
        tops = tops.unionByName(part)
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    best = tops.withColumn("rank", place).filter(F.col("rank") <= most)
    return best.join(numbered, "query").select(F.col("item").alias(query_id), "rank", "doc_id", "score")
