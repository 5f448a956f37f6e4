"""Full-text search over several string columns, built on a postings table.

The postings table holds one row per (document, term) with the term's count
over all indexed columns; a positional index also says where the term stands,
so phrases are found without the texts.  Searches are semi and anti joins on it; scores
are TF-IDF weights, ``tf * log10(N / df)^2`` summed over the scoring terms a
document contains (Salton and Buckley, 1988).  A document matches by the
terms it contains — every required term, no excluded term, and at least one
optional term when nothing is required — not by scoring above zero.

Query term lists are parameters of bounded size, so the per-term weight table
is broadcast; everything proportional to the corpus is partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import index_terms, phrase_tokens, query_terms, tokens


def build_postings(docs: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """(id, term, tf) for every term of the indexed columns, stop words left out.

    Each document's terms are exploded and counted per (id, term) with a
    map-side partial aggregate, so long documents shrink before the shuffle.
    """
    terms = F.concat(*[index_terms(c) for c in columns])
    return (docs.select(F.col(id_col), F.explode(terms).alias("term"))
            .groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf")))


def _gather_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn (id, words of a column, words of the next, ...) into a row per text and
    word with the word's places.

    Rows of one word lie together, so they compress well on their way into the index.
    """
    for batch in batches:
        ids = batch.column(0)
        for source, texts in zip(batch.schema.names[1:], batch.columns[1:]):
            words, lengths = texts.flatten(), texts.value_lengths().to_numpy()
            text = np.repeat(np.arange(len(lengths)), lengths)
            place = np.arange(1, len(words) + 1) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            word = words.dictionary_encode().indices.to_numpy()
            order = np.argsort(word, kind="stable")
            word, text = word[order], text[order]
            first = np.flatnonzero((np.diff(word, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
            places = pa.ListArray.from_arrays(pa.array(np.append(first, len(words)), pa.int32()),
                                              pa.array(place[order], pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(text[first])), pa.repeat(source, len(first)), words.take(pa.array(order[first])), places],
                ["id", "source", "term", "positions"])


def build_positions(docs: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """(id, source, term, positions, tf): where each word stands in each column.

    Words are numbered from 1 in every column on its own; stop words and short
    words are kept, so that phrases can be found.  A word's places in one text
    are gathered on the task that reads the text, without a shuffle.  Only if
    ids repeat are the places of their texts merged.
    """
    ids = docs.select(F.col(id_col).alias("id"))
    found = (docs.select(F.col(id_col).alias("id"), *[tokens(c).alias(c) for c in columns])
             .mapInArrow(_gather_places, f"id {ids.schema['id'].dataType.simpleString()}, source string, "
                                         "term string, positions array<int>"))
    if not ids.groupBy("id").count().filter("count > 1").isEmpty():
        found = (found.groupBy("id", "source", "term")
                 .agg(F.sort_array(F.flatten(F.collect_list("positions"))).alias("positions")))
    return found.withColumnRenamed("id", id_col).withColumn("tf", F.size("positions").cast("bigint"))


def postings_of(positions: DataFrame, id_col: str, terms: list[str]) -> DataFrame:
    """The postings (id, term, tf) of ``terms`` over all columns of a positional index."""
    return (positions.filter(F.col("term").isin(terms)).groupBy(id_col, "term")
            .agg(F.sum("tf").alias("tf")))


def phrase_in_index(positions: DataFrame, id_col: str, phrase: str) -> DataFrame:
    """Ids of documents that hold the phrase's words in a row inside one column.

    Only the phrase's own words are read from the index.  The places of its n-th
    word, moved back by n, are places where the phrase may begin; where all words
    agree, it does.
    """
    words = phrase_tokens(phrase)
    if not words:
        return positions.select(id_col).limit(0)
    distinct = sorted(set(words))
    held = (positions.filter(F.col("term").isin(distinct)).groupBy(id_col, "source")
            .agg(F.map_from_entries(F.collect_list(F.struct("term", "positions"))).alias("places"))
            .filter(F.size("places") == len(distinct)))

    def begins(n: int) -> Column:
        return F.transform(F.element_at("places", words[n]), lambda place: place - n)

    common = reduce(F.array_intersect, [begins(n) for n in range(len(words))])
    return held.filter(F.size(common) > 0).select(id_col).distinct()


def term_weights(postings: DataFrame, terms: list[str], doc_count: Column) -> DataFrame:
    """``log10(N / df)^2`` for each query term present in the corpus (broadcast)."""
    df_counts = (postings.filter(F.col("term").isin(terms)).groupBy("term")
                 .agg(F.count(F.lit(1)).alias("df")))
    weights = df_counts.select("term", F.pow(F.log10(doc_count.cast("double") / F.col("df")), 2)
                               .alias("weight"))
    return F.broadcast(weights)


def scores(postings: DataFrame, id_col: str, terms: list[str], doc_count: Column) -> DataFrame:
    """Per document: the sum of ``tf * weight`` over the scoring terms it contains."""
    if not terms:
        return postings.select(id_col).limit(0).withColumn("score", F.lit(0.0))
    hits = postings.filter(F.col("term").isin(terms)).join(
        term_weights(postings, terms, doc_count), "term")
    return hits.groupBy(id_col).agg(F.sum(F.col("tf") * F.col("weight")).alias("score"))


def _having_any(postings: DataFrame, id_col: str, terms: list[str]) -> DataFrame:
    return postings.filter(F.col("term").isin(terms)).select(id_col).distinct()


def matching_ids(postings: DataFrame, id_col: str, optional: list[str], required: list[str],
                 excluded: list[str]) -> DataFrame:
    """Ids of documents with all ``required``, none of ``excluded`` and, when
    nothing is required, at least one ``optional`` term."""
    if required:
        found = (postings.filter(F.col("term").isin(required)).groupBy(id_col)
                 .agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") == len(required))
                 .select(id_col))
    else:
        found = _having_any(postings, id_col, optional)
    if excluded:
        found = found.join(_having_any(postings, id_col, excluded), id_col, "left_anti")
    return found


def search(docs: DataFrame, postings: DataFrame, id_col: str, optional: list[str],
           required: list[str] | None = None, excluded: list[str] | None = None,
           scoring: list[str] | None = None) -> DataFrame:
    """Boolean or natural-language search: matching ids with their score.

    Words are tokenised like the index.  ``scoring`` defaults to the optional
    and required terms; a match without scoring terms scores 0.
    """
    opt, req, exc = query_terms(optional), query_terms(required or []), query_terms(excluded or [])
    score_terms = query_terms(scoring) if scoring is not None else query_terms(optional + (required or []))
    n_docs = docs.agg(F.count(F.lit(1))).scalar()
    ids = matching_ids(postings, id_col, opt, req, exc)
    if not all(query_terms([word]) for word in required or []):
        ids = ids.limit(0)  # the index holds no such word, so no document is known to have it
    return (ids.join(scores(postings, id_col, score_terms, n_docs), id_col, "left")
            .select(id_col, F.coalesce(F.col("score"), F.lit(0.0)).alias("score")))


def with_relevance(scored: DataFrame) -> DataFrame:
    """Add ``relevance = score / max(score)`` (0 when the maximum is 0).

    The maximum is a scalar subquery, so no window gathers all rows in one task.
    """
    top = scored.agg(F.max("score")).scalar()
    rel = F.when(top > 0, F.col("score") / top).otherwise(F.lit(0.0))
    return scored.withColumn("relevance", rel)


def _padded_tokens(c: str) -> Column:
    return F.concat(F.lit(" "), F.array_join(tokens(c), " "), F.lit(" "))


def phrase_matches(docs: DataFrame, id_col: str, columns: list[str], phrase: str) -> DataFrame:
    """Ids of documents with the phrase's tokens consecutive inside one column, by
    reading the texts: for documents that have no positional index.

    Stop words and short words count here.  A cheap substring test on each
    lower-cased column drops most documents before they are tokenised.
    """
    words = phrase_tokens(phrase)
    if not words:
        return docs.select(id_col).limit(0)
    needle = " " + " ".join(words) + " "

    def in_column(c: str) -> Column:
        lowered = F.lower(F.col(c))
        cheap = reduce(lambda a, b: a & b, [F.instr(lowered, w) > 0 for w in words])
        return F.coalesce(cheap, F.lit(False)) & (F.instr(_padded_tokens(c), needle) > 0)

    hit = reduce(lambda a, b: a | b, [in_column(c) for c in columns])
    return docs.filter(hit).select(id_col)


def substring_matches(docs: DataFrame, id_col: str, columns: list[str], needle: str) -> DataFrame:
    """Documents containing ``needle`` in any column ignoring case (a full scan)."""
    lowered = needle.lower()
    hit = reduce(lambda a, b: a | b,
                 [F.coalesce(F.instr(F.lower(F.col(c)), lowered) > 0, F.lit(False)) for c in columns])
    return docs.filter(hit)
