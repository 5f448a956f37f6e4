"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of a language in order of frequency.
A document's own list is compared with each profile: every n-gram adds the
number of places by which its rank differs, or the length of the profile if it
isn't in it.  The language with the smallest sum wins.

N-grams have one to three letters, taken within words padded with one blank at
either side.  Each is packed into one integer whose order is that of the code
points, which also settles ties in frequency.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE_SIZE = 400
UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(point).isalpha() for point in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def count_grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text, in order, and how often each occurs."""
    points = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le"), np.uint32)
    letter = _letters()[points]
    points = np.where(letter, points, ord(" ")).astype(np.int64)
    pairs = (points[:-1] << 21) | points[1:]
    triples = (pairs[:-1] << 21) | points[2:]
    # Blanks only pad words: no n-gram is all blank, and none spans two words.
    return np.unique(np.concatenate([points[letter], pairs[letter[:-1] | letter[1:]], triples[letter[1:-1]]]),
                     return_counts=True)


def _count_by_language(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            # A few hundred texts at a time keep the joined n-grams small.
            parts = [count_grams(text) for text in texts]
            grams = np.concatenate([grams for grams, _ in parts])
            distinct, at = np.unique(grams, return_inverse=True)
            counts = np.bincount(at, weights=np.concatenate([counts for _, counts in parts]),
                                 minlength=len(distinct)).astype(np.int64)
            yield pd.DataFrame({"lang": lang, "gram": distinct, "n": counts})


def learn_profiles(labelled: DataFrame, lang_column: str = "lang", text_column: str = "text",
                   size: int = PROFILE_SIZE) -> DataFrame:
    """(``lang``, ``gram``, ``rank``): the ``size`` most frequent n-grams of each
    language over all texts, ranked from 0.  Rows without language or text add
    nothing; languages without letters get no profile."""
    rows = labelled.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text")).dropna()
    counts = (rows.mapInPandas(_count_by_language, "lang string, gram bigint, n bigint")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return (counts.withColumn("rank", F.row_number().over(order) - 1)
            .filter(F.col("rank") < size).select("lang", "gram", "rank"))


def identify(text: Column, profiles: DataFrame, size: int = PROFILE_SIZE) -> Column:
    """Struct of ``lang`` and ``score`` for a text column.

    ``score`` is 1 for ranks equal to the profile's and 0 if no n-gram is
    shared.  NULL and texts without a letter get "und" and 0, as does every
    text if there are no profiles.  Equally close languages: the first in code
    point order.  Whole texts are read.
    """
    learned = profiles.collect()  # ``size`` rows per language
    languages = sorted({row["lang"] for row in learned})
    known = np.array(sorted({row["gram"] for row in learned}), np.int64)
    ranks = np.full((len(known) + 1, len(languages)), -1, np.int64)  # the last row: in no profile
    for row in learned:
        ranks[np.searchsorted(known, row["gram"]), languages.index(row["lang"])] = row["rank"]

    def closest(text: str | None) -> tuple[str, float]:
        grams, counts = count_grams(text)
        if not len(grams) or not languages:
            return UNDETERMINED, 0.0
        top = grams[np.argsort(-counts, kind="stable")[:size]]
        at = np.searchsorted(known, top)
        at[known[np.minimum(at, len(known) - 1)] != top] = len(known)
        theirs = ranks[at]
        places = np.where(theirs < 0, size, np.abs(theirs - np.arange(len(top))[:, None])).sum(axis=0)
        best = int(places.argmin())
        return languages[best], 1 - float(places[best]) / (size * len(top))

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([closest(text) for text in texts], columns=["lang", "score"])

    return predict(text)
