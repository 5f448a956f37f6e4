"""Token counts under a unigram vocabulary, without building the tokens.

A unigram tokenizer cuts a word into the vocabulary pieces with the highest
total score.  An Aho-Corasick automaton lists every piece that occurs in the
word; a pass over the end positions then carries only the best score so far
and the number of pieces behind it.  Ties go to the longer piece, as in the
tokenizers that this count stands in for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
_WORDS_KEPT = 700_000
_LONGEST_KEPT = 100
_counters: dict[int, WordCounts] = {}


@dataclass(frozen=True)
class UnigramVocabulary:
    """Pieces with their scores.  Words start with ``SPACE``."""
    scores: dict[str, float]


def read_vocabulary(model_file: str) -> UnigramVocabulary:
    """The ordinary pieces and scores of a SentencePiece model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ordinary = (i for i in range(model.get_piece_size())
                if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)))
    return UnigramVocabulary({model.id_to_piece(i): model.get_score(i) for i in ordinary})


class WordCounts(dict):
    """Piece count and score of words, remembered by word.

    Both are kept in one complex number (count + score j), so the sum over a
    text's words adds them up together.
    """

    def __init__(self, vocabulary: UnigramVocabulary) -> None:
        super().__init__()
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.longest = max(map(len, vocabulary.scores))
        self.unknown = min(vocabulary.scores.values()) - UNKNOWN_PENALTY

    def __missing__(self, word: bytes) -> complex:
        if len(self) >= _WORDS_KEPT:
            self.clear()
        found = self.best_cut(SPACE + word.decode())
        if len(word) <= _LONGEST_KEPT:
            self[word] = found
        return found

    def best_cut(self, word: str) -> complex:
        """A character that is no piece costs ``unknown``; a run of them counts as one.

        Only the places that a piece can still reach back to are held, so a word
        of any length needs little memory.
        """
        width = self.longest + 1
        scores, counts, unknown = [0.0] * width, [0] * width, [False] * width
        pieces = self.pieces.iter(word)  # by end, longest first
        last, piece = next(pieces, (-1, None))
        for end in range(1, len(word) + 1):
            best, start, single = None, 0, False
            while last + 1 == end:
                length, score = piece
                total = scores[(end - length) % width] + score
                single = single or length == 1
                if best is None or total > best:
                    best, start = total, end - length
                last, piece = next(pieces, (-1, None))
            missing = False
            if not single:
                total = scores[(end - 1) % width] + self.unknown
                if best is None or total > best:
                    best, start, missing = total, end - 1, True
            count = counts[start % width] + (not (missing and unknown[start % width]))
            scores[end % width], counts[end % width], unknown[end % width] = best, count, missing
        return complex(counts[len(word) % width], scores[len(word) % width])


def token_count(text: Column, vocabulary: UnigramVocabulary) -> Column:
    """Struct of ``tokens`` (long) and ``score`` (double, the sum over the best cut).

    Words are runs between ASCII white space.  A NULL, empty or blank text has
    no tokens and the score 0.
    """
    @F.pandas_udf("tokens bigint, score double")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        key = hash(frozenset(vocabulary.scores.items()))
        if key not in _counters:
            _counters[key] = WordCounts(vocabulary)
        of_word = _counters[key].__getitem__
        for texts in batches:
            sums = [sum(map(of_word, (text or b"").split()), 0j) for text in texts]
            yield pd.DataFrame({"tokens": [int(s.real) for s in sums], "score": [s.imag for s in sums]})

    return count(text.cast("binary"))


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary, text_column: str = "text") -> DataFrame:
    """``docs`` with ``token_count`` (see the function of that name) added; a column
    already named so is replaced."""
    return docs.withColumn("token_count", token_count(F.col(text_column), vocabulary))
