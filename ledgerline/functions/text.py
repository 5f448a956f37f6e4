"""String expressions shared by the reports.

Stored strings are never rewritten.  Comparisons that should ignore case and
surrounding white space (state codes typed by hand, name patterns) normalise
the column inside the predicate instead, so the stored values stay exact.
Accented letters stay significant: 'é' is not 'e'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space of any kind.
_EDGE_SPACE = r"^\s+|\s+$"

# A word token: a maximal run of Unicode letters, digits and underscore.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+"

# Words left out of the word index: the stop list, plus every token shorter
# than three characters.
STOP_WORDS = ("the", "and", "for", "with")
MIN_TOKEN_LENGTH = 3


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """The string without leading and trailing white space."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def normalized_code(c: str | Column) -> Column:
    """A hand-typed code (such as a state) trimmed and upper-cased."""
    return F.upper(strip_spaces(c))


def code_equals(c: str | Column, value: str | Column) -> Column:
    """True when the trimmed code equals ``value`` ignoring case; NULL for a NULL code."""
    value_col = F.upper(value) if isinstance(value, Column) else F.lit(value.upper())
    return normalized_code(c) == value_col


def code_in(c: str | Column, values: list[str]) -> Column:
    """IN over trimmed, upper-cased codes; NULL for a NULL code, as SQL IN."""
    return normalized_code(c).isin([v.upper() for v in values])


def like_ci(c: str | Column, pattern: str) -> Column:
    """SQL LIKE ignoring case (``%`` any run, ``_`` one character)."""
    return _col(c).ilike(pattern)


def regexp_ci(c: str | Column, pattern: str) -> Column:
    """A regular expression searched anywhere in the string, ignoring case."""
    return _col(c).rlike("(?iu)" + pattern)


def starts_with_ci(c: str | Column, prefix: str) -> Column:
    """True when the string as stored starts with ``prefix`` ignoring case."""
    return F.startswith(F.lower(_col(c)), F.lit(prefix.lower()))


def tokens(c: str | Column) -> Column:
    """All word tokens of a string, lower-cased, in order; empty for NULL."""
    raw = F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit(TOKEN_PATTERN), 0)
    return F.transform(raw, lambda t: F.lower(t))


def index_terms(c: str | Column) -> Column:
    """Tokens kept by the word index: no stop words, none shorter than three characters."""
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])
    return F.filter(tokens(c), lambda t: (F.char_length(t) >= MIN_TOKEN_LENGTH)
                    & ~F.array_contains(stop, t))


def query_terms(words: list[str]) -> list[str]:
    """Tokenise query words the same way as the index, keeping order and dropping repeats."""
    import regex

    out: list[str] = []
    for word in words:
        for tok in regex.findall(TOKEN_PATTERN, word):
            tok = tok.lower()
            if len(tok) >= MIN_TOKEN_LENGTH and tok not in STOP_WORDS and tok not in out:
                out.append(tok)
    return out


def phrase_tokens(phrase: str) -> list[str]:
    """Tokens of a phrase, stop words and short words kept."""
    import regex

    return [tok.lower() for tok in regex.findall(TOKEN_PATTERN, phrase)]


def slice_from(c: str | Column, position: int, length: int | None = None) -> Column:
    """Characters from ``position`` (1 is the first, -1 the last) to the end or for
    ``length``.  Position 0 and positions outside the text give the empty string."""
    col = F.col(c) if isinstance(c, str) else c
    inside = F.char_length(col) >= abs(position) if position else F.lit(False)
    taken = F.substring(col, position, length if length is not None else (1 << 31) - 1)
    return F.when(col.isNull(), None).when(inside, taken).otherwise("")
