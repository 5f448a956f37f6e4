"""Secrets in texts, found by regular expressions behind a trigram index.

Most texts hold no secret, and most expressions demand some fixed letters.  For
each rule the trigrams that every match must contain are derived from its
pattern as a Boolean query.  An inverted index lists, for each trigram that
some query names, the texts that contain it; intersecting its postings leaves
a few candidates, and only those are matched against the expression.  A rule
whose pattern demands no trigram is matched against every text.

Everything that runs on the data is built from DataFrame functions.
"""

from __future__ import annotations

# The standard library's own parser of regular expressions.
import re._parser as regex_parser
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import ascii_lower, number_columns, row_key
from ledgerline.sources.sinks import stage

# Alternatives followed at once while reading a pattern; beyond that, a new part begins.
MAX_STRINGS = 16


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters.

    The pattern may use what Java's and Python's expressions have in common.
    """
    name: str
    pattern: str
    group: int = 0
    least: int = 0


class _Literals:
    """The fixed strings that a match contains, read from a parsed pattern.

    ``strings`` are the ways in which the part being read can end so far;
    ``parts`` are sets of strings of which a match contains one each.
    """

    def __init__(self) -> None:
        self.parts: list[set[str]] = []
        self.strings = {""}

    def close(self) -> None:
        if min(map(len, self.strings)) >= 3:
            self.parts.append(self.strings)
        self.strings = {""}

    def follow(self, options: set[str] | None) -> None:
        if options is None:
            self.close()
            return
        if len(self.strings) * len(options) > MAX_STRINGS:
            self.close()
        self.strings = {a + b for a in self.strings for b in options}

    def read(self, items) -> None:
        for kind, value in items:
            name = str(kind)
            if name == "SUBPATTERN":
                self.read(value[3])
            elif name == "MAX_REPEAT" and value[0] >= 1 and value[1] > 1:
                self.read(value[2])
                self.close()
            elif name not in ("AT", "ASSERT", "ASSERT_NOT"):
                self.follow(_options(kind, value))


def _lower(code: int) -> str:
    """A character as the index holds it: A-Z lower-cased, others as they are."""
    return chr(code).lower() if code < 128 else chr(code)


def _options(kind, value) -> set[str] | None:
    """All strings that one item can match, or None if they are many."""
    name = str(kind)
    if name == "LITERAL":
        return {_lower(value)}
    if name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
        return {_lower(v) for _, v in value}
    if name == "SUBPATTERN":
        return _sequences(value[3])
    if name == "BRANCH":
        branches = [_sequences(branch) for branch in value[1]]
        return None if None in branches else set().union(*branches)
    if name == "MAX_REPEAT" and value[:2] == (0, 1):
        inner = _sequences(value[2])
        return None if inner is None else inner | {""}
    return None


def _sequences(items) -> set[str] | None:
    strings = {""}
    for kind, value in items:
        options = _options(kind, value)
        if options is None or len(strings) * len(options) > MAX_STRINGS:
            return None
        strings = {a + b for a in strings for b in options}
    return strings


def trigram_query(pattern: str) -> list[list[list[str]]]:
    """What every match of ``pattern`` contains, in lower case: all of the parts,
    of each part one alternative, of an alternative all trigrams.  An empty list
    means that no trigram is mandatory."""
    literals = _Literals()
    literals.read(regex_parser.parse(pattern))
    literals.close()
    return [[sorted({s[i:i + 3] for i in range(len(s) - 2)}) for s in sorted(part)]
            for part in literals.parts]


def trigram_index(docs: DataFrame, text_column: str, trigrams: list[str]) -> DataFrame:
    """Postings (``trigram``, ``text_key``) of the given trigrams over all texts."""
    lowered = docs.select(row_key(F.col(text_column)).alias("text_key"),
                          ascii_lower(F.col(text_column)).alias("lowered"))
    present = F.array_compact(F.array(*[F.when(F.contains("lowered", F.lit(t)), F.lit(t))
                                        for t in trigrams]))
    return lowered.select("text_key", F.explode(present).alias("trigram"))


def _satisfied(query: list[list[list[str]]], held: Column) -> Column:
    def all_of(columns):
        return reduce(lambda a, b: a & b, columns)

    def any_of(columns):
        return reduce(lambda a, b: a | b, columns)

    return all_of([any_of([all_of([F.array_contains(held, t) for t in trigrams])
                           for trigrams in part]) for part in query])


def candidates(index: DataFrame, queries: dict[str, list[list[list[str]]]]) -> DataFrame:
    """(``text_key``, ``rules``): the rules whose trigram query a text satisfies."""
    held = index.groupBy("text_key").agg(F.collect_set("trigram").alias("held"))
    rules = F.array_compact(F.array(*[F.when(_satisfied(query, F.col("held")), F.lit(name))
                                      for name, query in queries.items()]))
    return held.select("text_key", rules.alias("rules")).filter(F.size("rules") > 0)


def _spans(text: Column, rule: SecretRule, number: int) -> Column:
    """Array of (start, rule, stop) of a rule's matches, leftmost and not overlapping.

    The text between matches and the matches themselves alternate, so their
    lengths add up to the positions.
    """
    pattern = F.lit(rule.pattern)
    between = F.split(text, rule.pattern, -1)
    whole = F.regexp_extract_all(text, pattern, 0)
    inner = F.regexp_extract_all(text, pattern, rule.group)
    matches = F.zip_with(between, F.arrays_zip(whole.alias("whole"), inner.alias("inner")),
                         lambda gap, match: F.struct(
                             F.char_length(gap).alias("gap"), F.char_length(match["whole"]).alias("length"),
                             (F.char_length(match["inner"]) >= rule.least).alias("passes")))
    nothing = F.array().cast("array<struct<start:int,rule:int,stop:int>>")

    def add(done: Column, match: Column) -> Column:
        start = done["at"] + match["gap"]
        stop = start + F.coalesce(match["length"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(number).alias("rule"), stop.alias("stop"))
        return F.struct(stop.alias("at"), F.when(match["passes"], F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).alias("spans"))

    found = F.aggregate(matches, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), add)["spans"]
    return F.when(text.rlike(rule.pattern), found).otherwise(nothing)


def span_text(spans: Column, rules: list[SecretRule]) -> Column:
    """``name:start:stop`` of each span, joined by commas."""
    names = F.array(*[F.lit(rule.name) for rule in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["rule"] + 1), s["start"], s["stop"])), ",")


def scan(docs: DataFrame, rules: list[SecretRule], text_column: str = "text") -> DataFrame:
    """``docs`` with ``secret_spans``: an array of (start, rule, stop) sorted by
    start and then by the rule's place in ``rules``.

    Positions count code points, ``stop`` exclusive.  A NULL text counts as
    empty and has no span.  Every row of ``docs`` is returned once, with its
    other columns; one already named ``secret_spans`` is replaced.
    """
    queries = {rule.name: trigram_query(rule.pattern) for rule in rules}
    queries = {name: query for name, query in queries.items() if query}
    docs = docs.drop("secret_spans")
    keyed = number_columns(docs, _text_key=row_key(F.col(text_column)))
    text = F.coalesce(F.col(f"_column_{docs.columns.index(text_column)}"), F.lit(""))
    if queries:
        trigrams = sorted({t for query in queries.values() for part in query for one in part for t in one})
        index = stage(trigram_index(docs, text_column, trigrams), "secret_index")
        found = stage(candidates(index, queries), "secret_candidates")
        found = found.select(F.col("text_key").alias("_text_key"), F.col("rules").alias("_rules"))
        keyed = keyed.join(found.hint("shuffle_hash"), "_text_key", "left")
    else:
        keyed = keyed.withColumn("_rules", F.array().cast("array<string>"))
    nothing = F.array().cast("array<struct<start:int,rule:int,stop:int>>")
    per_rule = []
    for number, rule in enumerate(rules):
        spans = _spans(text, rule, number)
        if rule.name in queries:
            spans = F.when(F.array_contains("_rules", rule.name), spans).otherwise(nothing)
        per_rule.append(spans)
    found = keyed.withColumn("secret_spans", F.array_sort(F.concat(*per_rule)))
    return found.drop("_text_key", "_rules").toDF(*docs.columns, "secret_spans")
