"""Quality rules learned from labelled documents as an ordered decision list.

Each rule is a conjunction of thresholds on text statistics and rejects the
documents that it fits.  Rules are learned by sequential covering: conditions
are added one by one while they separate low quality from good documents
better, dropped again from the end while that helps on documents set aside,
and the documents covered are removed before the next rule.  The list becomes
one Spark conditional expression, which names the first rule that fits.
"""

from __future__ import annotations

import math
import operator
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import number_columns, restore_columns

# Labelled documents that the rules are learned from at most.
SAMPLE_ROWS = 20_000
MAX_RULES = 8
MAX_CONDITIONS = 3
# Share of low quality documents among those that a rule rejects, at least.
PRECISION = 0.95
CUTS = 64
WINDOW = 3
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct", "n_digits",
          "n_lines", "n_chars"]


def text_counts(text: bytes | None) -> tuple[int, ...]:
    """The ``COUNTS`` of a UTF-8 text: words, code points in words, symbols, lines
    equal to an earlier one, words in three-word windows that occur twice or
    more, distinct words, digits, lines with a word, and code points."""
    text = text or b""
    words = text.split()
    chars = len(text) - sum(map(text.count, SPACES)) if text.isascii() else \
        len(text.decode()) - sum(map(text.count, SPACES))
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts, covered = Counter(windows), 0
        for at, window in enumerate(windows):
            if counts[window] > 1:
                repeated += at + WINDOW - max(at, covered)
                covered = at + WINDOW
    return (len(words), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated,
            len(set(words)), sum(map(text.count, b"0123456789")), len(lines),
            chars + sum(map(text.count, SPACES)))


def counted(text: Column) -> Column:
    """``text_counts`` of a string column as a struct."""
    @F.pandas_udf(", ".join(f"{name} bigint" for name in COUNTS))
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([text_counts(text) for text in texts], columns=COUNTS, dtype="int64")

    return count(text.cast("binary"))


def statistics(counts: Column) -> dict[str, Column]:
    """What rules may set thresholds on, from a struct of ``COUNTS``; 0 for texts without words."""
    words, lines = F.greatest(counts["n_words"], F.lit(1)), F.greatest(counts["n_lines"], F.lit(1))
    return {
        "words": counts["n_words"].cast("double"),
        "word_length": counts["word_chars"] / words,
        "symbols_per_word": counts["n_symbols"] / words,
        "digits_per_word": counts["n_digits"] / words,
        "repeated_lines": counts["n_dup_lines"] / lines,
        "repeated_words": counts["n_repeat_words"] / words,
        "distinct_words": counts["n_distinct"] / words,
        "words_per_line": counts["n_words"] / lines,
    }


@dataclass(frozen=True)
class Condition:
    """``statistic`` at most or at least ``limit``."""
    statistic: str
    at_most: bool
    limit: float

    def fits(self, values):
        return (operator.le if self.at_most else operator.ge)(values, self.limit)

    def __str__(self) -> str:
        return f"{self.statistic} {'<=' if self.at_most else '>='} {self.limit:.6g}"


Rule = tuple[Condition, ...]


def _covered(rule: Rule, table: pd.DataFrame) -> np.ndarray:
    return reduce(operator.and_, (c.fits(table[c.statistic].to_numpy()) for c in rule),
                  np.ones(len(table), bool))


def _grow(table: pd.DataFrame, low: np.ndarray, names: list[str]) -> Rule:
    """Add the condition with the highest information gain until all covered are low quality."""
    rule: Rule = ()
    inside = np.ones(len(table), bool)
    while len(rule) < MAX_CONDITIONS and (~low[inside]).any():
        bad, all_in = low[inside].sum(), inside.sum()
        base, best, chosen = math.log2(bad / all_in), 0.0, None
        for name in names:
            values = table[name].to_numpy()
            for limit in np.unique(np.quantile(values[inside], np.linspace(0, 1, CUTS))):
                for at_most in (True, False):
                    condition = Condition(name, at_most, float(limit))
                    hit = inside & condition.fits(values)
                    if covered := (low & hit).sum():
                        gain = covered * (math.log2(covered / hit.sum()) - base)
                        if gain > best + 1e-9:
                            best, chosen = gain, condition
        if chosen is None:
            break
        rule += (chosen,)
        inside &= chosen.fits(table[chosen.statistic].to_numpy())
    return rule


def _worth(rule: Rule, table: pd.DataFrame, low: np.ndarray) -> float:
    hit = _covered(rule, table)
    return (2 * (low & hit).sum() - hit.sum()) / max(1, hit.sum())


def learn_rules(table: pd.DataFrame, low: np.ndarray, names: list[str]) -> list[Rule]:
    """The decision list for rows of statistics and whether each is of low quality.

    Every third row is set aside for pruning.  Learning ends with the first
    rule that is too often wrong on them, or when no low quality row is left.
    """
    aside = np.arange(len(table)) % 3 == 2
    rules: list[Rule] = []
    while len(rules) < MAX_RULES and low[~aside].any() and low[aside].any():
        rule = _grow(table[~aside], low[~aside], names)
        while len(rule) > 1 and _worth(rule[:-1], table[aside], low[aside]) >= _worth(rule, table[aside], low[aside]):
            rule = rule[:-1]
        hit = _covered(rule, table) if rule else np.zeros(len(table), bool)
        if not (hit & aside).any() or low[hit].mean() < PRECISION or low[hit & aside].mean() < PRECISION:
            break
        rules.append(rule)
        table, low, aside = table[~hit], low[~hit], aside[~hit]
    return rules


def rejecting_rule(rules: list[Rule], values: dict[str, Column]) -> Column:
    """The text of the first rule that fits, NULL if none does."""
    chosen = F.lit(None).cast("string")
    for rule in reversed(rules):
        fits = reduce(operator.and_, (c.fits(values[c.statistic]) for c in rule))
        chosen = F.when(fits, F.lit(" and ".join(map(str, rule)))).otherwise(chosen)
    return chosen


def learn(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "quality", sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Learn from ``labels`` (id, label: 0 is low quality, 1 is good).

    At most about ``sample_rows`` labelled documents are used, chosen by a hash
    of their id, so a rerun learns the same rules.  Without labels there are
    no rules.
    """
    labels = labels.select(F.col(id_column).alias("_id"), F.col(label_column).alias("_label")).dropna()
    share = sample_rows / max(sample_rows, labels.count())
    chosen = F.pmod(F.xxhash64("_id"), F.lit(1 << 20)) < share * (1 << 20)
    texts = docs.select(F.col(id_column).alias("_doc"), F.col(text_column).alias("_text"))
    labelled = texts.join(labels.filter(chosen), F.col("_doc") == F.col("_id"))
    sample = labelled.select("_id", "_label", counted(F.col("_text")).alias("counts"))
    values = statistics(F.col("counts"))
    table = sample.select("_id", "_label", *[c.alias(name) for name, c in values.items()]).toPandas()
    table = table.sort_values(["_id", *values], ignore_index=True)
    return learn_rules(table[list(values)], (table["_label"] == 0).to_numpy(), list(values))


def judge(docs: DataFrame, rules: list[Rule], text_column: str = "text") -> DataFrame:
    """``docs`` with ``counts``, ``base_failed``, ``rejected_by`` and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of the words in
    repeated windows.  ``kept``: neither that nor rejected by a rule.  NULL
    counts as a text without words.  Every row is returned once.
    """
    judged = docs.withColumn("counts", counted(F.col(text_column)))
    n, repeated = F.col("counts.n_words"), F.col("counts.n_repeat_words")
    judged = judged.withColumns({"base_failed": (n < 50) | (100 * repeated > 50 * n),
                                 "rejected_by": rejecting_rule(rules, statistics(F.col("counts")))})
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())


def drop_poor_documents(docs: DataFrame, rules: list[Rule], text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with their own columns only."""
    judged = judge(number_columns(docs, judged_text=F.col(text_column)), rules, "judged_text")
    return restore_columns(judged.filter("kept"), docs.columns)
