"""Expressions shared by the text operators.

A word is a run of characters other than the ASCII white space (space, tab,
line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    plain = F.char_length(text) == F.octet_length(text)
    return (F.when(plain, F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def word_count(text: Column) -> Column:
    """Number of words as a long; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def row_key(text: Column) -> Column:
    """A 64-bit key of a text, for joins that tell the rows of one id apart."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def number_columns(docs: DataFrame, **added: Column) -> DataFrame:
    """``docs`` with numbers for column names and the columns ``added``, so that
    no name in ``docs`` can clash with those of a job's own columns."""
    names = [f"_column_{i}" for i in range(len(docs.columns))]
    return docs.select("*", *added.values()).toDF(*names, *added)


def restore_columns(numbered: DataFrame, names: list[str]) -> DataFrame:
    """The columns that ``number_columns`` numbered, under their ``names`` again."""
    return numbered.select(*[f"_column_{i}" for i in range(len(names))]).toDF(*names)


def id_text(row_id: Column) -> Column:
    """An id of any type as a text that tells NULL apart, for plain equality joins."""
    return F.coalesce(F.concat(F.lit("i"), row_id.cast("string")), F.lit(""))


def keep_rows(docs: DataFrame, kept: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The rows of ``docs`` whose (id, ``row_key`` of the text) is in ``kept``,
    which has the columns ``_id`` and ``_text_key``.  Rows equal in both are
    copies of one row, so one of them stays.

    The join and the removal of copies use the same plain key, so the texts are
    shuffled once.
    """
    keyed = number_columns(docs, row_id=id_text(F.col(id_column)), row_key=row_key(F.col(text_column)))
    wanted = kept.select(id_text(F.col("_id")).alias("row_id"), F.col("_text_key").alias("row_key"))
    matched = keyed.join(wanted, ["row_id", "row_key"], "left_semi")
    return restore_columns(matched.dropDuplicates(["row_id", "row_key"]), docs.columns)
