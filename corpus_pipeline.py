"""Prepare a corpus for training: drop poor documents and copies, mix, pack.

``STAGES`` are (name, function) pairs.  A function takes (spark, docs,
data_dir) and returns a DataFrame, which is written as Parquet and read again
as the next one's ``docs``.  All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import exact_dedup, mixing, packing, quality_rules, simhash
from ledgerline.llm.queries import SEQUENCE_TOKENS, SOURCE_WEIGHTS, read_tokenizer
from ledgerline.sources.sinks import stage
from ledgerline.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    rules = quality_rules.learn(docs, read_table(spark, data_dir, "labels"))
    return quality_rules.drop_poor_documents(docs, rules)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest id of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest id of each group of documents with close fingerprints."""
    return simhash.drop_near_copies(docs, shingle_words=3)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their weights."""
    return mixing.repeat_documents(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packing.pack(docs, read_tokenizer(), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, data_dir), name)
    return docs
