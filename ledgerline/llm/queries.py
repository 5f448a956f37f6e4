"""The operators applied to the whole ``documents`` and ``pages`` tables.

Each function takes (spark, data_dir) and returns one row per document, page
or piece, with the operator's outputs reduced to plain columns.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (exact_dedup, filter_audit, language_id, mixing, packing, quality_rules,
                            ranked_search, secret_scan, simhash, suffix_dedup, token_counts, url_filter)
from ledgerline.sources.sinks import stage
from ledgerline.sources.tables import read_table

URL_RULES = [
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]
SOURCE_WEIGHTS = [5, 2, 1]
# The first three rules and the public formats of well-known keys and tokens.
SECRET_RULES = [
    secret_scan.SecretRule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                                     r"([A-Za-z0-9+/_.=-]+)", group=2, least=6),
    secret_scan.SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    secret_scan.SecretRule("hex", r"[0-9a-f]{24,}"),
    secret_scan.SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    secret_scan.SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    secret_scan.SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    secret_scan.SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    secret_scan.SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
]
SEQUENCE_TOKENS = 2048


def tokenizer_file(name: str) -> str:
    """Path of a public tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(name: str = "word_bpe_49k.json") -> str:
    with open(tokenizer_file(name), encoding="utf-8") as file:
        return file.read()


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document under a public vocabulary read as a unigram model."""
    vocabulary = token_counts.read_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    counted = token_counts.count_tokens(read_table(spark, data_dir, "documents"), vocabulary)
    return counted.select("doc_id", F.col("token_count.tokens").alias("n_tokens"), "token_count.score")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the learned quality rules keep it."""
    docs = read_table(spark, data_dir, "documents")
    rules = quality_rules.learn(docs, read_table(spark, data_dir, "labels"))
    judged = quality_rules.judge(docs, rules)
    return judged.select("doc_id", *[f"counts.{name}" for name in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")], "base_failed", "kept", "rejected_by")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL, the rules and the pages it is an alias of."""
    return url_filter.judge(read_table(spark, data_dir, "pages"), URL_RULES)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2, 1 in turn, takes of each document."""
    documents, taken = mixing.mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return mixing.taken_words(documents, taken).select("doc_id", "size", "source_size", "target", "taken")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    found = simhash.find_near_copies(read_table(spark, data_dir, "documents"), shingle_words=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies, ignoring the case of A-Z; the largest id stays."""
    found = exact_dedup.find_copies(read_table(spark, data_dir, "documents"), keep="largest",
                                    digests={"text_sha256": lambda text: F.sha2(text, 256)})
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    return packing.pack(read_table(spark, data_dir, "documents"), read_tokenizer(), SEQUENCE_TOKENS)


def _spans_of(spans: Column, rule: int) -> Column:
    """Number of the spans that the rule with this number found."""
    return F.size(F.filter(spans, lambda span: span["rule"] == rule)).cast("long")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of secrets in every document, and a digest of those of the first three rules."""
    scanned = secret_scan.scan(read_table(spark, data_dir, "documents"), SECRET_RULES)
    spans = F.col("secret_spans")
    counts = [_spans_of(spans, n).alias(f"n_{SECRET_RULES[n].name}") for n in range(3)]
    base = secret_scan.span_text(F.filter(spans, lambda s: s["rule"] < 3), SECRET_RULES)
    return scanned.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"),
                          secret_scan.span_text(spans, SECRET_RULES).alias("spans"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    profiles = language_id.learn_profiles(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"),
                        language_id.identify(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item by their shared terms."""
    return ranked_search.rank_documents(read_table(spark, data_dir, "documents"),
                                        read_table(spark, data_dir, "benchmark"), "item_id", "text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that stand earlier in the corpus."""
    found = suffix_dedup.remove_repeats(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["stop"] - span["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


# Filters of documents by their bits in ``failed_filters``; E is for repeated texts.
TEXT_FILTERS = ["A", "B", "C", "D"]
_NOT_CAPITALS = bytes(set(range(256)) - set(range(65, 91)))
_SYMBOLS = b"#$%&*|"


def failed_filters(text: str) -> int:
    """Bits of the failed filters: under 200 words, under half of the words
    distinct, over 2% capitals A-Z, any symbol."""
    octets = text.encode()
    words = octets.split()
    capitals = len(octets.translate(None, _NOT_CAPITALS))
    fails = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 2 * len(text),
             len(octets.translate(None, _SYMBOLS)) < len(octets))
    return sum(1 << n for n, failed in enumerate(fails) if failed)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove per source in each of their 120 orders."""
    @F.pandas_udf("int")
    def failed(texts: pd.Series) -> pd.Series:
        return texts.map(failed_filters)

    text = F.coalesce(F.col("text"), F.lit(""))
    docs = stage(read_table(spark, data_dir, "documents").select(
        "doc_id", F.col("source").alias("part"), failed(text).alias("failed"),
        exact_dedup.content_hash(text).alias("content")), "filter_texts")
    # Written first, so that the join can split a large group of copies.
    repeated = stage(docs.groupBy("content").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
                     .filter("copies > 1").drop("copies"), "filter_copies")
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    flags = [(F.col("failed").bitwiseAND(F.lit(1 << n)) != 0).alias(name) for n, name in enumerate(TEXT_FILTERS)]
    judged = docs.join(repeated, "content", "left").join(labels, "doc_id", "left").select(
        "part", *flags, (F.col("doc_id") > F.col("first")).alias("E"), "good", "toxic")
    return filter_audit.audit(judged, "part", [*TEXT_FILTERS, "E"], ["good", "toxic"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
        "shapley")
