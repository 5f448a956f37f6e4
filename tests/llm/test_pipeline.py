"""Every stage of the corpus pipeline on odd rows, and the pipeline as a whole.

All texts are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import quality_rules, secret_scan
from ledgerline.llm.queries import SECRET_RULES

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for columns of their own.
CLASHING = ["_id", "_text_key", "_row_key", "_times", "_time", "_rules", "_row", "row_id", "row_key", "counts", "kept",
            "size", "target", "taken", "row", "slot", "fingerprint", "component_id", "group", "keep_id", "piece",
            "judged_text", "scanned", "secret_spans", "sequence_id"]


def text(number: int, words: int = 120) -> str:
    return " ".join(f"word{number}x{i}" for i in range(words))


ROWS = [(1, text(1), "en", "web", 1), (2, text(1).upper(), "en", "web", 1), (3, text(3), None, None, None),
        (4, None, "de", "news", 0), (5, "", "de", "news", 0), (6, text(6), "de", "news", 1), (6, text(6), "de", "news", 1),
        (None, text(7), "fr", "web", 1), (8, text(8, 30_000), "fr", "books", 1), (9, "few words", "fr", "books", 1)]


@pytest.fixture
def data_dir(spark, tmp_path):
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(1, 1, 0), (9, 0, 0), (None, 1, 0)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("name, function", corpus_pipeline.STAGES[:-1])
def test_stages_return_rows_as_they_were(spark, data_dir, name, function):
    docs = spark.createDataFrame(ROWS, SCHEMA).select("*", *[F.lit(f"own {c}").alias(c) for c in CLASHING])
    found = function(spark, docs, data_dir)
    assert found.columns == docs.columns
    rows = found.collect()
    assert rows and {tuple(r) for r in rows} <= {tuple(r) for r in docs.collect()}
    assert function(spark, docs.limit(0), data_dir).count() == 0


def test_the_pipeline_drops_copies_and_packs_the_rest(spark, data_dir):
    packed = corpus_pipeline.run(spark, data_dir).toPandas()
    ids = packed["doc_id"].astype("Int64")
    # 2 copies 1; 4, 5 and 9 are too short to keep.
    assert set(ids.dropna()) <= {1, 3, 6, 8} and {3, 8} & set(ids.dropna())
    ends = (packed["offset"] + packed["length"]).groupby(packed["sequence_id"]).max()
    assert (ends == packed["length"].groupby(packed["sequence_id"]).sum()).all() and ends.max() <= 2048


def test_the_pipeline_takes_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_added_columns_replace_those_of_the_same_name(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA).select("*", *[F.lit(f"own {c}").alias(c) for c in CLASHING])
    scanned = secret_scan.scan(docs, SECRET_RULES)
    assert scanned.columns == [*[c for c in docs.columns if c != "secret_spans"], "secret_spans"]
    assert {r[0] for r in scanned.select("_rules").collect()} == {"own _rules"} and scanned.count() == len(ROWS)
    judged = quality_rules.judge(docs, [])
    assert sorted(r[0] for r in judged.filter("kept").select("doc_id").collect() if r[0]) == [1, 2, 3, 6, 6, 8]
