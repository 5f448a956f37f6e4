"""Source mix and sequence packing against their definitions."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from ledgerline.llm import mixing, packing
from ledgerline.llm.queries import read_tokenizer


def test_targets_share_the_excess_again(spark):
    sizes = spark.createDataFrame([("a", 10, 5), ("b", 1000, 2), ("c", 400, 1)], "source string, size long, weight int")
    targets = {r["source"]: r["target"] for r in mixing.share_targets(sizes).collect()}
    assert targets["a"] == 30 and abs(targets["b"] - 920) < 1e-6 and abs(targets["c"] - 460) < 1e-6


def test_mix_reaches_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["s1", "s1", "s1", "s2", "s3", None]), "w " * rng.choice([0, 1, 7, 60, 300]), "x")
            for i in range(400)] + [(7, "s2", None, "x"), (8, "s2", "w w", "x"), (8, "s2", "w w", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, target string")
    documents, taken = mixing.mix(docs, [5, 2, 1], block_words=64)
    result = mixing.taken_words(documents, taken).toPandas()
    assert len(result) == len(rows) and (result["taken"] <= 3 * result["size"]).all()
    by_source = result.groupby(["source_size", "target"], as_index=False)["taken"].sum()
    assert len(by_source) == 4 and (abs(by_source["taken"] - by_source["target"]) < 1).all()
    assert abs(by_source["target"].sum() - result["size"].sum()) < 1e-6
    again = mixing.taken_words(*mixing.mix(docs, [5, 2, 1], block_words=64)).toPandas()
    key = ["doc_id", "size", "taken"]
    assert sorted(again[key].itertuples(index=False)) == sorted(result[key].itertuples(index=False))

    # Any stretch of the mix holds the sources in proportion.
    pieces = taken.join(documents, "row").toPandas().sort_values("slot")
    first = pieces[pieces["slot"] < pieces["slot"].median()]
    for (_, target), words in first.groupby(["source_size", "target"])["words"].sum().items():
        assert abs(words / first["words"].sum() - target / result["size"].sum()) < 0.08

    repeated = mixing.repeat_documents(docs, [5, 2, 1])
    assert repeated.columns == docs.columns and repeated.count() > 0
    assert mixing.repeat_documents(docs.limit(0), [5, 2, 1]).count() == 0


def test_best_fit_takes_the_fullest_bin():
    bins = packing.best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert bins.tolist() == [0, 1, 0, 1, 1]


def test_word_ids_equal_the_tokenizers():
    words = packing.WordIds(read_tokenizer())
    for text in ["Plain words.", "\u1112\u1161\u11ab \uac00\u11a8", "\u0130. I. \u0131.", "e\u0301. \u00c9, \u00df.",
                 "it's, I'LL don't.", "a..b.,", "12 \u00bd\u2167.", "x\u0085y\u2003z", "\u0915\u093f \u0e17\u0e33", "\U0001F600a."] * 2:
        assert words.encode(text.encode()) == words._whole(text), ascii(text)


def test_packed_sequences_are_gapless_and_true(spark):
    texts = ["Plain words, Here.", None, "", "It's É é ÉCOLE 12 3,4... ok.,", "<|endoftext|> a b ́x",
             "long " * 700 + "thing.", "ten words " * 9, "naïve Straße ΟΔΟΣ İstanbul 東京 😀"] + ["filler text"] * 40
    docs = spark.createDataFrame([(i % 45, t, "p") for i, t in enumerate(texts)], "doc_id long, text string, piece string")
    got = packing.pack(docs, read_tokenizer(), capacity=64).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = []
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        expected += [(i % 45, at // 64, at, len(ids[at:at + 64]), zlib.crc32(ids[at:at + 64].tobytes()))
                     for at in range(0, len(ids), 64)]
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    assert sorted(got[columns].itertuples(index=False, name=None)) == sorted(expected)
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        ends = sequence["offset"] + sequence["length"]
        assert sequence["offset"].tolist() == [0, *ends[:-1]] and ends.iloc[-1] <= 64
    assert got["sequence_id"].nunique() <= -(-got["length"].sum() // 64) + 1
    assert packing.pack(docs.limit(0), read_tokenizer()).count() == 0
