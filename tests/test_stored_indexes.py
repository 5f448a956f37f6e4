"""Stored indexes and summaries: built once, shared, and renewed when their tables change."""

from __future__ import annotations

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import search
from ledgerline.plans import blog
from ledgerline.sources.stored import stored_copy, stored_segments
from tests.conftest import data_dir

POSTS = "post_id long, title string, body string"


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_copy_is_built_once_for_each_state_of_its_files(spark, tmp_path):
    source, built = str(tmp_path / "numbers"), []

    def build(folder):
        built.append(folder)
        spark.read.parquet(source).write.parquet(folder)

    spark.range(3).write.parquet(source)
    first = stored_copy(spark, "numbers_copy", [source], build)
    assert stored_copy(spark, "numbers_copy", [source], build) == first and built == [first]
    spark.range(2).write.mode("append").parquet(source)
    second = stored_copy(spark, "numbers_copy", [source], build)
    assert second != first and spark.read.parquet(second).count() == 5


def test_a_copy_that_failed_does_not_count(spark, tmp_path):
    source = str(tmp_path / "numbers")
    spark.range(3).write.parquet(source)

    def fail(folder):
        spark.range(1).write.parquet(folder)
        raise OSError("disk full")

    with pytest.raises(OSError):
        stored_copy(spark, "failing_copy", [source], fail)
    folder = stored_copy(spark, "failing_copy", [source], lambda path: spark.range(7).write.parquet(path))
    assert spark.read.parquet(folder).count() == 7


def test_new_files_are_indexed_on_their_own(spark, tmp_path):
    source, built = str(tmp_path / "numbers"), []

    def build(files, folder):
        built.append(len(files))
        spark.read.parquet(*files).write.parquet(folder)

    def numbers():
        folders = stored_segments(spark, "numbers_segments", source, build)
        return len(folders), sorted(r.id for r in spark.read.parquet(*folders).collect())

    sizes = []
    for load in range(8):
        spark.range(load * 10, load * 10 + 10).coalesce(1).write.mode("append").parquet(source)
        segments, found = numbers()
        assert found == list(range(load * 10 + 10))
        sizes.append(segments)
    # Sizes more than double from segment to segment, so eight equal loads leave three at most.
    assert max(sizes) <= 3 and built[:2] == [1, 2] and 1 in built[2:]
    assert numbers() == (sizes[-1], list(range(80))) and len(built) == 8


def test_a_replaced_file_is_indexed_again(spark, tmp_path):
    source = tmp_path / "numbers"

    def numbers():
        folders = stored_segments(spark, "replaced_segments", str(source),
                                  lambda files, folder: spark.read.parquet(*files).write.parquet(folder))
        return sorted(r.id for r in spark.read.parquet(*folders).collect())

    spark.range(0, 3).coalesce(1).write.parquet(str(source / "a"))
    spark.range(3, 6).coalesce(1).write.parquet(str(source / "b"))
    assert numbers() == [0, 1, 2, 3, 4, 5]
    spark.range(7, 9).coalesce(1).write.mode("overwrite").parquet(str(source / "a"))
    assert numbers() == [3, 4, 5, 7, 8]


def test_searches_find_posts_that_came_later(spark, tmp_path):
    folder = str(tmp_path)
    later = [("amber lantern in a harbour", 1), ("a quiet meadow", 2), ("the amber lantern", 3)]
    for n, (body, post_id) in enumerate(later, 1):
        spark.createDataFrame([(post_id, None, body)], POSTS).coalesce(1).write.mode("append").parquet(f"{folder}/posts.parquet")
        expected = [i for text, i in later[:n] if "amber lantern" in text]
        assert sorted(r.post_id for r in blog.post_search_phrase(spark, folder, "amber lantern").collect()) == expected
        assert sorted(r.post_id for r in blog.post_search_any(spark, folder, ["amber"]).collect()) == expected


def test_phrases_in_the_index_equal_a_scan_of_the_texts(spark, tmp_path):
    rng = random.Random(2)
    words = ["the", "a", "of", "Lantern", "lantern", "élan", "elan", "x_1", "..."]
    rows = [(i, " ".join(rng.choices(words, k=4)), rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=rng.randint(0, 40))))
            for i in range(150)] + [(200, None, None), (201, "of", "the lantern"), (202, "", "the - the the")]
    folder = str(tmp_path)
    spark.createDataFrame(rows, POSTS).write.parquet(f"{folder}/posts.parquet")
    posts, index = spark.read.parquet(f"{folder}/posts.parquet"), blog.position_index(spark, folder)
    for phrase in ["the", "of the lantern", "the the", "the a the", "ÉLAN of", "elan elan elan", "x_1, a!", "missing the", "", "--"]:
        found = search.phrase_in_index(index, "post_id", phrase).collect()
        scanned = search.phrase_matches(posts, "post_id", ["title", "body"], phrase).collect()
        assert sorted(found) == sorted(scanned), phrase


def test_searches_share_one_index_and_leave_the_texts_alone(spark):
    where = data_dir("sf0.01")
    found = [blog.post_search_any(spark, where), blog.post_relevance(spark, where), blog.post_search_exclude(spark, where),
             blog.post_search_require(spark, where), blog.post_search_phrase(spark, where)]
    folders = set()
    for df in found:
        plan = plan_of(df)
        assert "regexp_extract_all" not in plan and "body:string" not in plan
        folders |= {path.rsplit("/", 1)[0] for path in df.inputFiles() if "post_positions" in path}
    assert len(folders) == 1
    read = blog.position_index(spark, where).filter(F.col("term").isin("vizen"))
    assert "PushedFilters: [EqualTo(term,vizen)" in plan_of(read).replace("IsNotNull(term), ", "")


def test_places_are_gathered_without_a_shuffle(spark, tmp_path):
    rows = [(1, "b a B", "the a, b"), (2, None, ""), (3, "É é", "x" + " y x" * 40)]
    spark.createDataFrame(rows, POSTS).write.parquet(str(tmp_path / "posts"))
    found = search.build_positions(spark.read.parquet(str(tmp_path / "posts")), "post_id", ["title", "body"])
    assert "Exchange" not in plan_of(found)
    assert sorted(map(tuple, found.collect())) == [
        (1, "body", "a", [2], 1), (1, "body", "b", [3], 1), (1, "body", "the", [1], 1),
        (1, "title", "a", [2], 1), (1, "title", "b", [1, 3], 2),
        (3, "body", "x", list(range(1, 82, 2)), 41), (3, "body", "y", list(range(2, 81, 2)), 40),
        (3, "title", "é", [1, 2], 2)]


def test_places_of_repeated_ids_are_merged(spark):
    posts = spark.createDataFrame([(1, "a b", None), (1, "b", None), (2, "a", None)], POSTS)
    found = search.build_positions(posts, "post_id", ["title", "body"]).collect()
    assert sorted(map(tuple, found)) == [(1, "title", "a", [1], 1), (1, "title", "b", [1, 2], 2), (2, "title", "a", [1], 1)]


def test_places_of_one_word_lie_together(spark):
    posts = spark.createDataFrame([(n, "amber", "lantern amber meadow") for n in range(50)], POSTS).coalesce(1)
    found = search.build_positions(posts, "post_id", ["title", "body"]).collect()
    assert len(found) == 200
    assert [(source, term) for (source, term), _ in groupby(found, lambda r: (r.source, r.term))] == [
        ("title", "amber"), ("body", "lantern"), ("body", "amber"), ("body", "meadow")]
