"""Blog search: the word indexes of posts and the searches built on them.

Posts are indexed over title and body together.  The positional index says where
every word stands.  It is stored range-clustered by word, so each file holds a
narrow band of words, and all searches share it: the first one builds it, later
ones read only the files and row groups that may hold their words, and no search
reads the posts' texts.  New files of posts are indexed on their own; the words of
the others are not read again until there are about half as many new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import MIN_TOKEN_LENGTH, STOP_WORDS, query_terms
from ledgerline.operators import layout, search
from ledgerline.session import new_output_dir
from ledgerline.sources.sinks import stage, write_table
from ledgerline.sources.stored import stored_segments
from ledgerline.sources.tables import read_table, table_path

COLUMNS = ["title", "body"]

# Default query words: frequent words of the post corpus at every size.
ANY_WORDS = ["vizen", "ritorannu"]
OPTIONAL_WORD = "runepra"
EXCLUDED_WORD = "deldarvel"
REQUIRED_WORD = "nunupemo"
PHRASE = "wyrutha of wyrutha"
LIKE_TEXT = "wyrutha runepra"


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def write_position_index(posts: DataFrame, path: str) -> DataFrame:
    """Write where every word of ``posts`` stands to ``path``, range-clustered by word."""
    places = stage(search.build_positions(posts, "post_id", COLUMNS), "post_positions_staged")
    return layout.write_range_clustered(places, path, ["term"], tiebreak=["post_id"])


def position_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored positional index of the posts; only files that it doesn't cover yet are indexed."""
    folders = stored_segments(spark, "post_positions", table_path(data_dir, "posts"),
                              lambda files, path: write_position_index(spark.read.parquet(*files), path))
    return spark.read.parquet(*folders)


def post_word_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every word stands in the title and body of every post, stored for the searches."""
    return position_index(spark, data_dir).select("post_id", "source", "term", "positions")


def _postings(spark: SparkSession, data_dir: str, terms: list[str], index: str | None) -> DataFrame:
    """Postings of ``terms`` from the written word index at ``index`` or the stored
    positional index; the term filter reaches the Parquet scan."""
    if index is not None:
        return spark.read.parquet(index).filter(F.col("term").isin(terms))
    return search.postings_of(position_index(spark, data_dir), "post_id", terms)


def _run_search(spark: SparkSession, data_dir: str, optional: list[str], required: list[str],
                excluded: list[str], scoring: list[str], index: str | None = None) -> DataFrame:
    needed = query_terms(optional + required + excluded + scoring)
    postings = _postings(spark, data_dir, needed, index)
    return search.search(_posts(spark, data_dir), postings, "post_id", optional, required, excluded, scoring)


def write_post_index(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the word index of posts, range-clustered and sorted by term.

    The postings are staged once as written, so the posts are tokenised once:
    sizing and clustering the index then read the staged copy.
    """
    staging = new_output_dir(spark, "post_postings_staged")
    postings = write_table(search.build_postings(_posts(spark, data_dir), "post_id", COLUMNS), staging)
    return layout.write_range_clustered(postings, path or new_output_dir(spark, "post_postings"),
                                        ["term"], tiebreak=["post_id"])


def post_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word index of posts (post_id, term, tf), written for reuse by the searches."""
    return write_post_index(spark, data_dir)


def post_search_any(spark: SparkSession, data_dir: str, words: list[str] | None = None,
                    index: str | None = None) -> DataFrame:
    """Posts containing any of ``words`` in either column, with their score."""
    words = words or ANY_WORDS
    return _run_search(spark, data_dir, words, [], [], words, index)


def post_relevance(spark: SparkSession, data_dir: str, words: list[str] | None = None,
                   index: str | None = None) -> DataFrame:
    """Matching posts with a score and a 0-to-1 relevance, best first."""
    scored = post_search_any(spark, data_dir, words, index)
    return (search.with_relevance(scored)
            .orderBy(F.desc("score"), F.asc("post_id")))


def post_search_exclude(spark: SparkSession, data_dir: str, optional: str = OPTIONAL_WORD,
                        excluded: str = EXCLUDED_WORD, index: str | None = None) -> DataFrame:
    """Boolean search 'x -y': posts with ``optional`` and without ``excluded``,
    scored on both words."""
    return _run_search(spark, data_dir, [optional], [], [excluded], [optional, excluded], index)


def post_search_require(spark: SparkSession, data_dir: str, optional: str = OPTIONAL_WORD,
                        excluded: str = EXCLUDED_WORD, required: str = REQUIRED_WORD,
                        index: str | None = None) -> DataFrame:
    """Boolean search 'x -y +z': posts with ``required`` and without ``excluded``;
    the optional word only scores."""
    return _run_search(spark, data_dir, [optional], [required], [excluded], [optional, excluded], index)


def post_search_phrase(spark: SparkSession, data_dir: str, phrase: str = PHRASE,
                       scoring: list[str] | None = None, index: str | None = None) -> DataFrame:
    """Posts whose title or body holds ``phrase`` word for word, scored on
    ``scoring`` (default: the phrase's indexable words)."""
    terms = query_terms(scoring if scoring is not None else [phrase])
    ids = search.phrase_in_index(position_index(spark, data_dir), "post_id", phrase)
    n_docs = _posts(spark, data_dir).agg(F.count(F.lit(1))).scalar()
    scored = search.scores(_postings(spark, data_dir, terms, index), "post_id", terms, n_docs)
    return (ids.join(scored, "post_id", "left")
            .select("post_id", F.coalesce(F.col("score"), F.lit(0.0)).alias("score")))


def posts_like_phrase(spark: SparkSession, data_dir: str, needle: str = LIKE_TEXT) -> DataFrame:
    """Posts whose title or body contains ``needle`` ignoring case: the full-scan
    substring search the word index replaces."""
    return search.substring_matches(_posts(spark, data_dir), "post_id", COLUMNS, needle).select(
        "post_id", "title")


# ---------------------------------------------------------------------------
# The same results in SQL.

_TOKEN_RE = "[\\p{L}\\p{N}_]+"
_STOP_SQL = ", ".join(f"'{w}'" for w in STOP_WORDS)

POST_POSTINGS_SQL = f"""
SELECT post_id, term, count(*) AS tf FROM (
  SELECT post_id, unnest(regexp_extract_all(lower(coalesce(title, '')), '{_TOKEN_RE}')
                         || regexp_extract_all(lower(coalesce(body, '')), '{_TOKEN_RE}')) AS term
  FROM posts)
WHERE length(term) >= {MIN_TOKEN_LENGTH} AND term NOT IN ({_STOP_SQL})
GROUP BY ALL
"""

POST_WORD_POSITIONS_SQL = f"""
WITH texts AS (
  SELECT post_id, 'title' AS source, regexp_extract_all(lower(title), '{_TOKEN_RE}') AS words FROM posts
  UNION ALL SELECT post_id, 'body', regexp_extract_all(lower(body), '{_TOKEN_RE}') FROM posts)
SELECT post_id, source, term, list(place ORDER BY place) AS positions
FROM (SELECT post_id, source, unnest(words) AS term, generate_subscripts(words, 1) AS place FROM texts)
GROUP BY ALL
"""


def _in(terms: list[str]) -> str:
    return "(" + ", ".join(f"'{t}'" for t in terms) + ")" if terms else "(NULL)"


def search_sql(optional: list[str], required: list[str], excluded: list[str],
               scoring: list[str]) -> str:
    """A search as SQL over ``posts``, for checking the Spark plan."""
    if required:
        match = (f"SELECT post_id FROM p WHERE term IN {_in(required)} GROUP BY post_id "
                 f"HAVING count(*) = {len(required)}")
    else:
        match = f"SELECT DISTINCT post_id FROM p WHERE term IN {_in(optional)}"
    if excluded:
        match = f"SELECT * FROM ({match}) WHERE post_id NOT IN (SELECT post_id FROM p WHERE term IN {_in(excluded)})"
    return f"""
WITH p AS ({POST_POSTINGS_SQL}),
w AS (SELECT term, pow(log10((SELECT count(*) FROM posts)::DOUBLE / count(*)), 2) AS weight
      FROM p WHERE term IN {_in(scoring)} GROUP BY term),
s AS (SELECT post_id, sum(tf * weight) AS score FROM p JOIN w USING (term) GROUP BY post_id),
m AS ({match})
SELECT m.post_id, coalesce(s.score, 0) AS score FROM m LEFT JOIN s USING (post_id)
"""


POST_SEARCH_ANY_SQL = search_sql(ANY_WORDS, [], [], ANY_WORDS)
POST_RELEVANCE_SQL = f"""
WITH r AS ({POST_SEARCH_ANY_SQL})
SELECT post_id, score, CASE WHEN max(score) OVER () > 0 THEN score / max(score) OVER () ELSE 0 END
       AS relevance
FROM r ORDER BY score DESC, post_id ASC
"""
POST_SEARCH_EXCLUDE_SQL = search_sql([OPTIONAL_WORD], [], [EXCLUDED_WORD], [OPTIONAL_WORD, EXCLUDED_WORD])
POST_SEARCH_REQUIRE_SQL = search_sql([OPTIONAL_WORD], [REQUIRED_WORD], [EXCLUDED_WORD],
                                     [OPTIONAL_WORD, EXCLUDED_WORD])
POSTS_LIKE_PHRASE_SQL = f"""
SELECT post_id, title FROM posts
WHERE contains(lower(title), '{LIKE_TEXT}') OR contains(lower(body), '{LIKE_TEXT}')
"""


def _phrase_sql(col: str) -> str:
    return f"(' ' || array_to_string(regexp_extract_all(lower({col}), '{_TOKEN_RE}'), ' ') || ' ')"


POST_SEARCH_PHRASE_SQL = f"""
WITH p AS ({POST_POSTINGS_SQL}),
w AS (SELECT term, pow(log10((SELECT count(*) FROM posts)::DOUBLE / count(*)), 2) AS weight
      FROM p WHERE term IN {_in(query_terms([PHRASE]))} GROUP BY term),
s AS (SELECT post_id, sum(tf * weight) AS score FROM p JOIN w USING (term) GROUP BY post_id),
m AS (SELECT post_id FROM posts
      WHERE contains({_phrase_sql('title')}, ' {PHRASE} ') OR contains({_phrase_sql('body')}, ' {PHRASE} '))
SELECT m.post_id, coalesce(s.score, 0) AS score FROM m LEFT JOIN s USING (post_id)
"""
