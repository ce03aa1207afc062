"""Word, hashtag and author jobs over the whole post archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.config import Topics
from topicpulse.functions.text import clean_text as clean_expr
from topicpulse.functions.text import extract_hashtags as hashtags_of
from topicpulse.operators import authors as au
from topicpulse.operators import words as w
from topicpulse.operators.ranking import top_k
from topicpulse.plans.sqlparts_text import CLEAN_SQL, HASHTAGS_CTE, TOKENS_CTE
from topicpulse.session import ensure_checkpoint_dir
from topicpulse.sources.tables import Tables


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archived post's text normalised for word counting."""
    return Tables(spark, tables_dir).post_archive.select("category", "id_tweet", clean_expr(F.col("text")).alias("clean"))


CLEAN_TEXT_SQL = f"SELECT category, id_tweet, {CLEAN_SQL} AS clean FROM post_archive"


def tokenize_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word occurrence of every archived post, with its 1-based position."""
    return w.post_tokens(Tables(spark, tables_dir).post_archive)


TOKENIZE_POSTS_SQL = f"WITH {TOKENS_CTE} SELECT category, id_tweet, position, word FROM tokens"


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived word occurrences without stop words; positions keep their token numbering."""
    t = Tables(spark, tables_dir)
    return w.words(t.post_archive, t.stop_words)


REMOVE_STOPWORDS_SQL = f"WITH {TOKENS_CTE} SELECT category, id_tweet, position, word FROM words"


def extract_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each archived post's hashtags from its entities, lower-cased with a leading '#'."""
    return hashtags_of(Tables(spark, tables_dir).post_archive, ["category", "id_tweet"])


EXTRACT_HASHTAGS_SQL = f"WITH {HASHTAGS_CTE} SELECT category, id_tweet, position, hashtag FROM hashtags"


def word_counts_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word occurrences per topic over the whole archive."""
    t = Tables(spark, tables_dir)
    return w.word_counts(w.words(t.post_archive, t.stop_words), ["category"])


WORD_COUNTS_BY_TOPIC_SQL = f"WITH {TOKENS_CTE} SELECT category, word, count(*) AS count FROM words GROUP BY ALL"


def top_words_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each topic's most used words over the archive (top ``top_words`` of the topic)."""
    t = Tables(spark, tables_dir)
    topics = Topics.from_table(t.topic_config)
    counts = w.word_counts(w.words(t.post_archive, t.stop_words), ["category"])
    return w.rank_words(counts, ["category"], topics.max_of("top_words"), topics.per_topic("top_words")) \
        .select("category", "rank", "word", "count")


TOP_WORDS_BY_TOPIC_SQL = f"""
WITH {TOKENS_CTE},
counts AS (SELECT category, word, count(*) AS count FROM words GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY count DESC, word) AS rank FROM counts)
SELECT r.category, r.rank::INT AS rank, r.word, r.count FROM ranked r JOIN topic_config c USING (category)
WHERE r.rank <= c.top_words
"""


def daily_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each topic's most used words per local day."""
    t = Tables(spark, tables_dir)
    topics = Topics.from_table(t.topic_config)
    counts = w.word_counts(w.words(t.post_archive, t.stop_words, ["category", "id_tweet", "created_at_Date"])
                           .withColumnRenamed("created_at_Date", "day"), ["day", "category"])
    return w.rank_words(counts, ["day", "category"], topics.max_of("top_words"), topics.per_topic("top_words")) \
        .select("day", "category", "rank", "word", "count")


DAILY_TOP_WORDS_SQL = f"""
WITH {TOKENS_CTE},
counts AS (SELECT created_at_Date AS day, category, word, count(*) AS count FROM words GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day, category ORDER BY count DESC, word) AS rank FROM counts)
SELECT r.day, r.category, r.rank::INT AS rank, r.word, r.count FROM ranked r JOIN topic_config c USING (category)
WHERE r.rank <= c.top_words
"""


def hashtag_counts_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtag uses per topic over the whole archive."""
    tags = hashtags_of(Tables(spark, tables_dir).post_archive, ["category"])
    return tags.groupBy("category", "hashtag").agg(F.count(F.lit(1)).alias("count"))


HASHTAG_COUNTS_BY_TOPIC_SQL = f"WITH {HASHTAGS_CTE} SELECT category, hashtag, count(*) AS count FROM hashtags GROUP BY ALL"


def top_hashtags_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each topic's most used hashtags (top ``top_hashtags`` of the topic)."""
    t = Tables(spark, tables_dir)
    topics = Topics.from_table(t.topic_config)
    counts = hashtags_of(t.post_archive, ["category"]).groupBy("category", "hashtag").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, ["category"], [F.desc("count"), F.asc("hashtag")], topics.max_of("top_hashtags"),
                 topics.per_topic("top_hashtags")).select("category", "rank", "hashtag", "count")


TOP_HASHTAGS_BY_TOPIC_SQL = f"""
WITH {HASHTAGS_CTE},
counts AS (SELECT category, hashtag, count(*) AS count FROM hashtags GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY count DESC, hashtag) AS rank FROM counts)
SELECT r.category, r.rank::INT AS rank, r.hashtag, r.count FROM ranked r JOIN topic_config c USING (category)
WHERE r.rank <= c.top_hashtags
"""


def top_authors_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic, the archived posts of the most followed authors (an author may recur)."""
    t = Tables(spark, tables_dir)
    topics = Topics.from_table(t.topic_config)
    return au.top_author_posts(t.post_archive, ["category"], topics) \
        .select("category", "rank", "screen_name", "id_tweet", "followers")


TOP_AUTHORS_BY_TOPIC_SQL = """
WITH ranked AS (
  SELECT category, screen_name, id_tweet, followers_count_author AS followers,
         row_number() OVER (PARTITION BY category ORDER BY followers_count_author DESC, screen_name, id_tweet) AS rank
  FROM post_archive WHERE followers_count_author IS NOT NULL)
SELECT r.category, r.rank::INT AS rank, r.screen_name, r.id_tweet, r.followers
FROM ranked r JOIN topic_config c USING (category) WHERE r.rank <= c.top_authors
"""


def distinct_author_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic, the most followed distinct authors, each once, by their largest follower count."""
    t = Tables(spark, tables_dir)
    topics = Topics.from_table(t.topic_config)
    return au.top_distinct_authors(t.post_archive, topics).select("category", "rank", "screen_name", "followers")


DISTINCT_AUTHOR_BOARD_SQL = """
WITH a AS (SELECT category, screen_name, max(followers_count_author) AS followers FROM post_archive
           WHERE followers_count_author IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY followers DESC, screen_name) AS rank FROM a)
SELECT r.category, r.rank::INT AS rank, r.screen_name, r.followers
FROM ranked r JOIN topic_config c USING (category) WHERE r.rank <= c.top_authors
"""


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate vocabulary size per topic over the archive (HyperLogLog++, 1% error)."""
    t = Tables(spark, tables_dir)
    return w.approx_vocabulary(w.words(t.post_archive, t.stop_words), ["category"])


def frequent_words_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic, the words making up at least 1% of its word occurrences, with their counts."""
    t = Tables(spark, tables_dir)
    return w.frequent_words(w.words(t.post_archive, t.stop_words), ["category"], 0.01)


def top_word_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic, the pairs of distinct words that most often appear in the same post."""
    t = Tables(spark, tables_dir)
    topics = Topics.from_table(t.topic_config)
    ensure_checkpoint_dir(spark)
    arrays = w.distinct_word_arrays(t.post_archive.where(F.col("category").isin(topics.names)), t.stop_words,
                                    ["category"])
    return w.top_word_pairs(arrays, topics).select("category", "rank", "word_a", "word_b", "posts")


TOP_WORD_PAIRS_SQL = f"""
WITH {TOKENS_CTE},
rws AS (SELECT row_number() OVER () AS rid, category, toks FROM cleaned),
ws AS (SELECT rid, category, unnest(toks) AS word FROM rws),
dw AS (SELECT DISTINCT rid, category, word FROM ws
       WHERE word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)),
counts AS (SELECT a.category, a.word AS word_a, b.word AS word_b, count(*) AS posts
           FROM dw a JOIN dw b ON a.rid = b.rid AND a.word < b.word GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY posts DESC, word_a, word_b) AS rank FROM counts)
SELECT r.category, r.rank::INT AS rank, r.word_a, r.word_b, r.posts FROM ranked r JOIN topic_config c USING (category)
WHERE r.rank <= c.top_words
"""
