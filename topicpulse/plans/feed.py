"""Raw-feed jobs: language and keyword filter, retweets, routing, text choice, keyword tuning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.config import Topics
from topicpulse.functions import text as tx
from topicpulse.operators import mentions
from topicpulse.operators import routing as rt
from topicpulse.sources.tables import Tables


def _raw_and_topics(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return t.raw_posts, Topics.from_table(t.topic_config)


def feed_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Italian raw posts that mention any topic keyword (retweets kept)."""
    raw, topics = _raw_and_topics(spark, tables_dir)
    return rt.filter_feed(raw, topics).select("id", "ingest_ts")


SEARCH_SQL = ("CASE WHEN retweeted_status IS NOT NULL THEN lower(text) || ' ' || coalesce(lower(retweeted_status.text), '')"
              " ELSE lower(text) END")
MATCH_SQL = f"len(list_filter(c.keywords, lambda k: contains({SEARCH_SQL}, lower(k)))) > 0"
PASSES_SQL = "lang = 'it' AND text IS NOT NULL AND NOT starts_with(text, 'RT')"

FEED_FILTER_SQL = f"""
SELECT id, ingest_ts FROM raw_posts r
WHERE lang = 'it' AND text IS NOT NULL AND EXISTS (SELECT 1 FROM topic_config c WHERE {MATCH_SQL})
"""


def drop_retweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw posts whose text does not start with 'RT' (case-sensitive, untrimmed)."""
    return rt.drop_retweets(Tables(spark, tables_dir).raw_posts).select("id", "text")


DROP_RETWEETS_SQL = "SELECT id, text FROM raw_posts WHERE text IS NOT NULL AND NOT starts_with(text, 'RT')"


def route_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (raw post, matching topic); no language or retweet filter."""
    raw, topics = _raw_and_topics(spark, tables_dir)
    return rt.route_topics(raw, topics).select("id", "category")


ROUTE_TOPICS_SQL = f"SELECT r.id, c.category FROM raw_posts r, topic_config c WHERE r.text IS NOT NULL AND {MATCH_SQL}"


def select_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw post's analysed text: full text of long posts, else the ASCII-folded short text."""
    return tx.select_text(Tables(spark, tables_dir).raw_posts)


def unrouted_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Italian original posts that match no topic, for keyword tuning."""
    raw, topics = _raw_and_topics(spark, tables_dir)
    return rt.unrouted_posts(raw, topics)


UNROUTED_POSTS_SQL = f"""
SELECT id, "user".screen_name AS screen_name, text FROM raw_posts r
WHERE {PASSES_SQL} AND NOT EXISTS (SELECT 1 FROM topic_config c WHERE {MATCH_SQL})
"""


def topic_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed posts per combination of topics."""
    raw, topics = _raw_and_topics(spark, tables_dir)
    return rt.topic_overlap(raw, topics)


TOPIC_OVERLAP_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, * FROM raw_posts WHERE {PASSES_SQL}),
m AS (SELECT r.rid, string_agg(c.category, '+' ORDER BY c.position) AS topics
      FROM r, topic_config c WHERE {MATCH_SQL} GROUP BY r.rid)
SELECT topics, count(*) AS posts FROM m GROUP BY topics
"""


def keyword_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed posts caught by each topic keyword."""
    raw, topics = _raw_and_topics(spark, tables_dir)
    return rt.keyword_hits(raw, topics)


KEYWORD_HITS_SQL = f"""
WITH k AS (SELECT DISTINCT category, lower(unnest(keywords)) AS keyword FROM topic_config)
SELECT k.category, k.keyword, count(r.id) AS posts
FROM k LEFT JOIN (SELECT * FROM raw_posts WHERE {PASSES_SQL}) r ON contains({SEARCH_SQL}, k.keyword)
GROUP BY ALL
"""


def feed_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redelivered raw posts collapsed to one row per post id with its first arrival."""
    return Tables(spark, tables_dir).raw_posts.groupBy("id").agg(
        F.min("ingest_ts").alias("first_ingest_ts"), F.count(F.lit(1)).alias("copies"))


FEED_DEDUP_SQL = "SELECT id, min(ingest_ts) AS first_ingest_ts, count(*) AS copies FROM raw_posts GROUP BY id"


def amplified_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Influence beyond follower counts: how often each account is retweeted per topic, and by how many authors."""
    raw, topics = _raw_and_topics(spark, tables_dir)
    return rt.amplified_accounts(raw, topics)


AMPLIFIED_ACCOUNTS_SQL = f"""
SELECT c.category, lower(regexp_extract(text, '{rt.RETWEETED}', 1)) AS account,
       count(DISTINCT r.id) AS retweets, count(DISTINCT r."user".id) AS retweeters
FROM raw_posts r, topic_config c
WHERE lang = 'it' AND regexp_matches(text, '{rt.RETWEETED}') AND {MATCH_SQL}
GROUP BY ALL
"""


def mention_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Influence beyond follower counts: accounts scored by who mentions them, weighted by the standing of those who do."""
    raw, topics = _raw_and_topics(spark, tables_dir)
    return mentions.mention_influence(mentions.mention_links(raw, topics))
