"""Leaderboard jobs over the archive: boards as of an instant, their documents, sliding counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.config import Topics
from topicpulse.functions.text import extract_hashtags
from topicpulse.operators import boards as bd
from topicpulse.operators import words as w
from topicpulse.operators.ranking import top_k
from topicpulse.operators.windows import WINDOW_SECONDS, as_of_range, pane_start, sliding_sums
from topicpulse.plans.sqlparts_text import HASHTAGS_CTE, TOKENS_CTE
from topicpulse.sources.tables import Tables

# The instant the archive boards are computed for.
BOARDS_AS_OF = "2019-09-20T20:00:00Z"


def archive_boards(spark: SparkSession, tables_dir: str, as_of: str = BOARDS_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    topics = Topics.from_table(t.topic_config)
    recent = t.post_archive.where(as_of_range(F.col("ingest_ts"), as_of))
    return bd.boards(recent, t.stop_words, topics, ["category"])


def boards_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word, hashtag and author boards of each topic for the 15 minutes before an instant."""
    return archive_boards(spark, tables_dir).select("category", "board", "rank", "item", "value")


BOARDS_AS_OF_SQL = f"""
WITH {TOKENS_CTE}, {HASHTAGS_CTE},
win AS (SELECT TIMESTAMPTZ '2019-09-20 20:00:00+00' AS hi, TIMESTAMPTZ '2019-09-20 19:45:00+00' AS lo),
wc AS (SELECT category, word AS item, count(*) AS value FROM words, win WHERE ingest_ts >= lo AND ingest_ts < hi GROUP BY ALL),
hc AS (SELECT category, hashtag AS item, count(*) AS value FROM hashtags, win WHERE ingest_ts >= lo AND ingest_ts < hi GROUP BY ALL),
ac AS (SELECT category, screen_name AS item, followers_count_author AS value, id_tweet FROM post_archive, win
       WHERE ingest_ts >= lo AND ingest_ts < hi AND followers_count_author IS NOT NULL),
r AS (
  SELECT category, 'words' AS board, row_number() OVER (PARTITION BY category ORDER BY value DESC, item) AS rank, item, value FROM wc
  UNION ALL
  SELECT category, 'hashtags', row_number() OVER (PARTITION BY category ORDER BY value DESC, item), item, value FROM hc
  UNION ALL
  SELECT category, 'authors', row_number() OVER (PARTITION BY category ORDER BY value DESC, item, id_tweet), item, value FROM ac)
SELECT r.category, r.board, r.rank::INT AS rank, r.item, r.value FROM r JOIN topic_config c USING (category)
WHERE r.rank <= CASE r.board WHEN 'words' THEN c.top_words WHEN 'hashtags' THEN c.top_hashtags ELSE c.top_authors END
"""


def board_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each topic's three boards as rank-ordered JSON documents for publication."""
    topics = Topics.from_table(Tables(spark, tables_dir).topic_config)
    return bd.board_documents(archive_boards(spark, tables_dir), topics)


def sliding_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per topic in every 15-minute window sliding by 10 seconds."""
    t = Tables(spark, tables_dir)
    words = w.words(t.post_archive, t.stop_words, ["category", "id_tweet", "ingest_ts"])
    panes = words.groupBy(pane_start(F.col("ingest_ts")).alias("pane"), "category", "word") \
        .agg(F.count(F.lit(1)).alias("count"))
    return sliding_sums(panes, ["category", "word"], "count").select("window_start", "category", "word", "count")


SLIDING_WORD_COUNTS_SQL = f"""
WITH {TOKENS_CTE},
panes AS (SELECT to_timestamp(floor(epoch(ingest_ts) / 10) * 10) AS pane, category, word, count(*) AS c
          FROM words GROUP BY ALL)
SELECT pane - to_seconds(j * 10) AS window_start, category, word, sum(c)::BIGINT AS count
FROM panes, range(0, 90) t(j) GROUP BY ALL
"""


def sliding_hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtag counts per topic in every 15-minute window sliding by 10 seconds."""
    tags = extract_hashtags(Tables(spark, tables_dir).post_archive, ["category", "ingest_ts"])
    panes = tags.groupBy(pane_start(F.col("ingest_ts")).alias("pane"), "category", "hashtag") \
        .agg(F.count(F.lit(1)).alias("count"))
    return sliding_sums(panes, ["category", "hashtag"], "count").select("window_start", "category", "hashtag", "count")


SLIDING_HASHTAG_COUNTS_SQL = f"""
WITH {HASHTAGS_CTE},
panes AS (SELECT to_timestamp(floor(epoch(ingest_ts) / 10) * 10) AS pane, category, hashtag, count(*) AS c
          FROM hashtags GROUP BY ALL)
SELECT pane - to_seconds(j * 10) AS window_start, category, hashtag, sum(c)::BIGINT AS count
FROM panes, range(0, 90) t(j) GROUP BY ALL
"""


def trending_hashtags(spark: SparkSession, tables_dir: str, as_of: str = BOARDS_AS_OF) -> DataFrame:
    """Per topic, the hashtags whose uses grew most in the 15 minutes before an instant.

    Compares the window [as_of - 15 min, as_of) with the 15 minutes before it; hashtags used
    in the newest window rank by growth, then by their newest count, then by name, for the
    topic's ``top_hashtags`` places. One scan of 30 minutes of the archive (the time filter
    reaches the Parquet scan) and one conditional aggregation.
    """
    t = Tables(spark, tables_dir)
    topics = Topics.from_table(t.topic_config)
    end = F.lit(as_of).cast("timestamp")
    span = F.make_dt_interval(mins=F.lit(15))
    recent = t.post_archive.where((F.col("ingest_ts") >= end - span - span) & (F.col("ingest_ts") < end))
    tags = extract_hashtags(recent, ["category", "ingest_ts"])
    newest = F.col("ingest_ts") >= end - span
    counts = tags.groupBy("category", "hashtag").agg(
        F.count(F.when(newest, F.lit(1))).alias("current"), F.count(F.when(~newest, F.lit(1))).alias("previous")) \
        .where(F.col("current") > 0).withColumn("growth", F.col("current") - F.col("previous"))
    return top_k(counts, ["category"], [F.desc("growth"), F.desc("current"), F.asc("hashtag")],
                 topics.max_of("top_hashtags"), topics.per_topic("top_hashtags")) \
        .select("category", "rank", "hashtag", "current", "previous", "growth")


TRENDING_HASHTAGS_SQL = f"""
WITH {HASHTAGS_CTE},
c AS (SELECT category, hashtag,
             count(*) FILTER (WHERE ingest_ts >= TIMESTAMPTZ '2019-09-20 19:45:00+00'
                              AND ingest_ts < TIMESTAMPTZ '2019-09-20 20:00:00+00') AS current,
             count(*) FILTER (WHERE ingest_ts >= TIMESTAMPTZ '2019-09-20 19:30:00+00'
                              AND ingest_ts < TIMESTAMPTZ '2019-09-20 19:45:00+00') AS previous
      FROM hashtags GROUP BY ALL),
r AS (SELECT *, current - previous AS growth,
             row_number() OVER (PARTITION BY category ORDER BY current - previous DESC, current DESC, hashtag) AS rank
      FROM c WHERE current > 0)
SELECT r.category, r.rank::INT AS rank, r.hashtag, r.current, r.previous, r.growth
FROM r JOIN topic_config t USING (category) WHERE r.rank <= t.top_hashtags
"""


def board_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each topic's top words enter, leave or stay on the board from one quarter of an hour to the next."""
    t = Tables(spark, tables_dir)
    posts = t.post_archive.where(F.col("ingest_ts").isNotNull()).withColumn("window_start", F.window("ingest_ts", "15 minutes").start)
    by = ["category", "window_start"]
    counts = w.word_counts(w.words(posts, t.stop_words, by), by)
    return bd.board_churn(counts, Topics.from_table(t.topic_config), WINDOW_SECONDS)


BOARD_CHURN_SQL = f"""
WITH {TOKENS_CTE},
c AS (SELECT category, time_bucket(INTERVAL 15 MINUTE, ingest_ts) AS ws, word, count(*) AS n FROM words WHERE ingest_ts IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY category, ws ORDER BY n DESC, word) AS rank FROM c),
b AS (SELECT r.category, r.ws, r.word FROM r JOIN topic_config t USING (category) WHERE r.rank <= t.top_words),
j AS (SELECT coalesce(x.category, y.category) AS category, coalesce(x.ws, y.ws) AS window_start, x.word AS new, y.word AS old
      FROM b x FULL JOIN (SELECT category, ws + INTERVAL 15 MINUTE AS ws, word FROM b) y
        ON x.category = y.category AND x.ws = y.ws AND x.word = y.word)
SELECT category, window_start, count(*) FILTER (WHERE old IS NULL) AS entered, count(*) FILTER (WHERE new IS NULL) AS dropped,
       count(*) FILTER (WHERE old IS NOT NULL AND new IS NOT NULL) AS stayed
FROM j GROUP BY ALL
"""
