"""Engagement jobs: refreshed influencer reports, author and daily engagement, percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.config import Topics
from topicpulse.operators import engagement as eng
from topicpulse.operators.interactions import refresh_interactions
from topicpulse.plans.sqlparts import NEWEST_OBSERVATION_CTE, influencers_sql, rate_sql
from topicpulse.sources.tables import Tables


def refreshed_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return refresh_interactions(t.post_archive, t.interaction_stats)


def influencer_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic, authors above the follower floor whose mean engagement beats the threshold.

    Interaction counters are refreshed from the scraped statistics first; floors and
    thresholds come from the topic configuration.
    """
    topics = Topics.from_table(Tables(spark, tables_dir).topic_config)
    return eng.select_influencers(refreshed_archive(spark, tables_dir), topics)


INFLUENCER_REPORT_SQL = f"WITH {NEWEST_OBSERVATION_CTE} {influencers_sql('refreshed')}"


def influencer_report_with_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The influencer report with replies in place of retweets in the rate numerator."""
    topics = Topics.from_table(Tables(spark, tables_dir).topic_config)
    return eng.select_influencers(refreshed_archive(spark, tables_dir), topics, shares=eng.REPLIES)


INFLUENCER_REPORT_WITH_REPLIES_SQL = f"WITH {NEWEST_OBSERVATION_CTE} {influencers_sql('refreshed', 'replies_count')}"


def archive_influencers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Influencers from the archive as stored, without refreshing interactions."""
    t = Tables(spark, tables_dir)
    return eng.select_influencers(t.post_archive, Topics.from_table(t.topic_config))


ARCHIVE_INFLUENCERS_SQL = influencers_sql("post_archive")


def post_engagement_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The engagement rate of every archived post."""
    return eng.post_engagement_rate(Tables(spark, tables_dir).post_archive)


POST_ENGAGEMENT_RATE_SQL = f"SELECT category, id_tweet, screen_name, {rate_sql()} AS rate FROM post_archive"


def author_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean engagement per topic and author, with no floor or threshold."""
    return eng.author_engagement(Tables(spark, tables_dir).post_archive)


AUTHOR_ENGAGEMENT_SQL = f"""
SELECT category, screen_name,
       first(followers_count_author ORDER BY ingest_ts DESC, id_tweet DESC, followers_count_author DESC) AS followers,
       round(100 * avg(rate), 9) AS engagement_rate, count(*) AS posts
FROM (SELECT *, {rate_sql()} AS rate FROM post_archive) WHERE rate IS NOT NULL
GROUP BY category, screen_name
"""


def engagement_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean engagement of archived posts per local day and topic."""
    return eng.engagement_by_day(Tables(spark, tables_dir).post_archive)


ENGAGEMENT_BY_DAY_SQL = f"""
SELECT created_at_Date AS day, category, count(*) AS posts, round(100 * avg(rate), 9) AS mean_rate
FROM (SELECT *, {rate_sql()} AS rate FROM post_archive) WHERE rate IS NOT NULL
GROUP BY created_at_Date, category
"""


def hourly_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When audiences respond most: mean engagement per topic and local hour, after refreshing interactions."""
    return eng.engagement_by_hour(refreshed_archive(spark, tables_dir))


HOURLY_ENGAGEMENT_SQL = f"""
WITH {NEWEST_OBSERVATION_CTE}
SELECT category, substr(created_at_Time, 1, 2) AS hour, count(*) AS posts, round(100 * avg(rate), 9) AS mean_rate
FROM (SELECT *, {rate_sql()} AS rate FROM refreshed) WHERE rate IS NOT NULL
GROUP BY ALL
"""


def engagement_rate_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of post engagement rates per topic."""
    return eng.engagement_rate_percentiles(Tables(spark, tables_dir).post_archive)


def engagement_report_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each topic's influencer report as one JSON list, ordered by screen name."""
    topics = Topics.from_table(Tables(spark, tables_dir).topic_config)
    report = eng.select_influencers(refreshed_archive(spark, tables_dir), topics)
    entries = report.groupBy("category").agg(F.collect_list(F.struct(
        F.col("screen_name").alias("utente"), F.col("followers"),
        F.round("engagement_rate", 6).alias("engagement_rate"))).alias("entries"))
    docs = topics.as_frame(spark).select("category").join(entries, "category", "left")
    ordered = F.array_sort("entries", lambda a, b: F.when(a["utente"] < b["utente"], -1)
                           .when(a["utente"] > b["utente"], 1).otherwise(0))
    return docs.select("category", F.coalesce(F.to_json(ordered), F.lit("[]")).alias("document"))
