"""Engagement scoring: post rates, author means and influencer reports.

An author's engagement rate is 100 x the mean of their posts' rates (a mean of ratios,
not a ratio of sums). The reported follower count is that of the author's latest post by
(ingest_ts, id_tweet). All of it is one hash aggregation with partial (map-side)
aggregation, so an author who writes a third of the posts costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.config import Topics
from topicpulse.functions.counters import engagement_rate

RETWEETS = "retweet_count"
REPLIES = "replies_count"
# Means of rates are reported to 9 decimals: beyond that they depend on summation order.
RATE_DECIMALS = 9


def _mean_rate_percent(col: str = "rate"):
    return F.round(F.avg(col) * 100, RATE_DECIMALS)


def post_engagement_rate(posts: DataFrame, shares: str = RETWEETS) -> DataFrame:
    """Every post with its rate (null without followers)."""
    return posts.select("category", "id_tweet", "screen_name", engagement_rate(shares=shares).alias("rate"))


def _latest_followers():
    return F.max_by(F.col("followers_count_author"),
                    F.struct("ingest_ts", "id_tweet", "followers_count_author"))


def author_engagement(posts: DataFrame, shares: str = RETWEETS) -> DataFrame:
    """Mean engagement per (category, screen_name) over posts that have a rate."""
    rated = posts.select("category", "screen_name", "ingest_ts", "id_tweet", "followers_count_author",
                         engagement_rate(shares=shares).alias("rate")).where(F.col("rate").isNotNull())
    return rated.groupBy("category", "screen_name").agg(
        _latest_followers().alias("followers"),
        _mean_rate_percent().alias("engagement_rate"),
        F.count(F.lit(1)).alias("posts"),
    )


def select_influencers(posts: DataFrame, topics: Topics, shares: str = RETWEETS) -> DataFrame:
    """Authors above their topic's follower floor whose mean rate beats the topic threshold.

    The floor applies to posts before grouping (strict; a null count fails) and the
    threshold to the author's mean (strict). Thresholds are literal per-topic expressions.
    """
    floor = topics.per_topic("min_followers")
    kept = posts.where(F.col("category").isin(topics.names) & (F.col("followers_count_author") > floor))
    scored = author_engagement(kept, shares)
    return scored.where(F.col("engagement_rate") > topics.per_topic("min_rate")) \
        .select("category", "screen_name", "followers", "engagement_rate", "posts")


def engagement_by_day(posts: DataFrame) -> DataFrame:
    """Mean engagement of posts per local day and topic."""
    rated = posts.select(F.col("created_at_Date").alias("day"), "category", engagement_rate().alias("rate")) \
        .where(F.col("rate").isNotNull())
    return rated.groupBy("day", "category").agg(F.count(F.lit(1)).alias("posts"),
                                                _mean_rate_percent().alias("mean_rate"))


def engagement_by_hour(posts: DataFrame) -> DataFrame:
    """Mean engagement rate of posts per topic and local hour of the day, all days together."""
    rated = posts.select("category", F.substring("created_at_Time", 1, 2).alias("hour"), engagement_rate().alias("rate")) \
        .where(F.col("rate").isNotNull())
    return rated.groupBy("category", "hour").agg(F.count(F.lit(1)).alias("posts"), _mean_rate_percent().alias("mean_rate"))


def engagement_rate_percentiles(posts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of post rates (x100) per topic.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so the rank error
    is at most n / accuracy whatever the data size.
    """
    rated = posts.select("category", (engagement_rate() * 100).alias("rate")).where(F.col("rate").isNotNull())
    return rated.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("rate", [0.5, 0.9], accuracy).alias("q"),
    ).select("category", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
