"""Author boards: posts of the most followed authors, and distinct-author boards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.config import Topics
from topicpulse.operators.ranking import top_k


def top_author_posts(posts: DataFrame, by: list[str], topics: Topics) -> DataFrame:
    """Posts ranked by their author's followers, then screen name, then post id.

    Each post is an entry, so an author with three posts can hold three places.
    """
    entries = posts.where(F.col("followers_count_author").isNotNull()) \
        .select(*by, "screen_name", "id_tweet", F.col("followers_count_author").alias("followers"))
    return top_k(entries, by, [F.desc("followers"), F.asc("screen_name"), F.asc("id_tweet")],
                 topics.max_of("top_authors"), topics.per_topic("top_authors"))


def top_distinct_authors(posts: DataFrame, topics: Topics) -> DataFrame:
    """Authors listed once each, by their largest follower count."""
    authors = posts.where(F.col("followers_count_author").isNotNull()) \
        .groupBy("category", "screen_name").agg(F.max("followers_count_author").alias("followers"))
    return top_k(authors, ["category"], [F.desc("followers"), F.asc("screen_name")],
                 topics.max_of("top_authors"), topics.per_topic("top_authors"))
