"""Interaction statistics: current readings, archive refresh and compaction.

Scraped statistics hold zero or more observations per post. The newest observation of
each post is chosen with ``max_by`` over an ordering struct, which aggregates partially on
the map side: no window sort, and a post with many observations never lands whole in
one task. The refresh is then an equi-join on (id_tweet, lower(screen_name)).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.functions.counters import parse_counter
from topicpulse.schemas import POST_COLUMNS

_PARSED = ("likes", "retweets", "replies")


def parsed_observations(stats: DataFrame) -> DataFrame:
    return stats.select(
        "id_tweet", "screen_name", "observed_ts",
        parse_counter(F.col("replies_count")).alias("replies"),
        parse_counter(F.col("retweets_count")).alias("retweets"),
        parse_counter(F.col("likes_count")).alias("likes"),
    )


def _newest():
    """Ordering of observations: newest first, then the larger likes, retweets, replies (nulls lowest)."""
    return F.struct("observed_ts", "likes", "retweets", "replies")


def latest_interactions(stats: DataFrame) -> DataFrame:
    """One current reading per post id, with the number of observations.

    Fully tied observations under differently written screen names resolve to the
    greatest screen name, so the result does not depend on the order of the input.
    """
    obs = parsed_observations(stats)
    order = F.struct("observed_ts", "likes", "retweets", "replies", "screen_name")
    best = F.max_by(F.struct("screen_name", "observed_ts", "replies", "retweets", "likes"), order)
    return obs.groupBy("id_tweet").agg(best.alias("b"), F.count(F.lit(1)).alias("observations")) \
        .select("id_tweet", "b.screen_name", "b.observed_ts", "b.replies", "b.retweets", "b.likes", "observations")


def newest_observation_per_post(stats: DataFrame) -> DataFrame:
    """The newest observation per (id_tweet, lower-cased screen_name)."""
    obs = parsed_observations(stats).withColumn("author_key", F.lower("screen_name"))
    return obs.groupBy("id_tweet", "author_key") \
        .agg(F.max_by(F.struct(*_PARSED), _newest()).alias("o")) \
        .select("id_tweet", "author_key", F.col("o.replies").alias("obs_replies"),
                F.col("o.retweets").alias("obs_retweets"), F.col("o.likes").alias("obs_likes"))


def refresh_interactions(archive: DataFrame, stats: DataFrame) -> DataFrame:
    """Overwrite archived counters with each post's newest scraped observation.

    Rows without an observation are unchanged, observations without a row add nothing,
    and a post archived under two topics gets the same values in both. Running it again
    with the same statistics changes nothing.
    """
    newest = newest_observation_per_post(stats)
    joined = archive.withColumn("author_key", F.lower("screen_name")) \
        .join(newest, ["id_tweet", "author_key"], "left")
    replaced = {
        "replies_count": F.coalesce("obs_replies", "replies_count"),
        "retweet_count": F.coalesce("obs_retweets", "retweet_count"),
        "likes_count": F.coalesce("obs_likes", "likes_count"),
    }
    return joined.select(*[replaced[c].alias(c) if c in replaced else F.col(c) for c in POST_COLUMNS])


def compact_archive(archive: DataFrame) -> DataFrame:
    """One row per (category, id_tweet): the copy with the highest counters, nulls lowest."""
    order = F.struct("likes_count", "retweet_count", "replies_count", "favourites_count")
    return archive.groupBy("category", "id_tweet") \
        .agg(F.max_by(F.struct(*POST_COLUMNS), order).alias("r")).select("r.*")


def unread_timelines(refreshed: DataFrame) -> DataFrame:
    """Per author with posts whose interactions were never read: their number, and the day of the first.

    ``refreshed`` is the archive after ``refresh_interactions``, which alone fills in replies. A post archived
    several times, or under several topics, is unread if none of its rows has them.
    """
    unread = refreshed.groupBy("screen_name", "id_tweet") \
        .agg(F.min("created_at_Date").alias("since"), F.count("replies_count").alias("readings")).where("readings = 0")
    return unread.groupBy("screen_name").agg(F.min("since").alias("since"), F.count(F.lit(1)).alias("posts"))


def interaction_growth(archive: DataFrame, stats: DataFrame) -> DataFrame:
    """Likes that posts gain per day, by topic and full days since the post was archived first.

    Each reading of a post's likes is compared with the next one. Of several at one instant the highest counts, and
    those from before the post was archived don't. Steps are formed once for each post, also if it lies under several topics.
    """
    day = 86_400_000_000
    readings = parsed_observations(stats).where("likes is not null").groupBy("id_tweet", "observed_ts").agg(F.max("likes").alias("likes"))
    following = Window.partitionBy("id_tweet").orderBy("observed_ts")
    at = F.unix_micros("observed_ts")
    steps = readings.select("id_tweet", at.alias("at"), (F.lead("likes").over(following) - F.col("likes")).alias("gained"),
                            (F.lead(at).over(following) - at).alias("span")).where("span is not null")
    posts = archive.groupBy("category", "id_tweet").agg(F.unix_micros(F.min("ingest_ts")).alias("posted"))
    age = F.floor((F.col("at") - F.col("posted")) / F.lit(day)).cast("int")
    return posts.join(steps, "id_tweet").where("at >= posted").groupBy("category", age.alias("age_days")) \
        .agg(F.count(F.lit(1)).alias("steps"), F.sum("gained").alias("gained"),
             (F.sum("gained") / (F.sum("span") / F.lit(day))).alias("likes_per_day"))


def missing_records(records: DataFrame, archive: DataFrame) -> DataFrame:
    """The post records whose (category, id_tweet) the archive lacks, each once: the first to arrive, then the smallest text."""
    order = F.struct("ingest_ts", F.col("text").isNull(), "text")
    return records.join(archive.select("category", "id_tweet"), ["category", "id_tweet"], "left_anti").groupBy("category", "id_tweet") \
        .agg(F.min_by(F.struct(*POST_COLUMNS), order).alias("r")).select("r.*")
