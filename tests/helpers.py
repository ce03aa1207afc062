"""Builders of small post tables for tests."""

from __future__ import annotations

from datetime import datetime, timezone

from topicpulse.schemas import POST

TOPIC_ROWS = [("Sport", 0, ["sport", "calcio", "basket", "tennis"], 750, 10.0, 25, 10, 10),
              ("Fashion", 1, ["fashion", "moda", "sfilata"], 750, 10.0, 25, 10, 10),
              ("Musica", 2, ["musica", "rock", "rap", "hip pop", "concerto"], 500, 5.0, 25, 10, 10),
              ("Fitness", 3, ["fitness", "palestra", "workout", "pesi"], 750, 3.0, 25, 10, 25)]
CONFIG_DDL = ("category string, position int, keywords array<string>, min_followers bigint, min_rate double, "
              "top_words int, top_authors int, top_hashtags int")


def utc(y, mo, d, h, mi, s=0, us=0):
    return datetime(y, mo, d, h, mi, s, us, tzinfo=timezone.utc)


def post(category="Sport", id_tweet=1, screen_name="anna", ts=None, followers=1000, likes=0, listed=0,
         retweets=0, replies=None, text="", hashtags=None, day="2019-09-16", clock="12:00:00"):
    ts = ts or utc(2019, 9, 16, 10, 0)
    ents = {"hashtags": [{"text": h} for h in hashtags]} if hashtags is not None else None
    return (ts, day, clock, category, id_tweet, 9, screen_name, text, followers, 1, listed, 1, "x", 0,
            retweets, likes, replies, ents)


def posts_df(spark, rows):
    return spark.createDataFrame(rows, POST)


def config_df(spark):
    return spark.createDataFrame(TOPIC_ROWS, CONFIG_DDL)
