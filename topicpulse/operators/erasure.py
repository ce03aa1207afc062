"""Erasure of everything stored about authors who ask for it.

Authors are named by their ids. Scraped statistics and unreadable messages carry no id, so rows there are found
by the names that the ids have had in the feed and the archive. Posts by others that mention the authors stay.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicpulse.sources.messages import MALFORMED, decode_messages


def author_names(raw: DataFrame, archive: DataFrame, ids: Iterable[int]) -> list[str]:
    """All names of the authors, in lower case: a few for each id asked for, whatever the size of the tables."""
    ids = list(ids)
    both = raw.where(F.col("user.id").isin(ids)).select(F.lower("user.screen_name").alias("name")) \
        .union(archive.where(F.col("id_Author").isin(ids)).select(F.lower("screen_name")))
    return sorted(r["name"] for r in both.where("name <> ''").distinct().collect())


def without_authors(raw: DataFrame, messages: DataFrame, archive: DataFrame, stats: DataFrame, ids: Iterable[int]) -> dict[str, DataFrame]:
    """The four tables without the rows of the authors; all other rows are as they were. Running it again removes nothing."""
    ids = list(ids)
    names = author_names(raw, archive, ids)
    by_author, archived = F.col("user.id").isin(ids), F.col("id_Author").isin(ids)
    posts = raw.where(by_author).select(F.col("id").alias("id_tweet")).union(archive.where(archived).select("id_tweet")).distinct()
    return {
        "raw_posts": raw.where(_not(by_author)),
        "topic_messages": _other_messages(messages, ids, names),
        "post_archive": archive.where(_not(archived)),
        "interaction_stats": stats.where(_not(F.lower("screen_name").isin(names))).join(posts, "id_tweet", "left_anti").select(*stats.columns),
    }


def _not(condition: Column) -> Column:
    """Whether ``condition`` is false or unknown."""
    return ~F.coalesce(condition, F.lit(False))


def _other_messages(messages: DataFrame, ids: list[int], names: list[str]) -> DataFrame:
    """Messages without any of the ids as a whole number and, where they can't be parsed, without any of the names."""
    decoded = decode_messages(messages)
    numbers = "|".join(str(i) for i in ids)
    has_id = F.col("value_text").rlike(f"(?<![0-9])({numbers})(?![0-9])") if ids else F.lit(False)
    text = F.lower("value_text")
    has_name = reduce(lambda found, name: found | text.contains(name), names, F.lit(False))
    return decoded.where(_not(has_id) & _not((F.col("reason") == MALFORMED) & has_name)).select(*messages.columns)
