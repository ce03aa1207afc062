"""Leaderboards: word, hashtag and author boards per group, and their documents.

A board is a ranked list per group (a topic, or a window and a topic). The three boards
share one long layout ``(…group, board, rank, item, value)``; documents fold a board into
one rank-ordered JSON list, gathered only after top-k so a list holds at most k entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.config import Topics
from topicpulse.functions.text import extract_hashtags
from topicpulse.operators import words as w
from topicpulse.operators.authors import top_author_posts
from topicpulse.operators.ranking import top_k

BOARDS = ("words", "hashtags", "authors")
# Document layout per board: top-level key, then the names of the item and value fields.
DOCUMENT_LAYOUT = {
    "words": ("Word_Count", "word", "count"),
    "hashtags": ("hashtags_Count", "hashtag_text", "hashtag_count"),
    "authors": ("AuthorFollowers", "author", "count_follower"),
}


def word_board(counts: DataFrame, by: list[str], topics: Topics) -> DataFrame:
    ranked = top_k(counts, by, [F.desc("count"), F.asc("word")], topics.max_of("top_words"),
                   topics.per_topic("top_words"))
    return ranked.select(*by, F.lit("words").alias("board"), "rank", F.col("word").alias("item"),
                         F.col("count").alias("value"))


def hashtag_board(counts: DataFrame, by: list[str], topics: Topics) -> DataFrame:
    ranked = top_k(counts, by, [F.desc("count"), F.asc("hashtag")], topics.max_of("top_hashtags"),
                   topics.per_topic("top_hashtags"))
    return ranked.select(*by, F.lit("hashtags").alias("board"), "rank", F.col("hashtag").alias("item"),
                         F.col("count").alias("value"))


def author_board(posts: DataFrame, by: list[str], topics: Topics) -> DataFrame:
    ranked = top_author_posts(posts, by, topics)
    return ranked.select(*by, F.lit("authors").alias("board"), "rank", F.col("screen_name").alias("item"),
                         F.col("followers").alias("value"))


def boards(posts: DataFrame, stop_words: DataFrame, topics: Topics, by: list[str]) -> DataFrame:
    """The three boards of ``posts`` per ``by`` group (``by`` includes ``category``)."""
    keys = by + ["id_tweet"]
    word_counts = w.word_counts(w.words(posts, stop_words, keys), by)
    tag_counts = extract_hashtags(posts, by).groupBy(*by, "hashtag").agg(F.count(F.lit(1)).alias("count"))
    return word_board(word_counts, by, topics) \
        .unionByName(hashtag_board(tag_counts, by, topics)) \
        .unionByName(author_board(posts, by, topics))


def board_churn(counts: DataFrame, topics: Topics, window: int) -> DataFrame:
    """(category, window_start, entered, dropped, stayed) for word counts in consecutive windows of ``window`` seconds.

    Every word on a board is sent to its own window and to the next, where it was on the old board. A window
    without words thus empties the board, and no window has to be joined with another.
    """
    start = F.unix_seconds("window_start")
    board = word_board(counts.where(F.col("category").isin(topics.names)), ["category", "window_start"], topics)
    sides = F.array(F.struct(start.alias("start"), F.lit(1).alias("new"), F.lit(0).alias("old")),
                    F.struct((start + window).alias("start"), F.lit(0).alias("new"), F.lit(1).alias("old")))
    words = board.select("category", "item", F.inline(sides)).groupBy("category", "start", "item").agg(F.sum("new").alias("new"), F.sum("old").alias("old"))
    return words.groupBy("category", F.timestamp_seconds("start").alias("window_start")).agg(
        F.count_if(F.col("old") == 0).alias("entered"), F.count_if(F.col("new") == 0).alias("dropped"),
        F.count_if((F.col("old") == 1) & (F.col("new") == 1)).alias("stayed"))


ENTRY_TYPE = "array<struct<rank:int,item:string,value:bigint>>"


def board_documents(board_rows: DataFrame, topics: Topics) -> DataFrame:
    """One JSON document per (category, board) for every configured topic; an empty board is [].

    The (topic, board) grid comes from the configuration, so boards with no rows still
    get their empty document.
    """
    spark = board_rows.sparkSession
    lists = board_rows.groupBy("category", "board").agg(
        F.array_sort(F.collect_list(F.struct("rank", "item", "value"))).alias("entries"))
    grid = spark.createDataFrame([(c, b) for c in topics.names for b in BOARDS], "category string, board string")
    docs = grid.join(lists, ["category", "board"], "left")
    entries = F.coalesce(F.col("entries"), F.array().cast(ENTRY_TYPE))
    rendered = None
    for board, (key, item, value) in DOCUMENT_LAYOUT.items():
        doc = F.to_json(F.struct(F.transform(entries, lambda e: F.struct(
            e["item"].alias(item), e["value"].alias(value))).alias(key)))
        rendered = F.when(F.col("board") == board, doc) if rendered is None else rendered.when(F.col("board") == board, doc)
    return docs.select("category", "board", rendered.alias("document"))
