"""Candidates for new topic keywords: the words that best set a topic's posts apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.config import Topics
from topicpulse.operators.ranking import top_k
from topicpulse.operators.words import POST_KEYS, words
from topicpulse.session import ensure_checkpoint_dir


def log_likelihood(a: Column, b: Column, n: Column, m: Column) -> Column:
    """The G² of a word that a of a topic's n posts and b of the m other posts have."""
    def cell(observed: Column, row: Column, column: Column) -> Column:
        return F.when(observed > 0, observed * F.ln(observed * (n + m) / (row * column))).otherwise(F.lit(0.0))

    with_word, without = a + b, n + m - a - b
    return 2 * (cell(a, with_word, n) + cell(b, with_word, m) + cell(n - a, without, n) + cell(m - b, without, m))


def distinctive_words(archive: DataFrame, stop_words: DataFrame, topics: Topics) -> DataFrame:
    """(category, rank, word, score, posts): each topic's ``top_words`` words by log-likelihood.

    A post counts once for each of its words, however often it was archived. Words that hold a keyword
    are left out, as they are routed already.
    """
    keywords = [k for t in topics.items for k in t.keywords]
    sizes = archive.select(*POST_KEYS).distinct().groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    own = {r["category"]: r["n"] for r in sizes.where(F.col("category").isin(topics.names)).collect()}  # a row for each topic
    found = words(archive, stop_words).select(*POST_KEYS, "word")
    for keyword in keywords:
        found = found.where(~F.col("word").contains(keyword))
    counts = found.distinct().groupBy("category", "word").agg(F.count(F.lit(1)).alias("posts")) \
        .withColumn("others", F.sum("posts").over(Window.partitionBy("word")) - F.col("posts")).where(F.col("category").isin(topics.names))
    n = F.lit(None).cast("long")
    for category, size in own.items():
        n = F.when(F.col("category") == category, F.lit(size)).otherwise(n)
    a, b, m = F.col("posts"), F.col("others"), F.lit(total) - F.col("n")
    scored = counts.withColumn("n", n).where(a * m > b * F.col("n")).withColumn("score", log_likelihood(a, b, F.col("n"), m))
    return top_k(scored, ["category"], [F.desc("score"), F.asc("word")], topics.max_of("top_words"), topics.per_topic("top_words")) \
        .select("category", "rank", "word", "score", "posts")


def keyword_candidates(archive: DataFrame, stop_words: DataFrame, unrouted: DataFrame, topics: Topics) -> DataFrame:
    """``distinctive_words`` with ``new_posts``, the posts of ``unrouted`` whose text each would bring in as a keyword.

    All candidates are looked for in one pass over these posts. They are at most ``top_words`` for each topic.
    """
    ensure_checkpoint_dir(archive.sparkSession)
    ranked = distinctive_words(archive, stop_words, topics).checkpoint()
    candidates = sorted({r["word"] for r in ranked.select("word").collect()})
    if not candidates:
        return ranked.withColumn("new_posts", F.lit(0).cast("long"))
    text = F.col("lowered")
    hits = unrouted.select(F.lower("text").alias("lowered")) \
        .select(F.explode(F.array_compact(F.array(*[F.when(text.contains(w), F.lit(w)) for w in candidates]))).alias("word")) \
        .groupBy("word").agg(F.count(F.lit(1)).alias("hits"))
    return ranked.join(hits, "word", "left").select("category", "rank", "word", "score", "posts", F.coalesce("hits", F.lit(0)).cast("long").alias("new_posts"))
