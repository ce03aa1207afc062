"""Standing of accounts by the attention that reaches them through mentions.

A topic's accounts are the authors of its posts and the names these mention; an author links once to each
other account that any of their posts mentions. An account's score is a small share that all accounts get alike
plus the scores that its mentioners pass on, divided over the accounts they mention; scores of accounts that mention
nobody are spread over all. All shares that are alike add up to one constant for each topic, and scores
sum to 1. So scores are found up to that constant first, without spreading anything, and divided by their sum last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.config import Topics
from topicpulse.operators.routing import FEED_LANGUAGE, route_topics
from topicpulse.session import ensure_checkpoint_dir

MENTION = r"(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)"
PASSED_ON = 0.85
PRECISION = 1e-11
STEPS = 4  # between two checkpoints


def mention_links(raw: DataFrame, topics: Topics, lang: str = FEED_LANGUAGE) -> DataFrame:
    """(category, account, mentioned), each once, names in lower case; ``mentioned`` is null for authors as such."""
    written = F.when(F.col("extended_tweet").isNotNull(), F.col("extended_tweet.full_text")).otherwise(F.col("text"))
    posts = route_topics(raw.where((F.col("lang") == lang) & F.col("user.screen_name").isNotNull()), topics) \
        .select("category", F.lower("user.screen_name").alias("account"),
                F.regexp_extract_all(F.lower(written), F.lit(MENTION), F.lit(1)).alias("names"))
    others = F.array_except("names", F.array("account"))
    own = F.array(F.lit(None).cast("string"))
    return posts.select("category", "account", F.explode(F.concat(own, F.coalesce(others, F.array().cast("array<string>")))).alias("mentioned")) \
        .distinct()


def mention_influence(links: DataFrame) -> DataFrame:
    """(category, account, score, mentioned_by) for every account of ``mention_links``."""
    ensure_checkpoint_dir(links.sparkSession)
    links = links.checkpoint()
    pairs = links.where("mentioned is not null")
    authors = pairs.groupBy("category", "account").agg((1 / F.count(F.lit(1))).alias("share"), F.lit(1.0).alias("weight")).checkpoint()
    pairs = pairs.join(authors.drop("weight"), ["category", "account"]).checkpoint()
    # Only accounts that mention others pass anything on, so the steps before the last one are about these alone.
    mentioners = authors.select("category", F.col("account").alias("mentioned"))
    between = pairs.join(mentioners, ["category", "mentioned"], "left_semi").checkpoint()
    weights = authors.drop("share")
    change = 0.0 if between.isEmpty() else 1.0
    while change > PRECISION:
        for _ in range(STEPS):
            weights = _next_weights(between, weights, weights)
        weights = weights.checkpoint()
        change = weights.agg(F.max(F.abs(F.col("weight") - F.col("before")) / F.col("weight"))).first()[0]
    accounts = links.select("category", F.explode(F.array_compact(F.array("account", "mentioned"))).alias("account")).distinct()
    scored = _next_weights(pairs, weights, accounts.withColumn("weight", F.lit(1.0))).checkpoint()
    totals = scored.groupBy("category").agg(F.sum("weight").alias("total"))  # a row for each topic
    return scored.join(F.broadcast(totals), "category").select("category", "account", (F.col("weight") / F.col("total")).alias("score"), "mentioned_by")


def _next_weights(pairs: DataFrame, weights: DataFrame, accounts: DataFrame) -> DataFrame:
    """The accounts' weights after each mentioner has passed on its own, with the weights before and the number of mentioners."""
    passed = pairs.join(weights.select("category", "account", "weight"), ["category", "account"]) \
        .select("category", F.col("mentioned").alias("account"), (F.col("weight") * F.col("share")).alias("received"), F.lit(None).cast("double").alias("before"))
    own = accounts.select("category", "account", F.lit(None).cast("double"), "weight")
    return passed.union(own).groupBy("category", "account").agg(
        (1 + PASSED_ON * F.coalesce(F.sum("received"), F.lit(0.0))).alias("weight"), F.max("before").alias("before"), F.count("received").alias("mentioned_by"))
