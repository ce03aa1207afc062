"""Feed filtering and topic routing of raw posts.

A raw post's *search text* is its lower-cased short text, plus its retweeted text when it
is a retweet; extended text is not searched. A topic matches when one of its keywords
occurs in the search text as a plain substring ('trasporto' matches 'sport'). Keywords
become literal ``contains`` predicates, so routing is one narrow projection with no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicpulse.config import Topics
from topicpulse.functions.clock import local_format
from topicpulse.functions.text import selected_text

FEED_LANGUAGE = "it"
RETWEETED = r"^RT @([A-Za-z0-9_]+):"  # how the text of a retweet names the account it repeats


def search_text() -> Column:
    base = F.lower(F.col("text"))
    return F.when(F.col("retweeted_status").isNotNull(),
                  F.concat(base, F.lit(" "), F.coalesce(F.lower(F.col("retweeted_status.text")), F.lit("")))) \
        .otherwise(base)


def keyword_match(search: Column, keywords) -> Column:
    cond = F.lit(False)
    for kw in keywords:
        cond = cond | search.contains(kw)
    return cond


def matched_topics(topics: Topics, search: Column | None = None) -> Column:
    """Array of the names of every matching topic, in configuration order."""
    search = search if search is not None else search_text()
    return F.array_compact(F.array(*[F.when(keyword_match(search, t.keywords), F.lit(t.category))
                                     for t in topics.items]))


def is_retweet() -> Column:
    """Case-sensitive 'RT' prefix on the untrimmed short text ('RTL' too, 'rt' not)."""
    return F.col("text").startswith("RT")


def passes_feed(lang: str = FEED_LANGUAGE) -> Column:
    """Italian originals with text: the rows the router considers."""
    return (F.col("lang") == lang) & F.col("text").isNotNull() & ~is_retweet()


def drop_retweets(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("text").isNotNull() & ~is_retweet())


def filter_feed(raw: DataFrame, topics: Topics, lang: str = FEED_LANGUAGE) -> DataFrame:
    """Italian posts that mention any topic keyword; retweets are not removed here."""
    any_kw = [kw for t in topics.items for kw in t.keywords]
    return raw.where((F.col("lang") == lang) & F.col("text").isNotNull() & keyword_match(search_text(), any_kw))


def route_topics(raw: DataFrame, topics: Topics) -> DataFrame:
    """One row per (post, matching topic): adds ``category``; unmatched posts vanish."""
    return raw.where(F.col("text").isNotNull()) \
        .withColumn("category", F.explode(matched_topics(topics)))


def normalize_posts(routed: DataFrame) -> DataFrame:
    """Flatten routed raw posts into post records, stamped with the local ingest clock."""
    return routed.select(
        F.col("ingest_ts"),
        local_format(F.col("ingest_ts"), "yyyy-MM-dd").alias("created_at_Date"),
        local_format(F.col("ingest_ts"), "HH:mm:ss").alias("created_at_Time"),
        F.col("category"),
        F.col("id").alias("id_tweet"),
        F.col("user.id").alias("id_Author"),
        F.col("user.screen_name").alias("screen_name"),
        selected_text().alias("text"),
        F.col("user.followers_count").alias("followers_count_author"),
        F.col("user.friends_count").alias("friends_count_author"),
        F.col("user.listed_count").alias("listed_count_author"),
        F.col("user.favourites_count").alias("favourites_count_author"),
        F.col("user.created_at").alias("created_at_author"),
        F.lit(0).cast("long").alias("favourites_count"),
        F.lit(0).cast("long").alias("retweet_count"),
        F.lit(0).cast("long").alias("likes_count"),
        F.lit(None).cast("long").alias("replies_count"),
        F.col("entities"),
    )


def ingest_feed(raw: DataFrame, topics: Topics, lang: str = FEED_LANGUAGE) -> DataFrame:
    """Raw feed -> post records: language and retweet filter, routing, normalisation."""
    return normalize_posts(route_topics(raw.where(passes_feed(lang)), topics))


def unrouted_posts(raw: DataFrame, topics: Topics, lang: str = FEED_LANGUAGE) -> DataFrame:
    """Italian originals that match no topic, for keyword tuning."""
    return raw.where(passes_feed(lang)).where(F.size(matched_topics(topics)) == 0) \
        .select("id", F.col("user.screen_name").alias("screen_name"), "text")


def topic_overlap(raw: DataFrame, topics: Topics, lang: str = FEED_LANGUAGE) -> DataFrame:
    """Routed posts per combination of topics ('Sport+Musica'), in configuration order."""
    return raw.where(passes_feed(lang)) \
        .select(F.array_join(matched_topics(topics), "+").alias("topics")) \
        .where(F.col("topics") != "") \
        .groupBy("topics").agg(F.count(F.lit(1)).alias("posts"))


def keyword_hits(raw: DataFrame, topics: Topics, lang: str = FEED_LANGUAGE) -> DataFrame:
    """Routed posts caught by each (topic, keyword), 0 for a keyword that catches none.

    One scan with a conditional count per keyword (partial aggregation, a single
    shuffle of one row per task), then unpivoted into one row per keyword.
    """
    pairs = [(t.category, kw) for t in topics.items for kw in t.keywords]
    if not pairs:
        return raw.sparkSession.createDataFrame([], "category string, keyword string, posts bigint")
    search = search_text()
    sums = raw.where(passes_feed(lang)).agg(*[
        F.count(F.when(search.contains(kw), F.lit(1))).alias(f"k{i}") for i, (_, kw) in enumerate(pairs)])
    entries = F.array(*[F.struct(F.lit(c).alias("category"), F.lit(kw).alias("keyword"), F.col(f"k{i}").alias("posts"))
                        for i, (c, kw) in enumerate(pairs)])
    return sums.select(F.inline(entries)).dropDuplicates(["category", "keyword"])


def amplified_accounts(raw: DataFrame, topics: Topics, lang: str = FEED_LANGUAGE) -> DataFrame:
    """Per topic and retweeted account, the number of retweets and of the authors who sent them.

    Takes the retweets that routing drops. Redelivered copies are removed before they meet in one
    task, so an account that everybody repeats is counted by many tasks first.
    """
    account = F.lower(F.regexp_extract("text", RETWEETED, 1))
    retweets = route_topics(raw.where((F.col("lang") == lang) & F.col("text").rlike(RETWEETED)), topics)
    return retweets.select("category", account.alias("account"), "id", F.col("user.id").alias("author")) \
        .groupBy("category", "account").agg(F.countDistinct("id").alias("retweets"), F.countDistinct("author").alias("retweeters"))
