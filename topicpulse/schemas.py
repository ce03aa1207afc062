"""Declared schemas of every table and message the engine reads or writes.

Columns are addressed by name, ids are 64-bit integers end to end, and timestamps are
UTC instants (``TimestampType``); local clock strings are derived on output.
"""

from pyspark.sql import types as T

HASHTAGS = T.StructType([T.StructField("hashtags", T.ArrayType(T.StructType([T.StructField("text", T.StringType())])))])

USER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("followers_count", T.LongType()),
    T.StructField("friends_count", T.LongType()),
    T.StructField("listed_count", T.LongType()),
    T.StructField("favourites_count", T.LongType()),
    T.StructField("created_at", T.StringType()),
])

# A post as the listener receives it from the feed.
RAW_POST = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("user", USER),
    T.StructField("extended_tweet", T.StructType([T.StructField("full_text", T.StringType())])),
    T.StructField("retweeted_status", T.StructType([T.StructField("text", T.StringType())])),
    T.StructField("entities", HASHTAGS),
])

# A routed post record: one per (post, topic). The archive keeps these rows.
POST = T.StructType([
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("created_at_Date", T.StringType()),
    T.StructField("created_at_Time", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("id_tweet", T.LongType()),
    T.StructField("id_Author", T.LongType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("followers_count_author", T.LongType()),
    T.StructField("friends_count_author", T.LongType()),
    T.StructField("listed_count_author", T.LongType()),
    T.StructField("favourites_count_author", T.LongType()),
    T.StructField("created_at_author", T.StringType()),
    T.StructField("favourites_count", T.LongType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("likes_count", T.LongType()),
    T.StructField("replies_count", T.LongType()),
    T.StructField("entities", HASHTAGS),
])
POST_COLUMNS = POST.fieldNames()
POST_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in POST.fields)

# The JSON value of a topic message. ``text`` is parsed as a variant so that the decoder
# can insist on a JSON string; ``ingest_ts`` arrives as an ISO-8601 string.
MESSAGE_VALUE = T.StructType(
    [f if f.name not in ("text", "ingest_ts") else
     T.StructField(f.name, T.VariantType() if f.name == "text" else T.StringType())
     for f in POST.fields]
)

# A keyless message log, in the column layout of Spark's Kafka source.
MESSAGE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
])

# Scraped interaction counters; counters stay strings until parsed.
INTERACTION_STATS = T.StructType([
    T.StructField("screen_name", T.StringType()),
    T.StructField("id_tweet", T.LongType()),
    T.StructField("post_date", T.DateType()),
    T.StructField("observed_ts", T.TimestampType()),
    T.StructField("replies_count", T.StringType()),
    T.StructField("retweets_count", T.StringType()),
    T.StructField("likes_count", T.StringType()),
])

# Stored per-minute documents, in the layout their writer used.
MINUTE_POSTS = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("tweet_count", T.ArrayType(T.LongType())),
    T.StructField("date", T.StringType()),
    T.StructField("time", T.StringType()),
])
MINUTE_HASHTAGS = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("hashtags_count", T.ArrayType(T.LongType())),
    T.StructField("date", T.StringType()),
    T.StructField("time", T.StringType()),
])

TOPIC_CONFIG = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("keywords", T.ArrayType(T.StringType())),
    T.StructField("min_followers", T.LongType()),
    T.StructField("min_rate", T.DoubleType()),
    T.StructField("top_words", T.IntegerType()),
    T.StructField("top_authors", T.IntegerType()),
    T.StructField("top_hashtags", T.IntegerType()),
])

STOP_WORDS = T.StructType([T.StructField("word", T.StringType())])

TABLES = {
    "raw_posts": RAW_POST,
    "topic_messages": MESSAGE,
    "post_archive": POST,
    "interaction_stats": INTERACTION_STATS,
    "minute_posts": MINUTE_POSTS,
    "minute_hashtags": MINUTE_HASHTAGS,
    "topic_config": TOPIC_CONFIG,
    "stop_words": STOP_WORDS,
}
