"""Topic volume: posts and hashtag uses per minute, hour and day.

Minutes are tumbling, half-open one-minute windows; a minute is labelled on the local
clock by its window *end* (a post at 10:58:30 is in minute 10:59). Four-topic rows are
built by conditional aggregation rather than ``pivot``, which also works on streams.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicpulse.config import LOCAL_OFFSET, VECTOR_TOPICS
from topicpulse.functions.clock import label_day, label_time, local_minute_instant
from topicpulse.functions.text import hashtag_count
from topicpulse.operators.ranking import top_k


def minute_window(ts: str) -> Column:
    return F.window(F.col(ts), "1 minute")


def minute_counts(posts: DataFrame, ts: str = "ingest_ts") -> DataFrame:
    """Posts and hashtag uses per (window_end, category)."""
    return posts.groupBy(minute_window(ts).alias("w"), "category").agg(
        F.count(F.lit(1)).alias("posts"), F.sum(hashtag_count()).alias("hashtags")) \
        .select(F.col("w.end").alias("window_end"), "category", "posts", "hashtags")


def topic_vector_aggs(prefix_posts: str = "posts_", prefix_tags: str = "hashtags_",
                      topics=VECTOR_TOPICS, posts: bool = True, hashtags: bool = True) -> list[Column]:
    out = []
    if posts:
        out += [F.count(F.when(F.col("category") == t, F.lit(1))).alias(f"{prefix_posts}{t}") for t in topics]
    if hashtags:
        out += [F.coalesce(F.sum(F.when(F.col("category") == t, hashtag_count())), F.lit(0)).alias(f"{prefix_tags}{t}")
                for t in topics]
    return out


def with_labels(df: DataFrame, end: str = "window_end") -> DataFrame:
    return df.withColumn("label_day", label_day(F.col(end))).withColumn("label_time", label_time(F.col(end)))


def topic_minute_vector(posts: DataFrame, ts: str = "ingest_ts", topics=VECTOR_TOPICS) -> DataFrame:
    """One labelled row per minute with posts and hashtags of every topic (0 when silent)."""
    counted = posts.where(F.col("category").isin(list(topics))) \
        .groupBy(minute_window(ts).alias("w")).agg(*topic_vector_aggs(topics=topics))
    out = with_labels(counted.select(F.col("w.end").alias("window_end"), *[c for c in counted.columns if c != "w"]))
    return out.select("window_end", "label_day", "label_time",
                      *[f"posts_{t}" for t in topics], *[f"hashtags_{t}" for t in topics])


def hourly_from_minutes(minutes: DataFrame) -> DataFrame:
    """(label_day, hour, category) totals of per-minute counts; hour is the label's HH."""
    return minutes.select(label_day(F.col("window_end")).alias("label_day"),
                          F.substring(label_time(F.col("window_end")), 1, 2).alias("hour"),
                          "category", "posts", "hashtags") \
        .groupBy("label_day", "hour", "category").agg(F.sum("posts").alias("posts"), F.sum("hashtags").alias("hashtags"))


def daily_topic_volume(posts: DataFrame) -> DataFrame:
    return posts.groupBy(F.col("created_at_Date").alias("day"), "category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("id_tweet").alias("posts"),
        F.countDistinct("screen_name").alias("authors"),
        F.sum(hashtag_count()).alias("hashtags"))


def busiest_minutes(minutes: DataFrame, k: int = 10) -> DataFrame:
    return top_k(minutes, ["category"], [F.desc("posts"), F.asc("window_end")], k) \
        .select("category", "rank", "window_end", "posts")


def trailing_sums(minutes: DataFrame, span_minutes: int, topics=VECTOR_TOPICS) -> DataFrame:
    """Per active minute m and topic: sums over the minutes ending in [m - (span-1), m].

    Each minute's counts are expanded to the ``span`` minutes whose trailing range holds
    it, then summed; only minutes that are themselves active are kept, with every topic.
    """
    contrib = minutes.select(F.explode(F.transform(F.sequence(F.lit(0), F.lit(span_minutes - 1)),
                                                   lambda j: F.col("window_end") + F.make_dt_interval(mins=j)))
                             .alias("window_end"), "category", "posts", "hashtags")
    sums = contrib.groupBy("window_end", "category").agg(F.sum("posts").alias("posts"), F.sum("hashtags").alias("hashtags"))
    active = minutes.select("window_end").distinct() \
        .select("window_end", F.explode(F.array(*[F.lit(t) for t in topics])).alias("category"))
    return active.join(sums, ["window_end", "category"], "left").select(
        "window_end", "category", F.coalesce("posts", F.lit(0)).alias("posts"),
        F.coalesce("hashtags", F.lit(0)).alias("hashtags"))


def slot(arr: str, i: int) -> Column:
    """Slot ``i`` of a four-topic count array, 0 when missing or null."""
    return F.coalesce(F.try_element_at(F.col(arr), F.lit(i + 1)), F.lit(0))


def normalized_minutes(docs: DataFrame, counts: str, day_col: str, clock_col: str, topics=VECTOR_TOPICS) -> DataFrame:
    """Stored minute documents summed into one row per labelled minute."""
    return docs.groupBy(F.col(day_col).alias("label_day"), F.col(clock_col).alias("label_time")).agg(
        *[F.sum(slot(counts, i)).alias(t) for i, t in enumerate(topics)]) \
        .select(local_minute_instant(F.col("label_day"), F.col("label_time")).alias("minute_ts"),
                "label_day", "label_time", *topics)


def hourly_rollup(docs: DataFrame, counts: str, clock_col: str, topics=VECTOR_TOPICS) -> DataFrame:
    """Stored minute documents summed per hour of the day (first two characters of the clock)."""
    return docs.groupBy(F.substring(F.col(clock_col), 1, 2).alias("hour")).agg(
        *[F.sum(slot(counts, i)).alias(t) for i, t in enumerate(topics)])


def hourly_series(hourly: DataFrame, measure: str, topics=VECTOR_TOPICS) -> DataFrame:
    """Hourly rows as aligned per-topic arrays, hours ascending (at most 24 entries)."""
    folded = hourly.agg(F.array_sort(F.collect_list(F.struct("hour", *topics))).alias("h"))
    return folded.select(F.lit(measure).alias("measure"), F.transform("h", lambda e: e["hour"]).alias("hours"),
                         *[F.transform("h", _field(t)).alias(t) for t in topics])


def _field(name: str):
    return lambda e: e[name]


def labelled_on(ts: Column, days: Iterable[str]) -> Column:
    """Whether the minute that holds ``ts`` is labelled with one of the days (dd/MM/yyyy), as ranges that scans can use."""
    found = F.lit(False)
    for day in days:
        start = datetime.strptime(f"{day} {LOCAL_OFFSET}", "%d/%m/%Y %z") - timedelta(minutes=1)  # labels are the minute's end
        found = found | ((ts >= F.lit(start)) & (ts < F.lit(start + timedelta(days=1))))
    return found


def _document_id(kind: str, *parts: Column | str) -> Column:
    """24 hex digits that depend on the document's place only, so that a repeated write makes the same document."""
    return F.substring(F.sha2(F.concat_ws("/", F.lit(kind), *parts), 256), 1, 24).alias("doc_id")


def post_documents(vectors: DataFrame, topics=VECTOR_TOPICS) -> DataFrame:
    """Minute vectors in the layout of the stored post counts: a document for each minute and topic with posts."""
    one_hot = [F.when(F.col(f"posts_{t}") > 0, F.array(*[F.col(f"posts_{u}") if u == t else F.lit(0).cast("long") for u in topics])) for t in topics]
    return vectors.select("label_day", "label_time", F.explode(F.array_compact(F.array(*one_hot))).alias("tweet_count")) \
        .select(_document_id("posts", "label_day", "label_time", F.array_join(F.transform("tweet_count", lambda n: (n > 0).cast("string")), ",")),
                "tweet_count", F.col("label_time").alias("date"), F.col("label_day").alias("time"))


def hashtag_documents(vectors: DataFrame, topics=VECTOR_TOPICS) -> DataFrame:
    """Minute vectors in the layout of the stored hashtag counts: a document for each minute."""
    return vectors.select(_document_id("hashtags", "label_day", "label_time"), F.array(*[F.col(f"hashtags_{t}") for t in topics]).alias("hashtags_count"),
                          F.col("label_day").alias("date"), F.col("label_time").alias("time"))


def with_days_replaced(stored: DataFrame, day_col: str, days: Iterable[str], anew: DataFrame) -> DataFrame:
    """Stored documents with those of some days replaced by others; all other documents stay as they are."""
    return stored.where(~F.coalesce(F.col(day_col).isin(list(days)), F.lit(False))).unionByName(anew)


def stored_minute_vector(post_docs: DataFrame, hashtag_docs: DataFrame, topics=VECTOR_TOPICS) -> DataFrame:
    """One row per labelled minute of either stored table, with posts and hashtags of every topic."""
    counts = {"posts": normalized_minutes(post_docs, "tweet_count", "time", "date", topics),
              "hashtags": normalized_minutes(hashtag_docs, "hashtags_count", "date", "time", topics)}
    keys = ["label_day", "label_time"]
    columns = [f"{kind}_{t}" for kind in counts for t in topics]
    parts = [df.select(*keys, *[F.col(t).alias(f"{kind}_{t}") for t in topics]) for kind, df in counts.items()]
    return parts[0].unionByName(parts[1], allowMissingColumns=True).groupBy(*keys) \
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns])
