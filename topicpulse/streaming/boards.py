"""Live leaderboards: 15-minute windows sliding every 10 seconds.

Each micro-batch is reduced to 10-second pane partials (word and hashtag counts per pane
and topic, and each pane's top author entries) and added to pane tables, in which a retried
batch finds itself, so nothing is counted twice. Boards
are sums of the 90 panes of a window, so late rows only add partials to their pane. After
each batch the newest window's boards are recomputed from the panes and the snapshot
table is overwritten (an empty window gives empty boards, never the previous ones).
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicpulse.config import Topics
from topicpulse.functions.text import extract_hashtags
from topicpulse.operators import boards as bd
from topicpulse.operators import words as w
from topicpulse.operators.ranking import top_k
from topicpulse.operators.windows import SLIDE_SECONDS, WINDOW_SECONDS, pane_start, sliding_sums, sliding_top_k
from topicpulse.streaming.common import newest_seen
from topicpulse.streaming.kept import FAN, KeptTable

WORD_PANES = "word_panes"
HASHTAG_PANES = "hashtag_panes"
AUTHOR_PANES = "author_panes"
SNAPSHOT = "board_snapshot"
NEWEST_PANE = "newest_pane"

PANE_SCHEMAS = {
    WORD_PANES: "pane timestamp, category string, word string, count bigint",
    HASHTAG_PANES: "pane timestamp, category string, hashtag string, count bigint",
    AUTHOR_PANES: "pane timestamp, category string, screen_name string, id_tweet bigint, followers bigint",
}


def pane_table(spark: SparkSession, out_root: str, name: str) -> KeptTable:
    """A pane table below ``out_root``; its files are sorted by pane, so readers of recent windows skip the others."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("pane") / 86400).cast("int")).cast("string")
    return KeptTable(spark, f"{out_root}/{name}", PANE_SCHEMAS[name], day, ["pane"])


def utc_day(micros: int, days_before: int = 0) -> str:
    """The date of an instant given in microseconds since the epoch, or of some days before it."""
    return (datetime(1970, 1, 1) + timedelta(microseconds=micros, days=-days_before)).date().isoformat()


def pane_partials(posts: DataFrame, stop_words: DataFrame, topics: Topics, ts: str) -> dict[str, DataFrame]:
    """Pane partials of a batch of post rows."""
    staged = posts.where(F.col("category").isNotNull()).withColumn("pane", pane_start(F.col(ts)))
    words = w.word_counts(w.words(staged, stop_words, ["pane", "category", "id_tweet"]), ["pane", "category"])
    tags = extract_hashtags(staged, ["pane", "category"]).groupBy("pane", "category", "hashtag") \
        .agg(F.count(F.lit(1)).alias("count"))
    entries = staged.where(F.col("followers_count_author").isNotNull()).select(
        "pane", "category", "screen_name", "id_tweet", F.col("followers_count_author").alias("followers"))
    # A window's top authors are among the top entries of its panes, so panes keep only those.
    authors = top_k(entries, ["pane", "category"], [F.desc("followers"), F.asc("screen_name"), F.asc("id_tweet")],
                    topics.max_of("top_authors"), topics.per_topic("top_authors")).drop("rank")
    return {WORD_PANES: words, HASHTAG_PANES: tags, AUTHOR_PANES: authors}


def boards_from_panes(words: DataFrame, tags: DataFrame, authors: DataFrame, topics: Topics) -> dict[str, DataFrame]:
    """Ranked boards of every window, in long form per board, with window start and end."""
    by = ["window_start", "category"]
    word_counts = sliding_sums(words, ["category", "word"], "count")
    tag_counts = sliding_sums(tags, ["category", "hashtag"], "count")
    end = (F.col("window_start") + F.make_dt_interval(secs=F.lit(WINDOW_SECONDS))).alias("window_end")
    word_rows = top_k(word_counts, by, [F.desc("count"), F.asc("word")], topics.max_of("top_words"),
                      topics.per_topic("top_words")).select("window_start", end, "category", "rank", "word", "count")
    tag_rows = top_k(tag_counts, by, [F.desc("count"), F.asc("hashtag")], topics.max_of("top_hashtags"),
                     topics.per_topic("top_hashtags")).select("window_start", end, "category", "rank", "hashtag", "count")
    author_rows = sliding_top_k(authors, ["category"], [F.desc("followers"), F.asc("screen_name"), F.asc("id_tweet")],
                                topics.max_of("top_authors"), topics.per_topic("top_authors")) \
        .select("window_start", end, "category", "rank", "screen_name", "id_tweet", "followers")
    return {"words": word_rows, "hashtags": tag_rows, "authors": author_rows}


def newest_boards(words: DataFrame, tags: DataFrame, authors: DataFrame, topics: Topics,
                  window_end: F.Column) -> DataFrame:
    """Boards of the single window ending at ``window_end``, in the snapshot layout."""
    start = window_end - F.make_dt_interval(secs=F.lit(WINDOW_SECONDS))

    def within(df):
        return df.where((F.col("pane") >= start) & (F.col("pane") < window_end))

    by = ["category"]
    wc = within(words).groupBy("category", "word").agg(F.sum("count").alias("count"))
    hc = within(tags).groupBy("category", "hashtag").agg(F.sum("count").alias("count"))
    au = within(authors).withColumnRenamed("followers", "followers_count_author")
    rows = bd.word_board(wc, by, topics).unionByName(bd.hashtag_board(hc, by, topics)) \
        .unionByName(bd.author_board(au, by, topics))
    return rows.select("category", "board", "rank", "item", "value", window_end.alias("window_end"))


def snapshot_end(max_ts: F.Column) -> F.Column:
    """End of the newest window: the first multiple of the slide strictly after ``max_ts``."""
    secs = F.floor(F.unix_micros(max_ts) / F.lit(SLIDE_SECONDS * 1_000_000)) * SLIDE_SECONDS + SLIDE_SECONDS
    return F.timestamp_seconds(secs)


def start_live_boards(posts: DataFrame, stop_words: DataFrame, topics: Topics, out_root: str, checkpoint: str,
                      trigger: dict, ts: str = "timestamp", clock: DataFrame | None = None,
                      keep_days: int | None = None) -> StreamingQuery:
    """Run the pane writer and snapshot publisher over a stream of post rows carrying ``ts``.

    ``clock`` is a stream of instants, such as ``wall_clock``. With it the boards are renewed while no
    post comes, so those of a silent topic are empty after 15 minutes. Panes are merged as they age, and
    removed when they are more than ``keep_days`` days older than the newest.
    """
    spark = posts.sparkSession
    tables = {name: pane_table(spark, out_root, name) for name in PANE_SCHEMAS}
    if clock is not None:
        posts = posts.unionByName(clock.select(clock.columns[0]).toDF(ts), allowMissingColumns=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            parts = pane_partials(batch, stop_words, topics, ts)
            for table, df in parts.items():
                tables[table].add(df, batch_id)
            newest = batch.agg(F.max(F.unix_micros(pane_start(F.col(ts))))).first()[0]
            newest = publish_snapshot(spark, out_root, topics, newest)
            if (batch_id + 1) % FAN == 0:
                for table in tables.values():
                    table.tidy(utc_day(newest, keep_days) if newest is not None and keep_days is not None else "")
        finally:
            batch.unpersist()

    return posts.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def wall_clock(spark: SparkSession) -> DataFrame:
    """The current time as a stream, one instant a second."""
    return spark.readStream.format("rate").option("rowsPerSecond", "1").load().select("timestamp")


def publish_snapshot(spark: SparkSession, out_root: str, topics: Topics, batch_newest_us: int | None = None) -> int | None:
    """Overwrite the snapshot with the boards of the newest window seen so far, and return its last pane.

    The newest pane is tracked in a one-row table beside the panes, so each trigger reads
    only the last window's day partitions, not the whole pane history.
    """
    newest = newest_seen(spark, f"{out_root}/{NEWEST_PANE}", batch_newest_us)
    if newest is None:
        return None
    end = snapshot_end(F.timestamp_micros(F.lit(newest)))
    first_day = utc_day(newest - WINDOW_SECONDS * 1_000_000)
    words, tags, authors = (pane_table(spark, out_root, t).read(first_day) for t in (WORD_PANES, HASHTAG_PANES, AUTHOR_PANES))
    newest_boards(words, tags, authors, topics, end).write.mode("overwrite").parquet(f"{out_root}/{SNAPSHOT}")
    return newest


def read_snapshot(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.schema("category string, board string, rank int, item string, value bigint, "
                             "window_end timestamp").parquet(f"{out_root}/{SNAPSHOT}")
