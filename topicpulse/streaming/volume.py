"""Minute volume streams: four-topic posts and hashtag rows per minute.

Minutes of *arrival* count every message, in whatever order files land: each micro-batch stores
its own partial counts by day under its batch id (a retried batch overwrites its own folders, so nothing is
stored twice), readers sum them, and the snapshot of the newest minute is renewed from that minute's day.

Minutes of *event time* allow for lateness: a watermarked tumbling-window aggregation emits
each minute once, when the watermark passes its end, and stores it in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicpulse.config import VECTOR_TOPICS
from topicpulse.operators.volume import topic_vector_aggs, with_labels
from topicpulse.streaming.common import newest_seen

ALLOWANCE = "30 seconds"
POSTS_TABLE = "minute_posts"
HASHTAGS_TABLE = "minute_hashtags"
SNAPSHOT_TABLE = "minute_snapshot"
NEWEST_MINUTE = "newest_minute"

VECTOR_COLUMNS = ([f"posts_{t}" for t in VECTOR_TOPICS] + [f"hashtags_{t}" for t in VECTOR_TOPICS])


def minute_vectors(posts: DataFrame, ts: str) -> DataFrame:
    """Per minute of ``ts``: labelled posts and hashtags of the four topics (batch or stream)."""
    counted = posts.where(F.col("category").isin(list(VECTOR_TOPICS))) \
        .groupBy(F.window(F.col(ts), "1 minute").alias("w")).agg(*topic_vector_aggs())
    return with_labels(counted.select(F.col("w.end").alias("window_end"), *VECTOR_COLUMNS)) \
        .select("window_end", "label_day", "label_time", *VECTOR_COLUMNS)


def posts_layout(vectors: DataFrame) -> DataFrame:
    return vectors.select("window_end", "label_day", "label_time",
                          *[F.col(f"posts_{t}").alias(t) for t in VECTOR_TOPICS])


def hashtags_layout(vectors: DataFrame) -> DataFrame:
    return vectors.select("window_end", "label_day", "label_time",
                          *[F.col(f"hashtags_{t}").alias(t) for t in VECTOR_TOPICS])


def newest_minute(vectors: DataFrame) -> DataFrame:
    """The row with the greatest window end (one row, or none)."""
    return vectors.orderBy(F.desc("window_end")).limit(1)


def minute_day(window_end: Column) -> Column:
    return F.floor(F.unix_seconds(window_end) / F.lit(86400)).cast("long")


def write_minutes(vectors: DataFrame, out_root: str, batch_id: int) -> None:
    """Store a batch's minutes in one small file for each table and day; rerunning the batch replaces them."""
    for table, layout in ((POSTS_TABLE, posts_layout), (HASHTAGS_TABLE, hashtags_layout)):
        layout(vectors).withColumn("day", minute_day(F.col("window_end"))).withColumn("batch_id", F.lit(batch_id).cast("long")) \
            .hint("rebalance", F.col("day")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("day", "batch_id").parquet(f"{out_root}/{table}")


def start_minute_volume(posts: DataFrame, out_root: str, checkpoint: str, trigger: dict, ts: str = "timestamp",
                        allowance: str = ALLOWANCE) -> StreamingQuery:
    """Run the minute aggregation on a stream of post rows carrying ``ts``."""
    vectors = minute_vectors(posts.withWatermark(ts, allowance), ts)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_minutes(batch, out_root, batch_id)
            if not batch.isEmpty():
                newest_minute(batch).write.mode("overwrite").parquet(f"{out_root}/{SNAPSHOT_TABLE}")
        finally:
            batch.unpersist()

    return vectors.writeStream.outputMode("append").foreachBatch(write) \
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_arrival_volume(posts: DataFrame, out_root: str, checkpoint: str, trigger: dict, ts: str = "timestamp") -> StreamingQuery:
    """Store each micro-batch's counts per minute of ``ts``; no message is too late to count."""
    def write(batch: DataFrame, batch_id: int) -> None:
        vectors = minute_vectors(batch, ts).persist()
        try:
            write_minutes(vectors, out_root, batch_id)
            in_batch = vectors.agg(F.max(F.unix_seconds("window_end"))).first()[0]
        finally:
            vectors.unpersist()
        newest = newest_seen(batch.sparkSession, f"{out_root}/{NEWEST_MINUTE}", in_batch)
        if newest is not None:
            minute = read_vectors(batch.sparkSession, out_root, F.timestamp_seconds(F.lit(newest)))
            minute.write.mode("overwrite").parquet(f"{out_root}/{SNAPSHOT_TABLE}")

    return posts.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def read_vectors(spark: SparkSession, out_root: str, window_end: Column | None = None) -> DataFrame:
    """The stored posts and hashtags of each minute, all partial counts summed; of one minute, if its end is given."""
    keys = ["window_end", "label_day", "label_time"]
    none = F.lit(0).cast("long")
    posts, tags = (read_minutes(spark, out_root, table, window_end) for table in (POSTS_TABLE, HASHTAGS_TABLE))
    both = posts.select(*keys, *[F.col(t).alias(f"posts_{t}") for t in VECTOR_TOPICS], *[none.alias(f"hashtags_{t}") for t in VECTOR_TOPICS]) \
        .unionByName(tags.select(*keys, *[none.alias(f"posts_{t}") for t in VECTOR_TOPICS], *[F.col(t).alias(f"hashtags_{t}") for t in VECTOR_TOPICS]))
    return both.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in VECTOR_COLUMNS])


def read_minutes(spark: SparkSession, out_root: str, table: str, window_end: Column | None = None) -> DataFrame:
    """A stored minute table (closed minutes), without its partition columns; a given minute is read from its day only."""
    schema = ("window_end timestamp, label_day string, label_time string, "
              + ", ".join(f"{t} bigint" for t in VECTOR_TOPICS) + ", day bigint, batch_id bigint")
    minutes = spark.read.schema(schema).parquet(f"{out_root}/{table}")
    if window_end is not None:
        minutes = minutes.where((F.col("day") == minute_day(window_end)) & (F.col("window_end") == window_end))
    return minutes.drop("day", "batch_id")


def open_minutes(posts: DataFrame, ts: str, watermark: str | None) -> DataFrame:
    """Minutes the stream still holds open after a bounded replay: those ending after the watermark.

    A watermark only advances with new data, so at the end of a landed log the last
    minutes stay open; a replay reports them provisionally, computed from the same rows.
    """
    vectors = minute_vectors(posts, ts)
    if watermark:
        vectors = vectors.where(F.col("window_end") > F.lit(watermark).cast("timestamp"))
    return vectors
