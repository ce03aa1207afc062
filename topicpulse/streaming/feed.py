"""Feed ingest: raw posts routed into per-topic post records and published.

Each record is published as a JSON message to the folder (or broker topic) named by its
category; raw rows without text are quarantined. Both sinks are checkpointed file sinks,
so a restart publishes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicpulse.config import Topics
from topicpulse.functions.render import JSON_OPTIONS
from topicpulse.operators.routing import ingest_feed
from topicpulse.schemas import POST_COLUMNS


def as_messages(posts: DataFrame) -> DataFrame:
    """Post records as keyless messages: ``topic`` (the category) and a JSON ``value``."""
    return posts.select(F.col("category").alias("topic"), F.to_json(F.struct(*POST_COLUMNS), JSON_OPTIONS).alias("value"))


def start_feed_ingest(raw: DataFrame, topics: Topics, publish_path: str, quarantine_path: str,
                      checkpoint_root: str, trigger: dict, sink_format: str = "text",
                      sink_options: dict | None = None) -> list[StreamingQuery]:
    """Publish routed records; ``sink_format='kafka'`` writes to broker topics instead of folders."""
    messages = as_messages(ingest_feed(raw, topics))
    writer = messages.writeStream.option("checkpointLocation", f"{checkpoint_root}/publish").trigger(**trigger)
    if sink_format == "kafka":
        publish = writer.format("kafka").options(**(sink_options or {})).start()
    else:
        publish = writer.format(sink_format).partitionBy("topic").start(publish_path)
    quarantine = raw.where(F.col("text").isNull()).writeStream.format("parquet") \
        .option("checkpointLocation", f"{checkpoint_root}/quarantine").trigger(**trigger).start(quarantine_path)
    return [publish, quarantine]


def read_published(spark: SparkSession, publish_path: str) -> DataFrame:
    """Published messages read back from their topic folders: ``topic`` and binary ``value``."""
    return spark.read.text(publish_path).select("topic", F.col("value").cast("binary").alias("value"))
