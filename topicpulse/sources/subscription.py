"""Subscriptions to the message log: chosen topics, from a chosen start.

A start is ``EARLIEST``, ``LATEST`` or an ISO-8601 instant. It is decided once: a subscription remembers it,
so that a restart goes on where it stopped, whatever start it is given. On a log of landed files ``LATEST``
means the files that weren't there yet; on a Kafka log the broker keeps positions itself.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.schemas import MESSAGE
from topicpulse.sources.tables import stream_folder

EARLIEST, LATEST = "earliest", "latest"
# A row for every file to leave out, and one that says from when on messages count.
POSITION = "since timestamp, file string"


def _decide(spark: SparkSession, path: str, start: str) -> DataFrame:
    since = None if start in (EARLIEST, LATEST) else start
    decided = spark.range(1).select(F.lit(since).cast("timestamp").alias("since"), F.lit(None).cast("string").alias("file"))
    if start != LATEST:
        return decided
    landed = spark.read.format("binaryFile").load(path).select(F.lit(None).cast("timestamp").alias("since"), F.col("_metadata.file_path").alias("file"))
    return decided.union(landed)


def start_position(spark: SparkSession, path: str, start: str, position: str) -> DataFrame:
    """The remembered start of a subscription; at first it is decided and written to ``position``."""
    try:
        known = spark.read.schema(POSITION).parquet(position)
        if not known.isEmpty():  # else it was interrupted while it was written
            return known
    except AnalysisException:
        pass
    _decide(spark, path, start).write.mode("overwrite").parquet(position)
    return spark.read.schema(POSITION).parquet(position)


def subscribe(spark: SparkSession, path: str, topics: list[str], start: str, position: str,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the messages (topic, timestamp, value) of ``topics``, as they were sent.

    ``path`` is a folder of message files, or a pattern. ``position`` is a folder of this subscription alone, like its
    checkpoint. Nothing is decoded; topics are compared exactly.
    """
    decided = start_position(spark, path, start, position)
    since = decided.agg(F.max("since")).first()[0]
    messages = stream_folder(spark, path, MESSAGE, max_files_per_trigger=max_files_per_trigger).where(F.col("topic").isin(topics))
    if since is not None:
        messages = messages.where(F.col("timestamp") >= F.lit(since))
    old = decided.where("file is not null").select("file")
    if not old.isEmpty():
        messages = messages.withColumn("file", F.col("_metadata.file_path")).join(old, "file", "left_anti")
    return messages.select("topic", "timestamp", "value")


def kafka_options(topics: list[str], start: str) -> dict[str, str]:
    """The options of Spark's Kafka source for the same subscription."""
    if start in (EARLIEST, LATEST):
        return {"subscribe": ",".join(topics), "startingOffsets": start}
    instant = datetime.fromisoformat(start)
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=timezone.utc)
    return {"subscribe": ",".join(topics), "startingTimestamp": str(int(instant.timestamp() * 1000)), "startingOffsetsByTimestampStrategy": "latest"}
