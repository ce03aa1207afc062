"""Topic archiver: every valid message appended as a typed post row.

The archive is partitioned by category and local day; invalid messages go to a rejects
folder beside it. Both sinks are file sinks with their own checkpoints, so a restart
adds no row twice. Over Kafka, subscribe with ``startingOffsets=earliest``. A file sink keeps
all it has written; ``kept_archive`` is the form for an archive that merges its files and lets old days go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicpulse.schemas import POST, POST_COLUMNS, POST_DDL
from topicpulse.sources.messages import decode_messages, rejected_messages, valid_posts
from topicpulse.streaming.kept import KeptTable


def start_topic_archive(messages: DataFrame, archive_path: str, rejects_path: str, checkpoint_root: str,
                        trigger: dict) -> list[StreamingQuery]:
    decoded = decode_messages(messages)
    archive = valid_posts(decoded).writeStream.format("parquet").partitionBy("category", "created_at_Date") \
        .option("checkpointLocation", f"{checkpoint_root}/archive").trigger(**trigger).start(archive_path)
    rejects = rejected_messages(decoded).writeStream.format("parquet") \
        .option("checkpointLocation", f"{checkpoint_root}/rejects").trigger(**trigger).start(rejects_path)
    return [archive, rejects]


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """The archive as committed by the file sink (its metadata log hides partial files)."""
    return spark.read.schema(POST).parquet(archive_path).select(*POST_COLUMNS)


def read_rejects(spark: SparkSession, rejects_path: str) -> DataFrame:
    return spark.read.schema("topic string, timestamp timestamp, value string, reason string").parquet(rejects_path)


def kept_archive(spark: SparkSession, archive_path: str) -> KeptTable:
    """An archive of post rows with upkeep, for ``start_kept_table``."""
    return KeptTable(spark, archive_path, POST_DDL, F.col("created_at_Date"), ["category"])
