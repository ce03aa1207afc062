"""Message dedup stream: each (category, id_tweet) emitted once, with its first arrival and copies.

Redelivered messages repeat a post within a topic. The stream keeps a running total of every key in
the state store, whatever the time between copies and the order in which files land, so state grows
with the number of posts. Each micro-batch stores the new totals of its keys under its batch id. A
key is marked as ``new`` in its first batch only: these rows are the deduplicated stream. A
restart resumes from the checkpoint, and a retried batch overwrites its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

KEYS = ["category", "id_tweet"]
OUTPUT_SCHEMA = "category string, id_tweet bigint, first_timestamp timestamp, copies bigint, new boolean, batch_id bigint"


def _totals(messages: DataFrame, *more, ts: str = "timestamp") -> DataFrame:
    return messages.where(F.col("category").isNotNull() & F.col("id_tweet").isNotNull()).groupBy(*KEYS) \
        .agg(F.min(ts).alias("first_timestamp"), F.count(F.lit(1)).alias("copies"), *more)


def start_dedup(messages: DataFrame, out_path: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Store the totals of each micro-batch's keys below ``out_path``."""
    # current_timestamp() is one instant for a whole micro-batch, the same again if the batch is retried.
    seen = messages.withColumn("seen", F.current_timestamp())
    totals = _totals(seen, (F.min("seen") == F.max("seen")).alias("new"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    return totals.writeStream.outputMode("update").foreachBatch(write) \
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()


def read_new(spark: SparkSession, out_path: str) -> DataFrame:
    """Each key once, as it stood after the micro-batch in which it first came."""
    return spark.read.schema(OUTPUT_SCHEMA).parquet(out_path).where("new").drop("new", "batch_id")


def read_dedup(spark: SparkSession, out_path: str) -> DataFrame:
    """One row per key with its latest totals; copies only ever grow."""
    return spark.read.schema(OUTPUT_SCHEMA).parquet(out_path).groupBy(*KEYS) \
        .agg(F.min("first_timestamp").alias("first_timestamp"), F.max("copies").alias("copies"))


def dedup_batch(messages: DataFrame) -> DataFrame:
    """The same result over a bounded table: first arrival and copies per key."""
    return _totals(messages)
