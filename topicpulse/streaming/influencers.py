"""Live posts of influencers: each new post of an author on the influencer report, announced once.

The stream keeps the first message of every post in its state, whatever the order of messages. Each
micro-batch stores the posts whose first message changed under its batch id, and marks those that it sees
for the first time as ``new``: these are the announcements. A restart resumes from the checkpoint, and a
retried batch overwrites its own folder, so nothing is announced again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

AUTHOR = ["category", "screen_name"]
KEYS = ["category", "id_tweet", "screen_name"]
STORED = ("category string, id_tweet bigint, screen_name string, first_timestamp timestamp, followers bigint, engagement_rate double, "
          "text string, new boolean, batch_id bigint")
COLUMNS = [*KEYS, "first_timestamp", "followers", "engagement_rate", "text"]


def start_live_posts(posts: DataFrame, report: DataFrame, out_path: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Announce the posts (with their message's ``timestamp``) of the authors on ``report`` below ``out_path``.

    ``report`` should be a written table, as every micro-batch reads it. A later start may bring a newer
    report; posts that were announced before aren't announced for it again.
    """
    # current_timestamp() is one instant for a whole micro-batch, the same again if the batch is retried.
    theirs = posts.where(F.col("id_tweet").isNotNull()).join(report.select(*AUTHOR), AUTHOR, "left_semi").withColumn("seen", F.current_timestamp())
    first = theirs.groupBy(*KEYS).agg(F.min("timestamp").alias("first_timestamp"), F.min_by("text", F.struct("timestamp", "text")).alias("text"),
                                      (F.min("seen") == F.max("seen")).alias("new"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.join(report.select(*AUTHOR, "followers", "engagement_rate"), AUTHOR).select(*COLUMNS, "new") \
            .write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    return first.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def read_announcements(spark: SparkSession, out_path: str) -> DataFrame:
    """Every post once, as it was announced."""
    return spark.read.schema(STORED).parquet(out_path).where("new").select(*COLUMNS)


def read_live_posts(spark: SparkSession, out_path: str) -> DataFrame:
    """Every announced post with its first message as known by now; late messages may have moved it."""
    latest = F.max_by(F.struct("first_timestamp", "followers", "engagement_rate", "text"), "batch_id")
    return spark.read.schema(STORED).parquet(out_path).groupBy(*KEYS).agg(latest.alias("p")).select(*KEYS, "p.*")
