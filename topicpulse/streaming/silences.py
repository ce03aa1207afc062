"""Silences: stretches of more than 15 minutes in which a topic has no message.

Each micro-batch stores the first and last message of every topic and quarter of an hour. No silence fits between
two messages of one quarter, so these rows hold all silences, in whatever order messages come, and
their number grows with time and not with the messages. A silence is also reported while it lasts: a clock
stream wakes the job when no message comes, and each silence is announced once, restarts included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicpulse.streaming.kept import FAN, KeptTable

QUARTER = 15 * 60 * 1_000_000  # microseconds
QUARTERS = "category string, quarter bigint, first_message timestamp, last_message timestamp"
REPORTS = "category string, last_message timestamp, noticed_at timestamp"


def quarter_table(spark: SparkSession, out_root: str) -> KeptTable:
    return KeptTable(spark, f"{out_root}/quarters", QUARTERS, F.date_format("first_message", "yyyy-MM-dd"), ["category", "quarter"])


def report_table(spark: SparkSession, out_root: str) -> KeptTable:
    return KeptTable(spark, f"{out_root}/reports", REPORTS, F.date_format("last_message", "yyyy-MM-dd"), ["category"])


def message_quarters(posts: DataFrame, ts: str = "timestamp") -> DataFrame:
    """The first and last message of each topic and quarter of an hour; rows without a topic don't count."""
    quarter = F.floor(F.unix_micros(F.col(ts)) / F.lit(QUARTER)).cast("long").alias("quarter")
    return posts.where("category is not null").groupBy("category", quarter) \
        .agg(F.min(ts).alias("first_message"), F.max(ts).alias("last_message"))


def silences(quarters: DataFrame) -> DataFrame:
    """(category, last_message, resumed_at) of each silence; one that lasts at the newest message of all topics has no end yet."""
    whole = quarters.groupBy("category", "quarter").agg(F.min("first_message").alias("first_message"), F.max("last_message").alias("last_message"))
    following = Window.partitionBy("category").orderBy("quarter")
    newest = whole.agg(F.max("last_message").alias("newest"))  # a single row
    ends = whole.select("category", "last_message", F.lead("first_message").over(following).alias("resumed_at")).join(F.broadcast(newest))
    until = F.coalesce("resumed_at", "newest")
    return ends.where(F.unix_micros(until) - F.unix_micros("last_message") > QUARTER).select("category", "last_message", "resumed_at")


def start_silence_reports(posts: DataFrame, out_root: str, checkpoint: str, trigger: dict, ts: str = "timestamp",
                          clock: DataFrame | None = None) -> StreamingQuery:
    """Store the quarters of a stream of post rows carrying ``ts``, and report each lasting silence when it is noticed.

    ``clock`` is a stream of instants, such as ``boards.wall_clock``. Give the same clock to ``start_live_boards``,
    which then empties the boards of silent topics.
    """
    spark = posts.sparkSession
    quarters, reports = quarter_table(spark, out_root), report_table(spark, out_root)
    rows = posts.select("category", ts)
    if clock is not None:
        rows = rows.unionByName(clock.select(clock.columns[0]).toDF(ts), allowMissingColumns=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            quarters.add(message_quarters(batch, ts), batch_id)
            now = F.lit(batch.agg(F.max(ts)).first()[0]).cast("timestamp")
        finally:
            batch.unpersist()
        newest = quarters.read().groupBy("category").agg(F.max("last_message").alias("last_message"))
        silent = newest.where(F.unix_micros(now) - F.unix_micros("last_message") > QUARTER)
        reports.add(silent.join(reports.read(), ["category", "last_message"], "left_anti").withColumn("noticed_at", now), batch_id)
        if (batch_id + 1) % FAN == 0:
            quarters.tidy()
            reports.tidy()

    return rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def read_silences(spark: SparkSession, out_root: str) -> DataFrame:
    return silences(quarter_table(spark, out_root).read())
