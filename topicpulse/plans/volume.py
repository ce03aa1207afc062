"""Topic volume jobs: minutes, hours and days from the archive and from stored minute tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.config import VECTOR_TOPICS
from topicpulse.operators import volume as vol
from topicpulse.plans.sqlparts import MESSAGES_CTE
from topicpulse.session import new_run_dir
from topicpulse.sources.messages import decode_messages, valid_posts
from topicpulse.sources.tables import Tables

# The day the stored post minutes are rolled up for, and the instant of the recent trend.
ROLLUP_DAY = "16/09/2019"
TREND_AS_OF = "2019-09-20T20:00:00Z"
TREND_MINUTES = 10
# Days whose stored minutes were inflated by retried writes.
REPAIRED_DAYS = ("18/09/2019", "19/09/2019", "20/09/2019")


def _archive(spark, tables_dir):
    return Tables(spark, tables_dir).post_archive


def posts_per_topic_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived posts per topic and minute (by window end)."""
    return vol.minute_counts(_archive(spark, tables_dir)).select("window_end", "category", "posts")


POSTS_PER_TOPIC_MINUTE_SQL = """
SELECT time_bucket(INTERVAL 1 MINUTE, ingest_ts) + INTERVAL 1 MINUTE AS window_end, category, count(*) AS posts
FROM post_archive GROUP BY ALL
"""


def hashtags_per_topic_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtag uses of archived posts per topic and minute."""
    return vol.minute_counts(_archive(spark, tables_dir)).select("window_end", "category", "hashtags")


HASHTAGS_PER_TOPIC_MINUTE_SQL = """
SELECT time_bucket(INTERVAL 1 MINUTE, ingest_ts) + INTERVAL 1 MINUTE AS window_end, category,
       sum(coalesce(len(entities.hashtags), 0))::BIGINT AS hashtags
FROM post_archive GROUP BY ALL
"""

_VECTOR_SELECT = ",\n".join(
    [f"count(*) FILTER (WHERE category = '{t}') AS posts_{t}" for t in VECTOR_TOPICS]
    + [f"coalesce(sum(coalesce(len(entities.hashtags), 0)) FILTER (WHERE category = '{t}'), 0)::BIGINT AS hashtags_{t}"
       for t in VECTOR_TOPICS])
_LOCAL = "timezone('Etc/GMT-2', window_end)"


def topic_minute_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One labelled row per active minute with posts and hashtags of all four topics."""
    return vol.topic_minute_vector(_archive(spark, tables_dir))


TOPIC_MINUTE_VECTOR_SQL = f"""
WITH m AS (
  SELECT time_bucket(INTERVAL 1 MINUTE, ingest_ts) + INTERVAL 1 MINUTE AS window_end, {_VECTOR_SELECT}
  FROM post_archive WHERE category IN ('Sport', 'Fashion', 'Musica', 'Fitness') GROUP BY 1)
SELECT window_end, strftime({_LOCAL}, '%d/%m/%Y') AS label_day, strftime({_LOCAL}, '%H:%M') AS label_time,
       * EXCLUDE (window_end) FROM m
"""


def hourly_volume_from_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and hashtag uses per local day, hour (of the minute label) and topic."""
    return vol.hourly_from_minutes(vol.minute_counts(_archive(spark, tables_dir)))


HOURLY_VOLUME_FROM_ARCHIVE_SQL = f"""
WITH m AS (SELECT time_bucket(INTERVAL 1 MINUTE, ingest_ts) + INTERVAL 1 MINUTE AS window_end, category,
                  coalesce(len(entities.hashtags), 0) AS h FROM post_archive)
SELECT strftime({_LOCAL}, '%d/%m/%Y') AS label_day, strftime({_LOCAL}, '%H') AS hour, category,
       count(*) AS posts, sum(h)::BIGINT AS hashtags
FROM m GROUP BY ALL
"""


def daily_topic_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per local day and topic: archived rows, distinct posts, distinct authors, hashtag uses."""
    return vol.daily_topic_volume(_archive(spark, tables_dir))


DAILY_TOPIC_VOLUME_SQL = """
SELECT created_at_Date AS day, category, count(*) AS rows, count(DISTINCT id_tweet) AS posts,
       count(DISTINCT screen_name) AS authors, sum(coalesce(len(entities.hashtags), 0))::BIGINT AS hashtags
FROM post_archive GROUP BY ALL
"""


def busiest_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic, the ten minutes with the most archived posts (earlier minute on ties)."""
    return vol.busiest_minutes(vol.minute_counts(_archive(spark, tables_dir)))


BUSIEST_MINUTES_SQL = f"""
WITH m AS ({POSTS_PER_TOPIC_MINUTE_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY posts DESC, window_end) AS rank FROM m)
SELECT category, rank::INT AS rank, window_end, posts FROM r WHERE rank <= 10
"""


def recent_trend(spark: SparkSession, tables_dir: str, as_of: str = TREND_AS_OF) -> DataFrame:
    """The last ten minute readings per topic before an instant, oldest first, zero-filled."""
    end = F.lit(as_of).cast("timestamp")
    span = F.make_dt_interval(mins=F.lit(TREND_MINUTES))
    recent = _archive(spark, tables_dir).where((F.col("ingest_ts") >= end - span) & (F.col("ingest_ts") < end) &
                                               F.col("category").isin(list(VECTOR_TOPICS)))
    counts = vol.minute_counts(recent)
    grid = spark.range(1, TREND_MINUTES + 1).select(
        F.col("id").cast("int").alias("slot"),
        (end - F.make_dt_interval(mins=F.lit(TREND_MINUTES) - F.col("id"))).alias("window_end"),
        F.explode(F.array(*[F.lit(t) for t in VECTOR_TOPICS])).alias("category"))
    return grid.join(counts, ["window_end", "category"], "left").select(
        "slot", "window_end", "category", F.coalesce("posts", F.lit(0)).alias("posts"),
        F.coalesce("hashtags", F.lit(0)).alias("hashtags"))


RECENT_TREND_SQL = """
WITH m AS (SELECT time_bucket(INTERVAL 1 MINUTE, ingest_ts) + INTERVAL 1 MINUTE AS window_end, category,
                  count(*) AS posts, sum(coalesce(len(entities.hashtags), 0)) AS hashtags
           FROM post_archive GROUP BY ALL),
g AS (SELECT s::INT AS slot, TIMESTAMPTZ '2019-09-20 20:00:00+00' - to_minutes(10 - s) AS window_end, c AS category
      FROM range(1, 11) t(s), (VALUES ('Sport'), ('Fashion'), ('Musica'), ('Fitness')) v(c))
SELECT g.slot, g.window_end, g.category, coalesce(m.posts, 0) AS posts, coalesce(m.hashtags, 0)::BIGINT AS hashtags
FROM g LEFT JOIN m USING (window_end, category)
"""


def rolling_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every active minute, each topic's posts and hashtags over the ten minutes ending there."""
    posts = _archive(spark, tables_dir).where(F.col("category").isin(list(VECTOR_TOPICS)))
    return vol.trailing_sums(vol.minute_counts(posts), TREND_MINUTES)


ROLLING_TREND_SQL = """
WITH m AS (SELECT time_bucket(INTERVAL 1 MINUTE, ingest_ts) + INTERVAL 1 MINUTE AS window_end, category,
                  count(*) AS posts, sum(coalesce(len(entities.hashtags), 0)) AS hashtags
           FROM post_archive WHERE category IN ('Sport', 'Fashion', 'Musica', 'Fitness') GROUP BY ALL),
a AS (SELECT DISTINCT window_end FROM m),
g AS (SELECT window_end, c AS category FROM a, (VALUES ('Sport'), ('Fashion'), ('Musica'), ('Fitness')) v(c))
SELECT g.window_end, g.category, coalesce(sum(m.posts), 0)::BIGINT AS posts, coalesce(sum(m.hashtags), 0)::BIGINT AS hashtags
FROM g LEFT JOIN m ON m.category = g.category AND m.window_end > g.window_end - INTERVAL 10 MINUTE
                   AND m.window_end <= g.window_end
GROUP BY ALL
"""


def minute_posts_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored one-hot, name-swapped minute post documents as one row per labelled minute."""
    return vol.normalized_minutes(Tables(spark, tables_dir).minute_posts, "tweet_count", "time", "date")


def _slots_sql(arr: str) -> str:
    return ", ".join(f"sum(coalesce({arr}[{i + 1}], 0))::BIGINT AS {t}" for i, t in enumerate(VECTOR_TOPICS))


MINUTE_POSTS_NORMALIZED_SQL = f"""
SELECT strptime("time" || ' ' || "date" || ' +02:00', '%d/%m/%Y %H:%M %z') AS minute_ts,
       "time" AS label_day, "date" AS label_time, {_slots_sql('tweet_count')}
FROM minute_posts GROUP BY "time", "date"
"""


def minute_hashtags_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored minute hashtag documents as one row per labelled minute."""
    return vol.normalized_minutes(Tables(spark, tables_dir).minute_hashtags, "hashtags_count", "date", "time")


MINUTE_HASHTAGS_NORMALIZED_SQL = f"""
SELECT strptime("date" || ' ' || "time" || ' +02:00', '%d/%m/%Y %H:%M %z') AS minute_ts,
       "date" AS label_day, "time" AS label_time, {_slots_sql('hashtags_count')}
FROM minute_hashtags GROUP BY "date", "time"
"""


def hourly_posts(spark: SparkSession, tables_dir: str, day: str = ROLLUP_DAY) -> DataFrame:
    docs = Tables(spark, tables_dir).minute_posts.where(F.col("time") == day)
    return vol.hourly_rollup(docs, "tweet_count", "date")


def hourly_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vol.hourly_rollup(Tables(spark, tables_dir).minute_hashtags, "hashtags_count", "time")


def hourly_post_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored minute post counts of one day summed into hours, per topic, in hour order."""
    return hourly_posts(spark, tables_dir).orderBy("hour")


HOURLY_POST_ROLLUP_SQL = f"""
SELECT substr("date", 1, 2) AS hour, {_slots_sql('tweet_count')}
FROM minute_posts WHERE "time" = '16/09/2019' GROUP BY 1
"""


def hourly_hashtag_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored minute hashtag counts of all days summed into hours of the day, per topic, in hour order."""
    return hourly_hashtags(spark, tables_dir).orderBy("hour")


HOURLY_HASHTAG_ROLLUP_SQL = f"""
SELECT substr("time", 1, 2) AS hour, {_slots_sql('hashtags_count')}
FROM minute_hashtags GROUP BY 1
"""


def hourly_series_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two hourly rollups as aligned per-topic arrays for charting."""
    return vol.hourly_series(hourly_posts(spark, tables_dir), "posts") \
        .unionByName(vol.hourly_series(hourly_hashtags(spark, tables_dir), "hashtags"))


def _series_sql(measure: str, rollup: str) -> str:
    cols = ", ".join(f"list({t} ORDER BY hour) AS {t}" for t in VECTOR_TOPICS)
    return f"SELECT '{measure}' AS measure, coalesce(list(hour ORDER BY hour), []) AS hours, {cols} FROM ({rollup})"


HOURLY_SERIES_DOCUMENT_SQL = (_series_sql("posts", HOURLY_POST_ROLLUP_SQL) + " UNION ALL "
                              + _series_sql("hashtags", HOURLY_HASHTAG_ROLLUP_SQL))


def volume_repair(spark: SparkSession, tables_dir: str, days: tuple[str, ...] = REPAIRED_DAYS) -> DataFrame:
    """New versions of both minute tables with some days counted anew from the message log; their minutes."""
    t = Tables(spark, tables_dir)
    target = new_run_dir(spark, "volume_repair")
    log = t.topic_messages.where(vol.labelled_on(F.col("timestamp"), days))
    vol.topic_minute_vector(valid_posts(decode_messages(log), ["timestamp"]), "timestamp").write.parquet(f"{target}/counted")
    counted = spark.read.parquet(f"{target}/counted")
    vol.with_days_replaced(t.minute_posts, "time", days, vol.post_documents(counted)).write.parquet(f"{target}/minute_posts.parquet")
    vol.with_days_replaced(t.minute_hashtags, "date", days, vol.hashtag_documents(counted)).write.parquet(f"{target}/minute_hashtags.parquet")
    repaired = Tables(spark, target)
    return vol.stored_minute_vector(repaired.minute_posts, repaired.minute_hashtags)


def _sums_sql(kind: str, counts: str) -> str:
    return ", ".join(f"coalesce(sum({counts}[{i + 1}]), 0)::BIGINT AS {kind}_{t}" for i, t in enumerate(VECTOR_TOPICS))


VOLUME_REPAIR_SQL = f"""
WITH {MESSAGES_CTE},
logged AS (SELECT timezone('Etc/GMT-2', time_bucket(INTERVAL 1 MINUTE, "timestamp") + INTERVAL 1 MINUTE) AS m,
                  list_transform(['Sport', 'Fashion', 'Musica', 'Fitness'], lambda t: (category = t)::BIGINT) AS p,
                  list_transform(['Sport', 'Fashion', 'Musica', 'Fitness'],
                                 lambda t: (category = t)::BIGINT * coalesce(len(entities.hashtags), 0)) AS h
           FROM mposts WHERE category IN ('Sport', 'Fashion', 'Musica', 'Fitness')),
rows AS (SELECT strftime(m, '%d/%m/%Y') AS label_day, strftime(m, '%H:%M') AS label_time, p, h, true AS anew FROM logged
         UNION ALL SELECT "time", "date", tweet_count, NULL, false FROM minute_posts
         UNION ALL SELECT "date", "time", NULL, hashtags_count, false FROM minute_hashtags)
SELECT label_day, label_time, {_sums_sql('posts', 'p')}, {_sums_sql('hashtags', 'h')}
FROM rows WHERE anew = (label_day IN ('18/09/2019', '19/09/2019', '20/09/2019')) GROUP BY ALL
"""
