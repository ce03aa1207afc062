"""Interaction and archive maintenance jobs: current readings, refresh, new versions, compaction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.config import Topics
from topicpulse.operators import interactions as it
from topicpulse.operators.erasure import without_authors
from topicpulse.operators.routing import ingest_feed
from topicpulse.plans.sqlparts import MESSAGES_CTE, NEWEST_OBSERVATION_CTE, POST_COLUMNS_SQL, parse_counter_sql
from topicpulse.schemas import POST
from topicpulse.session import new_run_dir
from topicpulse.sources.documents import export_documents
from topicpulse.sources.tables import Tables
from topicpulse.streaming.archive import kept_archive
from topicpulse.streaming.kept import KeptTable

ADDED_KEYWORDS = {"Sport": ("squadra", "stadio"), "Musica": ("canzone",)}
ERASED_AUTHORS = (48213307, 2100000005)


def latest_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current interaction reading per scraped post, counters parsed to integers."""
    return it.latest_interactions(Tables(spark, tables_dir).interaction_stats)


LATEST_INTERACTIONS_SQL = f"""
WITH o AS (SELECT id_tweet, screen_name, observed_ts, {parse_counter_sql('replies_count')} AS replies,
                  {parse_counter_sql('retweets_count')} AS retweets, {parse_counter_sql('likes_count')} AS likes
           FROM interaction_stats),
r AS (SELECT *, row_number() OVER (PARTITION BY id_tweet ORDER BY observed_ts DESC, likes DESC NULLS LAST,
                                   retweets DESC NULLS LAST, replies DESC NULLS LAST, screen_name DESC) AS rn,
             count(*) OVER (PARTITION BY id_tweet) AS observations FROM o)
SELECT id_tweet, screen_name, observed_ts, replies, retweets, likes, observations FROM r WHERE rn = 1
"""


def refresh_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive with counters overwritten by each post's newest scraped observation."""
    t = Tables(spark, tables_dir)
    return it.refresh_interactions(t.post_archive, t.interaction_stats)


REFRESH_INTERACTIONS_SQL = f"WITH {NEWEST_OBSERVATION_CTE} SELECT {POST_COLUMNS_SQL} FROM refreshed"


def refresh_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The authors whose timelines to scrape next, and since which day: those with posts never refreshed."""
    return it.unread_timelines(refresh_interactions(spark, tables_dir))


REFRESH_WORKLIST_SQL = f"""
WITH {NEWEST_OBSERVATION_CTE},
p AS (SELECT screen_name, id_tweet, min(created_at_Date) AS since FROM refreshed
      GROUP BY screen_name, id_tweet HAVING count(replies_count) = 0)
SELECT screen_name, min(since) AS since, count(*) AS posts FROM p GROUP BY screen_name
"""


def write_refreshed_archive(archive: DataFrame, stats: DataFrame, target: str) -> DataFrame:
    """Write the refreshed archive as a new version at ``target`` and return that version.

    The version goes beside the archive it was computed from, which is never overwritten;
    the returned DataFrame reads the written files, not the lineage.
    """
    it.refresh_interactions(archive, stats).write.mode("errorifexists").partitionBy("category").parquet(target)
    spark = archive.sparkSession
    return spark.read.schema(POST).parquet(target).select(*POST.fieldNames())


def archive_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A refreshed version of the archive, written as a new table beside the old one."""
    t = Tables(spark, tables_dir)
    return write_refreshed_archive(t.post_archive, t.interaction_stats, new_run_dir(spark, "archive_refresh"))


ARCHIVE_REFRESH_SQL = REFRESH_INTERACTIONS_SQL


def archive_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One archive row per (category, id_tweet): the copy with the highest counters."""
    return it.compact_archive(Tables(spark, tables_dir).post_archive)


def archive_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive bulk-written as JSON documents, one per row, read back from the written files."""
    path = new_run_dir(spark, "archive_export")
    export_documents(Tables(spark, tables_dir).post_archive, path)
    keys = F.from_json(F.col("value"), "id_tweet bigint, category string")
    return spark.read.text(path).select(keys["id_tweet"].alias("id_tweet"), keys["category"].alias("category"),
                                        F.col("value").alias("json"))


def interaction_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many likes posts still gain per day, by topic and age, to decide how long to keep scraping them."""
    t = Tables(spark, tables_dir)
    return it.interaction_growth(t.post_archive, t.interaction_stats)


INTERACTION_GROWTH_SQL = f"""
WITH o AS (SELECT id_tweet, observed_ts, max({parse_counter_sql('likes_count')}) AS likes FROM interaction_stats GROUP BY ALL HAVING likes IS NOT NULL),
p AS (SELECT category, id_tweet, min(ingest_ts) AS posted FROM post_archive GROUP BY ALL),
s AS (SELECT category, posted, observed_ts, lead(likes) OVER w - likes AS gained, epoch_us(lead(observed_ts) OVER w) - epoch_us(observed_ts) AS span
      FROM p JOIN o USING (id_tweet) WHERE observed_ts >= posted WINDOW w AS (PARTITION BY category, id_tweet ORDER BY observed_ts))
SELECT category, ((epoch_us(observed_ts) - epoch_us(posted)) // 86400000000)::INT AS age_days, count(*) AS steps,
       sum(gained)::BIGINT AS gained, sum(gained) / (sum(span) / 86400000000) AS likes_per_day
FROM s WHERE span IS NOT NULL GROUP BY ALL
"""


def add_missing_posts(raw: DataFrame, topics: Topics, archive: DataFrame, additions: KeptTable) -> None:
    """Route the whole feed by ``topics`` and add the records that neither the archive nor its additions have.

    They are added at once or, if the job stops before its end, not at all; so running it again adds none twice.
    """
    known = archive.select("category", "id_tweet").union(additions.read().select("category", "id_tweet"))
    additions.add(it.missing_records(ingest_feed(raw, topics), known), additions.next_batch())


def archive_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The posts that the archive lacks after topics got more keywords, added to it by topic and day."""
    t = Tables(spark, tables_dir)
    additions = kept_archive(spark, new_run_dir(spark, "archive_backfill"))
    add_missing_posts(t.raw_posts, Topics.from_table(t.topic_config).with_keywords(ADDED_KEYWORDS), t.post_archive, additions)
    return additions.read()


def author_erasure(spark: SparkSession, tables_dir: str, ids: tuple[int, ...] = ERASED_AUTHORS) -> DataFrame:
    """New versions of all tables that hold posts, without anything of some authors; the rows removed and kept."""
    t = Tables(spark, tables_dir)
    before = {name: getattr(t, name) for name in ("raw_posts", "topic_messages", "post_archive", "interaction_stats")}
    target = new_run_dir(spark, "author_erasure")
    for name, kept in without_authors(*before.values(), ids).items():
        kept.write.parquet(f"{target}/{name}.parquet")
    after = Tables(spark, target)
    count = F.count(F.lit(1))
    counts = [df.agg((count * sign).alias("removed"), (count * kept).alias("kept")).select(F.lit(name).alias("table_name"), "removed", "kept")
              for name in before for df, sign, kept in ((before[name], 1, 0), (getattr(after, name), -1, 1))]
    return reduce(DataFrame.union, counts).groupBy("table_name").agg(F.sum("removed").alias("removed"), F.sum("kept").alias("kept"))


def _erased_sql(table: str, condition: str) -> str:
    return (f"SELECT '{table}' AS table_name, count(*) FILTER (WHERE coalesce({condition}, false)) AS removed, "
            f"count(*) FILTER (WHERE NOT coalesce({condition}, false)) AS kept FROM ")


AUTHOR_ERASURE_SQL = f"""
WITH {MESSAGES_CTE},
own AS (SELECT id AS id_tweet, lower("user".screen_name) AS name FROM raw_posts WHERE "user".id IN (48213307, 2100000005)
        UNION SELECT id_tweet, lower(screen_name) FROM post_archive WHERE id_Author IN (48213307, 2100000005)),
texts AS (SELECT coalesce(s, decode(value)) AS v, reason FROM classified)
{_erased_sql('raw_posts', '"user".id IN (48213307, 2100000005)')} raw_posts UNION ALL
{_erased_sql('post_archive', 'id_Author IN (48213307, 2100000005)')} post_archive UNION ALL
{_erased_sql('interaction_stats', "id_tweet IN (SELECT id_tweet FROM own) OR lower(screen_name) IN (SELECT name FROM own WHERE name <> '')")} interaction_stats
UNION ALL
{_erased_sql('topic_messages', "hit")} (
  SELECT regexp_matches(v, '(^|[^0-9])(48213307|2100000005)([^0-9]|$)') OR (reason = 'malformed' AND
         len(list_filter((SELECT list(DISTINCT name) FROM own WHERE name <> ''), lambda n: contains(lower(v), n))) > 0) AS hit FROM texts)
"""
