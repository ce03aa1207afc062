"""Streaming jobs run over a landed message log or feed, with their results.

Each job reads its table as a stream, runs the streaming job until it has caught up with
everything landed (``availableNow``), then returns what the job wrote. Runs use a fresh
folder under the shared work folder, so every run starts from an empty checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.config import VECTOR_TOPICS, Topics
from topicpulse.plans.engagement import influencer_report
from topicpulse.plans.sqlparts import MESSAGES_CTE, NEWEST_OBSERVATION_CTE, POST_COLUMNS_SQL, influencers_sql
from topicpulse.plans.sqlparts_text import CLEAN_SQL
from topicpulse.schemas import POST_COLUMNS
from topicpulse.sources.messages import decode_messages, valid_posts
from topicpulse.sources.subscription import subscribe
from topicpulse.sources.tables import Tables, read_table, stream_backlog, stream_path, stream_table
from topicpulse.streaming import archive as arc
from topicpulse.streaming import boards as lb
from topicpulse.streaming import dedup as dd
from topicpulse.streaming import feed as fd
from topicpulse.streaming import influencers as inf
from topicpulse.streaming import silences as sl
from topicpulse.streaming import volume as mv
from topicpulse.streaming.common import CATCH_UP, RunFolders, await_all, final_watermark
from topicpulse.streaming.kept import start_kept_table

LATE_AFTER_SECONDS = 30
OLDEST_ARCHIVED_DAY = "2019-09-19"
ARCHIVE_BATCHES = 16  # micro-batches in which the archive catches up with the log
SUBSCRIBED_TOPICS = ("Sport", "Musica")
SUBSCRIBED_SINCE = "2019-09-19T00:00:00Z"


def _message_posts(spark, tables_dir, stream: bool) -> DataFrame:
    src = stream_table(spark, tables_dir, "topic_messages") if stream else read_table(spark, tables_dir, "topic_messages")
    return valid_posts(decode_messages(src), ["topic", "timestamp"])


def _run_archive(spark, tables_dir) -> RunFolders:
    run = RunFolders.fresh(spark, "topic_archive")
    await_all(arc.start_topic_archive(stream_table(spark, tables_dir, "topic_messages"), run.out("archive"),
                                      run.out("rejects"), run.checkpoint("archive"), CATCH_UP))
    return run


def topic_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid topic message archived as a typed post row, partitioned by topic and day."""
    return arc.read_archive(spark, _run_archive(spark, tables_dir).out("archive"))


def archive_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streamed archive without the days past the retention limit, its small files merged."""
    run = RunFolders.fresh(spark, "archive_retention")
    posts = valid_posts(decode_messages(stream_backlog(spark, tables_dir, "topic_messages", ARCHIVE_BATCHES)))
    archive = arc.kept_archive(spark, run.out("archive"))
    await_all([start_kept_table(posts, archive, lambda: OLDEST_ARCHIVED_DAY, run.checkpoint("archive"), CATCH_UP)])
    archive.tidy(OLDEST_ARCHIVED_DAY)
    return archive.read()


def message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic messages the decoder rejects, with the reason, written beside the archive."""
    return arc.read_rejects(spark, _run_archive(spark, tables_dir).out("rejects"))


def late_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages that reached the log more than 30 s after ingest, to size the lateness allowance."""
    posts = _message_posts(spark, tables_dir, stream=False).where(F.col("ingest_ts").isNotNull())
    lag = (F.unix_micros("timestamp") - F.unix_micros("ingest_ts")) / F.lit(1_000_000.0)
    return posts.select("topic", "id_tweet", "ingest_ts", "timestamp", lag.alias("lag_seconds")) \
        .where(F.col("lag_seconds") > LATE_AFTER_SECONDS)


def message_dedup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redelivered messages dropped in the stream: each post's first message per topic, with copies."""
    run = RunFolders.fresh(spark, "message_dedup")
    await_all([dd.start_dedup(_message_posts(spark, tables_dir, stream=True), run.out("dedup"), run.checkpoint("dedup"), CATCH_UP)])
    return dd.read_dedup(spark, run.out("dedup"))


def feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw feed routed into per-topic post records, published as JSON to per-topic folders."""
    topics = Topics.from_table(Tables(spark, tables_dir).topic_config)
    run = RunFolders.fresh(spark, "feed_ingest")
    await_all(fd.start_feed_ingest(stream_table(spark, tables_dir, "raw_posts"), topics, run.out("topics"),
                                   run.out("quarantine"), run.checkpoint("feed"), CATCH_UP))
    return valid_posts(decode_messages(fd.read_published(spark, run.out("topics")))).select(*POST_COLUMNS)


def topic_subscription(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The messages of two topics from an instant on, as they were sent."""
    run = RunFolders.fresh(spark, "topic_subscription")
    messages = subscribe(spark, stream_path(tables_dir, "topic_messages"), list(SUBSCRIBED_TOPICS), SUBSCRIBED_SINCE, run.checkpoint("position"))
    await_all([messages.writeStream.format("parquet").option("checkpointLocation", run.checkpoint("messages")).trigger(**CATCH_UP)
              .start(run.out("messages"))])
    return spark.read.schema(messages.schema).parquet(run.out("messages"))


def influencer_live_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post of an author on its topic's influencer report, announced once as it arrives."""
    run = RunFolders.fresh(spark, "influencer_live_posts")
    influencer_report(spark, tables_dir).write.parquet(run.out("report"))
    posts = _message_posts(spark, tables_dir, stream=True)
    await_all([inf.start_live_posts(posts, spark.read.parquet(run.out("report")), run.out("posts"), run.checkpoint("posts"), CATCH_UP)])
    return inf.read_live_posts(spark, run.out("posts"))


def topic_silences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stretches of more than 15 minutes without a message of a topic, those that still last included."""
    run = RunFolders.fresh(spark, "topic_silences")
    posts = _message_posts(spark, tables_dir, stream=True)
    await_all([sl.start_silence_reports(posts, run.out("silences"), run.checkpoint("silences"), CATCH_UP)])
    return sl.read_silences(spark, run.out("silences"))


def _run_boards(spark, tables_dir):
    t = Tables(spark, tables_dir)
    topics = Topics.from_table(t.topic_config)
    run = RunFolders.fresh(spark, "live_boards")
    q = lb.start_live_boards(_message_posts(spark, tables_dir, stream=True), t.stop_words, topics,
                             run.out("boards"), run.checkpoint("boards"), CATCH_UP)
    await_all([q])
    out = run.out("boards")
    panes = [lb.pane_table(spark, out, name).read() for name in (lb.WORD_PANES, lb.HASHTAG_PANES, lb.AUTHOR_PANES)]
    return topics, out, panes


def live_word_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic, the most used words of every 15-minute window sliding by 10 s, from the message stream."""
    topics, _, panes = _run_boards(spark, tables_dir)
    return lb.boards_from_panes(*panes, topics)["words"]


def live_hashtag_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic, the most used hashtags of every 15-minute window sliding by 10 s."""
    topics, _, panes = _run_boards(spark, tables_dir)
    return lb.boards_from_panes(*panes, topics)["hashtags"]


def live_author_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic, the posts of the most followed authors of every 15-minute window sliding by 10 s."""
    topics, _, panes = _run_boards(spark, tables_dir)
    return lb.boards_from_panes(*panes, topics)["authors"]


def live_board_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest word, hashtag and author boards of each topic, as last written by the stream."""
    _, out, _ = _run_boards(spark, tables_dir)
    return lb.read_snapshot(spark, out)


def _run_minutes(spark, tables_dir, ts: str):
    run = RunFolders.fresh(spark, f"minute_volume_{ts}")
    posts = _message_posts(spark, tables_dir, stream=True)
    if ts == "timestamp":
        await_all([mv.start_arrival_volume(posts, run.out("minutes"), run.checkpoint("minutes"), CATCH_UP)])
        return mv.read_vectors(spark, run.out("minutes"))
    q = mv.start_minute_volume(posts, run.out("minutes"), run.checkpoint("minutes"), CATCH_UP, ts=ts)
    await_all([q])
    src = read_table(spark, tables_dir, "topic_messages")
    tail = mv.open_minutes(valid_posts(decode_messages(src), ["topic", "timestamp"]), ts, final_watermark(q))
    return mv.read_vectors(spark, run.out("minutes")).unionByName(tail)


def minute_post_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per topic in each minute of message arrival, one four-topic row per minute, stored."""
    return mv.posts_layout(_run_minutes(spark, tables_dir, "timestamp"))


def minute_hashtag_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtag uses per topic in each minute of message arrival, one four-topic row per minute, stored."""
    return mv.hashtags_layout(_run_minutes(spark, tables_dir, "timestamp"))


def minute_volume_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest minute's post and hashtag counts per topic, for the live volume view."""
    return mv.newest_minute(_run_minutes(spark, tables_dir, "timestamp"))


def event_time_minute_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute posts and hashtags per topic on ingest time, with a 30-second lateness allowance."""
    return _run_minutes(spark, tables_dir, "ingest_ts")




TOPIC_ARCHIVE_SQL = f"WITH {MESSAGES_CTE} SELECT {POST_COLUMNS_SQL} FROM mposts"

ARCHIVE_RETENTION_SQL = f"{TOPIC_ARCHIVE_SQL} WHERE created_at_Date IS NULL OR created_at_Date >= '{OLDEST_ARCHIVED_DAY}'"

TOPIC_SUBSCRIPTION_SQL = """
SELECT topic, "timestamp", value FROM topic_messages WHERE topic IN ('Sport', 'Musica') AND "timestamp" >= TIMESTAMPTZ '2019-09-19 00:00:00+00'
"""

INFLUENCER_LIVE_POSTS_SQL = f"""
WITH {NEWEST_OBSERVATION_CTE}, {MESSAGES_CTE}, report AS ({influencers_sql('refreshed')})
SELECT m.category, m.id_tweet, m.screen_name, min(m."timestamp") AS first_timestamp, any_value(r.followers) AS followers,
       any_value(r.engagement_rate) AS engagement_rate, first(m.text ORDER BY m."timestamp", m.text) AS text
FROM mposts m JOIN report r ON m.category = r.category AND m.screen_name = r.screen_name WHERE m.id_tweet IS NOT NULL GROUP BY ALL
"""

TOPIC_SILENCES_SQL = f"""
WITH {MESSAGES_CTE},
s AS (SELECT category, "timestamp" AS last_message, lead("timestamp") OVER (PARTITION BY category ORDER BY "timestamp") AS resumed_at,
             max("timestamp") OVER () AS newest FROM mposts WHERE category IS NOT NULL)
SELECT category, last_message, resumed_at FROM s WHERE coalesce(resumed_at, newest) - last_message > INTERVAL 15 MINUTE
"""

MESSAGE_REJECTS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT topic, "timestamp", coalesce(s, decode(value)) AS value, reason FROM classified WHERE reason IS NOT NULL
"""

LATE_MESSAGE_REPORT_SQL = f"""
WITH {MESSAGES_CTE}
SELECT topic, id_tweet, ingest_ts, "timestamp", (epoch_us("timestamp") - epoch_us(ingest_ts)) / 1e6 AS lag_seconds
FROM mposts WHERE ingest_ts IS NOT NULL AND (epoch_us("timestamp") - epoch_us(ingest_ts)) / 1e6 > 30
"""

MESSAGE_DEDUP_STREAM_SQL = f"""
WITH {MESSAGES_CTE}
SELECT category, id_tweet, min("timestamp") AS first_timestamp, count(*) AS copies
FROM mposts WHERE category IS NOT NULL AND id_tweet IS NOT NULL GROUP BY ALL
"""

_LOCAL = "timezone('Etc/GMT-2', window_end)"
_TOPICS = "('Sport', 'Fashion', 'Musica', 'Fitness')"


def _minute_sql(measure: str, prefix: str = "") -> str:
    if measure == "posts":
        aggs = ", ".join(f"count(*) FILTER (WHERE category = '{t}') AS {prefix}{t}" for t in VECTOR_TOPICS)
    else:
        aggs = ", ".join(f"coalesce(sum(coalesce(len(entities.hashtags), 0)) FILTER (WHERE category = '{t}'), 0)::BIGINT"
                         f" AS {prefix}{t}" for t in VECTOR_TOPICS)
    return aggs


def _minutes_sql(ts: str, select: str) -> str:
    return f"""
WITH {MESSAGES_CTE},
m AS (SELECT time_bucket(INTERVAL 1 MINUTE, {ts}) + INTERVAL 1 MINUTE AS window_end,
             {_minute_sql('posts', 'posts_')}, {_minute_sql('hashtags', 'hashtags_')}
      FROM mposts WHERE category IN {_TOPICS} GROUP BY 1),
v AS (SELECT window_end, strftime({_LOCAL}, '%d/%m/%Y') AS label_day, strftime({_LOCAL}, '%H:%M') AS label_time,
             * EXCLUDE (window_end) FROM m)
{select}
"""


MINUTE_POST_VOLUME_SQL = _minutes_sql('"timestamp"', "SELECT window_end, label_day, label_time, " + ", ".join(
    f"posts_{t} AS {t}" for t in VECTOR_TOPICS) + " FROM v")
MINUTE_HASHTAG_VOLUME_SQL = _minutes_sql('"timestamp"', "SELECT window_end, label_day, label_time, " + ", ".join(
    f"hashtags_{t} AS {t}" for t in VECTOR_TOPICS) + " FROM v")
MINUTE_VOLUME_SNAPSHOT_SQL = _minutes_sql('"timestamp"', "SELECT * FROM v ORDER BY window_end DESC LIMIT 1")

_WORDS_FROM_MESSAGES = f"""
mclean AS (SELECT "timestamp", category, list_filter(string_split({CLEAN_SQL}, ' '), lambda x: x <> '') AS toks
           FROM mposts WHERE category IS NOT NULL),
mwords AS (SELECT "timestamp", category, unnest(toks) AS word FROM mclean WHERE len(toks) > 0),
mkept AS (SELECT * FROM mwords WHERE word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)),
mtags0 AS (SELECT "timestamp", category, unnest(entities.hashtags) AS tag FROM mposts
           WHERE category IS NOT NULL AND entities.hashtags IS NOT NULL),
mtags AS (SELECT "timestamp", category, '#' || lower(tag.text) AS hashtag FROM mtags0 WHERE tag.text IS NOT NULL)
"""

_PANE = "to_timestamp(floor(epoch(\"timestamp\") / 10) * 10)"

LIVE_WORD_BOARD_SQL = f"""
WITH {MESSAGES_CTE}, {_WORDS_FROM_MESSAGES},
p AS (SELECT {_PANE} AS pane, category, word, count(*) AS c FROM mkept GROUP BY ALL),
w AS (SELECT pane - to_seconds(j * 10) AS window_start, category, word, sum(c)::BIGINT AS count
      FROM p, range(0, 90) t(j) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start, category ORDER BY count DESC, word) AS rank FROM w)
SELECT r.window_start, r.window_start + INTERVAL 15 MINUTE AS window_end, r.category, r.rank::INT AS rank, r.word, r.count
FROM r JOIN topic_config c USING (category) WHERE r.rank <= c.top_words
"""

LIVE_HASHTAG_BOARD_SQL = f"""
WITH {MESSAGES_CTE}, {_WORDS_FROM_MESSAGES},
p AS (SELECT {_PANE} AS pane, category, hashtag, count(*) AS c FROM mtags GROUP BY ALL),
w AS (SELECT pane - to_seconds(j * 10) AS window_start, category, hashtag, sum(c)::BIGINT AS count
      FROM p, range(0, 90) t(j) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start, category ORDER BY count DESC, hashtag) AS rank FROM w)
SELECT r.window_start, r.window_start + INTERVAL 15 MINUTE AS window_end, r.category, r.rank::INT AS rank, r.hashtag, r.count
FROM r JOIN topic_config c USING (category) WHERE r.rank <= c.top_hashtags
"""

LIVE_AUTHOR_BOARD_SQL = f"""
WITH {MESSAGES_CTE},
e AS (SELECT {_PANE} AS pane, category, screen_name, id_tweet, followers_count_author AS followers FROM mposts
      WHERE category IS NOT NULL AND followers_count_author IS NOT NULL),
w AS (SELECT pane - to_seconds(j * 10) AS window_start, category, screen_name, id_tweet, followers
      FROM e, range(0, 90) t(j)),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start, category
                                   ORDER BY followers DESC, screen_name, id_tweet) AS rank FROM w)
SELECT r.window_start, r.window_start + INTERVAL 15 MINUTE AS window_end, r.category, r.rank::INT AS rank,
       r.screen_name, r.id_tweet, r.followers
FROM r JOIN topic_config c USING (category) WHERE r.rank <= c.top_authors
"""

LIVE_BOARD_SNAPSHOT_SQL = f"""
WITH {MESSAGES_CTE}, {_WORDS_FROM_MESSAGES},
b AS (SELECT to_timestamp(floor(epoch(max("timestamp")) / 10) * 10 + 10) AS hi FROM mposts),
lim AS (SELECT hi, hi - INTERVAL 15 MINUTE AS lo FROM b),
wc AS (SELECT category, word AS item, count(*) AS value FROM mkept, lim WHERE "timestamp" >= lo AND "timestamp" < hi GROUP BY ALL),
hc AS (SELECT category, hashtag AS item, count(*) AS value FROM mtags, lim WHERE "timestamp" >= lo AND "timestamp" < hi GROUP BY ALL),
ac AS (SELECT category, screen_name AS item, followers_count_author AS value, id_tweet FROM mposts, lim
       WHERE "timestamp" >= lo AND "timestamp" < hi AND category IS NOT NULL AND followers_count_author IS NOT NULL),
r AS (
  SELECT category, 'words' AS board, row_number() OVER (PARTITION BY category ORDER BY value DESC, item) AS rank, item, value FROM wc
  UNION ALL
  SELECT category, 'hashtags', row_number() OVER (PARTITION BY category ORDER BY value DESC, item), item, value FROM hc
  UNION ALL
  SELECT category, 'authors', row_number() OVER (PARTITION BY category ORDER BY value DESC, item, id_tweet), item, value FROM ac)
SELECT r.category, r.board, r.rank::INT AS rank, r.item, r.value, (SELECT hi FROM lim) AS window_end
FROM r JOIN topic_config c USING (category)
WHERE r.rank <= CASE r.board WHEN 'words' THEN c.top_words WHEN 'hashtags' THEN c.top_hashtags ELSE c.top_authors END
"""
