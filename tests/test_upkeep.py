"""Jobs that mend stored tables, on invented rows: running them again changes nothing."""

import tempfile
from datetime import timedelta

from tests.helpers import config_df, post, posts_df, utc
from topicpulse.config import Topics
from topicpulse.operators import volume as vol
from topicpulse.operators.erasure import without_authors
from topicpulse.plans.interactions import add_missing_posts
from topicpulse.schemas import INTERACTION_STATS, MESSAGE, MINUTE_HASHTAGS, MINUTE_POSTS, RAW_POST
from topicpulse.streaming import silences as sl
from topicpulse.streaming.archive import kept_archive
from topicpulse.streaming.common import CATCH_UP, await_all

START = utc(2019, 9, 16, 10, 0)


def raw(i, text, author=7, name="anna", minute=0, lang="it"):
    return (i, "", text, lang, START + timedelta(minutes=minute), (author, name, 10, 1, 1, 1, ""), None, None, None)


def test_backfill_adds_each_missing_post_once(spark):
    feed = spark.createDataFrame([raw(1, "la squadra vince", minute=5), raw(1, "la squadra vince", minute=3), raw(1, "la squadra perde", minute=3),
                                  raw(2, "sport e canzone"), raw(3, "squadra", lang="en"), raw(4, "RT squadra"), raw(5, None), raw(6, "altro")], RAW_POST)
    archive = posts_df(spark, [post("Sport", 2)])
    topics = Topics.from_table(config_df(spark)).with_keywords({"Sport": ["Squadra"], "Musica": ["canzone"]})
    folder = tempfile.mkdtemp(prefix="backfill-")
    for _ in range(2):
        additions = kept_archive(spark, folder)
        add_missing_posts(feed, topics, archive, additions)
        got = sorted((r["category"], r["id_tweet"], r["text"], r["created_at_Time"]) for r in additions.read().collect())
        assert got == [("Musica", 2, "sport e canzone", "12:00:00"), ("Sport", 1, "la squadra perde", "12:03:00")]


def test_erasure_by_id_and_by_former_names(spark):
    """Invented authors 7 and 70; a longer number that holds 7, mentions, and a message cut off in the middle."""
    feed = spark.createDataFrame([raw(1, "a"), raw(2, "ciao @anna", author=70, name="bea"), raw(3, "b", name="")], RAW_POST)
    archive = posts_df(spark, [post(id_tweet=4, screen_name="Old_Anna")[:5] + (7,) + post(screen_name="Old_Anna")[6:], post(id_tweet=5)])
    values = [b'{"text": "x", "id_Author": 7}', b'{"text": "x", "id_Author": 70}', b'{"screen_name": "OLD_anna", "te',
              b'{"text": "ciao anna"}', b"\xff anna", None]
    messages = spark.createDataFrame([("Sport", None, v, START) for v in values], MESSAGE)
    stats = spark.createDataFrame([(n, i, None, START, "1", "1", "1") for n, i in [("ANNA", 9), ("bea", 4), ("bea", 2), ("bea", 3), ("bea", 9)]], INTERACTION_STATS)
    kept = without_authors(feed, messages, archive, stats, [7])
    assert [r["id"] for r in kept["raw_posts"].collect()] == [2]
    assert [bytes(r["value"]) if r["value"] is not None else None for r in kept["topic_messages"].collect()] == [values[1], values[3], None]
    assert [r["id_tweet"] for r in kept["post_archive"].collect()] == [5]
    assert sorted((r["screen_name"], r["id_tweet"]) for r in kept["interaction_stats"].collect()) == [("bea", 2), ("bea", 9)]
    again = without_authors(*kept.values(), [7])
    assert all(again[name].count() == kept[name].count() for name in kept)
    assert all(df.count() == full.count() for df, full in zip(without_authors(feed, messages, archive, stats, []).values(), (feed, messages, archive, stats)))


def test_repaired_days_are_the_same_after_another_repair(spark):
    """A post in the day's first minute, one in its last, and one at midnight, whose minute is the next day's."""
    rows = [post("Sport", 1, ts=utc(2019, 9, 17, 21, 59, 30), hashtags=["a", "b"]), post("Musica", 2, ts=utc(2019, 9, 18, 21, 58, 59)),
            post("Sport", 3, ts=utc(2019, 9, 18, 21, 59)), post("other", 4, ts=utc(2019, 9, 18, 12, 0))]
    days = ["18/09/2019"]
    log = posts_df(spark, rows)
    vectors = vol.topic_minute_vector(log.where(vol.labelled_on(log.ingest_ts, days)))
    posts = spark.createDataFrame([("x", [5, 0, 0, 0], "08:00", "18/09/2019"), ("y", [0, None, 2, 0], "08:00", "19/09/2019")], MINUTE_POSTS)
    tags = spark.createDataFrame([("z", [1, 1, 1, 1], "19/09/2019", "09:00")], MINUTE_HASHTAGS)
    earlier = None
    for _ in range(2):
        new_posts = vol.with_days_replaced(posts, "time", days, vol.post_documents(vectors))
        new_tags = vol.with_days_replaced(tags, "date", days, vol.hashtag_documents(vectors))
        got = sorted(map(tuple, vol.stored_minute_vector(new_posts, new_tags).collect()))
        assert got == [("18/09/2019", "00:00", 1, 0, 0, 0, 2, 0, 0, 0), ("18/09/2019", "23:59", 0, 0, 1, 0, 0, 0, 0, 0),
                       ("19/09/2019", "08:00", 0, 0, 2, 0, 0, 0, 0, 0), ("19/09/2019", "09:00", 0, 0, 0, 0, 1, 1, 1, 1)]
        ids = sorted(r["doc_id"] for r in new_posts.union(new_tags).select("doc_id").collect())
        assert len(set(ids)) == len(ids) and all(len(i) == 24 for i in ids if i not in "xyz")
        assert earlier in (None, ids)
        posts, tags, earlier = new_posts, new_tags, ids


def test_silences_are_reported_once_while_they_last(spark):
    """Invented messages in several batches with a restart, one of them late and splitting a silence; the clock alone reports Sport."""
    root = tempfile.mkdtemp(prefix="silences-")
    batches = [[("Sport", 0), ("Musica", 0), (None, 5)], [("Sport", 15), ("Musica", 40)], [("Musica", 20), ("Musica", 50)]]
    ticks = [0, 29, 55]
    for half in (range(2), range(2, 3)):
        for i in half:
            rows = [(c, START + timedelta(minutes=m)) for c, m in batches[i]]
            spark.createDataFrame(rows, "category string, timestamp timestamp").coalesce(1).write.parquet(f"{root}/src/part={i}")
            spark.createDataFrame([(START + timedelta(minutes=ticks[i]),)], "now timestamp").coalesce(1).write.parquet(f"{root}/clock/part={i}")
        one = spark.readStream.option("maxFilesPerTrigger", "1")
        posts = one.schema("category string, timestamp timestamp").parquet(f"{root}/src")
        await_all([sl.start_silence_reports(posts, f"{root}/out", f"{root}/ck", CATCH_UP, clock=one.schema("now timestamp").parquet(f"{root}/clock"))])

    def minutes(df, *columns):
        return sorted((r["category"], *[r[c] and int((r[c].timestamp() - START.timestamp()) / 60) for c in columns]) for r in df.collect())

    assert minutes(sl.read_silences(spark, f"{root}/out"), "last_message", "resumed_at") == [
        ("Musica", 0, 20), ("Musica", 20, 40), ("Sport", 15, None)]
    assert minutes(sl.report_table(spark, f"{root}/out").read(), "last_message") == [("Sport", 15)]
