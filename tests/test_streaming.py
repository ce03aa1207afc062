"""Streams over several micro-batches equal batch results, and restarts write nothing twice."""

import json
import tempfile

from tests.helpers import config_df, utc
from topicpulse.config import Topics
from topicpulse.schemas import MESSAGE
from topicpulse.sources.messages import decode_messages, valid_posts
from topicpulse.sources.tables import stream_folder
from topicpulse.streaming import archive as arc
from topicpulse.streaming import boards as lb
from topicpulse.streaming import dedup as dd
from topicpulse.streaming import volume as mv
from topicpulse.streaming.common import CATCH_UP, await_all


def message(topic, ts, id_tweet, text="gol calcio", followers=1000, tags=("Roma",), screen_name="anna"):
    body = {"created_at_Date": "2019-09-16", "created_at_Time": "12:00:00", "screen_name": screen_name,
            "id_tweet": id_tweet, "id_Author": 7, "followers_count_author": followers, "text": text,
            "favourites_count": 0, "retweet_count": 0, "likes_count": 0,
            "entities": {"hashtags": [{"text": t, "indices": [0, 1]} for t in tags]},
            "category": topic, "ingest_ts": ts.strftime("%Y-%m-%dT%H:%M:%S.%fZ")}
    return (topic, None, bytearray(json.dumps(body).encode()), ts)


def land(spark, folder, batches, first=0):
    for i, rows in enumerate(batches, start=first):
        spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("errorifexists").parquet(f"{folder}/part={i:03d}")


def batches():
    return [
        [message("Sport", utc(2019, 9, 16, 10, 0, 1), 1), message("Musica", utc(2019, 9, 16, 10, 0, 2), 1)],
        [message("Sport", utc(2019, 9, 16, 10, 0, 40), 2, text="gol rete", tags=()),
         message("Sport", utc(2019, 9, 16, 10, 1, 5), 1)],
        [message("Fitness", utc(2019, 9, 16, 10, 2, 30), 3, text="palestra pesi", tags=("Gym", "gym")),
         ("Sport", None, bytearray(b'{"limit": {"track": 5}}'), utc(2019, 9, 16, 10, 2, 31)),
         ("Sport", None, bytearray(b'{bad'), utc(2019, 9, 16, 10, 2, 32))],
        [message("Sport", utc(2019, 9, 16, 10, 5, 0), 4, followers=5000, screen_name="zeno")],
    ]


def messages_stream(spark, folder):
    return stream_folder(spark, folder, MESSAGE, max_files_per_trigger=1)


def all_messages(spark, folder):
    return spark.read.schema(MESSAGE).parquet(folder)


def test_archive_stream_equals_batch_and_restarts_cleanly(spark):
    root = tempfile.mkdtemp(prefix="archive-")
    src, out, rej, ck = f"{root}/src", f"{root}/archive", f"{root}/rejects", f"{root}/ck"
    land(spark, src, batches()[:3])
    await_all(arc.start_topic_archive(messages_stream(spark, src), out, rej, ck, CATCH_UP))
    land(spark, src, batches()[3:], first=3)
    await_all(arc.start_topic_archive(messages_stream(spark, src), out, rej, ck, CATCH_UP))
    got = arc.read_archive(spark, out)
    want = valid_posts(decode_messages(all_messages(spark, src)))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert got.count() == 6
    assert sorted(r["reason"] for r in arc.read_rejects(spark, rej).collect()) == ["malformed", "no_text"]


def test_live_boards_stream_equals_one_batch(spark):
    topics = Topics.from_table(config_df(spark))
    stop = spark.createDataFrame([("il",)], "word string")
    root = tempfile.mkdtemp(prefix="boards-")
    land(spark, f"{root}/src", batches())
    posts = valid_posts(decode_messages(messages_stream(spark, f"{root}/src")), ["timestamp"])
    await_all([lb.start_live_boards(posts, stop, topics, f"{root}/many", f"{root}/ck1", CATCH_UP)])
    one = valid_posts(decode_messages(all_messages(spark, f"{root}/src")), ["timestamp"])
    parts = lb.pane_partials(one, stop, topics, "timestamp")
    for name, df in parts.items():
        lb.pane_table(spark, f"{root}/one", name).add(df, 0)

    def boards(out):
        panes = [lb.pane_table(spark, out, n).read() for n in (lb.WORD_PANES, lb.HASHTAG_PANES, lb.AUTHOR_PANES)]
        return {k: sorted(map(tuple, v.collect())) for k, v in lb.boards_from_panes(*panes, topics).items()}

    many, single = boards(f"{root}/many"), boards(f"{root}/one")
    assert many == single
    assert len(many["words"]) > 0
    snap = lb.read_snapshot(spark, f"{root}/many")
    ends = {r["window_end"] for r in snap.collect()}
    assert len(ends) == 1
    authors = [r["item"] for r in snap.where("board = 'authors' AND category = 'Sport'").orderBy("rank").collect()]
    assert authors == ["zeno", "anna", "anna", "anna"]


def test_boards_of_silent_topics_are_emptied(spark):
    """The clock goes on while no message comes: after 15 minutes nothing is left on the boards."""
    topics = Topics.from_table(config_df(spark))
    stop = spark.createDataFrame([("il",)], "word string")
    root = tempfile.mkdtemp(prefix="idle-")
    land(spark, f"{root}/src", batches()[:1])
    left = []
    for step, now in enumerate([utc(2019, 9, 16, 10, 14, 59), utc(2019, 9, 16, 10, 15, 12)]):
        spark.createDataFrame([(now,)], "now timestamp").coalesce(1).write.parquet(f"{root}/clock/part={step}")
        posts = valid_posts(decode_messages(messages_stream(spark, f"{root}/src")), ["timestamp"])
        clock = spark.readStream.schema("now timestamp").parquet(f"{root}/clock")
        await_all([lb.start_live_boards(posts, stop, topics, f"{root}/out", f"{root}/ck", CATCH_UP, clock=clock)])
        left.append(lb.read_snapshot(spark, f"{root}/out").select("category").distinct().count())
    assert left == [2, 0]


def test_newest_minute_sums_all_batches_of_its_day(spark):
    root = tempfile.mkdtemp(prefix="newest-")
    land(spark, f"{root}/src", [[message("Sport", utc(2019, 9, 17, 10, 0, 1), 1)], [message("Sport", utc(2019, 9, 16, 10, 0, 2), 2)],
                                [message("Sport", utc(2019, 9, 17, 10, 0, 3), 3), message("Musica", utc(2019, 9, 17, 10, 0, 59), 4)]])
    posts = valid_posts(decode_messages(messages_stream(spark, f"{root}/src")), ["timestamp"])
    await_all([mv.start_arrival_volume(posts, f"{root}/out", f"{root}/ck", CATCH_UP)])
    snapshot = spark.read.parquet(f"{root}/out/{mv.SNAPSHOT_TABLE}").collect()
    assert [(r["label_day"], r["label_time"], r["posts_Sport"], r["posts_Musica"]) for r in snapshot] == [("17/09/2019", "12:01", 2, 1)]


def test_minute_volume_closes_minutes_once(spark):
    root = tempfile.mkdtemp(prefix="minutes-")
    land(spark, f"{root}/src", batches()[:2])
    posts = lambda: valid_posts(decode_messages(messages_stream(spark, f"{root}/src")), ["timestamp"])
    q = mv.start_minute_volume(posts(), f"{root}/out", f"{root}/ck", CATCH_UP)
    await_all([q])
    land(spark, f"{root}/src", batches()[2:], first=2)
    q = mv.start_minute_volume(posts(), f"{root}/out", f"{root}/ck", CATCH_UP)
    await_all([q])
    closed = mv.read_minutes(spark, f"{root}/out", mv.POSTS_TABLE)
    ends = [r["window_end"] for r in closed.collect()]
    assert len(ends) == len(set(ends))
    batch = mv.posts_layout(mv.minute_vectors(valid_posts(decode_messages(all_messages(spark, f"{root}/src")),
                                                          ["timestamp"]), "timestamp"))
    tail = mv.posts_layout(mv.open_minutes(valid_posts(decode_messages(all_messages(spark, f"{root}/src")),
                                                       ["timestamp"]), "timestamp", mv_watermark(q)))
    assert sorted(map(tuple, closed.unionByName(tail).collect())) == sorted(map(tuple, batch.collect()))
    first = closed.orderBy("window_end").first()
    assert (first["label_time"], first["Sport"], first["Musica"]) == ("12:01", 2, 1)


def mv_watermark(q):
    from topicpulse.streaming.common import final_watermark
    return final_watermark(q)


def test_dedup_emits_each_key_once(spark):
    """Copies hours apart, files out of time order and a restart in between."""
    root = tempfile.mkdtemp(prefix="dedup-")
    rows = [message("Sport", utc(2019, 9, 16, 10, 20, 0), 1), message("Musica", utc(2019, 9, 16, 10, 0, 2), 1),
            message("Sport", utc(2019, 9, 16, 16, 0, 0), 3), message("Sport", utc(2019, 9, 16, 10, 0, 1), 1),
            message("Sport", utc(2019, 9, 16, 13, 0, 0), 2), message("Sport", utc(2019, 9, 16, 13, 30, 0), 1)]
    for first in (0, 3):
        land(spark, f"{root}/src", [[r] for r in rows[first:first + 3]], first=first)
        posts = valid_posts(decode_messages(messages_stream(spark, f"{root}/src")), ["timestamp"])
        await_all([dd.start_dedup(posts, f"{root}/out", f"{root}/ck", CATCH_UP)])
    whole = dd.dedup_batch(valid_posts(decode_messages(all_messages(spark, f"{root}/src")), ["timestamp"]))
    found = sorted(map(tuple, dd.read_dedup(spark, f"{root}/out").collect()))
    assert found == sorted(map(tuple, whole.collect()))
    assert [(c, i, n) for c, i, _, n in found] == [("Musica", 1, 1), ("Sport", 1, 3), ("Sport", 2, 1), ("Sport", 3, 1)]
    emitted = sorted((r["category"], r["id_tweet"]) for r in dd.read_new(spark, f"{root}/out").collect())
    assert emitted == [("Musica", 1), ("Sport", 1), ("Sport", 2), ("Sport", 3)]


def test_event_time_minutes_drop_rows_later_than_the_allowance(spark):
    root = tempfile.mkdtemp(prefix="late-")
    land(spark, f"{root}/src", [
        [message("Sport", utc(2019, 9, 16, 10, 0, 5), 1), message("Sport", utc(2019, 9, 16, 10, 2, 0), 2)],
        [message("Sport", utc(2019, 9, 16, 10, 3, 0), 5)],
        [message("Sport", utc(2019, 9, 16, 10, 0, 30), 3), message("Sport", utc(2019, 9, 16, 10, 5, 0), 4)],
    ])
    posts = valid_posts(decode_messages(messages_stream(spark, f"{root}/src")), ["timestamp"])
    await_all([mv.start_minute_volume(posts, f"{root}/out", f"{root}/ck", CATCH_UP, ts="ingest_ts")])
    rows = [(r["label_time"], r["Sport"]) for r in mv.read_minutes(spark, f"{root}/out", mv.POSTS_TABLE).collect()]
    # The minute ending 12:01 local is emitted once the watermark passes it; the post ingested at
    # 10:00:30 UTC arrives after that, beyond the 30-second allowance, and is dropped.
    assert sorted(rows) == [("12:01", 1), ("12:03", 1), ("12:04", 1)]
