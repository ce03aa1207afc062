"""Subscriptions and live announcements over several micro-batches and restarts."""

import tempfile

import pytest

from tests.helpers import utc
from tests.test_streaming import all_messages, land, message, messages_stream
from topicpulse.sources.messages import decode_messages, valid_posts
from topicpulse.sources.subscription import EARLIEST, LATEST, kafka_options, subscribe
from topicpulse.streaming import influencers as inf
from topicpulse.streaming.common import CATCH_UP, await_all


def day(n, topic="Sport", id_tweet=1):
    return message(topic, utc(2019, 9, n, 10, 0), id_tweet)


@pytest.mark.parametrize("start,first", [(EARLIEST, [16, 18, 20]), ("2019-09-18T10:00:00Z", [18, 20]), (LATEST, [])])
def test_each_start_is_remembered(spark, start, first):
    """Messages of a restart count by the first start; a later one, and a late message, change nothing."""
    root = tempfile.mkdtemp(prefix="subscribe-")
    land(spark, f"{root}/log", [[day(16), day(17, "Fashion"), day(18)], [("Musica", None, bytearray(b"{bad"), utc(2019, 9, 20, 10, 0))]])

    def run(start):
        stream = subscribe(spark, f"{root}/log", ["Sport", "Musica"], start, f"{root}/position", max_files_per_trigger=1)
        await_all([stream.writeStream.format("parquet").option("checkpointLocation", f"{root}/ck").trigger(**CATCH_UP).start(f"{root}/out")])
        rows = spark.read.schema(stream.schema).parquet(f"{root}/out").collect()
        return sorted(r["timestamp"].day for r in rows)

    assert run(start) == first
    land(spark, f"{root}/log", [[day(17), day(21), day(21)]], first=2)
    assert run(EARLIEST if start == LATEST else LATEST) == sorted(first + ([21, 21] if start.startswith("2019") else [17, 21, 21]))


def test_topics_are_compared_exactly(spark):
    root = tempfile.mkdtemp(prefix="subscribe-")
    land(spark, f"{root}/log", [[day(16), day(17, "sport"), day(18, "Musica")]])
    counts = {}
    for i, topics in enumerate([["Sport"], ["Musica"], ["Sport", "Musica"]]):
        stream = subscribe(spark, f"{root}/log", topics, EARLIEST, f"{root}/position{i}")
        await_all([stream.writeStream.format("parquet").option("checkpointLocation", f"{root}/ck{i}").trigger(**CATCH_UP).start(f"{root}/out{i}")])
        counts[i] = spark.read.schema(stream.schema).parquet(f"{root}/out{i}").count()
    assert counts == {0: 1, 1: 1, 2: 2}


def test_kafka_options():
    assert kafka_options(["Sport", "Musica"], LATEST) == {"subscribe": "Sport,Musica", "startingOffsets": "latest"}
    assert kafka_options(["Sport"], "1970-01-01T00:00:02")["startingTimestamp"] == "2000"


def test_influencers_posts_are_announced_once(spark):
    """Copies before and after a restart, a copy with an earlier time, another topic, and a newer report."""
    root = tempfile.mkdtemp(prefix="influencers-")
    schema = "category string, screen_name string, followers bigint, engagement_rate double, posts bigint"
    at = lambda minute, **more: message(more.pop("topic", "Sport"), utc(2019, 9, 16, 10, minute), more.pop("id_tweet", 1), **more)
    parts = [[[at(5), at(6, screen_name="Anna")], [at(7), at(8, topic="Musica")]],
             [[at(3, text="prima")], [at(9, id_tweet=2), at(9, screen_name="zeno", id_tweet=3)]]]
    announced = []
    for i, batches in enumerate(parts):
        land(spark, f"{root}/src", batches, first=2 * i)
        spark.createDataFrame([("Sport", "anna", 900 + i, 12.5, 3)] + [("Sport", "zeno", 5, 11.0, 1)] * i, schema).write.parquet(f"{root}/report{i}")
        posts = valid_posts(decode_messages(messages_stream(spark, f"{root}/src")), ["timestamp"])
        await_all([inf.start_live_posts(posts, spark.read.parquet(f"{root}/report{i}"), f"{root}/out", f"{root}/ck", CATCH_UP)])
        announced.append(sorted((r["id_tweet"], r["screen_name"]) for r in inf.read_announcements(spark, f"{root}/out").collect()))
    assert announced == [[(1, "anna")], [(1, "anna"), (2, "anna"), (3, "zeno")]]
    final = {r["id_tweet"]: (r["first_timestamp"].minute, r["followers"], r["text"]) for r in inf.read_live_posts(spark, f"{root}/out").collect()}
    assert final == {1: (3, 901, "prima"), 2: (9, 901, "gol calcio"), 3: (9, 5, "gol calcio")}
    assert all_messages(spark, f"{root}/src").count() == 7
