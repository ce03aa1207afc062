from topicpulse.config import Topics
from topicpulse.functions.text import select_text
from topicpulse.operators.routing import ingest_feed, route_topics
from topicpulse.schemas import RAW_POST

TOPICS = [("Sport", 0, ["sport", "calcio", "basket", "tennis"], 750, 10.0, 25, 10, 10),
          ("Fashion", 1, ["fashion", "moda", "sfilata"], 750, 10.0, 25, 10, 10),
          ("Musica", 2, ["musica", "rock", "rap", "hip pop", "concerto"], 500, 5.0, 25, 10, 10),
          ("Fitness", 3, ["fitness", "palestra", "workout", "pesi"], 750, 3.0, 25, 10, 25)]
CONFIG = ("category string, position int, keywords array<string>, min_followers bigint, min_rate double, "
          "top_words int, top_authors int, top_hashtags int")


def topics(spark):
    return Topics.from_table(spark.createDataFrame(TOPICS, CONFIG))


def raw(spark, rows):
    full = []
    for i, (text, ext, rt) in enumerate(rows):
        full.append((i, "Mon Sep 16 10:00:03 +0000 2019", text, "it", None,
                     (7, "anna", 900, 1, 2, 3, None), (ext,) if ext else None, (rt,) if rt else None, None))
    return spark.createDataFrame(full, RAW_POST)


# Routing cases: short text, extended text, retweeted text, and the topics of the fed post.
ROUTING_CASES = [
    ("CALCIO e musica", None, None, ["Sport", "Musica"]),
    ("il trasporto pubblico", None, None, ["Sport"]),
    ("terapia comoda", None, None, ["Fashion", "Musica"]),
    ("hip hop", None, None, []),
    ("RT @a: calcio", None, None, []),
    ("RTL trasmette musica", None, None, []),
    ("rt calcio", None, None, ["Sport"]),
    ("guarda qui", "guarda qui il tennis", None, []),
    ("guarda qui", None, "Tennis", ["Sport"]),
]


def test_routing_hand_worked(spark):
    df = raw(spark, [(t, e, r) for t, e, r, _ in ROUTING_CASES])
    records = ingest_feed(df, topics(spark)).select("id_tweet", "category").collect()
    got = {}
    for r in records:
        got.setdefault(r["id_tweet"], []).append(r["category"])
    for i, case in enumerate(ROUTING_CASES):
        assert sorted(got.get(i, [])) == sorted(case[3]), case


def test_route_topics_keeps_retweets_and_skips_null_text(spark):
    df = raw(spark, [("RT @a: calcio", None, None), (None, None, None)])
    assert [r["category"] for r in route_topics(df, topics(spark)).collect()] == ["Sport"]


def test_select_text_prefers_extended(spark):
    df = raw(spark, [("caffè corto… https://t.co/x", "caffè lungo", None), ("più", None, None)])
    got = {r["id"]: r["selected"] for r in select_text(df).collect()}
    assert got == {0: "caffè lungo", 1: "piu"}


def test_record_layout(spark):
    df = raw(spark, [("calcio e moda", None, None)]).drop("ingest_ts") \
        .selectExpr("*", "TIMESTAMP'2019-09-16 21:58:30Z' AS ingest_ts")
    rec = ingest_feed(df, topics(spark)).orderBy("category").collect()
    assert [r["category"] for r in rec] == ["Fashion", "Sport"]
    r = rec[0]
    assert (r["created_at_Date"], r["created_at_Time"]) == ("2019-09-16", "23:58:30")
    assert r["likes_count"] == 0 and r["replies_count"] is None and r["screen_name"] == "anna"
