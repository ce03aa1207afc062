from pyspark.sql import functions as F

from tests.helpers import config_df, post, posts_df, utc
from topicpulse.config import Topics
from topicpulse.operators import boards as bd
from topicpulse.operators import volume as vol
from topicpulse.operators.ranking import top_k
from topicpulse.operators.windows import SLIDE_SECONDS, SPAN_SECONDS, pane_start, panes_to_windows, sliding_sums, sliding_top_k

STOP = "word string"


def test_minute_labels_and_hourly_rollups(spark):
    # Arrivals (UTC) and topics of the hand-worked volume case; local clock is UTC+2.
    rows = [post("Sport", 1, ts=utc(2019, 9, 16, 8, 58, 30), hashtags=["a", "b"]),
            post("Musica", 2, ts=utc(2019, 9, 16, 8, 59, 30), hashtags=["a"]),
            post("Fitness", 3, ts=utc(2019, 9, 16, 21, 59, 30), hashtags=[]),
            post("Sport", 4, ts=utc(2019, 9, 17, 8, 10, 0), hashtags=["a", "b", "c"])]
    vec = vol.topic_minute_vector(posts_df(spark, rows)).orderBy("window_end").collect()
    assert [(r["label_day"], r["label_time"]) for r in vec] == [
        ("16/09/2019", "10:59"), ("16/09/2019", "11:00"), ("17/09/2019", "00:00"), ("17/09/2019", "10:11")]
    assert [(r["posts_Sport"], r["posts_Musica"], r["posts_Fitness"], r["hashtags_Sport"]) for r in vec] == [
        (1, 0, 0, 2), (0, 1, 0, 0), (0, 0, 1, 0), (1, 0, 0, 3)]
    hourly = vol.hourly_from_minutes(vol.minute_counts(posts_df(spark, rows)))
    got = sorted((r["label_day"], r["hour"], r["category"], r["posts"]) for r in hourly.collect())
    assert got == [("16/09/2019", "10", "Sport", 1), ("16/09/2019", "11", "Musica", 1),
                   ("17/09/2019", "00", "Fitness", 1), ("17/09/2019", "10", "Sport", 1)]


def test_stored_minutes_rollups(spark):
    docs = spark.createDataFrame([("a", [1, 0, 0, 0], "10:59", "16/09/2019"), ("b", [0, 0, 1, 0], "11:00", "16/09/2019"),
                                  ("c", [0, 0, 0, 1], "00:00", "17/09/2019"), ("d", [4, 0, 0, 0], "10:11", "17/09/2019"),
                                  ("e", [None, 0], "10:30", "16/09/2019")],
                                 "doc_id string, tweet_count array<bigint>, date string, time string")
    one_day = vol.hourly_rollup(docs.where(F.col("time") == "16/09/2019"), "tweet_count", "date")
    assert sorted(tuple(r) for r in one_day.collect()) == [("10", 1, 0, 0, 0), ("11", 0, 0, 1, 0)]
    all_days = vol.hourly_rollup(docs, "tweet_count", "date")
    assert sorted(tuple(r) for r in all_days.collect()) == [("00", 0, 0, 0, 1), ("10", 5, 0, 0, 0), ("11", 0, 0, 1, 0)]
    series = vol.hourly_series(all_days, "posts").first()
    assert series["hours"] == ["00", "10", "11"] and series["Sport"] == [0, 5, 0]


def test_panes_equal_direct_sliding_windows(spark):
    rows = [post("Sport", i, ts=utc(2019, 9, 16, 10, 0, s), text=t) for i, (s, t) in
            enumerate([(5, "gol"), (10, "gol rete"), (59, "rete"), (0, "gol")])]
    df = posts_df(spark, rows).withColumn("word", F.explode(F.split("text", " ")))
    panes = df.groupBy(pane_start(F.col("ingest_ts")).alias("pane"), "category", "word").agg(F.count(F.lit(1)).alias("n"))
    got = sliding_sums(panes, ["category", "word"], "n")
    direct = df.groupBy(F.window("ingest_ts", "15 minutes", "10 seconds").start.alias("window_start"),
                        "category", "word").agg(F.count(F.lit(1)).alias("n"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, direct.collect()))


def test_word_seen_twice_is_in_91_windows(spark):
    rows = [post("Sport", 1, ts=utc(2019, 9, 16, 10, 0, 5), text="gol"), post("Sport", 2, ts=utc(2019, 9, 16, 10, 0, 10), text="gol")]
    df = posts_df(spark, rows).withColumn("word", F.explode(F.split("text", " ")))
    panes = df.groupBy(pane_start(F.col("ingest_ts")).alias("pane"), "category", "word").agg(F.count(F.lit(1)).alias("n"))
    counts = sorted(r["n"] for r in sliding_sums(panes, ["category", "word"], "n").collect())
    assert len(counts) == 91 and counts.count(2) == 89 and counts.count(1) == 2


def test_boards_hand_worked(spark):
    topics = Topics.from_table(config_df(spark))
    rows = [post("Sport", 1, "anna", followers=900, hashtags=["SerieA", "seriea"], text="gol"),
            post("Sport", 2, "anna", followers=900, hashtags=["Roma"], text="gol il"),
            post("Sport", 3, "bruno", followers=800, hashtags=[], text="ilario")]
    out = bd.boards(posts_df(spark, rows), spark.createDataFrame([("il",)], STOP), topics, ["category"])
    by = {}
    for r in out.orderBy("rank").collect():
        by.setdefault(r["board"], []).append((r["item"], r["value"]))
    assert by["hashtags"] == [("#seriea", 2), ("#roma", 1)]
    assert by["authors"] == [("anna", 900), ("anna", 900), ("bruno", 800)]
    assert by["words"] == [("gol", 2), ("ilario", 1)]
    docs = {r["board"]: r["document"] for r in bd.board_documents(out, topics).where("category = 'Sport'").collect()}
    assert docs["hashtags"] == '{"hashtags_Count":[{"hashtag_text":"#seriea","hashtag_count":2},' \
                               '{"hashtag_text":"#roma","hashtag_count":1}]}'
    empty = bd.board_documents(out, topics).where("category = 'Musica' AND board = 'words'").first()["document"]
    assert empty == '{"Word_Count":[]}'


def test_sliding_top_k_equals_ranking_whole_windows(spark):
    """Crowded and empty panes, equal rows, and a smaller k for one topic; no step copies a row more than five times."""
    rows = [(utc(2019, 9, 16, 10, i * 7 % 40, i * 10 % 60), "Sport" if i % 3 else "Musica", i * 37 % 23) for i in range(120)]
    panes = spark.createDataFrame([*rows, *rows[:9]], "pane timestamp, category string, n int")
    k = F.when(F.col("category") == "Sport", 4).otherwise(2)
    got = sliding_top_k(panes, ["category"], [F.desc("n")], 4, k)
    want = top_k(panes_to_windows(panes), ["window_start", "category"], [F.desc("n")], 4, k)
    columns = ["window_start", "category", "rank", "n"]
    assert sorted(map(tuple, got.select(columns).collect())) == sorted(map(tuple, want.select(columns).collect()))
    assert all(b % a == 0 and b <= 5 * a for a, b in zip((SLIDE_SECONDS, *SPAN_SECONDS), SPAN_SECONDS))
