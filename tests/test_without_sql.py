"""Jobs whose result is approximate, a document or a round trip, checked against exact versions."""

import json
import math
import os
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from topicpulse.config import Topics
from topicpulse.operators.routing import ingest_feed
from topicpulse.plans import boards, engagement, interactions, live, words
from topicpulse.schemas import POST_COLUMNS
from topicpulse.sources.tables import Tables


def half_up(x: float, places: int = 6) -> float:
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_percentiles_within_rank_tolerance(spark, tables):
    got = {r["category"]: r for r in engagement.engagement_rate_percentiles(spark, tables).collect()}
    rates = engagement.post_engagement_rate(spark, tables).where(F.col("rate").isNotNull())
    for category, r in got.items():
        values = sorted(x["rate"] * 100 for x in rates.where(F.col("category") == category).collect())
        n = len(values)
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - r[col]) < 1e-12]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_frequent_words_thresholds(spark, tables):
    counts = words.word_counts_by_topic(spark, tables)
    totals = {r["category"]: r["n"] for r in counts.groupBy("category").agg(F.sum("count").alias("n")).collect()}
    exact = {(r["category"], r["word"]): r["count"] for r in counts.collect()}
    got = {(r["category"], r["word"]): r["count"] for r in words.frequent_words_approx(spark, tables).collect()}
    for (category, word), n in exact.items():
        if n >= 0.01 * totals[category]:
            assert (category, word) in got
        if n < 0.009 * totals[category]:
            assert (category, word) not in got
    for key, n in got.items():
        assert abs(n - exact[key]) <= 0.001 * totals[key[0]]


def test_compaction_keeps_best_copy_per_key(spark, tables):
    archive = Tables(spark, tables).post_archive
    got = interactions.archive_compaction(spark, tables)
    assert got.count() == archive.select("category", "id_tweet").distinct().count()
    assert got.columns == POST_COLUMNS

    def best(df):
        return df.groupBy("category", "id_tweet").agg(F.max(F.struct(
            "likes_count", "retweet_count", "replies_count", "favourites_count")).alias("b"))

    assert sorted(map(tuple, best(got).collect())) == sorted(map(tuple, best(archive).collect()))
    a = archive.select(*[F.col(c).alias(f"a_{c}") for c in POST_COLUMNS])
    same = None
    for c in POST_COLUMNS:
        cond = F.col(c).eqNullSafe(F.col(f"a_{c}"))
        same = cond if same is None else same & cond
    assert got.join(a, same, "left_semi").count() == got.count()


def test_board_documents_render_boards(spark, tables):
    rows = boards.boards_as_of(spark, tables).collect()
    docs = {(r["category"], r["board"]): json.loads(r["document"]) for r in boards.board_documents(spark, tables).collect()}
    assert len(docs) == 12
    keys = {"words": ("Word_Count", "word", "count"), "hashtags": ("hashtags_Count", "hashtag_text", "hashtag_count"),
            "authors": ("AuthorFollowers", "author", "count_follower")}
    for (category, board), doc in docs.items():
        key, item, value = keys[board]
        want = [(r["item"], r["value"]) for r in sorted(rows, key=lambda r: r["rank"])
                if r["category"] == category and r["board"] == board]
        assert [(e[item], e[value]) for e in doc[key]] == want


def test_engagement_document_renders_report(spark, tables):
    report = engagement.influencer_report(spark, tables).collect()
    docs = {r["category"]: json.loads(r["document"]) for r in engagement.engagement_report_document(spark, tables).collect()}
    topics = Topics.from_table(Tables(spark, tables).topic_config)
    assert set(docs) == set(topics.names)
    for category, doc in docs.items():
        want = sorted((r for r in report if r["category"] == category), key=lambda r: r["screen_name"])
        assert [(e["utente"], e["followers"], e["engagement_rate"]) for e in doc] == \
            [(r["screen_name"], r["followers"], half_up(r["engagement_rate"])) for r in want]


def test_feed_ingest_publishes_every_record(spark, tables):
    t = Tables(spark, tables)
    want = ingest_feed(t.raw_posts, Topics.from_table(t.topic_config))
    got = live.feed_ingest(spark, tables)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.select(*POST_COLUMNS).collect()))


def test_export_documents_parse_back(spark, tables):
    out = interactions.archive_export(spark, tables)
    archive = Tables(spark, tables).post_archive
    assert out.count() == archive.count()
    sample = out.limit(50).collect()
    for r in sample:
        doc = json.loads(r["json"])
        assert doc["id_tweet"] == r["id_tweet"] and doc["category"] == r["category"]
        assert "replies_count" not in doc or doc["replies_count"] is not None


def test_event_time_minutes_cover_messages(spark, tables):
    got = live.event_time_minute_volume(spark, tables)
    total = got.agg(*[F.sum(f"posts_{t}") for t in ("Sport", "Fashion", "Musica", "Fitness")]).first()
    posts = live.topic_archive(spark, tables).where(F.col("ingest_ts").isNotNull() &
                                                    F.col("category").isin("Sport", "Fashion", "Musica", "Fitness"))
    assert sum(total) == posts.count()
    assert got.select("window_end").distinct().count() == got.count()


def test_archive_refresh_on_its_own_output_changes_nothing(spark, data_root):
    import tempfile

    odd = Tables(spark, os.path.join(data_root, "odd"))
    root = tempfile.mkdtemp(prefix="refresh-")
    first = interactions.write_refreshed_archive(odd.post_archive, odd.interaction_stats, f"{root}/v1")
    second = interactions.write_refreshed_archive(first, odd.interaction_stats, f"{root}/v2")
    assert first.count() == odd.post_archive.count()
    assert sorted(map(repr, second.collect())) == sorted(map(repr, first.collect()))
