"""Physical plans keep the properties the engine relies on at scale."""

import os

import pytest

from topicpulse.plans import boards, engagement, feed, interactions, volume, words

BATCH_JOBS = [
    (feed, "route_topics"), (feed, "keyword_hits"), (feed, "topic_overlap"), (words, "top_words_by_topic"),
    (words, "daily_top_words"), (words, "top_authors_by_topic"), (boards, "boards_as_of"),
    (boards, "sliding_word_counts"), (volume, "topic_minute_vector"), (volume, "rolling_trend"),
    (interactions, "refresh_interactions"), (engagement, "influencer_report"), (engagement, "author_engagement"),
]


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("module,name", BATCH_JOBS, ids=[n for _, n in BATCH_JOBS])
def test_no_python_or_cartesian_stages(spark, tables, module, name):
    plan = executed_plan(getattr(module, name)(spark, tables))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in plan, f"{name}: {marker}"


def test_ranking_limits_before_and_after_the_shuffle(spark, tables):
    plan = words.top_words_by_topic(spark, tables)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("WindowGroupLimit") == 2


def test_routing_needs_no_join(spark, tables):
    plan = executed_plan(feed.route_topics(spark, tables))
    assert "Join" not in plan


def test_scans_read_only_needed_columns(spark, tables):
    plan = words.top_words_by_topic(spark, tables)._jdf.queryExecution().sparkPlan().toString()
    assert "struct<category:string,text:string>" in plan
    plan = engagement.archive_influencers(spark, tables)._jdf.queryExecution().sparkPlan().toString()
    assert "text:string" not in plan
    assert "IsNotNull(followers_count_author)" in plan
