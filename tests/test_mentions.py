"""Influence by mentions equals the plain solution of its equation, on invented posts and on the tables."""

import os
import re
from collections import defaultdict

import pytest

from tests.helpers import config_df
from topicpulse.config import Topics
from topicpulse.operators.mentions import mention_influence, mention_links
from topicpulse.operators.routing import route_topics
from topicpulse.schemas import RAW_POST
from topicpulse.sources.tables import Tables


def plain_scores(posts):
    """{(category, account): (score, mentioned_by)} of (category, author, text) by repeated substitution."""
    out = {}
    for category in {p[0] for p in posts}:
        links = defaultdict(set)
        accounts = set()
        for _, author, text in (p for p in posts if p[0] == category):
            names = {m.lower() for m in re.findall(r"(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)", text or "")}
            accounts |= names | {author.lower()}
            links[author.lower()] |= names - {author.lower()}
        n = len(accounts)
        score = dict.fromkeys(accounts, 1 / n)
        for _ in range(300):
            loose = sum(score[a] for a in accounts if not links.get(a))
            after = dict.fromkeys(accounts, 0.15 / n + 0.85 * loose / n)
            for a, others in links.items():
                for b in others:
                    after[b] += 0.85 * score[a] / len(others)
            score = after
        for a in accounts:
            out[category, a] = (score[a], sum(a in others for others in links.values()))
    return out


def check(spark, raw, topics):
    routed = route_topics(raw.where("lang = 'it' and user.screen_name is not null"), topics)
    posts = [(r["category"], r["user"]["screen_name"], r["extended_tweet"]["full_text"] if r["extended_tweet"] else r["text"]) for r in routed.collect()]
    want = plain_scores(posts)
    got = {(r["category"], r["account"]): (r["score"], r["mentioned_by"]) for r in mention_influence(mention_links(raw, topics)).collect()}
    assert got.keys() == want.keys()
    for key, (score, mentioned_by) in want.items():
        assert got[key][0] == pytest.approx(score, rel=1e-8) and got[key][1] == mentioned_by
    return got


def test_circles_of_mentions(spark):
    """Invented posts: accounts that mention each other in circles, themselves, nobody, or in another case; an address; a redelivered post."""
    texts = [("Anna", "sport @bea @carl"), ("bea", "sport @ANNA e @anna"), ("carl", "sport @anna @dora @carl"), ("dora", "sport"),
             ("eva", "sport x@bea.it (@carl)"), ("eva", "sport x@bea.it (@carl)"), ("fred", "sport, moda @eva,@bea"), (None, "sport @zoe"), ("gil", None)]
    rows = [(i, "", text, "it", None, (i, name, 1, 1, 1, 1, ""), None, None, None) for i, (name, text) in enumerate(texts)]
    long_post = (99, "", "sport @cut…", "it", None, (99, "hugo", 1, 1, 1, 1, ""), ("sport @anna @whole",), None, None)
    topics = Topics.from_table(config_df(spark))
    got = check(spark, spark.createDataFrame([*rows, long_post], RAW_POST), topics)
    assert ("Sport", "whole") in got and ("Sport", "cut") not in got and ("Fashion", "eva") in got
    assert sum(s for (c, _), (s, _) in got.items() if c == "Sport") == pytest.approx(1)


def test_no_posts(spark):
    topics = Topics.from_table(config_df(spark))
    assert mention_influence(mention_links(spark.createDataFrame([], RAW_POST), topics)).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables(spark, data_root, folder):
    t = Tables(spark, os.path.join(data_root, folder))
    check(spark, t.raw_posts, Topics.from_table(t.topic_config))
