from tests.helpers import config_df, post, posts_df, utc
from topicpulse.config import Topics
from topicpulse.operators.engagement import REPLIES, select_influencers
from topicpulse.operators.interactions import latest_interactions, refresh_interactions

# Hand-worked authors in time order: followers, likes, listed, retweets, replies.
AUTHORS = [("anna", 1000, 100, 10, 40, 0), ("anna", 2000, 190, 10, None, 100), ("bruno", 750, 75, 0, 0, 0),
           ("carla", 1000, 100, 0, 0, 0), ("dino", 1000, 40, 0, 0, 0), ("elsa", 0, 5, 0, 0, 0)]


def rows_for(category):
    return [post(category=category, id_tweet=i, screen_name=a, ts=utc(2019, 9, 16, 10, i), followers=f, likes=l,
                 listed=li, retweets=rt, replies=rp) for i, (a, f, l, li, rt, rp) in enumerate(AUTHORS)]


def report(spark, shares="retweet_count"):
    rows = [r for c in ("Sport", "Fashion", "Musica", "Fitness") for r in rows_for(c)]
    out = select_influencers(posts_df(spark, rows), Topics.from_table(config_df(spark)), shares)
    return {(r["category"], r["screen_name"]): (r["followers"], round(r["engagement_rate"], 6), r["posts"])
            for r in out.collect()}


def test_influencers_hand_worked(spark):
    got = report(spark)
    assert got[("Sport", "anna")] == (2000, 12.5, 2)
    assert {k for k in got if k[0] in ("Sport", "Fashion")} == {("Sport", "anna"), ("Fashion", "anna")}
    assert {k[1] for k in got if k[0] == "Musica"} == {"anna", "bruno", "carla"}
    assert got[("Musica", "bruno")][1] == 10.0
    assert {k[1] for k in got if k[0] == "Fitness"} == {"anna", "carla", "dino"}
    assert got[("Fitness", "dino")][1] == 4.0


def test_influencers_with_replies_is_mean_of_ratios(spark):
    assert report(spark, REPLIES)[("Sport", "anna")][1] == 13.0


STATS = "screen_name string, id_tweet bigint, post_date date, observed_ts timestamp, " \
        "replies_count string, retweets_count string, likes_count string"


def test_refresh_newest_observation_wins(spark):
    archive = posts_df(spark, [post(category="Sport", id_tweet=5, screen_name="Anna"),
                               post(category="Musica", id_tweet=5, screen_name="Anna"),
                               post(category="Sport", id_tweet=6, screen_name="bruno", likes=2)])
    stats = spark.createDataFrame([
        ("anna", 5, None, utc(2019, 9, 20, 1, 0), "1", "2", "3"),
        ("anna", 5, None, utc(2019, 9, 21, 1, 0), " 4 ", "1.2K", "7"),
        ("zeno", 99, None, utc(2019, 9, 21, 1, 0), "1", "1", "1")], STATS)
    out = refresh_interactions(archive, stats)
    got = sorted((r["category"], r["id_tweet"], r["likes_count"], r["retweet_count"], r["replies_count"])
                 for r in out.collect())
    assert got == [("Musica", 5, 7, 0, 4), ("Sport", 5, 7, 0, 4), ("Sport", 6, 2, 0, None)]
    again = refresh_interactions(out, stats)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def test_latest_interactions_parse_and_ties(spark):
    stats = spark.createDataFrame([
        ("a", 1, None, utc(2019, 9, 20, 1, 0), "", "3", "10"),
        ("a", 1, None, utc(2019, 9, 20, 1, 0), "2", "3", "11"),
        ("a", 1, None, utc(2019, 9, 19, 1, 0), "9", "9", "99"),
        ("b", 2, None, utc(2019, 9, 19, 1, 0), None, " 12 ", "1.2K")], STATS)
    got = {r["id_tweet"]: (r["replies"], r["retweets"], r["likes"], r["observations"])
           for r in latest_interactions(stats).collect()}
    assert got == {1: (2, 3, 11, 3), 2: (None, 12, None, 1)}


def test_no_followers_no_rate(spark):
    from topicpulse.operators.engagement import author_engagement
    df = posts_df(spark, [post(followers=0, likes=5), post(followers=None, likes=5, id_tweet=2)])
    assert author_engagement(df).count() == 0
    one = author_engagement(posts_df(spark, [post(followers=100, likes=5, listed=2, retweets=None)])).first()
    assert (round(one["engagement_rate"], 9), one["posts"], one["followers"]) == (7.0, 1, 100)
