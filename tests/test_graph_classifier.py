import os

from pyspark.sql import functions as F

from tests.helpers import config_df, post, posts_df
from topicpulse.config import Topics
from topicpulse.operators import classifier as clf
from topicpulse.operators.graph import cooccurrence_links, hashtag_components, post_hashtag_sets


def brute_components(post_tags, min_posts=3):
    """Brute force: count pairs per post set, link frequent pairs, union-find."""
    counts = {}
    for tags in post_tags.values():
        s = sorted(set(tags))
        for i, a in enumerate(s):
            for b in s[i + 1:]:
                counts[(a, b)] = counts.get((a, b), 0) + 1
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for (a, b), n in counts.items():
        if n >= min_posts:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    comps = {x: find(x) for x in parent}
    sizes = {}
    for c in comps.values():
        sizes[c] = sizes.get(c, 0) + 1
    return {x: (c, sizes[c]) for x, c in comps.items()}


def test_components_match_union_find(spark):
    tags_by_post = {1: ["a", "b"], 2: ["b", "a"], 3: ["A", "b", "c"], 4: ["c", "d"], 5: ["c", "d"], 6: ["d", "c"],
                    7: ["x", "y"], 8: ["x", "y"], 9: ["y", "x", "x"], 10: ["lonely"], 11: ["b", "z"]}
    rows = [post("Sport", pid, hashtags=tags) for pid, tags in tags_by_post.items()]
    rows.append(post("Musica", 11, hashtags=["z", "b"]))  # same post under a second topic joins its set
    got = {r["hashtag"]: (r["component"], r["size"]) for r in hashtag_components(posts_df(spark, rows)).collect()}
    lowered = {p: ["#" + t.lower() for t in tags] for p, tags in tags_by_post.items()}
    assert got == brute_components(lowered)
    assert got["#b"] == ("#a", 2) and got["#d"] == ("#c", 2) and "#lonely" not in got


def test_link_counts_posts_not_rows(spark):
    rows = [post("Sport", 1, hashtags=["a", "b"]), post("Musica", 1, hashtags=["b", "a"])]
    sets = post_hashtag_sets(posts_df(spark, rows))
    assert cooccurrence_links(sets, 1).collect()[0]["posts"] == 1


def test_classifier_beats_majority_on_held_out_posts(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    archive = spark.read.parquet(os.path.join(tables, "post_archive.parquet"))
    topics = Topics.from_table(spark.read.parquet(os.path.join(tables, "topic_config.parquet")))
    rows = clf.training_rows(archive, topics)
    held = F.abs(F.xxhash64("id_tweet")) % 5 == 0
    model = clf.fit(rows.where(~held), max_iter=30)
    test = rows.where(held)
    scored = clf.score(model, test)
    accuracy = scored.where(F.col("predicted") == F.col("category")).count() / scored.count()
    majority = test.groupBy("category").count().agg(F.max("count")).first()[0] / test.count()
    assert accuracy > majority + 0.05


def test_classifier_features_drop_keyword_words(spark):
    topics = Topics.from_table(config_df(spark))
    df = spark.createDataFrame([("Calcio e racchetta, palestra! rock",)], "text string")
    assert df.select(clf.feature_words(F.col("text"), topics)).first()[0] == ["racchetta"]


def test_classifier_prepares_each_training_row_once(spark):
    prepared = spark.sparkContext.accumulator(0)

    @F.udf("array<string>")
    def words(text):
        prepared.add(1)
        return text.split()

    posts = spark.createDataFrame([("Sport", "gol rete stadio"), ("Musica", "palco chitarra"), ("Sport", "gol stadio"), ("Musica", "palco disco")],
                                  "category string, text string")
    model = clf.fit(posts.select("category", words("text").alias("words")), max_iter=5)
    assert prepared.value == 4 and set(model.labels) == {"Sport", "Musica"}
