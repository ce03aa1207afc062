"""Themes of posts that belong to no topic yet, found by clustering their words.

Posts are sparse vectors of weighted words and are grouped by angle (k-means, Spark ML). Words of too few posts
say nothing about a theme and words of many posts set none apart, so both are left out first.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.operators.ranking import top_k
from topicpulse.session import ensure_checkpoint_dir

THEMES = 8
LEADING_WORDS = 10
NUM_FEATURES = 1 << 16
LEAST_POSTS = 3  # with a word
MOST_SHARE = 0.5  # of all posts with a word
STARTS = 5


def telling_words(posts: DataFrame) -> DataFrame:
    """(id, words): the posts that have words of middling frequency, with these words only."""
    single = posts.select("id", F.explode(F.array_distinct("words")).alias("word"))
    common = single.groupBy("word").agg(F.count(F.lit(1)).alias("posts"))
    most = max(LEAST_POSTS, int(posts.count() * MOST_SHARE))
    return single.join(common.where(F.col("posts").between(LEAST_POSTS, most)), "word") \
        .groupBy("id").agg(F.array_sort(F.collect_list("word")).alias("words"))  # of one post


def assign_themes(posts: DataFrame, themes: int = THEMES, seed: int = 1) -> DataFrame:
    """(id, words, cluster) for the posts (id, words) with telling words.

    The best of several starts counts, since a poor start can split one theme and merge two others.
    """
    ensure_checkpoint_dir(posts.sparkSession)
    kept = telling_words(posts).checkpoint()
    if kept.isEmpty():
        return kept.withColumn("cluster", F.lit(0))
    features = Pipeline(stages=[HashingTF(inputCol="words", outputCol="tf", numFeatures=NUM_FEATURES), IDF(inputCol="tf", outputCol="features")])
    vectors = features.fit(kept).transform(kept).select("id", "words", "features").persist()
    try:
        def fit(start: int) -> KMeansModel:
            return KMeans(k=themes, seed=seed + start, distanceMeasure="cosine", predictionCol="cluster", maxIter=30).fit(vectors)

        best = min((fit(start) for start in range(STARTS)), key=lambda model: model.summary.trainingCost)
        return best.transform(vectors).select("id", "words", "cluster").checkpoint()
    finally:
        vectors.unpersist()


def leading_words(assigned: DataFrame, count: int = LEADING_WORDS) -> DataFrame:
    """(theme, posts, rank, word, word_posts): each theme's words, ranked by how much more frequent they are than elsewhere.

    Themes are numbered from 1, those of most posts first.
    """
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("posts"))  # a row for each theme
    order = [r["cluster"] for r in sizes.orderBy(F.desc("posts"), "cluster").collect()]
    theme = F.array_position(F.array(*map(F.lit, order)), F.col("cluster")).cast("int") if order else F.lit(0)
    single = assigned.select("cluster", F.explode("words").alias("word"))
    counts = single.groupBy("cluster", "word").agg(F.count(F.lit(1)).alias("word_posts"))
    everywhere = counts.groupBy("word").agg(F.sum("word_posts").alias("everywhere"))
    scored = counts.join(everywhere, "word").join(sizes, "cluster") \
        .withColumn("score", F.col("word_posts") * F.ln(F.col("word_posts") / F.col("posts") / F.col("everywhere") * F.lit(assigned.count())))
    return top_k(scored.where("score > 0"), ["cluster"], [F.desc("score"), F.asc("word")], count) \
        .select(theme.alias("theme"), "posts", "rank", "word", "word_posts")
