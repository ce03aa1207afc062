"""Hashtag co-use graph: links between hashtags used together, and their communities.

A post's hashtag set joins those of all its archived rows (a post may sit under several
topics). Pairs are formed within each post's set, which is bounded by one post's tags.
Communities are connected components found by rewiring links towards each group's smallest
member; lineage is cut with ``checkpoint()`` into the shared checkpoint folder so each pass
survives lost executors without recomputing earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.functions.text import extract_hashtags
from topicpulse.session import ensure_checkpoint_dir

MIN_SHARED_POSTS = 3


def post_hashtag_sets(posts: DataFrame) -> DataFrame:
    """(id_tweet, tags): the sorted distinct hashtags of each post over all its rows."""
    return extract_hashtags(posts, ["id_tweet"]).groupBy("id_tweet") \
        .agg(F.array_sort(F.collect_set("hashtag")).alias("tags"))


def cooccurrence_links(sets: DataFrame, min_posts: int = MIN_SHARED_POSTS) -> DataFrame:
    """(a, b, posts) for hashtag pairs a < b found together in at least ``min_posts`` posts."""
    arr = F.col("tags")
    pairs = F.flatten(F.transform(arr, lambda x, i: F.transform(
        F.slice(arr, i + 2, F.greatest(F.size(arr) - i - 1, F.lit(0))), lambda y: F.struct(x.alias("a"), y.alias("b")))))
    return sets.where(F.size(arr) > 1).select(F.inline(pairs)).groupBy("a", "b") \
        .agg(F.count(F.lit(1)).alias("posts")).where(F.col("posts") >= min_posts)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): each node of the links (a, b) labelled with the smallest node reachable from it.

    Two steps alternate until every group is a star around its smallest node: every node's larger
    neighbours are linked to its smallest one, then its smaller neighbours are. Each pass shortens
    the longest path by a factor, so a chain of n nodes takes about log n passes. A link of a node
    to itself names a node that has no other.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select("a", "b").checkpoint()
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    while not _only_stars(edges):
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = small.union(lowest).distinct().checkpoint()
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return nodes.join(edges, nodes.node == edges.u, "left").select("node", F.coalesce("v", "node").alias("component"))


def _only_stars(edges: DataFrame) -> bool:
    """Whether each node of the edges (u, v), u > v, has either a single smaller neighbour or only larger ones."""
    ends = F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                   F.struct(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return edges.select(F.inline(ends)).groupBy("node").agg((F.sum("up") + F.max("down")).alias("roles")).where("roles > 1").count() == 0


def hashtag_components(posts: DataFrame, min_posts: int = MIN_SHARED_POSTS) -> DataFrame:
    """(hashtag, component, size) for every hashtag with at least one link."""
    labels = connected_components(cooccurrence_links(post_hashtag_sets(posts), min_posts))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("hashtag"), "component", "size")
