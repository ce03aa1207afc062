"""Themes and keyword candidates on planted words, and churn of boards by its law."""

import os
import random

from pyspark.sql import functions as F

from topicpulse.operators.themes import assign_themes, leading_words
from topicpulse.plans import boards

# Invented posts about three things, with filler words that all of them use.
PLANTED = {"cucina": "pasta forno ricetta farina burro", "viaggi": "treno aereo spiaggia hotel valigia", "politica": "voto governo ministro legge camera"}


def test_planted_themes_are_found(spark):
    random.seed(7)
    filler = [f"parola{i}" for i in range(40)]
    rows = [(i, name, random.sample(own.split(), 3) + random.sample(filler, 3)) for i, (name, own) in enumerate(sorted(PLANTED.items()) * 50)]
    rows += [(1000, "none", []), (1001, "none", ["unica"]), (1002, "none", None)]
    posts = spark.createDataFrame(rows, "id long, name string, words array<string>")
    assigned = assign_themes(posts.select("id", "words"), themes=3)
    names = assigned.join(posts.select("id", "name"), "id").groupBy("cluster", "name").count().collect()
    assert sorted(r["count"] for r in names) == [50, 50, 50]
    found = leading_words(assigned, 5).groupBy("theme", "posts").agg(F.collect_set("word").alias("words")).collect()
    assert {frozenset(r["words"]) for r in found} == {frozenset(own.split()) for own in PLANTED.values()}
    assert leading_words(assign_themes(posts.limit(0).select("id", "words"))).count() == 0


def test_boards_drop_what_entered(spark, data_root):
    churn = boards.board_churn(spark, os.path.join(data_root, "sf0.01")).groupBy("category").agg(F.sum("entered").alias("e"), F.sum("dropped").alias("d")).collect()
    assert churn and all(r["e"] == r["d"] > 0 for r in churn)
