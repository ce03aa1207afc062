"""Topic classifier (Spark ML): learns topics of posts that name no keyword.

Training rows are keyword-routed archive posts labelled with their topic. Words that
contain a topic keyword are removed from the features, so the model learns each topic's
surrounding vocabulary rather than the routing rule itself, and can then score posts
that the keyword router leaves unassigned. Features are hashed term frequencies weighted
by IDF; the model is a multinomial logistic regression. Every stage is a distributed
Spark ML estimator or transformer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicpulse.config import Topics
from topicpulse.functions.text import word_array

NUM_FEATURES = 1 << 18


def feature_words(text: Column, topics: Topics) -> Column:
    """Tokens of the text minus any token containing a routing keyword."""
    keywords = [kw for t in topics.items for kw in t.keywords]

    def keep(tok):
        cond = F.lit(True)
        for kw in keywords:
            cond = cond & ~tok.contains(kw)
        return cond

    return F.filter(word_array(text), keep)


def training_rows(archive: DataFrame, topics: Topics) -> DataFrame:
    """One labelled row per (category, post) of the configured topics."""
    return archive.where(F.col("category").isin(topics.names) & F.col("text").isNotNull()) \
        .dropDuplicates(["category", "id_tweet"]) \
        .select("id_tweet", "category", feature_words(F.col("text"), topics).alias("words"))


@dataclass(frozen=True)
class TopicModel:
    labels: tuple[str, ...]
    model: PipelineModel


def pipeline(max_iter: int = 50, reg: float = 0.01) -> Pipeline:
    """What is learned from term frequencies (``tf``) and ``label``."""
    return Pipeline(stages=[
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                           maxIter=max_iter, regParam=reg, elasticNetParam=0.0),
    ])


def fit(train: DataFrame, max_iter: int = 50, reg: float = 0.01) -> TopicModel:
    """Fit on rows with ``category`` and ``words``.

    Their term frequencies are kept meanwhile, as each estimator reads them. The regression gets one partition
    a core, since in each of its steps every partition sends a gradient as large as the model.
    """
    hashing = HashingTF(inputCol="words", outputCol="tf", numFeatures=NUM_FEATURES)
    rows = hashing.transform(train).select("category", "tf").persist()
    try:
        indexer = StringIndexer(inputCol="category", outputCol="label", handleInvalid="skip").fit(rows)
        labelled = indexer.transform(rows).coalesce(train.sparkSession.sparkContext.defaultParallelism)
        return TopicModel(tuple(indexer.labels), PipelineModel([hashing, *pipeline(max_iter, reg).fit(labelled).stages]))
    finally:
        rows.unpersist()


def score(model: TopicModel, rows: DataFrame) -> DataFrame:
    """Rows with ``prediction`` (label index), ``probability`` vector and predicted ``predicted`` topic."""
    return IndexToString(inputCol="prediction", outputCol="predicted", labels=list(model.labels)) \
        .transform(model.model.transform(rows))


def predict(model: TopicModel, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Predicted topic and its probability for rows with a ``words`` column."""
    return score(model, rows).select(*keys, F.col("predicted").alias("category"),
                                     F.array_max(vector_to_array("probability")).alias("probability"))
