"""Toxicity scores from character n-grams weighted by naive Bayes log-count ratios.

A text's features are the hashes of its distinct runs of 3 to 6 characters, in lower case. Each
feature counts by its log-count ratio: how much more of toxic texts have it than of the others.
A logistic regression on these values learns the rest. Only the features whose ratio is surest
take part, so noise in long texts adds nothing to their scores.

Training needs a bounded sample of labelled texts; scoring reads every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.llm.arrays import slices
from topicpulse.llm.samples import SAMPLE_ROWS, labelled_sample

SIZES = (3, 4, 5, 6)
BUCKETS = 1 << 20
KEPT_FEATURES = 5_000
SMOOTHING = 1.0
PENALTY = 1e-3
STEPS = 400


@dataclass(frozen=True)
class Model:
    bias: float
    buckets: np.ndarray  # the features that count
    weights: np.ndarray


def characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(characters, row offsets into them) of UTF-8 texts. A character's number is made of its bytes."""
    first = (data & 0xC0) != 0x80
    first[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(first)
    sizes, padded = np.diff(starts, append=len(data)), np.concatenate([data, np.zeros(3, np.uint8)])
    codes = data[starts].astype(np.uint32)
    for k in range(1, 4):
        longer = np.flatnonzero(sizes > k)
        codes[longer] = (codes[longer] << np.uint32(8)) | padded[starts[longer] + k]
    return codes, np.searchsorted(starts, offsets)


def ngrams(codes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every size: the bucket of the n-gram at each character, and whether it lies within one text."""
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(codes))  # characters to the text's end
    hashes = np.zeros(len(codes), np.uint32)
    for size in range(1, max(SIZES) + 1):
        if len(codes) < size:
            return
        hashes = hashes[:len(codes) - size + 1] * np.uint32(0x01000193) + codes[size - 1:] + np.uint32(1)
        if size in SIZES:
            mixed = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            yield (mixed >> np.uint32(12)) & np.uint32(BUCKETS - 1), left[:len(hashes)] >= size


def hits(data: np.ndarray, offsets: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, number of the feature) of the distinct features with ``kept[bucket] >= 0``."""
    found = []
    codes, offsets = characters(data, offsets)
    for buckets, inside in ngrams(codes, offsets):
        numbers = kept[buckets]
        places = np.flatnonzero((numbers >= 0) & inside)
        found.append((np.searchsorted(offsets, places, "right") - 1) * np.int64(BUCKETS) + numbers[places])
    pairs = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
    return pairs // BUCKETS, pairs % BUCKETS


def feature_counts(sample: DataFrame) -> DataFrame:
    """(bucket, toxic, other): the toxic and the other texts of a sample with each feature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        everything = np.arange(BUCKETS, dtype=np.int32)
        for batch in batches:
            labels = batch.column(0).to_numpy()
            for row, data, offsets in slices(batch.column(1), 200_000):
                rows, buckets = hits(data, offsets, everything)
                toxic = labels[row + rows] == 1
                counts[1] += np.bincount(buckets[toxic], minlength=BUCKETS)
                counts[0] += np.bincount(buckets[~toxic], minlength=BUCKETS)
        seen = np.flatnonzero(counts.sum(0) > 0)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, counts[1][seen], counts[0][seen])], ["bucket", "toxic", "other"])

    return sample.select("label", F.lower("text")).mapInArrow(run, "bucket long, toxic long, other long") \
        .groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def surest_ratios(counts: DataFrame, toxic: int, other: int, features: int = KEPT_FEATURES) -> DataFrame:
    """(bucket, ratio) of the features whose log-count ratio is furthest from 0 for its own uncertainty."""
    p, q = F.col("toxic") + SMOOTHING, F.col("other") + SMOOTHING
    ratio = F.log(p / (toxic + 2 * SMOOTHING)) - F.log(q / (other + 2 * SMOOTHING))
    error = F.sqrt(1 / p - 1 / (toxic + 2 * SMOOTHING) + 1 / q - 1 / (other + 2 * SMOOTHING))
    return counts.select("bucket", ratio.alias("ratio"), F.abs(ratio / error).alias("surety")) \
        .orderBy(F.desc("surety"), "bucket").limit(features).select("bucket", "ratio")


def fit_logistic(rows: np.ndarray, features: np.ndarray, values: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Bias and weights of a ridge logistic regression, by accelerated gradient steps."""
    n, size = len(labels), len(values)
    x = values[features]
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    bias, weights = float(np.log(share / (1 - share))), np.zeros(size)
    before, ahead, ahead_bias, last_bias = weights, weights, bias, bias
    norms = np.bincount(rows, x * x, minlength=n)
    step = 4.0 / (norms.mean() * 4 + 1 + PENALTY)
    for t in range(STEPS):
        score = ahead_bias + np.bincount(rows, x * ahead[features], minlength=n)
        miss = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels) / n
        weights = ahead - step * (np.bincount(features, x * miss[rows], minlength=size) + PENALTY * ahead)
        bias = ahead_bias - step * miss.sum()
        push = t / (t + 3)
        ahead, ahead_bias = weights + push * (weights - before), bias + push * (bias - last_bias)
        before, last_bias = weights, bias
    return bias, weights


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> Model:
    """Learn from at most ``sample_rows`` labelled documents.

    With fewer than two kinds of labels the model gives every text the same score.
    """
    sample = labelled_sample(docs, labels, label, sample_rows)
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not other:
        return Model(float(np.log((toxic + 0.5) / (other + 0.5))), np.zeros(0, np.int64), np.zeros(0))
    ratios = surest_ratios(feature_counts(sample), toxic, other).toPandas()
    buckets, values = ratios["bucket"].to_numpy(np.int64), ratios["ratio"].to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.full(BUCKETS, -1, np.int32)
        kept[buckets] = np.arange(len(buckets))
        for batch in batches:
            for row, data, offsets in slices(batch.column(1)):
                rows, numbers = hits(data, offsets, kept)
                ends = np.searchsorted(rows, np.arange(len(offsets)))
                own = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(numbers, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(own)), own], ["label", "features"])

    rows = sample.select("label", F.lower("text")).mapInArrow(run, "label int, features array<int>").toPandas()
    counts = rows["features"].map(len).to_numpy()
    bias, weights = fit_logistic(np.repeat(np.arange(len(rows)), counts), np.concatenate(rows["features"].to_list()).astype(np.int64),
                                 values, rows["label"].to_numpy(float))
    return Model(bias, buckets, weights * values)


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score): how likely each whole text is toxic, from 0 to 1.

    Null counts as empty; an empty text gets the score of a text without any known feature. Rows
    come back one for one; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.full(BUCKETS, -1, np.int32)
        kept[model.buckets] = np.arange(len(model.buckets))
        for batch in batches:
            scores = np.full(batch.num_rows, model.bias)
            for row, data, offsets in slices(batch.column(1)):
                rows, numbers = hits(data, offsets, kept)
                scores[row:row + len(offsets) - 1] += np.bincount(rows, model.weights[numbers], minlength=len(offsets) - 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(scores, -500, 500))))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text")).mapInArrow(run, "doc_id long, score double")
