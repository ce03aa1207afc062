"""Quality scores from a factorisation machine over words, structure and metadata.

A text's features are its different words (hashed), measures of its structure, such as the shares of capitals,
symbols and repeated words, and given numeric columns. Every feature has a weight and a short
vector; a pair of features adds the product of their vectors to the score. All pairs together cost
no more than the features alone, since the sum over pairs is half of the squared sum less the sum
of squares.

Training needs a bounded sample of labelled texts; scoring reads every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.llm.arrays import WHITE, prefix_hashes, ranges, slices, span_hashes, words
from topicpulse.llm.samples import SAMPLE_ROWS, labelled_sample

WORD_BUCKETS = 1 << 16
FACTORS = 8
EPOCHS = 12
LEAST_STEPS = 400  # small samples are gone through more often
BATCH = 256
RATE = 0.02
PENALTY = 1e-4

CAPITAL, SMALL, DIGIT, SYMBOL, LINE_END, FOREIGN = range(6)
KINDS = np.full(256, SYMBOL, np.uint8)
KINDS[65:91], KINDS[97:123], KINDS[48:58], KINDS[128:] = CAPITAL, SMALL, DIGIT, FOREIGN
KINDS[WHITE] = 99
KINDS[10] = LINE_END
STRUCTURE = 13


@dataclass
class Model:
    bias: float
    weights: np.ndarray  # of the word buckets, then of the measures
    factors: np.ndarray
    centre: np.ndarray  # of the measures
    spread: np.ndarray


def measures(data: np.ndarray, offsets: np.ndarray, counts: np.ndarray, hashes: np.ndarray,
             metadata: np.ndarray) -> np.ndarray:
    """A row of numbers for each text: its structure, then its metadata."""
    def per_row(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[offsets[1:]] - total[offsets[:-1]]

    kinds, size = KINDS[data], np.maximum(np.diff(offsets), 1)
    shares = [per_row(kinds == k) / size for k in range(6)]
    same = np.zeros(len(data), bool)
    same[1:] = (data[1:] == data[:-1]) & (kinds[1:] == SYMBOL)
    rows = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    different = np.unique((rows << np.uint64(40)) | (hashes >> np.uint64(24)))
    distinct = np.bincount((different >> np.uint64(40)).astype(np.int64), minlength=len(counts))
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1]))
    repeated = np.bincount(rows[again].astype(np.int64), minlength=len(counts))
    n = np.maximum(counts, 1)
    return np.column_stack([*shares, per_row(same) / size, size / n / 10, distinct / n, repeated / n, np.log1p(np.diff(offsets)) / 10,
                            np.log1p(counts) / 10, counts == 0, metadata]).astype(np.float32)


def features(batch: pa.RecordBatch, metadata: tuple[str, ...]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, word buckets, their number in each row, measures) for the slices of a batch.

    A bucket comes once for a text, so that no word makes a pair with itself.
    """
    numbers = np.zeros((batch.num_rows, 2 * len(metadata)))
    for i, name in enumerate(metadata):
        value = batch.column(name).cast(pa.float64())
        known = np.nan_to_num(value.fill_null(0).to_numpy(zero_copy_only=False), posinf=0, neginf=0)
        numbers[:, 2 * i] = np.sign(known) * np.log1p(np.abs(known)) / 10
        numbers[:, 2 * i + 1] = value.is_null().to_numpy(zero_copy_only=False)
    for row, data, offsets in slices(batch.column("text")):
        starts, ends, before = words(data, offsets)
        hashes = span_hashes(prefix_hashes(data), starts, ends)
        counts = np.diff(before)
        rows = np.repeat(np.arange(len(counts)), counts)
        different = np.unique(rows * WORD_BUCKETS + (hashes & np.uint64(WORD_BUCKETS - 1)).astype(np.int64))
        yield row, different % WORD_BUCKETS, np.bincount(different // WORD_BUCKETS, minlength=len(counts)), \
            measures(data, offsets, counts, hashes, numbers[row:row + len(counts)])


def total(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of the rows of ``values`` that belong to each text; texts without words have 0."""
    out = np.zeros((len(counts), values.shape[1]), np.float32)
    full = np.flatnonzero(counts)
    if len(full):
        out[full] = np.add.reduceat(values, (np.cumsum(counts) - counts)[full])
    return out


def raw_scores(model: Model, buckets: np.ndarray, counts: np.ndarray, measured: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(log-odds, summed vectors, standardised measures) of each text.

    A word's value is 1 / sqrt(different words of the text), so that long and short texts weigh alike.
    """
    scale = (1 / np.sqrt(np.maximum(counts, 1)))[:, None].astype(np.float32)
    z = np.clip((measured - model.centre) / model.spread, -5, 5).astype(np.float32)
    table = np.column_stack([model.weights[:WORD_BUCKETS], model.factors[:WORD_BUCKETS], (model.factors[:WORD_BUCKETS] ** 2).sum(1)])
    sums = total(table[buckets], counts)
    v = model.factors[WORD_BUCKETS:]
    vectors = sums[:, 1:-1] * scale + z @ v
    squares = sums[:, -1] * scale[:, 0] ** 2 + (z * z) @ (v * v).sum(1)
    linear = sums[:, 0] * scale[:, 0] + z @ model.weights[WORD_BUCKETS:]
    return model.bias + linear + ((vectors ** 2).sum(1) - squares) / 2, vectors, z


def train(buckets: np.ndarray, counts: np.ndarray, measured: np.ndarray, labels: np.ndarray) -> Model:
    """Fit by gradient steps over small batches, each weight's step scaled by its past gradients."""
    random = np.random.default_rng(7)
    size = WORD_BUCKETS + measured.shape[1]
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    model = Model(float(np.log(share / (1 - share))), np.zeros(size, np.float32), random.normal(0, 0.01, (size, FACTORS)).astype(np.float32),
                  measured.mean(0), measured.std(0) + 1e-3)
    begins = np.cumsum(counts) - counts
    past_weights, past_factors, past_bias = np.full(size, 1e-6), np.full((size, FACTORS), 1e-6), 1e-6
    batches = max(1, len(labels) // BATCH)
    for _ in range(max(EPOCHS, LEAST_STEPS // batches)):
        for part in np.array_split(random.permutation(len(labels)), batches):
            own = counts[part]
            words_ = buckets[ranges(begins[part], own)]
            score, vectors, z = raw_scores(model, words_, own, measured[part])
            miss = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels[part]) / len(part)
            seen, where = np.unique(words_, return_inverse=True)
            scale = 1 / np.sqrt(np.maximum(own, 1))
            by_word, by_square = np.repeat(miss * scale, own), np.repeat(miss * scale ** 2, own)
            at = np.concatenate([seen, np.arange(WORD_BUCKETS, size)])
            slope = np.concatenate([np.bincount(where, by_word, minlength=len(seen)), z.T @ miss])
            square = np.concatenate([np.bincount(where, by_square, minlength=len(seen)), (z * z).T @ miss])
            pull = np.column_stack([np.concatenate([np.bincount(where, by_word * np.repeat(vectors[:, f], own), minlength=len(seen)),
                                                    z.T @ (miss * vectors[:, f])]) for f in range(FACTORS)])
            pull += (PENALTY - square[:, None]) * model.factors[at]
            slope += PENALTY * model.weights[at]
            past_weights[at] += slope ** 2
            past_factors[at] += pull ** 2
            past_bias += miss.sum() ** 2
            model.weights[at] -= RATE * slope / np.sqrt(past_weights[at])
            model.factors[at] -= RATE * pull / np.sqrt(past_factors[at])
            model.bias -= float(RATE * miss.sum() / np.sqrt(past_bias))
    return model


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", metadata: tuple[str, ...] = ("n_chars",),
        sample_rows: int = SAMPLE_ROWS) -> Model:
    """Learn from at most ``sample_rows`` labelled documents; without any, every text scores a half."""
    sample = labelled_sample(docs, labels, label, sample_rows, metadata)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, buckets, counts, measured in features(batch, metadata):
                ends = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                width = pa.array(np.arange(len(counts) + 1) * measured.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("label").slice(row, len(counts)), pa.ListArray.from_arrays(ends, pa.array(buckets, pa.int32())),
                     pa.ListArray.from_arrays(width, pa.array(measured.ravel()))], ["label", "words", "measures"])

    rows = sample.mapInArrow(run, "label int, words array<int>, measures array<float>").toPandas()
    if rows.empty:
        width = STRUCTURE + 2 * len(metadata)
        return Model(0.0, np.zeros(WORD_BUCKETS + width, np.float32), np.zeros((WORD_BUCKETS + width, FACTORS), np.float32),
                     np.zeros(width), np.ones(width))
    return train(np.concatenate(rows["words"].to_list()).astype(np.int64), rows["words"].map(len).to_numpy(),
                 np.stack(rows["measures"].to_list()), rows["label"].to_numpy(np.float32))


def score_texts(docs: DataFrame, model: Model, metadata: tuple[str, ...] = ("n_chars",)) -> DataFrame:
    """(doc_id, score): how likely each whole text is of good quality, from 0 to 1.

    Null counts as an empty text, and as missing metadata. Rows come back one for one; columns
    besides doc_id, text and ``metadata`` are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, buckets, counts, measured in features(batch, metadata):
                score = raw_scores(model, buckets, counts, measured)[0].astype(float)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(counts)), pa.array(1 / (1 + np.exp(-np.clip(score, -500, 500))))],
                                                 ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *metadata).mapInArrow(run, "doc_id long, score double")
