"""Near duplicates among embeddings: spherical-cap filters of structured random codes.

A filter is a direction, and holds the vectors that exceed its cap: those whose product with it is large
enough. The directions of a code are all ways to put one short random vector in each of a few blocks
of dimensions, so a handful of short vectors makes tens of thousands of directions. *List decoding* finds
all that a vector exceeds block by block, and goes on only where the best of the remaining blocks could still
reach the cap. A vector that lies far from all directions has a lower cap of its own, just below its nearest one.
Similar vectors share a filter almost surely, others hardly ever; pairs that share one are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.llm.groups import group_links
from topicpulse.session import ensure_checkpoint_dir

COSINE = 0.93
CODES = 5  # at a cosine of 0.93, one code misses up to a tenth of the pairs, five about one in 100,000
BLOCKS = 3
WORDS = 40  # most short vectors in a block; a code has up to WORDS ** BLOCKS directions
CAP = 3.8  # least product with a direction, in standard deviations of such products
NEAR = 0.92  # or this share of the product with the nearest direction, if that is less
FEW_DIMENSIONS = 4  # up to so many, all vectors share all filters


def codes(size: int) -> list[tuple[np.ndarray, list[np.ndarray]]]:
    """For each code, a rotation of the space and the blocks' short vectors.

    Small spaces get fewer directions, as close vectors would else exceed different ones.
    """
    out, count = [], min(WORDS, max(2, size - 2))
    for seed in range(CODES):
        random = np.random.default_rng([seed, size])
        rotation = np.linalg.qr(random.normal(size=(size, size)))[0]
        blocks = [random.normal(size=(count, len(part))) for part in np.array_split(np.arange(size), min(BLOCKS, size))]
        out.append((rotation, [b / np.linalg.norm(b, axis=1, keepdims=True) for b in blocks]))
    return out


def list_decode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, filter) for all filters that the row's unit vector exceeds."""
    size, rows, filters = vectors.shape[1], [], []
    for number, (rotation, blocks) in enumerate(codes(size)):
        turned = np.split(vectors @ rotation, np.cumsum([b.shape[1] for b in blocks])[:-1], axis=1)
        products = [part @ block.T for part, block in zip(turned, blocks)]
        best = np.stack([p.max(1) for p in products])
        cap = np.minimum(CAP * np.sqrt(len(blocks) / size), NEAR * best.sum(0)) if size > FEW_DIMENSIONS else np.full(len(vectors), -np.inf)
        row, choice, score = np.arange(len(vectors)), np.zeros(len(vectors), np.int64), np.zeros(len(vectors))
        for i, product in enumerate(products):
            reached = score[:, None] + product[row]
            at, word = np.nonzero(reached + best[i + 1:].sum(0)[row, None] >= cap[row, None])
            row, choice, score = row[at], choice[at] * WORDS + word, reached[at, word]
        rows.append(row)
        filters.append(choice * CODES + number)
    return np.concatenate(rows), np.concatenate(filters)


def exceeded_filters(vectors: DataFrame) -> DataFrame:
    """(vec, label, size, filter) of distinct unit vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(x) for x in batch.column("embedding")])
            for size in np.unique(sizes):
                for part in np.array_split(np.flatnonzero(sizes == size), (sizes == size).sum() // 512 + 1):
                    own = batch.take(pa.array(part))
                    row, filters = list_decode(unit(own.column("embedding"), int(size)))
                    own = own.select(["vec", "label"]).take(pa.array(row))
                    yield pa.RecordBatch.from_arrays([*own.columns, pa.array(np.full(len(row), size, np.int64)), pa.array(filters)],
                                                     ["vec", "label", "size", "filter"])

    return vectors.select("vec", "label", "embedding").mapInArrow(run, "vec long, label long, size long, filter long")


def unit(column: pa.Array, size: int) -> np.ndarray:
    """Vectors of one size at length 1, in double precision; scaled first, so that no square is too large or small."""
    flat = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(float)
    flat = flat / np.abs(flat).max(1, keepdims=True)
    return flat / np.sqrt((flat * flat).sum(1, keepdims=True))


def close_pairs(pairs: DataFrame, vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """The pairs (a, b) of vectors of one size whose cosine is at least ``cosine``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(x) for x in batch.column(2)])
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                fits = (unit(own.column(2), int(size)) * unit(own.column(3), int(size))).sum(1) >= cosine
                yield pa.RecordBatch.from_arrays(list(own.select([0, 1]).filter(pa.array(fits)).columns), ["a", "b"])

    left, right = (vectors.select(F.col("vec").alias(k), F.col("embedding").alias(f"{k}_embedding")) for k in ("a", "b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "a_embedding", "b_embedding").mapInArrow(run, "a long, b long")


def near_duplicates(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row.

    Two vectors of one label and size are linked if their cosine is at least ``cosine``. n_links counts the
    vectors linked directly, component_id is the smallest vec_id that links reach, and that vector is
    kept. Vectors that are null, empty, zero or hold null or non-finite numbers, and rows without label or
    vec_id, are linked with nothing. Rows that repeat a vec_id each count. Other columns are ignored.

    Equal vectors are compared as one, and counted with their number.
    """
    ensure_checkpoint_dir(embeddings.sparkSession)
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                             F.col("embedding").cast("array<double>").alias("embedding"))
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & ~broken
                        & F.exists("embedding", lambda x: x != 0))
    vectors = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec"), F.count(F.lit(1)).alias("copies")).checkpoint()
    filters = exceeded_filters(vectors).checkpoint()
    x, y = filters.select(F.col("vec").alias("a"), "label", "size", "filter"), filters.select(F.col("vec").alias("b"), "label", "size", "filter")
    pairs = x.join(y, ["label", "size", "filter"]).where("a < b").select("a", "b").distinct()
    links = close_pairs(pairs, vectors, cosine).checkpoint()
    both = links.union(links.select("b", "a"))
    linked = both.join(vectors.select(F.col("vec").alias("b"), "copies"), "b").groupBy(F.col("a").alias("vec")).agg(F.sum("copies").alias("linked"))
    groups = group_links(links).select(F.col("node").alias("vec"), "component")
    found = vectors.join(linked, "vec", "left").join(groups, "vec", "left").select(
        "label", "embedding", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec").alias("component")).checkpoint()
    return rows.join(found, ["label", "embedding"], "left").select(
        "vec_id", F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id")).alias("component_id")) \
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
