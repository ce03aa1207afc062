"""Near duplicates among texts: SuperMinHash signatures, banding, verification on full sets, grouping.

A text's set holds the hashes of its distinct shingles, runs of a few words. In a SuperMinHash signature each
element puts every place in a random order and offers the place's rank plus a fraction; a place
keeps the least offer. Ranks of one element differ from place to place, which makes estimates
steadier than independent hashes do. And as the offers of rank 0 come before those of rank 1, the
work on a text ends once every place is filled: long texts need one or two ranks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.llm.arrays import mix, prefix_hashes, ranges, slices, span_hashes, words
from topicpulse.llm.groups import group_links
from topicpulse.session import ensure_checkpoint_dir

SHINGLE = 4  # words, unless asked otherwise
PERCENT = 80
PLACES = 83  # a prime, so that every step through the places is an order of all
BANDS, ROWS = 20, 4
DRAWN = 3  # members of a bucket that all its others are compared with
FEW = 3  # remaining pairs for each place in a bucket that are compared at once

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def shingle_sets(data: np.ndarray, offsets: np.ndarray, shingle: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, sizes): the sorted distinct shingles of each text, one text after the other.

    A text of fewer than ``shingle`` words has its whole sequence as the only one, a text without words none.
    """
    lower = LOWER[data]
    starts, ends, before = words(lower, offsets)
    single = span_hashes(prefix_hashes(lower), starts, ends)
    counts = np.diff(before)
    hashes = single.copy()
    for k in range(1, shingle):
        follows = np.zeros(len(single), np.uint64)
        follows[:max(0, len(single) - k)] = single[k:]
        inside = np.repeat(before[1:], counts) > np.arange(len(single)) + k
        hashes = np.where(inside, mix(hashes * np.uint64(3) + follows), hashes)
    found = [np.unique(hashes[a:max(a + 1, b - shingle + 1)]) if b > a else hashes[:0] for a, b in zip(before[:-1].tolist(), before[1:].tolist())]
    return np.concatenate(found), np.fromiter(map(len, found), np.int64, len(found))


def signatures(hashes: np.ndarray, sizes: np.ndarray, places: int = PLACES) -> np.ndarray:
    """The SuperMinHash signature of each set; that of an empty set is all infinite."""
    out = np.full((len(sizes), places), np.inf, np.float32)
    first = mix(hashes ^ np.uint64(0x5851F42D4C957F2D))
    at, stride = first % np.uint64(places), (first >> np.uint64(32)) % np.uint64(places - 1) + np.uint64(1)
    begins, active = np.cumsum(sizes) - sizes, np.flatnonzero(sizes)
    for rank in range(places):
        if not len(active):
            break
        own = ranges(begins[active], sizes[active])
        place = (at[own] + np.uint64(rank) * stride[own]) % np.uint64(places)
        offer = (mix(hashes[own] + np.uint64(rank + 1)) >> np.uint64(41)).astype(np.float32) / (1 << 23) + rank
        where = np.repeat(active, sizes[active]) * places + place.astype(np.int64)
        np.minimum.at(out.ravel(), where, offer)
        active = active[out[active].max(1) >= rank + 1]
    return out


def band_hashes(signature: np.ndarray) -> np.ndarray:
    """A hash of each band of each signature."""
    bits = signature[:, :BANDS * ROWS].view(np.uint32).astype(np.uint64).reshape(len(signature), BANDS, ROWS)
    out = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bits.shape[:2])
    for r in range(ROWS):
        out = mix(out * np.uint64(3) + bits[:, :, r])
    return out.view(np.int64)


def sketch_texts(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, n_shingles, set_low, set_high, bands); set_low and set_high are a 128-bit digest of the set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in slices(batch.column(1)):
                hashes, sizes = shingle_sets(data, offsets, shingle)
                ends = np.concatenate([[0], np.cumsum(sizes)])
                totals = [np.concatenate([[0], np.cumsum(mix(hashes ^ np.uint64(seed)).view(np.int64))]) for seed in (1, 2)]
                bands = band_hashes(signatures(hashes, sizes))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * BANDS, pa.int32()), pa.array(bands.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(sizes)), pa.array(sizes), *(pa.array(np.diff(t[ends])) for t in totals), lists],
                    ["doc_id", "n_shingles", "set_low", "set_high", "bands"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .mapInArrow(run, "doc_id long, n_shingles long, set_low long, set_high long, bands array<long>")


def pack(hashes: np.ndarray) -> bytes:
    """The upper 48 bits of each hash, six bytes each: sets are what this search moves most of."""
    return np.ascontiguousarray(hashes).view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def unpack(packed: pa.Scalar) -> np.ndarray:
    """The numbers that ``pack`` wrote."""
    data = np.frombuffer(packed.as_buffer(), np.uint8).reshape(-1, 6)
    out = np.zeros((len(data), 8), np.uint8)
    out[:, :6] = data
    return out.view(np.uint64).ravel()


def full_sets(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, hashes): the whole shingle set of each text, sorted and packed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in slices(batch.column(1)):
                hashes, sizes = shingle_sets(data, offsets, shingle)
                sets = pa.array([pack(x) for x in np.split(hashes, np.cumsum(sizes)[:-1])], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(sets)), sets], ["doc_id", "hashes"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, hashes binary")


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The pairs (a, b) whose full sets share at least ``percent`` of their union."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = []
            for one, other in zip(batch.column(2), batch.column(3)):
                x, y = unpack(one), unpack(other)
                if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
                    fits.append(False)
                    continue
                both = np.sort(np.concatenate([x, y]))
                shared = int((both[1:] == both[:-1]).sum())
                fits.append(100 * shared >= percent * (len(both) - shared))
            yield pa.RecordBatch.from_arrays(list(batch.select([0, 1]).filter(pa.array(fits, pa.bool_())).columns), ["a", "b"])

    left, right = (sets.select(F.col("doc_id").alias(k), F.col("hashes").alias(f"{k}_hashes")) for k in ("a", "b"))
    return pairs.select("a", "b").where("a <> b").distinct().join(right, "b").join(left, "a") \
        .select("a", "b", "a_hashes", "b_hashes").mapInArrow(run, "a long, b long")


def mixed_groups(placed: DataFrame, *keys: str) -> DataFrame:
    """(keys, all, largest, main) of the keys with members of several components; main is the most frequent of these."""
    return placed.groupBy(*keys, "component").agg(F.count(F.lit(1)).alias("n")).groupBy(*keys) \
        .agg(F.sum("n").alias("all"), F.max("n").alias("largest"), F.max_by("component", "n").alias("main")).where("largest < all")


def likely_pairs(texts: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Pairs (a, b) of ``texts`` (doc, n_shingles, component) that hold every link between two components.

    Shingles stand in one order for all texts, those in the fewest texts first. What two texts share starts
    at the first shingle that both have, so it is no more than what either has from there on. If that is too
    little for a link, the shingle makes no pair. A text with many shingles of its own thus meets only texts
    that share some of these, however large the group is whose other shingles it has. Shingles whose 32-bit
    hashes agree stand at one place of the order, which can only add pairs.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                hashes = (unpack(packed) >> np.uint64(16)).astype(np.uint32).view(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(hashes), doc)), pa.array(hashes)], ["doc", "shingle"])

    single = sets.select(F.col("doc_id").alias("doc"), "hashes").join(texts, "doc", "left_semi").mapInArrow(run, "doc long, shingle int")
    common = single.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    own = Window.partitionBy("doc")
    ranked = single.join(common, "shingle").select(
        "doc", "shingle", (F.count(F.lit(1)).over(own) - F.row_number().over(own.orderBy("texts", "shingle")) + 1).alias("onwards"))
    first = ranked.join(texts, "doc").where(f"100 * onwards >= {percent} * n_shingles").checkpoint()
    both = first.join(mixed_groups(first, "shingle").select("shingle", "main"), "shingle")
    return both.where("component <> main").alias("x").join(both.alias("y"), "shingle").where("x.component <> y.component") \
        .where(f"{100 + percent} * least(x.onwards, y.onwards) >= {percent} * (x.n_shingles + y.n_shingles)") \
        .select(F.least("x.doc", "y.doc").alias("a"), F.greatest("x.doc", "y.doc").alias("b")).distinct()


def near_duplicates(docs: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row.

    component_id is the smallest doc_id that links reach, and that document is kept. Two texts are
    linked if their sets of runs of ``shingle`` words share ``percent`` of their union. A text without words (null, empty or white
    space) is linked with nothing, as is a row without a doc_id. Rows that repeat a doc_id are one
    document to the links. Columns besides doc_id and text are ignored.

    Equal sets are one member of the search. In a bucket of texts that share a band, each member is
    compared with the one that shares most bands with others, which is the least changed of many near
    copies, and with two drawn by hash; then linked groups are joined. This goes on while it joins many
    and many pairs between groups remain. Those that are left are then compared one by one, so a group of
    near copies costs a few comparisons for each member, yet no link is lost. Only texts that resemble a
    large group without belonging to it are compared with all of it.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sketches = sketch_texts(docs, shingle).checkpoint()
    digest, bucket = ["n_shingles", "set_low", "set_high"], ["band", "hash"]
    members = sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*digest) \
        .agg(F.min("doc_id").alias("doc"), F.min_by("bands", "doc_id").alias("bands")).checkpoint()
    banded = members.select("doc", "n_shingles", F.posexplode("bands").alias("band", "hash"))
    shared = banded.groupBy(*bucket).agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    found = banded.join(shared, bucket).withColumn("weight", F.sum("size").over(Window.partitionBy("doc"))).drop("size").checkpoint()
    sets = full_sets(docs, shingle).join(found.select(F.col("doc").alias("doc_id")).distinct(), "doc_id", "left_semi").checkpoint()
    placed, groups, left, draw = found.withColumn("component", F.col("doc")), None, None, 0
    while True:
        member = F.struct("doc", "component")
        drawn = F.array(F.max_by(member, F.struct("weight", F.xxhash64("doc", F.lit(draw)))),
                        *(F.min_by(member, F.xxhash64("doc", F.lit(draw + i))) for i in range(1, DRAWN)))
        hubs = placed.groupBy(*bucket).agg(drawn.alias("hubs"), F.min("component").alias("first"), F.max("component").alias("last")) \
            .where("first < last").select(*bucket, "hubs")
        pairs = placed.join(hubs, bucket).select("doc", "component", F.explode("hubs").alias("hub")).where("component <> hub.component")
        links = similar_pairs(pairs.select(F.least("doc", "hub.doc").alias("a"), F.greatest("doc", "hub.doc").alias("b")), sets, percent).checkpoint()
        groups = group_links(links if groups is None else links.union(groups)).checkpoint()
        placed = found.join(groups.select(F.col("node").alias("doc"), "component"), "doc", "left") \
            .withColumn("component", F.coalesce("component", "doc")).checkpoint()
        mixed = mixed_groups(placed, *bucket).checkpoint()
        before, left = left, mixed.agg(F.sum(F.expr("(all - largest) * all"))).first()[0] or 0
        draw += DRAWN
        if left <= FEW * found.count() or (before and left > 0.8 * before):
            break
    open_ = placed.join(mixed, bucket, "left_semi").select("doc", "n_shingles", "component").distinct().checkpoint()
    rest = likely_pairs(open_, sets, percent)
    label = group_links(similar_pairs(rest, sets, percent).checkpoint().union(groups)).select(F.col("node").alias("doc"), "component")
    placed = members.drop("bands").join(label, "doc", "left").select(*digest, F.coalesce("component", "doc").alias("component")).checkpoint()
    return sketches.drop("bands").join(placed, digest, "left") \
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))) \
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
