"""Passages that repeat anywhere in a corpus, found with suffix arrays and cut out.

A string of ``LENGTH`` bytes is a repeat if it also starts earlier: in a document with a smaller
doc_id, or further up in the same one. Every byte that a repeat covers is removed.

No task can sort the suffixes of a whole corpus, so equal strings must first meet. Every string has
an *anchor*, the first run of ``ANCHOR`` bytes in it with the least hash; equal strings have equal
anchors. Neighbouring strings mostly share theirs, so a text falls into short stretches with an
anchor each, and equal strings always lie in different stretches.

The places and digests of all stretches are sorted by anchor first. Where equal stretches meet, all
but the earliest are repeats as a whole. A stretch that is the only one with its anchor can't hold
one. The rest, each different stretch once, are cut out of the texts and brought together by anchor,
and each task builds the suffix array of its own. There equal strings are neighbours with a common
prefix of the full length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.llm.arrays import mix, prefix_hashes, ranges, schema_with, slices, span_hashes
from topicpulse.llm.suffixes import END, common_prefixes, packed, suffix_array
from topicpulse.session import new_run_dir

LENGTH = 100
ANCHOR = 28
SORTED_BYTES = 4_000_000  # in one suffix array; stretches with one anchor are never divided
PLACE_BITS = np.uint64((1 << 31) - 1)


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor hash, digest, first place, number of places): the places in a row where strings with one anchor start."""
    if len(data) < LENGTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    places, sums = np.arange(len(data) - ANCHOR + 1), prefix_hashes(data)
    hashes = span_hashes(sums, places, places + ANCHOR)
    least, width, window = (hashes & ~PLACE_BITS) | places.astype(np.uint64), 1, LENGTH - ANCHOR + 1
    while width < window:  # the least of each window, the first one if there are several
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    room = np.maximum(np.diff(offsets) - LENGTH + 1, 0)  # strings that start in each text
    starts = ranges(offsets[:-1], room)
    anchors = (least[starts] & PLACE_BITS).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = anchors[1:] != anchors[:-1]
    new[(np.cumsum(room) - room)[room > 0]] = True
    first = np.flatnonzero(new)
    counts, starts = np.diff(np.append(first, len(starts))), starts[first]
    return hashes[anchors[first]], span_hashes(sums, starts, starts + counts + LENGTH - 1), starts, counts


def anchored(texts: DataFrame) -> DataFrame:
    """(anchor, content, doc_id, start, n, later) of every stretch; content is the digest of its bytes.

    Where a slice of the texts holds equal stretches, all but the earliest are marked as ``later`` at
    once and get an anchor of their own, so copies don't gather in one task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column("doc_id").to_numpy()
            for row, data, offsets in slices(batch.column("text")):
                anchors, contents, starts, counts = stretches(data, offsets)
                owner = np.searchsorted(offsets, starts, "right") - 1
                own, starts = doc_ids[row + owner], starts - offsets[owner]
                order = np.lexsort((starts, own, contents))
                later = np.zeros(len(order), bool)
                later[order[1:]] = contents[order[1:]] == contents[order[:-1]]
                anchors = np.where(later, mix(contents + np.arange(len(order), dtype=np.uint64)), anchors)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors.view(np.int64)), pa.array(contents.view(np.int64)), pa.array(own), pa.array(starts, pa.int32()),
                     pa.array(counts, pa.int32()), pa.array(later)], ["anchor", "content", "doc_id", "start", "n", "later"])

    return texts.mapInArrow(run, "anchor long, content long, doc_id long, start int, n int, later boolean")


def cut_out(texts: DataFrame) -> DataFrame:
    """(anchor, doc_id, start, bytes): the text of the stretches listed with each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                data = (batch.column("text")[row].as_py() or "").encode()
                found = batch.column("found")[row].values
                start, n = (found.field(k).to_numpy() for k in ("start", "n"))
                parts = [data[a:b] for a, b in zip(start.tolist(), (start + n + LENGTH - 1).tolist())]
                doc = pa.array(np.full(len(parts), batch.column("doc_id")[row].as_py()))
                yield pa.RecordBatch.from_arrays([found.field("anchor"), doc, found.field("start"), pa.array(parts, pa.binary())],
                                                 ["anchor", "doc_id", "start", "bytes"])

    return texts.mapInArrow(run, "anchor long, doc_id long, start int, bytes binary")


def later_strings(texts: list[bytes], doc_ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first, last): runs of places in the texts where strings start that also start earlier."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    symbols = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.uint16) + np.uint16(1)
    ends = np.cumsum(sizes)
    symbols[ends - 1] = END
    pack = packed(symbols)
    suffixes = suffix_array(symbols, pack, LENGTH)
    owner = np.repeat(np.arange(len(texts)), sizes)
    suffixes = suffixes[ends[owner[suffixes]] - 1 - suffixes >= LENGTH]
    if not len(suffixes):
        return suffixes, suffixes, suffixes
    group = np.cumsum(common_prefixes(suffixes, pack, LENGTH) < LENGTH)
    own = owner[suffixes]
    place = starts[own] + suffixes - (ends - sizes)[own]
    order = np.lexsort((place, doc_ids[own], group))
    later = np.zeros(len(order), bool)
    g, d, p = group[order], doc_ids[own][order], place[order]
    first = np.maximum.accumulate(np.where(np.concatenate([[True], g[1:] != g[:-1]]), np.arange(len(g)), 0))
    later[order] = (d != d[first]) | (p != p[first])
    found = np.sort(suffixes[later])
    new = np.concatenate([[True], (np.diff(found) != 1) | (np.diff(owner[found]) != 0)])[:len(found)]
    a = np.flatnonzero(new)
    b = np.append(a[1:], len(found))[:len(a)] - 1
    text = owner[found[a]]
    return text, found[a] - (ends - sizes)[text], found[b] - (ends - sizes)[text]


def repeated_starts(firsts: DataFrame) -> DataFrame:
    """(doc_id, first, last): places where repeats start, among stretches of text, all of them different."""
    def search(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held)
        doc_ids, starts = rows.column("doc_id").to_numpy(), rows.column("start").to_numpy().astype(np.int64)
        text, first, last = later_strings(rows.column("bytes").to_pylist(), doc_ids, starts)
        return pa.RecordBatch.from_arrays([pa.array(doc_ids[text]), pa.array(starts[text] + first), pa.array(starts[text] + last)],
                                          ["doc_id", "first", "last"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            while batch.num_rows:
                anchors = batch.column("anchor").to_numpy()
                edges = np.flatnonzero(np.diff(anchors)) + 1
                if held and size > SORTED_BYTES:  # goes on to the end of the last anchor
                    cut = 0 if held[-1].column("anchor")[-1].as_py() != anchors[0] else int(edges[0]) if len(edges) else len(anchors)
                    held.append(batch.slice(0, cut))
                    batch = batch.slice(cut)
                    if batch.num_rows:
                        yield search(held)
                        held, size = [], 0
                    continue
                total = np.cumsum([len(x) for x in batch.column("bytes").to_pylist()])
                cut = int(np.searchsorted(total, SORTED_BYTES - size, "right")) + 1
                held.append(batch.slice(0, cut))
                size += int(total[min(cut, len(total)) - 1])
                batch = batch.slice(cut)
        if held:
            yield search(held)

    return firsts.repartition("anchor").sortWithinPartitions("anchor") \
        .mapInArrow(run, "doc_id long, first long, last long")


def repeated_runs(texts: DataFrame) -> DataFrame:
    """(doc_id, first, last): runs of places where a string starts that also starts earlier; runs may overlap."""
    spark = texts.sparkSession
    equal, met = Window.partitionBy("anchor", "content").orderBy("doc_id", "start"), Window.partitionBy("anchor")
    folder = new_run_dir(spark, "repeats")
    anchored(texts).repartition("anchor").withColumn("later", F.col("later") | (F.row_number().over(equal) > 1)) \
        .withColumn("different", F.count_if(~F.col("later")).over(met)).where("later or different > 1") \
        .select("anchor", "doc_id", "start", "n", "later").write.option("compression", "zstd").parquet(folder)
    found = spark.read.parquet(folder)
    open_ = found.where("not later").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "n")).alias("found"))  # of one document
    start = F.col("start").cast("long")
    return repeated_starts(cut_out(texts.join(open_, "doc_id"))) \
        .union(found.where("later").select("doc_id", start.alias("first"), (start + F.col("n") - 1).alias("last")))


def remove_repeats(docs: DataFrame, whole_rows: bool = False) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): each text's UTF-8 bytes without those that repeats cover.

    Null counts as empty. n_spans is the number of separate runs removed. A text without a doc_id stays
    whole and isn't compared; rows that repeat a doc_id are taken as one document, whose places are removed
    from each. Columns besides doc_id and text are ignored, or with ``whole_rows`` returned in a struct ``document``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                part, out = batch.slice(row, 256), []
                for text, runs in zip(part.column("text").to_pylist(), part.column("runs")):
                    data = np.frombuffer((text or "").encode(), np.uint8)
                    if runs.is_valid:
                        first, last = (runs.values.field(k).to_numpy() for k in ("first", "last"))
                        edges = np.bincount(np.minimum(first, len(data)), minlength=len(data) + 1) \
                            - np.bincount(np.minimum(last + LENGTH, len(data)), minlength=len(data) + 1)
                        gone = np.cumsum(edges)[:-1] > 0
                        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                        out.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
                    else:
                        out.append((len(data), 0, 0, data.tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [*map(part.column, names), *(pa.array(x, t) for x, t in zip(zip(*out), [pa.int64()] * 3 + [pa.binary()]))],
                    [*names, "n_bytes", "n_removed", "n_spans", "kept"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       *([F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document")] if whole_rows else []))
    names = ["doc_id", *(["document"] if whole_rows else [])]
    known = rows.where("doc_id is not null")
    runs = repeated_runs(known.select("doc_id", "text")).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))  # of one document
    nothing = F.lit(None).cast("array<struct<first:long,last:long>>").alias("runs")
    return known.join(runs, "doc_id", "left").union(rows.where("doc_id is null").select("*", nothing)).mapInArrow(
        run, schema_with(rows.select(*names), n_bytes="long", n_removed="long", n_spans="long", kept="binary"))
