"""Best-fit packing of tokenized documents into sequences of a fixed length.

Documents longer than a sequence are cut; then every piece must share a sequence with others
so that few places stay empty. Pieces above a third of the capacity fit at most two to a
sequence, so these are matched in pairs first, the longest with the longest that still fits.
Shorter pieces then go, longest first, to the fullest sequence with room for them.

The choice depends only on how many pieces there are of each length, and there are at most
``capacity`` lengths. So the driver plans with these counts alone, whatever the number of
documents, and gets a short list of *runs*: the pieces of one length, from one rank to another,
and the sequences that they fill. Every task then places its own pieces by their rank.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.llm.arrays import schema_with
from topicpulse.llm.bpe import encoder, text_slices
from topicpulse.session import ensure_checkpoint_dir

CAPACITY = 2048
END_ID = 0  # closes every document
SHARES = 1024  # parts in which the pieces of one length are ranked


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of every document's pieces.

    A document is its text's ids and ``END_ID``, so an empty or null text has one token. Only a
    document longer than ``capacity`` is cut, into pieces of that length behind a shorter first one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        end = np.array([END_ID], np.uint32)
        for batch in batches:
            row = 0
            for part in text_slices(batch.column(1).to_pylist()):
                owner, piece, start, length, crc = [], [], [], [], []
                for i, ids in enumerate(encode(part)):
                    ids = np.concatenate([ids, end])
                    first = (len(ids) - 1) % capacity + 1
                    cuts = [0, *range(first, len(ids) + 1, capacity)]
                    for n, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                        owner.append(row + i)
                        piece.append(n)
                        start.append(a)
                        length.append(b - a)
                        crc.append(zlib.crc32(ids[a:b].tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])
                row += len(part)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Runs (length, first rank, pieces a sequence, first sequence, offset) that place ``counts[length]`` pieces of each length.

    From its first rank on, a run fills one sequence after another with the same number of pieces.
    """
    left = {n: c for n, c in sorted(counts.items(), reverse=True) if c}
    by_gap: dict[int, list[tuple[int, tuple]]] = defaultdict(list)  # gap: (sequences, their (length, pieces) each)

    def put(sequences: int, *content: tuple[int, int]) -> None:
        if sequences:
            by_gap[capacity - sum(n * k for n, k in content)].append((sequences, content))

    large = [n for n in left if 3 * n > capacity]
    for n in large:
        for other in large:
            if other <= n and other + n <= capacity and left[n] and left[other]:
                pairs = left[n] // 2 if other == n else min(left[n], left[other])
                put(pairs, *([(n, 2)] if other == n else [(n, 1), (other, 1)]))
                left[n] -= pairs
                left[other] -= pairs
        put(left[n], (n, 1))
        left[n] = 0
    for n in left:
        while left[n]:
            gap = min((g for g, groups in by_gap.items() if g >= n and groups), default=None)
            sequences, content = by_gap[gap].pop() if gap else (left[n], ())
            each = (gap or capacity) // n
            filled, each = (min(sequences, left[n] // each), each) if left[n] >= each else (1, left[n])
            put(filled, *content, (n, each))
            if content:
                put(sequences - filled, *content)
            left[n] -= filled * each
    runs, rank, sequence = [], defaultdict(int), 0
    for groups in by_gap.values():
        for sequences, content in groups:
            offset = 0
            for n, each in content:
                runs.append((n, rank[n], each, sequence, offset))
                rank[n] += sequences * each
                offset += n * each
            sequence += sequences
    return sorted(runs)


def rank_by_length(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``rank``, a number from 0 within each length.

    Pieces of one length are ranked in ``SHARES`` parts, so a common length is the work of many tasks.
    """
    shared = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SHARES)))
    before = shared.groupBy("length", "share").agg(F.count(F.lit(1)).alias("n")).select(
        "length", "share", (F.sum("n").over(Window.partitionBy("length").orderBy("share")) - F.col("n")).alias("before"))
    own = F.row_number().over(Window.partitionBy("length", "share").orderBy("doc_id", "piece")) - 1
    return shared.withColumn("own", own).join(before, ["length", "share"]) \
        .withColumn("rank", F.col("own") + F.col("before")).drop("share", "own", "before")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Each document's pieces with their places: sequence_id and offset.

    Pieces of a sequence stand next to each other from offset 0 on. Rows that repeat a doc_id are
    documents of their own; an empty table gives no pieces; columns besides doc_id and text are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    pieces = cut_documents(docs, tokenizer, capacity).checkpoint()
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    names = pieces.columns
    runs = np.array(plan_sequences(counts, capacity), np.int64).reshape(-1, 5)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (runs[:, 0] << 48) + runs[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            _, first, each, sequence, offset = runs[np.searchsorted(keys, (length << 48) + rank, "right") - 1].T
            places = [pa.array(sequence + (rank - first) // each), pa.array(offset + (rank - first) % each * length)]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), *places], [*names, "sequence_id", "offset"])

    return rank_by_length(pieces).select(*names, "rank").mapInArrow(
        run, schema_with(pieces, sequence_id="long", offset="long"))
