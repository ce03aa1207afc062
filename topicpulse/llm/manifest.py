"""A Merkle manifest of a dataset: one root digest, and for every document the witness that proves it is in it.

Documents are leaves, in order of doc_id, of a tree for each source; the roots of the sources form the
tree above. A node is the SHA-256 of its children's hexadecimal digests, three at a time.

Trees are built by appending. An open subtree keeps the witnesses of its leaves as far as they are known,
and each sibling that is completed later extends them. Leaves are appended in aligned blocks, a block
to a task; the roots of blocks are then appended in the same way, and so on, so no tree passes through
one task, however many of the documents one source holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.llm.places import batches_of, join_same, numbered, runs

CHILDREN = 3
LEVELS = 6  # of a block: 729 leaves
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STEPS = "array<struct<before: string, after: string>>"


def leaf(fields: tuple[str, ...] = FIELDS) -> Column:
    """The digest of a row: of each value's byte count and text, or ``-`` for a null."""
    values = [F.col(c).cast("string") for c in fields]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


class Subtree(NamedTuple):
    digest: str
    witnesses: list[list[dict[str, str]]]  # for each leaf, the siblings on its way up so far


def complete(run: list[Subtree]) -> Subtree:
    """The node above neighbours; their digests extend each other's witnesses."""
    digests = [tree.digest for tree in run]
    for i, tree in enumerate(run):
        step = {"before": "".join(digests[:i]), "after": "".join(digests[i + 1:])}
        for witness in tree.witnesses:
            witness.append(step)
    return Subtree(sha256("".join(digests).encode()).hexdigest(), [w for tree in run for w in tree.witnesses])


def append_all(digests: Iterable[str], alone: bool, levels: int) -> Subtree:
    """The subtree of one block. A block that is its whole tree ends where one node is left, others at full height."""
    open_runs: list[list[Subtree]] = [[] for _ in range(levels + 1)]

    def put(tree: Subtree, level: int) -> None:
        open_runs[level].append(tree)
        if len(open_runs[level]) == CHILDREN and level < levels:
            put(complete(open_runs[level]), level + 1)
            open_runs[level] = []

    for digest in digests:
        put(Subtree(digest, [[]]), 0)
    for level in range(levels):
        run = open_runs[level]
        if alone and len(run) == 1 and not any(open_runs[level + 1:]):
            return run[0]
        if run:
            open_runs[level] = []
            put(complete(run), level + 1)
    return open_runs[-1][0]


def in_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """The nodes (tree, place, size, digest, doc_id, copy) dealt out and sorted by blocks."""
    return nodes.withColumn("block", F.floor(F.col("place") / CHILDREN ** levels)).repartition("tree", "block") \
        .sortWithinPartitions("tree", "block", "place")


def block_tops(nodes: DataFrame, levels: int) -> DataFrame:
    """One node for each block of ``nodes``, at its place among its tree's blocks."""
    leaves = CHILDREN ** levels

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for (tree, block), nodes in runs(batches, 2):
                _, _, sizes, digests = zip(*nodes)
                yield tree, block, -(-sizes[0] // leaves), append_all(digests, sizes[0] <= leaves, levels).digest

        yield from batches_of(rows(), pa.schema([("tree", pa.string()), ("place", pa.int64()), ("size", pa.int64()), ("digest", pa.string())]))

    tops = in_blocks(nodes, levels).select("tree", "block", "size", "digest")
    return tops.mapInArrow(run, "tree string, place long, size long, digest string") \
        .withColumn("doc_id", F.lit(None).cast("long")).withColumn("copy", F.lit(None).cast("int"))


def witnesses(nodes: DataFrame, crown: Callable[[DataFrame], DataFrame], levels: int) -> DataFrame:
    """``nodes`` with ``steps``, ``subroot`` and ``root``, for the nodes of many trees.

    ``crown`` takes the last node of every tree on towards a common root. What is known of a block's top
    is sent to its leaves' task ahead of them, so that whole witnesses are made there and needn't move.
    """
    if (nodes.agg(F.max("size")).first()[0] or 0) <= 1:
        return crown(nodes)
    above = witnesses(block_tops(nodes, levels).checkpoint(), crown, levels)
    heads = above.select("tree", (F.col("place") * CHILDREN ** levels).alias("place"), "steps", "subroot", "root", F.lit(0).alias("node"))
    both = in_blocks(nodes.withColumn("node", F.lit(1)).unionByName(heads, allowMissingColumns=True), levels) \
        .sortWithinPartitions("tree", "block", "node", "place")
    step = pa.struct([("before", pa.string()), ("after", pa.string())])
    schema = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("digest", pa.string()), ("doc_id", pa.int64()), ("copy", pa.int32()),
                        ("steps", pa.list_(step)), ("subroot", pa.string()), ("root", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for (tree, _), block in runs(batches, 2):
                more, subroot, root = next(block)[-3:]
                _, _, places, sizes, digests, ids, copies, *_ = zip(*block)
                found = append_all(digests, sizes[0] <= CHILDREN ** levels, levels).witnesses
                yield from ((tree, *node, steps + more, subroot, root) for *node, steps in zip(places, digests, ids, copies, found))

        yield from batches_of(rows(), schema)

    return both.select("tree", "block", "place", "size", "digest", "doc_id", "copy", "steps", "subroot", "root") \
        .mapInArrow(run, f"tree string, place long, digest string, doc_id long, copy int, steps {STEPS}, subroot string, root string")


def _root(nodes: DataFrame) -> DataFrame:
    return nodes.drop("size").withColumns({"steps": F.array().cast(STEPS), "subroot": F.col("digest"), "root": F.col("digest")})


def _join_trees(nodes: DataFrame, levels: int) -> DataFrame:
    """Append the roots of all trees, in order of the trees' names, to one more tree."""
    roots = numbered(nodes.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest", "doc_id", "copy"),
                     ["tree"], [F.col("name").asc_nulls_first()])
    above = witnesses(roots.drop("name"), _root, levels).select("place", "steps", "root")
    return roots.join(above, "place").select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "digest", "doc_id", "copy",
                                             "steps", F.col("digest").alias("subroot"), "root")


def with_copies(docs: DataFrame) -> DataFrame:
    """(doc_id, digest, copy and source as tree): rows that repeat a doc_id are numbered in order of their digests."""
    leaves = docs.select(F.col("source").cast("string").alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), leaf().alias("digest"))
    return leaves.withColumn("copy", F.row_number().over(Window.partitionBy("doc_id").orderBy("digest")))


def build_manifest(docs: DataFrame, levels: int = LEVELS) -> DataFrame:
    """(doc_id, copy, leaf, subroot, root, steps) for every row; ``steps`` holds its siblings, level by level up to the root.

    A null is a value of its own, as source (its documents form the first tree) and elsewhere. Rows that
    repeat a doc_id follow each other by digest, and ``copy`` numbers them. An empty table gives an empty manifest.
    Texts of any length are digested whole where they are read; columns other than ``FIELDS`` are ignored.
    """
    leaves = numbered(with_copies(docs), ["tree"], [F.col("doc_id").asc_nulls_first(), F.col("digest").asc()])
    return witnesses(leaves, lambda roots: _join_trees(roots, levels), levels) \
        .select("doc_id", "copy", F.col("digest").alias("leaf"), "subroot", "root", "steps")


def siblings() -> Column:
    """The digests of a witness in order, as one text."""
    return F.array_join(F.transform("steps", lambda s: F.concat(s["before"], s["after"])), "")


def verify(docs: DataFrame, manifest: DataFrame) -> DataFrame:
    """``manifest`` with ``folded_root``, computed from the rows as they are now, and whether it is the root.

    Rows that repeat a doc_id are matched in order of their digests. A document that is missing now is
    not verified and has no folded root; documents that the manifest lacks are ignored.
    """
    now = with_copies(docs).select("doc_id", "copy", F.col("digest").alias("leaf_now"))
    folded = F.aggregate("steps", F.col("leaf_now"), lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))
    return join_same(manifest, now, ["doc_id", "copy"], "left").withColumn("folded_root", folded).drop("leaf_now") \
        .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
