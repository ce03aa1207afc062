"""Grouping of linked rows: union-find within tasks, then over all of them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.operators.graph import connected_components


def union_find(links: Iterator[tuple[int, int]]) -> dict[int, int]:
    """The smallest member of every linked number's group."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while parent.setdefault(top, top) != top:
            top = parent[top]
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


def group_links(links: DataFrame) -> DataFrame:
    """(node, component) for the links (a, b) of integers: the smallest member that can be reached.

    Each task first reduces its own links to one for each of their nodes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = union_find(pair for batch in batches for pair in zip(*(x.to_pylist() for x in batch.columns)))
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.int64())], ["a", "b"])

    return connected_components(links.select(F.col("a").cast("long"), F.col("b").cast("long")).mapInArrow(run, "a long, b long"))
