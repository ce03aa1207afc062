"""Places of rows within groups of any size, and passes over sorted rows that hold one small run at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.session import ensure_checkpoint_dir

BATCH_ROWS = 1024


def join_same(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on equal keys, nulls being equal to each other; the keys come once, from ``left``."""
    renamed = right.select(*[F.col(k).alias(f"other_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    condition = F.lit(True)
    for key in keys:
        condition = condition & F.col(key).eqNullSafe(F.col(f"other_{key}"))
    return left.join(renamed, condition, how).drop(*[f"other_{k}" for k in keys])


def numbered(rows: DataFrame, group: list[str], order: list[Column]) -> DataFrame:
    """``rows`` with ``place``, their number from 0 within the group by ``order``, and ``size``, the group's rows.

    Rows are dealt out in ranges of the whole order. Each range numbers its own rows, and the small
    table of counts gives the rows of the group in the ranges before it, so a group may hold any share
    of the rows. Rows that the order leaves tied should be equal. The result is checkpointed.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    dealt = rows.repartitionByRange(*[F.col(c).asc_nulls_first() for c in group], *order) \
        .withColumn("range", F.spark_partition_id()).checkpoint()
    whole = Window.partitionBy(*group)
    counts = dealt.groupBy(*group, "range").agg(F.count(F.lit(1)).alias("n")).select(
        *group, "range", (F.sum("n").over(whole.orderBy("range")) - F.col("n")).alias("before"), F.sum("n").over(whole).alias("size"))
    own = dealt.withColumn("own", F.row_number().over(Window.partitionBy(*group, "range").orderBy(*order)) - 1)
    return join_same(own, counts, [*group, "range"]) \
        .select(*rows.columns, (F.col("own") + F.col("before")).alias("place"), "size")


def runs(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Consecutive rows that share their first ``keys`` values, as (those values, the rows one by one)."""
    rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
    return groupby(rows, itemgetter(slice(keys)))


def batches_of(rows: Iterable[tuple], schema: pa.Schema, size: int = BATCH_ROWS) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of at most ``size`` rows."""
    rows = iter(rows)
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*part), schema)], schema=schema)
