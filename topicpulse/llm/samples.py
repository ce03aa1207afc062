"""Bounded samples of labelled texts, from which classifiers learn."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.session import ensure_checkpoint_dir

SAMPLE_ROWS = 8_000
PARTS = 8


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS, extra: tuple[str, ...] = ()) -> DataFrame:
    """(label, text, further columns) of at most ``rows`` labelled documents, the same ones in every run.

    Labels other than 0 and 1 don't count. The sample is written to the checkpoint folder, as
    training reads it more than once.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    chosen = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(F.col("label").isin(0, 1)) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text", *extra).join(F.broadcast(chosen), "doc_id") \
        .select("label", "text", *extra).repartition(PARTS).checkpoint()
