"""Shared pieces of the streaming jobs: triggers, run folders and bounded replays."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from topicpulse.session import new_run_dir

# Cadences of the live views.
BOARD_TRIGGER = {"processingTime": "10 seconds"}
VOLUME_TRIGGER = {"processingTime": "60 seconds"}
# Drain what is available, then stop: replays of a landed log.
CATCH_UP = {"availableNow": True}


@dataclass(frozen=True)
class RunFolders:
    """Output and checkpoint folders of one run of a streaming job."""

    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> "RunFolders":
        return cls(new_run_dir(spark, job))

    def out(self, name: str) -> str:
        return f"{self.root}/out/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with an ``availableNow`` trigger; re-raise a failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")


def final_watermark(query: StreamingQuery) -> str | None:
    """The event-time watermark the query reached (ISO-8601), if it has one."""
    progress = query.lastProgress or {}
    return (progress.get("eventTime") or {}).get("watermark")


def newest_seen(spark: SparkSession, marker: str, batch_newest: int | None) -> int | None:
    """The greatest number that any batch has brought, kept in a table of one row at ``marker``."""
    try:
        known = spark.read.schema("newest bigint").parquet(marker).first()
    except AnalysisException:
        known = None
    candidates = [v for v in (batch_newest, known[0] if known else None) if v is not None]
    newest = max(candidates, default=None)
    if newest is not None and (known is None or newest != known[0]):
        spark.createDataFrame([(newest,)], "newest bigint").write.mode("overwrite").parquet(marker)
    return newest
