"""Streamed tables that stay small: a bounded number of files a day, no days past a limit, undisturbed readers.

Rows lie in *parts*, folders that are written once and never changed, with a folder for each day. A *state*
lists the folders that make up the table, and the last micro-batch in them. Each change writes its parts
first and then the state that names them, as a single file: readers see the table before or after
it, never in between, and a micro-batch that is retried finds itself in the state and adds nothing.

Upkeep merges parts of similar age, as soon as there are ``FAN`` of them for a day, into one of the next level. So
every row is rewritten a few times only, and a day never has more than ``FAN * LEVELS`` parts after upkeep.
Folders that upkeep takes out of the state are removed by the next upkeep, when readers of older
states are done. One stream writes a table, and upkeep runs between its micro-batches.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

FAN = 8
LEVELS = 4
UNDATED = "undated"  # the folder of rows without a date; greater than any date as text
STATES = "version bigint, upto bigint, oldest string, parts array<struct<part:string,day:string,level:int>>"


class Part(NamedTuple):
    part: str
    day: str
    level: int


class State(NamedTuple):
    version: int = 0
    upto: int = -1  # the last micro-batch in it
    oldest: str = ""  # rows of earlier days are gone
    parts: tuple[Part, ...] = ()


def newest_state(spark: SparkSession, path: str) -> State:
    """The current state of the table at ``path``; a table that doesn't exist yet is empty."""
    try:
        row = spark.read.schema(STATES).option("ignoreMissingFiles", "true").parquet(f"{path}/states").orderBy(F.desc("version")).first()
    except AnalysisException:
        row = None
    return State(row["version"], row["upto"], row["oldest"], tuple(Part(*p) for p in row["parts"])) if row else State()


class KeptTable:
    """The table at ``path`` with the columns ``schema`` (DDL). ``day`` is the row's date as ``yyyy-MM-dd`` text.

    ``order`` names columns by which files are sorted, so that readers can skip parts of them. An object removes
    only folders that it wrote itself; ``unused_files`` lists what earlier, interrupted runs left behind.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, day: Column, order: Iterable[str] = ()):
        self.spark, self.path, self.schema, self.day, self.order = spark, path, schema, day, list(order)
        self._state: State | None = None  # as last published, since nobody else writes
        self._written: set[str] = set()
        self._retired: list[str] = []

    def _folder(self, part: Part) -> str:
        return f"{self.path}/rows/part={part.part}/day={part.day}"

    def _read(self, parts: Iterable[Part], oldest: str) -> DataFrame:
        folders = [self._folder(p) for p in parts]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*folders)
        return rows.where(self.day.isNull() | (self.day >= oldest)) if oldest else rows

    def _write(self, rows: DataFrame, level: int) -> list[Part]:
        name = uuid.uuid4().hex
        folder = f"{self.path}/rows/part={name}"
        key = F.when(self.day.rlike(r"^\d{4}-\d{2}-\d{2}$"), self.day).otherwise(UNDATED)
        rows.withColumn("day", key).hint("rebalance", F.col("day")).sortWithinPartitions("day", *self.order) \
            .write.partitionBy("day").parquet(folder)
        days = self.spark.read.schema("day string").parquet(folder).where("day is not null").distinct().collect()
        parts = [Part(name, r["day"], level) for r in days]
        self._written.update(map(self._folder, parts))
        return parts

    def _current(self) -> State:
        if self._state is None:
            self._state = newest_state(self.spark, self.path)
        return self._state

    def _publish(self, state: State) -> None:
        folder = f"{self.path}/states/version={state.version}"
        self.spark.createDataFrame([state], STATES).drop("version").coalesce(1).write.mode("append").parquet(folder)
        self._written.add(folder)
        self._state = state

    def read(self, first_day: str = "") -> DataFrame:
        """The current rows; with ``first_day``, only folders from that day on (and undated rows) are read."""
        state = newest_state(self.spark, self.path)
        return self._read([p for p in state.parts if p.day >= first_day], state.oldest)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Add a micro-batch, unless it is in the table already."""
        state = self._current()
        if batch_id > state.upto:
            self._publish(state._replace(version=state.version + 1, upto=batch_id, parts=(*state.parts, *self._write(rows, 0))))

    def next_batch(self) -> int:
        """The number under which a job that is no stream adds its rows."""
        return self._current().upto + 1

    def tidy(self, oldest: str = "") -> None:
        """Merge small parts, and let go of the days before ``oldest``; a limit once set is never lowered."""
        state = self._current()
        oldest = max(oldest, state.oldest)
        same: dict[tuple[int, str], list[Part]] = defaultdict(list)
        for part in state.parts:
            if part.day >= oldest:
                same[part.level, part.day].append(part)
        kept = [p for parts in same.values() if len(parts) < FAN for p in parts]
        for level in range(LEVELS):
            crowded = [p for (own, _), parts in same.items() if own == level and len(parts) >= FAN for p in parts]
            if crowded:
                kept += self._write(self._read(crowded, oldest), min(level + 1, LEVELS - 1))
        if set(kept) != set(state.parts) or oldest != state.oldest:
            self._publish(State(state.version + 1, state.upto, oldest, tuple(kept)))
        self._remove(self._retired)
        now = self._current()
        used = {*map(self._folder, now.parts), f"{self.path}/states/version={now.version}"}
        self._retired = sorted(self._written - used)

    def _remove(self, folders: list[str]) -> None:
        for folder in folders:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self._written.discard(folder)

    def unused_files(self) -> DataFrame:
        """(file) of stored rows that aren't in the current state: safe to remove while no stream writes and no one reads."""
        used = [(f"part={p.part}/day={p.day}",) for p in newest_state(self.spark, self.path).parts]
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{self.path}/rows") \
            .select(F.col("path").alias("file"), F.regexp_extract("path", "(part=[^/]+/day=[^/]+)/[^/]+$", 1).alias("folder"))
        return files.join(self.spark.createDataFrame(used, "folder string"), "folder", "left_anti").select("file")


def start_kept_table(rows: DataFrame, table: KeptTable, oldest_day: Callable[[], str], checkpoint: str, trigger: dict,
                     every: int = FAN) -> StreamingQuery:
    """Add a stream's rows to ``table``, with upkeep after each ``every`` micro-batches.

    ``oldest_day`` tells the first day to keep at that moment.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        table.add(batch, batch_id)
        if (batch_id + 1) % every == 0:
            table.tidy(oldest_day())

    return rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(**trigger).start()
