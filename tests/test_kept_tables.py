"""Streamed tables with upkeep: the same rows whatever is merged, few files, and nothing added twice."""

import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from topicpulse.streaming import kept
from topicpulse.streaming.common import CATCH_UP, await_all

SCHEMA = "day_text string, number int"


def table(spark, root):
    return kept.KeptTable(spark, f"{root}/table", SCHEMA, F.col("day_text"), ["number"])


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def files(root, day="*"):
    return glob.glob(f"{root}/table/rows/part=*/day={day}/*.parquet")


@pytest.fixture
def small_fan(monkeypatch):
    monkeypatch.setattr(kept, "FAN", 3)


def test_upkeep_keeps_rows_and_bounds_files(spark, small_fan):
    """Repeated, undated and oddly dated rows, a late row of a removed day, and a restart in the middle."""
    root = tempfile.mkdtemp(prefix="kept-")
    batches = [[("2019-09-18", i), ("2019-09-20", i), ("2019-09-20", 0)] for i in range(7)]
    batches[2] += [(None, 5), ("", 6), ("20/09/2019", 7), ("soon", 8)]
    for half in (batches[:4], batches[4:]):
        start = len(glob.glob(f"{root}/src/*"))
        for i, batch in enumerate(half, start=start):
            spark.createDataFrame(batch, SCHEMA).coalesce(1).write.parquet(f"{root}/src/part={i}")
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", "1").parquet(f"{root}/src")
        own = table(spark, root)
        await_all([kept.start_kept_table(stream, own, lambda: "2019-09-19", f"{root}/ck", CATCH_UP, every=2)])
    own.tidy("2019-09-19")
    want = [r for b in batches for r in b if r[0] is None or r[0] >= "2019-09-19"]
    assert rows(own.read()) == sorted(want, key=str)
    live = {p for p in kept.newest_state(spark, f"{root}/table").parts}
    assert len([p for p in live if p.day == "2019-09-20"]) < 2 * 3
    assert not [p for p in live if p.day == "2019-09-18"]
    assert own.read("2019-09-21").where("day_text = '2019-09-20'").isEmpty()


def test_readers_see_the_state_they_opened(spark, small_fan):
    root = tempfile.mkdtemp(prefix="kept-")
    own = table(spark, root)
    for i in range(3):
        own.add(spark.createDataFrame([("2019-09-18", i), ("2019-09-20", i)], SCHEMA), i)
    before = own.read()
    own.tidy("2019-09-19")
    assert before.count() == 6 and own.read().count() == 3
    assert len(files(root, "2019-09-18")) == 3
    own.tidy()
    assert files(root, "2019-09-18") == [] and len(files(root)) == 1
    assert own.read().count() == 3 and own.unused_files().isEmpty()


def test_retried_batches_and_lost_attempts_add_nothing(spark):
    root = tempfile.mkdtemp(prefix="kept-")
    batch = spark.createDataFrame([("2019-09-18", 1)], SCHEMA)
    assert table(spark, root).read().isEmpty()
    table(spark, root).add(batch, 0)
    table(spark, root).add(batch, 0)
    table(spark, root)._write(batch, 0)  # an attempt that ended before its state was written
    table(spark, root).add(batch.limit(0), 1)
    assert rows(table(spark, root).read()) == [("2019-09-18", 1)]
    assert table(spark, root).unused_files().count() == 1
