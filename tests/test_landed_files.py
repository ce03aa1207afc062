"""Streams over tables that land as several files, and values that are not quite JSON."""

import os

import pytest
from pyspark.sql import functions as F

from topicpulse.operators.graph import connected_components
from topicpulse.plans import live
from topicpulse.session import new_run_dir
from topicpulse.sources.messages import decode_messages
from topicpulse.sources.tables import read_table, stream_backlog
from topicpulse.streaming import volume as mv
from topicpulse.streaming.common import CATCH_UP, await_all


@pytest.fixture(scope="module")
def folder_tables(spark, sf0001):
    """The small tables with the message log in four files, each spread over the whole time."""
    root = new_run_dir(spark, "landed")
    for name in ("topic_messages", "topic_config", "stop_words", "raw_posts"):
        table = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
        table.repartition(4 if name in ("topic_messages", "raw_posts") else 1).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", [live.topic_archive, live.message_rejects, live.minute_post_volume, live.minute_hashtag_volume, live.live_word_board,
                                 live.message_dedup_stream])
def test_folder_tables_stream_the_same_rows(spark, sf0001, folder_tables, job):
    one, parts = job(spark, sf0001), job(spark, folder_tables)
    columns = sorted(set(one.columns) - {"entities"})
    assert one.count() == parts.count() > 0
    assert one.select(columns).exceptAll(parts.select(columns)).count() == 0


def test_overlapping_files_and_a_restart_lose_no_message(spark, sf0001, folder_tables):
    out = new_run_dir(spark, "minutes")
    expected = mv.minute_vectors(live._message_posts(spark, sf0001, stream=False), "timestamp")
    files = sorted(f for f in os.listdir(f"{folder_tables}/topic_messages.parquet") if f.endswith(".parquet"))
    schema = read_table(spark, sf0001, "topic_messages").schema
    os.makedirs(f"{out}/landing")
    for name in files:
        os.link(f"{folder_tables}/topic_messages.parquet/{name}", f"{out}/landing/{name}")
        posts = decode_messages(spark.readStream.schema(schema).parquet(f"{out}/landing")).where("reason is null")
        await_all([mv.start_arrival_volume(posts, f"{out}/tables", f"{out}/checkpoint", CATCH_UP)])
    found = mv.read_vectors(spark, f"{out}/tables")
    assert found.exceptAll(expected.select(found.columns)).count() == 0 and found.count() == expected.count()


def test_values_with_bad_syntax_are_malformed(spark):
    """Deliberately damaged values, made up for the test."""
    values = ["{'text': 'a'}", '{"text":"a"} junk', '{"text":"a"} {"text":"b"}', '{"text":"a\nb"}', '[{"text":"a"}]', '{"text":"a"', "", '{"text":"a"}']
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "n int, v string").select("n", F.col("v").cast("binary").alias("value"))
    found = {r.n: r.reason for r in decode_messages(rows).select("n", "reason").collect()}
    assert found == {**dict.fromkeys(range(7), "malformed"), 7: None}


def test_a_long_chain_is_one_component(spark):
    links = spark.range(500).select(F.format_string("%04d", F.col("id")).alias("a"), F.format_string("%04d", F.col("id") + 1).alias("b"))
    assert [tuple(r) for r in connected_components(links).groupBy("component").count().collect()] == [("0000", 501)]


def test_backlog_comes_in_few_batches_on_all_cores(spark):
    root, seen = new_run_dir(spark, "backlog"), []
    stop_words = spark.range(10).select(F.concat(F.lit("w"), "id").alias("word"))
    stop_words.repartition(10, "word").write.option("maxRecordsPerFile", 1).parquet(f"{root}/stop_words.parquet")
    stream = stream_backlog(spark, root, "stop_words", 4)
    await_all([stream.writeStream.foreachBatch(lambda batch, _: seen.append((batch.rdd.getNumPartitions(), batch.count())))
              .option("checkpointLocation", f"{root}/checkpoint").trigger(**CATCH_UP).start()])
    assert len(seen) == 4 and sum(n for _, n in seen) == 10
    assert {cores for cores, _ in seen} == {spark.sparkContext.defaultParallelism}
