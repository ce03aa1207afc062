"""Exact duplicates found by naming: equal texts get the same integer, different texts never do.

A text, with its white space normalised, is cut into blocks of a fixed number of characters. The
blocks are sorted, and equal ones get one integer name. Then every two neighbouring names of a
document are named in the same way, and again, until each document has a single name. Digests
decide nothing, so there are no collisions.

Only the first step moves text, and it does so once. A block that very many documents share is
*common*: its rows are sorted in several parts, and the names given in these parts, a few for each
value, are then made one. So no task gets all copies of a text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.session import ensure_checkpoint_dir

BLOCK = 4096  # characters
COMMON_ROWS = 256  # a value with fewer rows is never common
COMMON_VALUES = 10_000  # there are at most so many common blocks, as each has this part of all rows
PARTS = 64

# Runs of ASCII white space other than one plain space: only these change.
WHITE_RUNS = r"(?:\x20{2,}|[\x09-\x0D])[\x20\x09-\x0D]*|\x20[\x09-\x0D][\x20\x09-\x0D]*"


def normalized(text: Column | str) -> Column:
    """The text with each run of ASCII white space as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), WHITE_RUNS, " ")


def blocks(text: Column) -> Column:
    """The text in blocks of ``BLOCK`` characters; an empty text has one empty block."""
    return F.when(text == "", F.array(F.lit(""))).otherwise(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)))


def name_values(rows: DataFrame) -> DataFrame:
    """``rows`` with an integer ``name`` in place of ``value``: the same for equal values only."""
    part = F.when(F.col("common"), F.pmod(F.xxhash64("document"), F.lit(PARTS))).otherwise(F.lit(0))
    named = rows.withColumn("part", part).repartition("value", "part") \
        .withColumn("place", F.monotonically_increasing_id()) \
        .withColumn("local", F.min("place").over(Window.partitionBy("value", "part"))) \
        .withColumn("value", F.when(F.col("common") & (F.col("place") == F.col("local")), F.col("value"))) \
        .drop("part", "place").checkpoint()
    shared = named.where(F.col("value").isNotNull()).groupBy("value") \
        .agg(F.min("local").alias("name"), F.collect_list("local").alias("locals")) \
        .select("name", F.explode("locals").alias("local"))  # at most PARTS to a value
    return named.drop("value").join(shared, "local", "left") \
        .withColumn("name", F.coalesce("name", "local")).drop("local")


def pair_names(rows: DataFrame) -> DataFrame:
    """Each two neighbouring names of a document as one value."""
    def side(n: int) -> Column:
        return F.max(F.when(F.col("at") % 2 == n, F.col("name")))

    return rows.groupBy("document", (F.col("at") / 2).cast("int").alias("next")).agg(
        F.struct(side(0).alias("left"), side(1).alias("right")).alias("value"), F.every("common").alias("common"),
        F.max("names").alias("names"), F.max("doc_id").alias("doc_id"), F.max("text_sha256").alias("text_sha256")) \
        .withColumn("names", F.ceil(F.col("names") / 2).cast("int")).withColumnRenamed("next", "at")


def text_identities(docs: DataFrame) -> DataFrame:
    """(document, doc_id, text_sha256, level, name): level and name together are the same for equal texts only.

    ``document`` numbers the rows, so that rows that repeat a doc_id stay apart.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.monotonically_increasing_id().alias("document"), F.col("doc_id").cast("long").alias("doc_id"),
                        normalized("text").alias("text"))
    cut = blocks(F.col("text"))
    counts = texts.select(F.posexplode(cut).alias("at", "value")).groupBy(F.xxhash64("value").alias("hash")) \
        .agg(F.count(F.lit(1)).alias("rows"), F.max("at").alias("at")).checkpoint()
    total = counts.agg(F.sum("rows").alias("rows"), F.max("at").alias("at")).first()
    least = max(COMMON_ROWS, (total["rows"] or 0) // COMMON_VALUES)
    common = counts.where(F.col("rows") >= least).select("hash", F.lit(True).alias("common"))
    rows = texts.select("document", "doc_id", F.sha2("text", 256).alias("text_sha256"), cut.alias("blocks")) \
        .select("document", "doc_id", "text_sha256", F.size("blocks").alias("names"), F.posexplode("blocks").alias("at", "value")) \
        .withColumn("doc_id", F.when(F.col("at") == 0, F.col("doc_id"))) \
        .withColumn("text_sha256", F.when(F.col("at") == 0, F.col("text_sha256"))) \
        .withColumn("hash", F.xxhash64("value")).join(F.broadcast(common), "hash", "left").drop("hash") \
        .withColumn("common", F.coalesce("common", F.lit(False)))
    found, left, level = [], (total["at"] or 0) + 1, 0
    while True:
        named = name_values(rows)
        found.append(named.where("names = 1").select("document", "doc_id", "text_sha256", F.lit(level).alias("level"), "name"))
        if left == 1:
            return reduce(DataFrame.unionAll, found)
        rows, left, level = pair_names(named.where("names > 1")), (left + 1) // 2, level + 1


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row.

    Texts are equal if they are identical after ``normalized``; null and empty texts are equal too. Of
    equal texts the row with the smallest doc_id stays, a null doc_id being the largest; of rows that
    repeat this doc_id, one stays. Columns besides doc_id and text are ignored.
    """
    rows = text_identities(docs).withColumn("order", F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "document")).checkpoint()
    groups = rows.groupBy("level", "name").agg(F.min("order").alias("first"), F.count(F.lit(1)).alias("group_size")) \
        .where("group_size > 1").checkpoint()
    return rows.join(groups, ["level", "name"], "left").select(
        "doc_id", F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("first.document") == F.col("document"), F.lit(True)).alias("kept"), "text_sha256")
